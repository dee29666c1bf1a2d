"""Operators on small hand-made series (the edge cases of weekly resampling,
windows, weather aggregation, splits and recursion)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from epicast.config import WATCHED_DISTRICT
from epicast.operators import features as X
from epicast.operators import forecasts as FC
from epicast.operators import weather as W
from epicast.operators.recursive import recursive_linear
from epicast.operators.resample import series_summary, weekly_counts
from epicast.plans.weather import regional_daily_weather
from epicast.sources.schemas import LOCATION_SCHEMA, WEATHER_RESPONSE_SCHEMA

D = dt.date


def _events(spark, days, keys=None):
    rows = [((keys[i] if keys else "a"), d) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "k STRING, event_day DATE")


def test_weekly_counts_sunday_weeks_and_gaps(spark):
    days = [D(2023, 12, 31), D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 7), D(2024, 1, 22), None]
    out = weekly_counts(_events(spark, days), ["k"]).orderBy("week").collect()
    assert [(r.week, r.cases) for r in out] == [
        (D(2023, 12, 31), 2), (D(2024, 1, 7), 2), (D(2024, 1, 14), 0), (D(2024, 1, 21), 0), (D(2024, 1, 28), 1)
    ]


def test_series_summary_counts_undated_rows(spark):
    days = [D(2023, 12, 31), D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 7), D(2024, 1, 22), None]
    r = series_summary(_events(spark, days), ["k"]).collect()[0]
    assert (r.total_reports, r.weeks, r.empty_weeks, r.weekly_mean, r.peak, r.peak_week) == (
        6, 5, 2, 1.0, 2, D(2023, 12, 31)
    )


def test_series_without_dated_rows(spark):
    r = series_summary(_events(spark, [None, None]), ["k"]).collect()[0]
    assert (r.total_reports, r.weeks, r.empty_weeks, r.weekly_mean, r.peak, r.peak_week) == (2, 0, 0, None, None, None)


def test_keyed_run_equals_separate_runs(spark):
    days = [D(2024, 1, 1), D(2024, 2, 1), D(2024, 1, 10), D(2024, 3, 3), D(2024, 1, 1)]
    keys = ["a", "a", "b", "b", "b"]
    together = sorted(tuple(r) for r in weekly_counts(_events(spark, days, keys), ["k"]).collect())
    apart = []
    for k in ["a", "b"]:
        sub = [d for d, kk in zip(days, keys) if kk == k]
        apart += [tuple(r) for r in weekly_counts(_events(spark, sub, [k] * len(sub)), ["k"]).collect()]
    assert together == sorted(apart)
    # conservation: cases sum to dated rows per key; weeks are 7 days apart
    by_key = {}
    for k, week, cases in together:
        by_key.setdefault(k, []).append((week, cases))
    for k, rows in by_key.items():
        assert sum(c for _, c in rows) == keys.count(k)
        weeks = [w for w, _ in sorted(rows)]
        assert all((b - a).days == 7 for a, b in zip(weeks, weeks[1:]))


def test_trailing_means_window_two(spark):
    vals = [1, 2, None, 4, 5, 6, 7]
    rows = [("a", D(2024, 1, 7) + dt.timedelta(days=7 * i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k STRING, week DATE, cases LONG")
    out = df.select("week", *X.trailing_mean_columns(["k"], "cases", [2])).orderBy("week").collect()
    assert [r.cases_mean2 for r in out] == [None, None, 1.5, None, None, 4.5, 5.5]


def test_history_features_of_counts_one_to_ten(spark):
    rows = [("a", D(2024, 1, 7) + dt.timedelta(days=7 * i), i + 1) for i in range(10)]
    df = spark.createDataFrame(rows, "k STRING, week DATE, cases LONG")
    out = X.history_features(df, ["k"], [1, 2, 3, 4, 8], [4, 8]).orderBy("week").collect()
    assert len(out) == 2
    first = out[0]
    assert first.cases == 9
    assert [first.cases_lag1, first.cases_lag2, first.cases_lag3, first.cases_lag4, first.cases_lag8] == [8, 7, 6, 5, 1]
    assert (first.cases_mean4, first.cases_mean8) == (6.5, 4.5)
    assert first.week_sin == pytest.approx(math.sin(2 * math.pi * first.iso_week / 53))


def test_weekly_weather_two_levels(spark):
    daily = spark.createDataFrame(
        [
            ("p1", D(2024, 1, 1), 30.0, 4.0), ("p2", D(2024, 1, 1), 20.0, 0.0),
            ("p1", D(2024, 1, 2), 22.0, 6.0), ("p2", D(2024, 1, 2), 24.0, float("nan")),
            ("p1", D(2024, 1, 15), 21.0, 1.0), ("p2", D(2024, 1, 15), 21.0, 1.0),
        ],
        "location STRING, date DATE, temp_max FLOAT, rain_mm FLOAT",
    )
    daily = daily.select(
        "location", "date", "temp_max", F.col("temp_max").alias("temp_min"), F.col("temp_max").alias("temp_mean"),
        F.when(F.isnan("rain_mm"), None).otherwise(F.col("rain_mm")).alias("rain_mm"), F.col("temp_max").alias("humidity"),
    )
    places = spark.createDataFrame([("p1",), ("p2",)], "location STRING")
    regional = W.regional_daily(daily, places)
    weekly = W.weekly_weather(regional, []).orderBy("week").collect()
    assert [(r.week, r.temp_max, r.rain_mm) for r in weekly] == [
        (D(2024, 1, 7), 25.0, 8.0), (D(2024, 1, 14), None, 0.0), (D(2024, 1, 21), 21.0, 1.0)
    ]


def test_unpack_responses_range_and_latest_fetch(spark):
    start = 1704078000  # 2024-01-01 03:00 UTC
    rows = [
        (1, "p", dt.datetime(2025, 1, 1), start, start + 3 * 86400, 86400, [1.0, 2.0, 3.0, 4.0]),
        (2, "p", dt.datetime(2025, 2, 1), start + 86400, start + 2 * 86400, 86400, [20.0, float("nan")]),
        (3, "p", dt.datetime(2024, 12, 1), start, start + 86400, 86400, [100.0]),
    ]
    df = spark.createDataFrame(rows, "response_id LONG, location STRING, fetched_at TIMESTAMP_NTZ, start_epoch LONG, end_epoch LONG, interval_s INT, temp_max ARRAY<FLOAT>")
    df = df.select("*", *[F.col("temp_max").alias(m) for m in ["temp_min", "temp_mean", "rain_mm", "humidity"]])
    daily = W.latest_daily(W.unpack_responses(df)).orderBy("date").collect()
    assert [(r.date, r.temp_max) for r in daily] == [(D(2024, 1, 1), 1.0), (D(2024, 1, 2), 20.0), (D(2024, 1, 3), 3.0)]


def test_regional_weather_unpacks_spread_responses_of_its_places_only(spark, scratch_dir, monkeypatch, capsys):
    # made-up places, one of them in the watched district
    places = spark.createDataFrame([("p", "P", WATCHED_DISTRICT, 0.0, 0.0), ("q", "Q", "elsewhere", 0.0, 0.0)], LOCATION_SCHEMA)
    places.write.parquet(f"{scratch_dir}/locations.parquet")
    start = 1704078000  # 2024-01-01 03:00 UTC
    days = [[float(v), 0.0] for v in range(5)]
    rows = [(i, p, dt.datetime(2025, 1, 1), start, start + 2 * 86400, 86400, 0, 0.0, 0.0, *days) for i, p in enumerate("pq")]
    spark.createDataFrame(rows, WEATHER_RESPONSE_SCHEMA).write.parquet(f"{scratch_dir}/weather_responses.parquet")
    unpacked = []
    real = W.unpack_responses
    monkeypatch.setattr(W, "unpack_responses", lambda responses: unpacked.append(responses) or real(responses))
    daily = regional_daily_weather(spark, scratch_dir).orderBy("date").collect()
    assert [(r.date, r.temp_min, r.humidity) for r in daily] == [(D(2024, 1, 1), 1.0, 4.0), (D(2024, 1, 2), 0.0, 0.0)]
    assert [r.location for r in unpacked[0].collect()] == ["p"]
    capsys.readouterr()
    unpacked[0].explain()
    assert "hashpartitioning(response_id" in capsys.readouterr().out


def test_split_fraction_of_253_weeks(spark):
    rows = [("a", D(2019, 3, 3) + dt.timedelta(days=7 * i)) for i in range(253)]
    df = spark.createDataFrame(rows, "k STRING, week DATE")
    out = X.label_fraction(df, ["k"], 0.9).orderBy("week").collect()
    fit = [r for r in out if r.split == "fit"]
    val = [r for r in out if r.split == "validate"]
    assert (len(fit), len(val)) == (227, 26)
    assert val[0].week == D(2023, 7, 9)
    assert max(r.week for r in fit) < min(r.week for r in val)


def test_recursive_feeds_back_floored_predictions(spark):
    seeds = spark.createDataFrame([("a", [4.0, 10.0])], "k STRING, seed ARRAY<DOUBLE>")
    run = recursive_linear(seeds, ["k"], "seed", F.sequence(F.lit(1), F.lit(4)), [("lag2", 1.0), ("lag1", -1.0)], 2, intercept=1.0)
    assert run.collect()[0].preds == [0.0, 11.0, 0.0, 12.0]


def test_errors_and_gap(spark):
    pairs = spark.createDataFrame(
        [("m", "d", None, D(2023, 12, 31), 10, 12.0), ("m", "d", None, D(2023, 12, 31), 20, 16.0), ("m", "d", None, D(2023, 12, 31), 30, 30.0)],
        "model STRING, district STRING, location STRING, origin_week DATE, actual LONG, prediction DOUBLE",
    )
    e = FC.error_figures(pairs, FC.SERIES_KEY).collect()[0]
    assert (e.mae, round(e.rmse, 4), e.mean_actual) == (2.0, 2.582, 20.0)
    g = FC.gap_figures(pairs).collect()[0]
    assert (g.actual_total, g.forecast_total, g.gap) == (60, 58.0, 2.0)


def test_latest_runs_is_order_free_and_idempotent(spark):
    runs = spark.createDataFrame(
        [
            (1, "m", "d", None, D(2023, 12, 31), D(2024, 1, 7), 1.0, dt.datetime(2024, 1, 1)),
            (2, "m", "d", None, D(2023, 12, 31), D(2024, 1, 7), None, dt.datetime(2024, 1, 2)),
            (3, "m", "d", None, D(2023, 12, 31), D(2024, 1, 14), 3.0, dt.datetime(2024, 1, 1)),
            (4, "m", "d", None, D(2023, 12, 31), D(2024, 1, 14), 4.0, dt.datetime(2024, 1, 1)),
        ],
        "forecast_id LONG, model STRING, district STRING, location STRING, origin_week DATE, week DATE, prediction DOUBLE, created_at TIMESTAMP_NTZ",
    )
    once = sorted(tuple(r) for r in FC.latest_runs(runs).collect())
    twice = sorted(tuple(r) for r in FC.merge_runs(FC.latest_runs(runs), runs).collect())
    assert once == twice
    assert [(r[4], r[5], r[7]) for r in once] == [(D(2024, 1, 7), None, 2), (D(2024, 1, 14), 4.0, 4)]
    current = FC.current_forecasts(runs.orderBy(F.desc("forecast_id"))).collect()
    assert [r.week for r in current] == [D(2024, 1, 14)]


def test_updates_tell_inserted_replaced_and_kept_forecasts(spark):
    schema = "model STRING, district STRING, location STRING, origin_week DATE, week DATE, prediction DOUBLE, created_at TIMESTAMP_NTZ, forecast_id LONG"
    day, later = dt.date(2024, 1, 7), dt.date(2024, 1, 14)

    def run(location, week, prediction, hour, number):
        return ("m", "D", location, day, week, prediction, dt.datetime(2024, 1, 8, hour), number)

    current = spark.createDataFrame([run(None, day, 1.0, 1, 1), run("a", day, 2.0, 5, 2), run("b", day, None, 1, 3)], schema)
    new = spark.createDataFrame(
        [run(None, day, 1.0, 2, 4), run("a", day, 9.0, 4, 5), run("b", day, 3.0, 1, 6), run("a", later, 4.0, 1, 7)], schema
    )
    merged = FC.merge_with_actions(current, new)
    got = {(r.location, r.week): (r.prediction, r.forecast_id, r.action, r.previous_prediction) for r in merged.collect()}
    assert got == {
        (None, day): (1.0, 4, "replaced", 1.0),
        ("a", day): (2.0, 2, "kept", 2.0),
        ("b", day): (3.0, 6, "replaced", None),
        ("a", later): (4.0, 7, "inserted", None),
    }
    again = FC.merge_with_actions(merged.select(*FC.RUN_COLUMNS), new)
    assert {r.action for r in again.collect()} == {"kept"}
    assert sorted(again.select("forecast_id").collect()) == sorted(merged.select("forecast_id").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_a_hot_place_is_spread_over_tasks(spark, monkeypatch, how):
    from epicast.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 10)
    rows = [(i, "hot" if i % 3 == 0 else None if i % 3 == 1 and i % 2 else f"p{i % 700}") for i in range(6000)]
    reports = spark.createDataFrame(rows, "id INT, place STRING").repartition(8)
    places = spark.createDataFrame([("hot", "H")] + [(f"p{i}", str(i)) for i in range(0, 900, 2)], "code STRING, name STRING")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = joins.join_dimension(reports, places, "place", "code", how)
        plain = reports.join(places, F.col("place") == F.col("code"), how)
        assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < len(rows) / 6
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
