"""Laws the jobs promise, checked on the smallest tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epicast.operators.cleaning import clean_notifications as clean_rows
from epicast.plans import extracts, features, forecasts, surveillance
from epicast.sources.tables import read_forecast_runs, read_locations, read_notifications


def _dated_rows(spark, data_dir, disease=None):
    df = clean_rows(read_notifications(spark, data_dir), read_locations(spark, data_dir))
    df = df.where(F.col("known") & F.col("event_day").isNotNull())
    return df if disease is None else df.where(F.col("disease") == disease)


def test_weekly_counts_conserve_dated_rows(spark, small_dir):
    weekly = surveillance.weekly_counts(spark, small_dir)
    got = {r.disease: r.n for r in weekly.groupBy("disease").agg(F.sum("cases").alias("n")).collect()}
    want = {r.disease: r["count"] for r in _dated_rows(spark, small_dir).groupBy("disease").count().collect()}
    assert got == want
    districts = surveillance.district_weekly_counts(spark, small_dir)
    got_d = {r.disease: r.n for r in districts.groupBy("disease").agg(F.sum("cases").alias("n")).collect()}
    assert got_d == want


def test_series_weeks_are_consecutive_sundays(spark, small_dir):
    weekly = surveillance.weekly_counts(spark, small_dir)
    bad = weekly.where(F.dayofweek("week") != 1).count()
    assert bad == 0
    spans = weekly.groupBy("disease", "location").agg(
        F.count(F.lit(1)).alias("n"), F.min("week").alias("lo"), F.max("week").alias("hi")
    )
    assert spans.where(F.datediff("hi", "lo") / 7 + 1 != F.col("n")).count() == 0


def test_profile_rows_sum_to_table(spark, small_dir):
    total = read_notifications(spark, small_dir).count()
    assert extracts.table_profile(spark, small_dir).agg(F.sum("rows")).collect()[0][0] == total
    assert extracts.date_quality(spark, small_dir).agg(F.sum("rows")).collect()[0][0] == total
    assert extracts.clean_notifications(spark, small_dir).count() == total


def test_row_counts_total_is_sum_of_years(spark, small_dir):
    rows = extracts.row_counts(spark, small_dir).collect()
    years = [r.rows for r in rows if r.year is not None]
    assert len(years) == 5
    assert [r.rows for r in rows if r.year is None] == [sum(years)]
    assert sum(years) == extracts.regional_extract(spark, small_dir).count()


def test_latest_forecasts_replay_changes_nothing(spark, small_dir):
    table = forecasts.latest_forecasts(spark, small_dir)
    runs = read_forecast_runs(spark, small_dir)
    from epicast.operators.forecasts import merge_runs

    replayed = merge_runs(table, runs)
    assert sorted(map(tuple, replayed.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


def test_seasonal_naive_step_53_repeats_step_1(spark, small_dir):
    fc = forecasts.seasonal_naive_forecast(spark, small_dir)
    one = {r.location: r.prediction for r in fc.where("step = 1").collect()}
    last = {r.location: r.prediction for r in fc.where("step = 53").collect()}
    assert one == last
    assert fc.where(F.dayofweek("week") != 1).count() == 0


def test_future_calendar_is_53_sundays(spark, small_dir):
    cal = features.future_calendar(spark, small_dir)
    per = cal.groupBy("location").agg(F.count(F.lit(1)).alias("n"), F.min("step").alias("a"), F.max("step").alias("b"))
    assert per.where("n != 53 OR a != 1 OR b != 53").count() == 0
    assert cal.where(F.dayofweek("week") != 1).count() == 0


def test_history_plus_forecast_flags(spark, small_dir):
    hp = forecasts.history_plus_forecast(spark, small_dir)
    hist = hp.where(~F.col("is_forecast")).count()
    assert hist == surveillance.district_curve(spark, small_dir).count()
    fc = hp.where("is_forecast").agg(F.min("week")).collect()[0][0]
    assert fc is None or fc > dt.date(2023, 12, 31)


def test_error_metrics_mae_not_above_rmse(spark, small_dir):
    for r in forecasts.error_metrics(spark, small_dir).collect():
        assert r.mae <= r.rmse + 1e-12
    for r in forecasts.seasonal_naive_errors(spark, small_dir).collect():
        assert r.mae <= r.rmse + 1e-12
