"""Forecast jobs: current forecast table, series figures, comparisons with
actual counts, baselines and fixed-scorer recursive forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicast import config as C
from epicast.operators import forecasts as FC
from epicast.operators.cleaning import attach_places, keep_places, select_extract, with_clean_key, with_event_week
from epicast.operators.features import last_rows, series_window
from epicast.operators.intervals import with_ranges
from epicast.operators.recursive import recursive_linear
from epicast.operators.resample import densify_weeks
from epicast.plans.features import history_feature_table, place_curves
from epicast.plans.surveillance import district_curve, weekly_actuals
from epicast.plans.weather import weather_feature_table
from epicast.sources.sinks import work_dir, write_table
from epicast.sources.tables import read_forecast_runs, read_locations, read_notifications

# Fixed linear scorers: (term, coefficient) in the order they are summed.
HISTORY_SCORER = [("lag1", 0.5), ("mean4", 0.3), ("lag8", 0.2), ("lag2", -0.1)]
WEATHER_SCORER = [("lag1", 0.6), ("lag2", 0.2), ("lag4", 0.1), ("lag8", 0.1), ("rain_mm_lag4", 0.05)]


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.current_forecasts(read_forecast_runs(spark, data_dir))


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecast table: the submitted runs upserted into an empty
    table by merge key, written and read back."""
    runs = read_forecast_runs(spark, data_dir)
    empty = runs.limit(0)
    merged = FC.merge_runs(empty, runs)
    path = work_dir(spark, "latest_forecasts")
    write_table(merged, path)
    return spark.read.parquet(path).select(*FC.RUN_COLUMNS)


def update_forecasts(spark: SparkSession, current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merges new runs into an existing forecast table and writes the table's
    next version, with the action taken on every forecast, and reads it back."""
    return _write_back(spark, FC.merge_with_actions(current, incoming), "forecast_table")


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks, total and span of each current forecast series."""
    return FC.series_totals(_current(spark, data_dir))


def forecast_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak prediction of each current forecast series and its first week."""
    return FC.series_peaks(_current(spark, data_dir))


def area_actuals(spark: SparkSession, data_dir: str, fc: DataFrame) -> DataFrame:
    """Gap-free weekly dengue counts (every file year, valid days) of the
    areas that forecasts name: single places, and whole districts for
    forecasts with null location.

    One scan: reports are counted per place and week; each count then goes to
    its candidate areas (the place itself and its district) and is added up
    for those that a forecast names.
    """
    locations = read_locations(spark, data_dir)
    rows = with_event_week(with_clean_key(select_extract(read_notifications(spark, data_dir), C.DISEASE)))
    counts = rows.groupBy("clean_location", "week").agg(F.count(F.lit(1)).alias("cases"))
    counts = attach_places(counts, locations, ["district"], how="left")
    candidates = counts.select(
        F.explode(
            F.array_compact(
                F.array(
                    F.concat(F.lit("L:"), F.col("clean_location")),
                    F.concat(F.lit("D:"), F.col("district")),
                )
            )
        ).alias("area"),
        "week",
        "cases",
    )
    wanted = fc.select(FC.area_key().alias("area")).distinct()
    kept = keep_places(candidates, wanted, key="area", place_key="area")
    summed = kept.groupBy("area", "week").agg(F.sum("cases").alias("actual"))
    return densify_weeks(summed, ["area"], {"actual": 0}).select("area", "week", "actual")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _current(spark, data_dir)
    return FC.aligned_pairs(fc, area_actuals(spark, data_dir, fc))


def impact_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual minus forecast total of each series over its aligned weeks."""
    g = FC.gap_figures(_pairs(spark, data_dir))
    return g.select(*FC.SERIES_KEY, "aligned_weeks", "actual_total", "forecast_total", "gap")


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and mean actual of each series over its aligned weeks."""
    return FC.error_figures(_pairs(spark, data_dir), FC.SERIES_KEY).select(
        *FC.SERIES_KEY, "aligned_weeks", "mae", "rmse", "mean_actual"
    )


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models of each area ranked by MAE over all their aligned weeks."""
    area = ["district", "location"]
    errs = FC.error_figures(_pairs(spark, data_dir), [*area, "model"], count_name="pairs")
    return FC.rank_models(errs, area).select(*area, "model", "pairs", "mae", "rank")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast with an 80% range, learned from the earlier misses of its
    model, and whether the actual count fell inside."""
    fc = _current(spark, data_dir).where(~F.isnan("prediction"))
    fc = fc.select(*FC.SERIES_KEY, "week", F.greatest("prediction", F.lit(0.0)).alias("prediction"))
    actuals = area_actuals(spark, data_dir, fc)
    known = fc.withColumn("area", FC.area_key()).join(actuals, ["area", "week"], "left").drop("area")
    return with_ranges(known).select(
        *FC.SERIES_KEY, "week", "prediction", "errors", "lower", "upper", "actual",
        F.col("actual").between(F.col("lower"), F.col("upper")).alias("inside"),
    )


def _district_forecast(spark: SparkSession, data_dir: str, models: list[str]) -> DataFrame:
    fc = _current(spark, data_dir)
    return fc.where(
        F.col("model").isin(models)
        & (F.col("district") == C.WATCHED_DISTRICT)
        & F.col("location").isNull()
        & (F.col("origin_week") == F.lit(C.FORECAST_ORIGIN))
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-only district forecast against the 2024 actuals: aligned and
    unaligned totals in one row."""
    actual = weekly_actuals(spark, data_dir).select("week", F.col("cases").alias("actual"))
    fc = _district_forecast(spark, data_dir, ["v1_history"]).select("week", "prediction")
    both = actual.join(fc, "week", "full")
    aligned = F.col("actual").isNotNull() & F.col("prediction").isNotNull()
    out = both.agg(
        F.count_if(aligned).alias("aligned_weeks"),
        F.sum(F.when(aligned, F.col("actual"))).cast("long").alias("actual_aligned"),
        F.sum(F.when(aligned, F.col("prediction"))).alias("forecast_aligned"),
        F.count("actual").alias("actual_weeks"),
        F.sum("actual").cast("long").alias("actual_total"),
        F.count("prediction").alias("forecast_weeks"),
        F.sum("prediction").alias("forecast_total"),
    )
    return out.select(
        "aligned_weeks",
        "actual_aligned",
        "forecast_aligned",
        (F.col("actual_aligned") - F.col("forecast_aligned")).alias("gap"),
        "actual_weeks",
        "actual_total",
        "forecast_weeks",
        "forecast_total",
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2024 week: actual district count beside both district forecasts."""
    actual = weekly_actuals(spark, data_dir).where(
        F.col("week").between(F.lit("2024-01-01").cast("date"), F.lit("2024-12-31").cast("date"))
    )
    fc = _district_forecast(spark, data_dir, ["v1_history", "v2_weather"])
    wide = fc.groupBy("week").agg(
        F.max(F.when(F.col("model") == "v1_history", F.col("prediction"))).alias("v1_history"),
        F.max(F.when(F.col("model") == "v2_weather", F.col("prediction"))).alias("v2_weather"),
    )
    out = actual.join(wide, "week", "left").select(
        "week", F.col("cases").alias("actual"), "v1_history", "v2_weather"
    )
    return out.orderBy("week")


def history_plus_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed district weeks followed by the history-only forecast, flagged."""
    hist = district_curve(spark, data_dir).select(
        "week", F.lit(False).alias("is_forecast"), F.col("cases").cast("double").alias("value")
    )
    fc = _district_forecast(spark, data_dir, ["v1_history"]).select(
        "week", F.lit(True).alias("is_forecast"), F.col("prediction").alias("value")
    )
    return hist.unionByName(fc)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str, horizon: int = C.HORIZON) -> DataFrame:
    """Every place's next weeks repeat the count of the same week 52 weeks
    earlier; beyond the history a step repeats the prediction made 52 steps
    before."""
    weekly = place_curves(spark, data_dir)
    last = weekly.groupBy("location").agg(F.max("week").alias("last_week"))
    steps = last.select("location", "last_week", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    # Step s looks back to step ((s - 1) % 52) + 1, which lies 52 weeks before
    # the last history week plus that many weeks.
    src_offset = ((F.col("step") - 1) % 52 + 1 - 52) * 7
    grid = steps.select(
        "location",
        F.col("step").cast("int").alias("step"),
        F.date_add("last_week", F.col("step") * 7).alias("week"),
        F.date_add("last_week", src_offset).alias("src_week"),
    )
    hist = weekly.select("location", F.col("week").alias("src_week"), F.col("cases").cast("double").alias("prediction"))
    return grid.join(hist, ["location", "src_week"], "left").select("location", "step", "week", "prediction")


def seasonal_naive_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: errors of the same-week-last-year baseline on 2023 weeks."""
    weekly = place_curves(spark, data_dir)
    with_base = weekly.select(
        "location", "week", F.col("cases").alias("actual"),
        F.lag("cases", 52).over(series_window(["location"])).cast("double").alias("prediction"),
    )
    test = with_base.where((F.year("week") == 2023) & F.col("prediction").isNotNull())
    return FC.error_figures(test, ["location"], count_name="weeks").select(
        "location", "weeks", "mae", "rmse", "mean_actual"
    )


def _write_back(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = work_dir(spark, job)
    write_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


def forecast_fixed_scorer(spark: SparkSession, data_dir: str, horizon: int = C.HORIZON) -> DataFrame:
    """Recursive forecast of every place with the fixed history scorer,
    written as a forecast table and read back."""
    weekly = place_curves(spark, data_dir)
    seeds = (
        last_rows(weekly, ["location"], C.SEED_WEEKS)
        .where("complete")
        .groupBy("location")
        .agg(
            F.max("week").alias("last_week"),
            F.transform(
                F.array_sort(F.collect_list(F.struct("week", F.col("cases").cast("double").alias("v")))),
                lambda s: s["v"],
            ).alias("seed"),
        )
    )
    run = recursive_linear(seeds, ["location"], "seed", F.sequence(F.lit(1), F.lit(horizon)), HISTORY_SCORER, C.SEED_WEEKS)
    out = run.select("location", "last_week", F.posexplode("preds").alias("i", "prediction")).select(
        "location",
        (F.col("i") + 1).cast("int").alias("step"),
        F.date_add("last_week", (F.col("i") + 1) * 7).alias("week"),
        "prediction",
    )
    return _write_back(spark, out, "forecast_fixed_scorer")


def forecast_exog_fixed_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walks the district's 2024 weather feature rows with the fixed weather
    scorer; only the case lags come from history and earlier predictions."""
    feats = weather_feature_table(spark, data_dir).withColumn("__series", F.lit(C.WATCHED_DISTRICT))
    before = feats.where(F.col("week") < F.lit(C.FORECAST_CUTOFF))
    after = feats.where(F.col("week") >= F.lit(C.FORECAST_CUTOFF))
    seeds = last_rows(before, ["__series"], C.SEED_WEEKS).groupBy("__series").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("week", F.col("cases").cast("double").alias("v")))),
            lambda s: s["v"],
        ).alias("seed")
    )
    future = after.groupBy("__series").agg(
        F.array_sort(F.collect_list(F.struct("week", "rain_mm_lag4"))).alias("future")
    )
    joined = seeds.join(future, "__series")
    run = recursive_linear(joined, ["__series"], "seed", F.col("future"), WEATHER_SCORER, C.SEED_WEEKS, exog_field="x")
    return run.select(F.explode(F.arrays_zip(F.col("future.week").alias("week"), F.col("preds").alias("prediction"))).alias("r")).select(
        "r.week", "r.prediction"
    )


def holdout_fixed_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead fixed-scorer predictions of the district's test weeks
    with their errors."""
    feats = history_feature_table(spark, data_dir).where(F.col("week") >= F.lit(C.HOLDOUT_CUTOFF))
    p = F.greatest(
        F.lit(0.0),
        F.lit(0.5) * F.col("cases_lag1") + F.lit(0.3) * F.col("cases_mean4") + F.lit(0.2) * F.col("cases_lag8")
        + F.lit(-0.1) * F.col("cases_lag2"),
    )
    scored = feats.select("week", "cases", p.alias("prediction"))
    return with_errors(scored)


def with_errors(scored: DataFrame) -> DataFrame:
    """Adds MAE, RMSE and mean actual over all rows beside every row."""
    whole = Window.partitionBy()
    e = F.col("cases") - F.col("prediction")
    return scored.select(
        "week", "cases", "prediction",
        F.avg(F.abs(e)).over(whole).alias("mae"),
        F.sqrt(F.avg(e * e).over(whole)).alias("rmse"),
        F.avg(F.col("cases").cast("double")).over(whole).alias("mean_actual"),
    )
