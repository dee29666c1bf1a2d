"""Model jobs: boosted-tree backtests, forecasts, fits and importances.

Presets follow the two model families of the surveillance workload: a
history-only model (case lags, trailing means, calendar terms; early stopped
with patience) and a weather-aware model (case lags, observed weather and
its lags; row and feature subsampling, no early stopping).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicast import config as C
from epicast.operators import models as M
from epicast.operators.features import calendar_columns, history_features, last_rows
from epicast.operators.resample import densify_weeks
from epicast.operators.scoring import prediction_column, recursive_tree_forecast
from epicast.plans.features import history_feature_table, history_feature_table_by_location, place_curves
from epicast.plans.forecasts import with_errors
from epicast.plans.surveillance import district_curve
from epicast.plans.weather import weather_feature_table
from epicast.sources.sinks import work_dir, write_table
from epicast.sources.steps import saved

HISTORY_FEATURES = [
    "iso_week", "month", "week_sin", "week_cos",
    "cases_lag1", "cases_lag2", "cases_lag3", "cases_lag4", "cases_lag8",
    "cases_mean4", "cases_mean8",
]


def _features_of(df: DataFrame, keys: list[str]) -> list[str]:
    """All columns except keys, week and the target, in table order."""
    return [c for c in df.columns if c not in (*keys, "week", "cases")]


def _model_dir(spark: SparkSession, job: str) -> str:
    return work_dir(spark, f"models/{job}")


def _history_fit(spark, train, validation, job, features=HISTORY_FEATURES) -> M.FittedTrees:
    p = C.HISTORY_MODEL
    return M.fit_boosted_trees(
        spark, train, features, "cases", _model_dir(spark, job),
        max_trees=p["max_trees"], step_size=p["step_size"], max_depth=p["max_depth"], seed=p["seed"],
        validation=validation, patience=p["patience"],
    )


def _weather_fit(spark, train, features) -> M.FittedTrees:
    p = C.WEATHER_MODEL
    return M.fit_boosted_trees(
        spark, train, features, "cases", _model_dir(spark, "weather"),
        max_trees=p["max_trees"], step_size=p["step_size"], max_depth=p["max_depth"], seed=p["seed"],
        row_fraction=p["row_fraction"], feature_fraction=p["feature_fraction"],
    )


def _holdout(spark: SparkSession, data_dir: str):
    feats = M.written(spark, history_feature_table(spark, data_dir), _model_dir(spark, "features"))
    train = feats.where(F.col("week") < F.lit(C.HOLDOUT_CUTOFF))
    test = feats.where(F.col("week") >= F.lit(C.HOLDOUT_CUTOFF))
    # As in the original workload, the holdout rows also pick the tree count.
    return feats, test, _history_fit(spark, train, test, "holdout")


def backtest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-only trees fitted before 2023, scored one step ahead on every
    later week, with holdout errors."""
    _, test, fitted = _holdout(spark, data_dir)
    scored = test.select("week", "cases", prediction_column(spark, fitted.kept()).alias("prediction"))
    return with_errors(scored)


def backtest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-only trees fitted before 2022 and scored on 2023, skipping 2022."""
    feats = M.written(spark, history_feature_table(spark, data_dir), _model_dir(spark, "features"))
    train = feats.where(F.col("week") < F.lit(C.GAP_SKIP_START))
    test = feats.where((F.col("week") >= F.lit(C.HOLDOUT_CUTOFF)) & (F.col("week") < F.lit(C.TEST_END)))
    fitted = _history_fit(spark, train, test, "gap")
    scored = test.select("week", "cases", prediction_column(spark, fitted.kept()).alias("prediction"))
    return with_errors(scored)


def fit_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of every tree count grown by the holdout fit, with the
    chosen count flagged; the kept model is the truncated one."""
    _, _, fitted = _holdout(spark, data_dir)
    M.save_kept(spark, fitted, work_dir(spark, "models/holdout_kept"))
    rows = [(i + 1, v, i + 1 == fitted.best_trees) for i, v in enumerate(fitted.curve)]
    return spark.createDataFrame(rows, "trees INT, valid_rmse DOUBLE, is_best BOOLEAN")


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district feature week scored by the holdout model from its own
    observed features."""
    feats, _, fitted = _holdout(spark, data_dir)
    return feats.select("week", "cases", prediction_column(spark, fitted.kept()).alias("prediction"))


def _weather(spark: SparkSession, data_dir: str):
    feats = M.written(spark, weather_feature_table(spark, data_dir), _model_dir(spark, "features"))
    features = _features_of(feats, [])
    train = feats.where(F.col("week") < F.lit(C.FORECAST_CUTOFF))
    return feats, features, _weather_fit(spark, train, features)


def fit_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE of every tree count of the weather-aware fit (1,000
    subsampled trees on weeks before 2024)."""
    feats, features, fitted = _weather(spark, data_dir)
    train = feats.where(F.col("week") < F.lit(C.FORECAST_CUTOFF))
    errors = M.staged_rmse(spark, train, fitted.ensemble, "cases")
    return spark.createDataFrame(list(enumerate(errors, 1)), "trees INT, train_rmse DOUBLE")


def backtest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-aware trees fitted before 2023 and scored one step ahead on
    the weeks of 2023, with their errors."""
    feats = M.written(spark, weather_feature_table(spark, data_dir), _model_dir(spark, "features"))
    fitted = _weather_fit(spark, feats.where(F.col("week") < F.lit(C.HOLDOUT_CUTOFF)), _features_of(feats, []))
    test = feats.where((F.col("week") >= F.lit(C.HOLDOUT_CUTOFF)) & (F.col("week") < F.lit(C.TEST_END)))
    return with_errors(test.select("week", "cases", prediction_column(spark, fitted.ensemble).alias("prediction")))


def _history_future(last: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    steps = last.select(*keys, "last_week", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(
        *keys, F.col("step").cast("int").alias("step"), F.date_add("last_week", F.col("step") * 7).alias("week")
    ).select(*keys, "step", "week", *calendar_columns("week", with_month=True))


def _write_back(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = work_dir(spark, job)
    write_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


def forecast_history(spark: SparkSession, data_dir: str, horizon: int = C.HORIZON) -> DataFrame:
    """Recursive 53-week forecast of the watched district from history alone,
    written as a forecast table and read back."""
    feats = M.written(spark, history_feature_table(spark, data_dir).where(F.col("week") < F.lit(C.FORECAST_CUTOFF)), _model_dir(spark, "features"))
    w = Window.orderBy("week")
    n = feats.select(F.count(F.lit(1))).scalar()
    ranked = feats.withColumn("__rn", F.row_number().over(w)).withColumn("__n", n)
    fit_rows = ranked.where(F.col("__rn") <= F.floor(F.col("__n").cast("decimal(20,0)") * F.lit("0.9").cast("decimal(10,6)")))
    val_rows = ranked.where(F.col("__rn") > F.floor(F.col("__n").cast("decimal(20,0)") * F.lit("0.9").cast("decimal(10,6)")))
    fitted = _history_fit(spark, fit_rows.drop("__rn", "__n"), val_rows.drop("__rn", "__n"), "history_forecast")
    # seeded from the dense series, which has eight weeks even where few feature rows remain
    series = district_curve(spark, data_dir).where(F.col("week") < F.lit(C.FORECAST_CUTOFF))
    series = series.withColumn("__series", F.lit(C.WATCHED_DISTRICT))
    seeds = last_rows(series.select("__series", "week", "cases"), ["__series"], C.SEED_WEEKS)
    last = feats.agg(F.max("week").alias("last_week")).where("last_week is not null")
    last = last.withColumn("__series", F.lit(C.WATCHED_DISTRICT))
    future = _history_future(last, ["__series"], horizon)
    out_cols = ["step", "week"] + HISTORY_FEATURES + ["prediction"]
    fc = recursive_tree_forecast(
        spark, seeds.select("__series", "week", "cases"), future, ["__series"], fitted.kept(),
        C.CASE_LAGS_HISTORY, C.TRAILING_WINDOWS, out_cols,
    )
    out = fc.select("week", *[F.col(c).cast("int") if c in ("iso_week", "month") else F.col(c) for c in HISTORY_FEATURES], "prediction")
    return _write_back(spark, out, "forecast_history")


def forecast_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-aware recursive forecast of the district's 2024 weeks,
    conditional on observed weather; written and read back."""
    feats, features, fitted = _weather(spark, data_dir)
    series = feats.withColumn("__series", F.lit(C.WATCHED_DISTRICT))
    history = series.where(F.col("week") < F.lit(C.FORECAST_CUTOFF))
    seeds = last_rows(history.select("__series", "week", "cases"), ["__series"], C.SEED_WEEKS)
    own = [f"cases_lag{k}" for k in C.CASE_LAGS_WEATHER]
    future = series.where(F.col("week") >= F.lit(C.FORECAST_CUTOFF)).select(
        "__series",
        F.row_number().over(Window.partitionBy("__series").orderBy("week")).alias("step"),
        "week",
        *[c for c in features if c not in own],
    )
    fc = recursive_tree_forecast(
        spark, seeds.select("__series", "week", "cases"), future, ["__series"], fitted.ensemble,
        C.CASE_LAGS_WEATHER, [], ["step", "week", "prediction"],
    )
    out = _write_back(spark, fc.select("week", "prediction"), "forecast_weather")
    top = _ranked_features(spark, fitted, fitted.ensemble.n_trees, 15, "v2")
    write_table(top, work_dir(spark, "forecast_weather_features"))
    return out


def _ranked_features(spark: SparkSession, fitted: M.FittedTrees, trees: int, top: int, model: str) -> DataFrame:
    usage = M.feature_usage(fitted, trees)
    names = spark.createDataFrame(list(enumerate(fitted.ensemble.features)), "feature INT, name STRING")
    full = names.join(usage, "feature", "left").select(
        "name", F.coalesce("splits", F.lit(0)).cast("long").alias("splits"),
        F.coalesce("gain", F.lit(0.0)).alias("gain"),
    )
    ranked = full.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("splits"), "name")).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        F.lit(model).alias("model"), "rank", F.col("name").alias("feature"), "splits", "gain"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 features of the holdout history model and top 15 of the
    weather-aware model by split count."""
    import concurrent.futures as cf

    with cf.ThreadPoolExecutor(max_workers=2) as pool:
        v1 = pool.submit(_holdout, spark, data_dir)
        v2 = pool.submit(_weather, spark, data_dir)
        _, _, f1 = v1.result()
        _, _, f2 = v2.result()
    return _ranked_features(spark, f1, f1.best_trees, 10, "v1").unionByName(
        _ranked_features(spark, f2, f2.ensemble.n_trees, 15, "v2")
    )


def _pooled_fit(spark: SparkSession, feats: DataFrame, cutoff, job: str) -> M.FittedTrees:
    """One model over all places' weeks before ``cutoff``; the last 10% of
    those weeks (in time order) validate and pick the tree count."""
    train = feats.where(F.col("week") < F.lit(cutoff))
    weeks = train.select("week").distinct()
    n = weeks.select(F.count(F.lit(1))).scalar()
    ordered = weeks.withColumn("__rn", F.row_number().over(Window.orderBy("week")))
    k = F.floor(n.cast("decimal(20,0)") * F.lit("0.9").cast("decimal(10,6)"))
    fit_weeks = ordered.where(F.col("__rn") <= k).select("week")
    val_weeks = ordered.where(F.col("__rn") > k).select("week")
    fit_rows = train.join(fit_weeks, "week", "left_semi")
    val_rows = train.join(val_weeks, "week", "left_semi")
    return _history_fit(spark, fit_rows, val_rows, job)


def forecast_by_location(spark: SparkSession, data_dir: str, horizon: int = C.HORIZON) -> DataFrame:
    """53-week recursive forecasts of every place from one pooled history
    model, all places in parallel; written and read back."""
    feats = M.written(spark, history_feature_table_by_location(spark, data_dir), _model_dir(spark, "features"))
    fitted = _pooled_fit(spark, feats, C.FORECAST_CUTOFF, "pooled_forecast")
    history = feats.where(F.col("week") < F.lit(C.FORECAST_CUTOFF))
    last = history.groupBy("location").agg(F.max("week").alias("last_week"))
    # Lags are seeded from the dense weekly series: its last weeks before the
    # cutoff are the weeks the feature rows were built from, and there are
    # always at least eight of them, also when few feature rows remain.
    curves = place_curves(spark, data_dir).where(F.col("week") < F.lit(C.FORECAST_CUTOFF))
    curves = curves.join(last.select("location"), "location", "left_semi")
    seeds = last_rows(curves.select("location", "week", "cases"), ["location"], C.SEED_WEEKS)
    future = _history_future(last, ["location"], horizon)
    fc = recursive_tree_forecast(
        spark, seeds.select("location", "week", "cases"), future, ["location"], fitted.kept(),
        C.CASE_LAGS_HISTORY, C.TRAILING_WINDOWS, ["step", "week", "prediction"],
    )
    return _write_back(spark, fc.select("location", "step", "week", "prediction"), "forecast_by_location")


def backtest_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: 2023 holdout errors of one pooled history model fitted before 2023."""
    feats = M.written(spark, history_feature_table_by_location(spark, data_dir), _model_dir(spark, "features"))
    fitted = _pooled_fit(spark, feats, C.HOLDOUT_CUTOFF, "pooled_backtest")
    test = feats.where((F.col("week") >= F.lit(C.HOLDOUT_CUTOFF)) & (F.col("week") < F.lit(C.TEST_END)))
    scored = test.select("location", F.col("cases").alias("actual"), prediction_column(spark, fitted.kept()).alias("prediction"))
    e = F.col("actual") - F.col("prediction")
    return scored.groupBy("location").agg(
        F.count(F.lit(1)).alias("test_weeks"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.col("actual").cast("double")).alias("mean_actual"),
    )


def _curves_upto(curves: DataFrame, origin: dt.date) -> DataFrame:
    """Weekly series as known at ``origin``: nothing later, and empty weeks up
    to it for places whose last report is older."""
    known = curves.where(F.col("week") <= F.lit(origin))
    ends = known.select("location").distinct().select("location", F.lit(origin).alias("week"), F.lit(0).cast("long").alias("cases"))
    counts = known.unionByName(ends).groupBy("location", "week").agg(F.sum("cases").alias("cases"))
    return densify_weeks(counts, ["location"], {"cases": 0})


def _forecast_from(spark: SparkSession, curves: DataFrame, origin: dt.date, horizon: int) -> DataFrame:
    """Forecast of every place after ``origin`` by a model that knows nothing later."""
    weekly = M.written(spark, _curves_upto(curves, origin), _model_dir(spark, "curves"))
    table = history_features(weekly, ["location"], C.CASE_LAGS_HISTORY, C.TRAILING_WINDOWS)
    feats = M.written(spark, table, _model_dir(spark, "features"))
    fitted = _pooled_fit(spark, feats, origin + dt.timedelta(days=1), "recursive_backtest")
    last = feats.where(F.col("week") == F.lit(origin)).select("location", F.col("week").alias("last_week"))
    seeds = last_rows(weekly.join(last.select("location"), "location", "left_semi"), ["location"], C.SEED_WEEKS)
    fc = recursive_tree_forecast(
        spark, seeds.select("location", "week", "cases"), _history_future(last, ["location"], horizon), ["location"],
        fitted.kept(), C.CASE_LAGS_HISTORY, C.TRAILING_WINDOWS, ["step", "week", "prediction"],
    )
    return saved(fc.select(F.lit(origin).alias("origin"), "location", "step", "week", "prediction"), "forecast")


def backtest_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive forecasts of every place from four past origins, beside the
    counts that followed and the mean error of each step ahead.

    One model is fitted per origin, on what was known then; the fits run side
    by side, since each is a long row of small jobs.
    """
    curves = M.written(spark, place_curves(spark, data_dir), _model_dir(spark, "curves"))
    with ThreadPoolExecutor(max_workers=len(C.BACKTEST_ORIGINS)) as pool:
        runs = list(pool.map(lambda origin: _forecast_from(spark, curves, origin, C.BACKTEST_HORIZON), C.BACKTEST_ORIGINS))
    fc = reduce(DataFrame.unionByName, runs)
    rows = fc.join(curves, ["location", "week"], "left").withColumn("cases", F.coalesce("cases", F.lit(0)).cast("long"))
    errors = rows.groupBy("step").agg(F.avg(F.abs(F.col("cases") - F.col("prediction"))).alias("step_mae"))
    # one row per step
    return rows.join(F.broadcast(errors), "step").select("origin", "location", "step", "week", "cases", "prediction", "step_mae")
