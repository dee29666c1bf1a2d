"""Boosted trees: node-table scoring, patience, recursion and model-job laws.

Tree counts are small here so that the mechanics run in seconds; the jobs'
presets are unchanged.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from epicast import config as C
from epicast.operators import models as M
from epicast.operators.scoring import prediction_column, recursive_tree_forecast, walk_horizon
from epicast.plans import models as PM
from epicast.plans.features import history_feature_table


@pytest.fixture()
def small_presets(monkeypatch):
    monkeypatch.setitem(C.HISTORY_MODEL, "max_trees", 12)
    monkeypatch.setitem(C.HISTORY_MODEL, "patience", 4)
    monkeypatch.setitem(C.WEATHER_MODEL, "max_trees", 8)


def _fit(spark, small_dir, scratch_dir, trees=10, validation=True):
    feats = history_feature_table(spark, small_dir)
    train = feats.where(F.col("week") < F.lit(C.HOLDOUT_CUTOFF))
    test = feats.where(F.col("week") >= F.lit(C.HOLDOUT_CUTOFF))
    fitted = M.fit_boosted_trees(
        spark, train, PM.HISTORY_FEATURES, "cases", scratch_dir, max_trees=trees, step_size=0.1,
        max_depth=3, seed=42, validation=test if validation else None, patience=3,
    )
    return feats, test, fitted


def test_patience_stop():
    curve = [5.0, 4.0, 3.0, 3.5, 3.2, 3.1, 2.9, 3.0, 3.0, 3.0, 3.0, 1.0]
    assert M.patience_stop(curve, 3) == (3, 6)
    assert M.patience_stop(curve, 4) == (7, 11)
    assert M.patience_stop(curve, None) == (12, 12)
    assert M.patience_stop([2.0, 2.0, 2.0], 1) == (1, 2)


PARAMS = dict(step_size=0.1, max_depth=3, seed=42, row_fraction=1.0, feature_fraction=None)


def _mllib_fit(spark, rows, features, params, trees=6):
    """MLlib's model of ``rows`` (with ``cases``) and the input it was given."""
    rows = rows.select(*features, F.col("cases").cast("double").alias("__label")).persist()
    n, mean, spread = rows.agg(F.count(F.lit(1)), F.avg("__label"), F.stddev_pop("__label")).first()
    data = M._anchors(rows, features, n, mean, spread, params)(F.col("__label")).persist()
    return M._gbt(params, trees, params["seed"]).fit(data), data.where("weight = 1"), mean


def test_node_table_scorer_equals_transform(spark, small_dir, scratch_dir):
    feats = history_feature_table(spark, small_dir)
    model, data, _ = _mllib_fit(spark, feats, PM.HISTORY_FEATURES, PARAMS)
    mllib = [r.prediction for r in model.transform(data).collect()]
    x = np.array([r.features_vec.toArray()[: len(PM.HISTORY_FEATURES)] for r in data.collect()])
    nodes = M._node_table(spark, model, f"{scratch_dir}/nodes").collect()
    ours = M._ensemble(nodes, PM.HISTORY_FEATURES, list(model.treeWeights), 3)
    assert np.allclose(ours.predict(x), mllib, atol=1e-9)
    assert np.allclose(ours.staged_predict(x)[:, -1], ours.predict(x))


@pytest.mark.parametrize("rows, row_fraction, feature_fraction", [(300, 1.0, None), (300, 0.8, 0.8), (30_000, 1.0, None), (30_000, 0.5, 0.4)])
def test_first_tree_is_the_mean_of_the_target(spark, rows, row_fraction, feature_fraction):
    table = spark.range(rows).select(*[(F.xxhash64("id", F.lit(k)) % 1000 / 10).alias(f"x{k}") for k in range(6)])
    table = table.withColumn("cases", F.abs("x0") * 3 + F.when(F.col("x1") > 0, 500).otherwise(0))
    params = PARAMS | dict(row_fraction=row_fraction, feature_fraction=feature_fraction, max_depth=5)
    model, data, mean = _mllib_fit(spark, table, [f"x{k}" for k in range(6)], params, trees=2)
    (first,) = {r.prediction for r in model.trees[0].transform(data).select("prediction").distinct().collect()}
    # a sample of the rows has a mean of its own
    assert first == pytest.approx(mean, rel=1e-9 if row_fraction == 1 else 0.1)
    assert model.trees[1].transform(data).select("prediction").distinct().count() > 8


def test_validation_curve_matches_prefix_scores(spark, small_dir, scratch_dir):
    _, test, fitted = _fit(spark, small_dir, scratch_dir)
    rows = test.orderBy("week").collect()
    x = np.array([[r[c] for c in PM.HISTORY_FEATURES] for r in rows])
    y = np.array([r.cases for r in rows], dtype=float)
    staged = fitted.ensemble.staged_predict(x)
    rmse = np.sqrt(((staged - y[:, None]) ** 2).mean(axis=0))
    assert np.allclose(rmse[: fitted.grown], fitted.curve, atol=1e-9)
    assert fitted.best_trees == int(np.argmin(rmse[: fitted.grown])) + 1


def test_prediction_column_is_floored_and_prefix_based(spark, small_dir, scratch_dir):
    feats, _, fitted = _fit(spark, small_dir, scratch_dir)
    kept = fitted.kept()
    got = [r.p for r in feats.orderBy("week").select(prediction_column(spark, kept).alias("p")).collect()]
    x = np.array([[r[c] for c in PM.HISTORY_FEATURES] for r in feats.orderBy("week").collect()])
    assert np.allclose(got, np.maximum(kept.predict(x), 0.0))
    assert min(got) >= 0.0


def test_recursion_first_step_matches_batch_features(spark, small_dir, scratch_dir):
    feats, _, fitted = _fit(spark, small_dir, scratch_dir)
    rows = feats.orderBy("week").collect()
    cut = rows[-5].week  # forecast from the week before this one
    weekly = feats.select("week", "cases").withColumn("s", F.lit("x"))
    seeds = weekly.where(F.col("week") < F.lit(cut))
    future = spark.createDataFrame([("x", 1, cut), ("x", 2, cut + dt.timedelta(days=7))], "s STRING, step INT, week DATE")
    from epicast.operators.features import calendar_columns

    future = future.select("s", "step", "week", *calendar_columns("week", with_month=True))
    out_cols = ["step", "week"] + PM.HISTORY_FEATURES + ["prediction"]
    fc = recursive_tree_forecast(spark, seeds.select("s", "week", "cases"), future, ["s"], fitted.kept(), [1, 2, 3, 4, 8], [4, 8], out_cols)
    got = fc.orderBy("step").collect()
    batch = rows[-5]
    for c in PM.HISTORY_FEATURES:
        assert got[0][c] == pytest.approx(batch[c], abs=1e-12), c
    assert got[1].cases_lag1 == pytest.approx(got[0].prediction)
    assert all(r.prediction >= 0 for r in got)


def test_model_jobs_laws(spark, small_dir, small_presets):
    bt = PM.backtest_holdout(spark, small_dir).collect()
    assert bt and all(r.prediction >= 0 for r in bt)
    assert bt[0].mae <= bt[0].rmse
    curve = PM.fit_early_stopping(spark, small_dir).orderBy("trees").collect()
    assert [r.trees for r in curve] == list(range(1, len(curve) + 1))
    assert sum(r.is_best for r in curve) == 1
    best = [r for r in curve if r.is_best][0]
    assert len(curve) - best.trees <= 4
    assert best.valid_rmse == min(r.valid_rmse for r in curve)
    pb = {r.week: r.prediction for r in PM.predict_batch(spark, small_dir).collect()}
    for r in bt:
        assert pb[r.week] == pytest.approx(r.prediction)


def test_weather_forecast_ignores_future_cases(spark, small_dir, small_presets, monkeypatch):
    base = sorted(tuple(r) for r in PM.forecast_weather(spark, small_dir).collect())
    assert base and all(p >= 0 for _, p in base)
    original = PM.weather_feature_table

    def spoiled(spark_, data_dir):
        df = original(spark_, data_dir)
        future = F.col("week") >= F.lit(C.FORECAST_CUTOFF)
        return df.withColumn("cases", F.when(future, F.lit(999)).otherwise(F.col("cases"))).withColumn(
            "cases_lag1", F.when(future, F.lit(999.0)).otherwise(F.col("cases_lag1"))
        )

    monkeypatch.setattr(PM, "weather_feature_table", spoiled)
    again = sorted(tuple(r) for r in PM.forecast_weather(spark, small_dir).collect())
    assert again == base


def test_feature_importance_laws(spark, small_dir, small_presets):
    rows = PM.feature_importance(spark, small_dir).collect()
    for model, k in [("v1", 10), ("v2", 15)]:
        mine = sorted((r for r in rows if r.model == model), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, k + 1))
        assert all(a.splits >= b.splits for a, b in zip(mine, mine[1:]))
        assert len({r.feature for r in mine}) == k


def test_resumed_fit_equals_a_single_one(spark, small_dir, scratch_dir, monkeypatch):
    feats = history_feature_table(spark, small_dir)
    train = feats.where(F.col("week") < F.lit(C.HOLDOUT_CUTOFF))
    sizes = []
    real = M._gbt

    def spy(params, trees, seed):
        sizes.append(trees)
        return real(params, trees, seed)

    monkeypatch.setattr(M, "_gbt", spy)
    # Scored on its own training rows the curve keeps falling, so patience
    # does not run out and the model grows to its full size.
    kw = dict(max_trees=20, step_size=0.05, max_depth=3, seed=7, validation=train)
    resumed = M.fit_boosted_trees(spark, train, PM.HISTORY_FEATURES, "cases", f"{scratch_dir}/c", patience=4, **kw)
    # every fit has one constant tree beside its own; no tree is fitted twice
    assert sizes == [9, 9, 5]
    whole = M.fit_boosted_trees(spark, train, PM.HISTORY_FEATURES, "cases", f"{scratch_dir}/w", patience=20, **kw)
    assert sizes == [9, 9, 5, 21]
    assert resumed.grown == whole.grown == 20 and resumed.curve == pytest.approx(whole.curve, rel=1e-6)
    # splits that part the training rows alike may differ between them
    x = np.array([[r[c] for c in PM.HISTORY_FEATURES] for r in train.collect()])
    assert np.allclose(resumed.ensemble.staged_predict(x), whole.ensemble.staged_predict(x), rtol=1e-6)
    assert set(resumed.ensemble.weights) == {0.05}
    # plain boosting: each tree moves the mean of its leaf's rows towards their targets
    assert resumed.ensemble.base == pytest.approx(train.agg(F.avg("cases")).first()[0])


def _made_up(spark, rows=3000):
    table = spark.range(0, rows, 1, 8).select("id", *[(F.pmod(F.xxhash64("id", F.lit(k)), F.lit(60)) / 4).alias(f"x{k}") for k in range(4)])
    return table.withColumn("cases", F.round(F.col("x0") * 3 + F.when(F.col("x1") > 7, 50).otherwise(0)))


def test_the_jobs_of_a_fit_do_not_grow_with_its_trees(spark, scratch_dir):
    table = _made_up(spark)
    jobs = {}
    for trees in (5, 60):
        spark.sparkContext.setJobGroup(f"fit-{trees}", "fit")
        M.fit_boosted_trees(spark, table, ["x0", "x1", "x2", "x3"], "cases", f"{scratch_dir}/{trees}", trees, 0.1, 4, 1)
        jobs[trees] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{trees}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[60] <= jobs[5] + 2


def test_sampled_fits_take_few_jobs_and_learn(spark, scratch_dir):
    names, table = ["x0", "x1", "x2", "x3"], _made_up(spark)
    spark.sparkContext.setJobGroup("sampled", "fit")
    fitted = M.fit_boosted_trees(spark, table, names, "cases", scratch_dir, 200, 0.05, 4, 1, row_fraction=0.8, feature_fraction=0.8)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("sampled")) < 20
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    errors = M.staged_rmse(spark, table, fitted.ensemble, "cases")
    assert len(errors) == 200 and errors[-1] < errors[0] / 5


def test_one_task_grows_the_trees_of_a_distributed_fit(spark, scratch_dir, monkeypatch):
    names = ["x0", "x1", "x2", "x3"]
    table = _made_up(spark)
    x = np.array(table.select(*names).collect())
    alone = M.fit_boosted_trees(spark, table, names, "cases", f"{scratch_dir}/a", 8, 0.1, 4, 1)
    monkeypatch.setattr(M, "TASK_PARTITIONS", 0)
    spread = M.fit_boosted_trees(spark, table, names, "cases", f"{scratch_dir}/b", 8, 0.1, 4, 2)
    assert np.allclose(alone.ensemble.staged_predict(x), spread.ensemble.staged_predict(x))


def test_growth_stops_when_patience_runs_out(spark, small_dir, scratch_dir):
    feats = history_feature_table(spark, small_dir)
    train = feats.where(F.col("week") < F.lit(C.HOLDOUT_CUTOFF))
    test = feats.where(F.col("week") >= F.lit(C.HOLDOUT_CUTOFF))
    kw = dict(max_trees=40, step_size=0.5, max_depth=3, seed=7, validation=test)
    short = M.fit_boosted_trees(spark, train, PM.HISTORY_FEATURES, "cases", f"{scratch_dir}/s", patience=2, **kw)
    whole = M.fit_boosted_trees(spark, train, PM.HISTORY_FEATURES, "cases", f"{scratch_dir}/l", patience=40, **kw)
    assert short.ensemble.n_trees < 40 and short.grown == short.best_trees + 2
    assert short.curve == pytest.approx(whole.curve[: short.grown], rel=1e-6)


def test_saved_kept_model_scores_like_the_prefix(spark, small_dir, scratch_dir):
    feats, _, fitted = _fit(spark, small_dir, scratch_dir)
    path = f"{scratch_dir}/kept"
    M.save_kept(spark, fitted, path)
    loaded = M.load_ensemble(spark, path, PM.HISTORY_FEATURES, 3)
    assert loaded.n_trees == fitted.best_trees
    x = np.array([[r[c] for c in PM.HISTORY_FEATURES] for r in feats.collect()])
    assert np.allclose(loaded.predict(x), fitted.kept().predict(x))


def test_fit_key_follows_input_files(spark, scratch_dir):
    import os
    import time

    path = os.path.join(scratch_dir, "rows")
    spark.createDataFrame([(1.0, 2.0)], "x DOUBLE, cases DOUBLE").write.parquet(path)
    params = {"max_trees": 3}
    first = M._fingerprint(spark, [spark.read.parquet(path), None], params)
    assert first == M._fingerprint(spark, [spark.read.parquet(path), None], params)
    assert first != M._fingerprint(spark, [spark.read.parquet(path), None], {"max_trees": 4})
    time.sleep(1.1)
    spark.createDataFrame([(1.0, 2.0)], "x DOUBLE, cases DOUBLE").write.mode("append").parquet(path)
    assert first != M._fingerprint(spark, [spark.read.parquet(path), None], params)


def test_history_forecast_feeds_predictions_back(spark, small_dir, small_presets):
    rows = sorted(PM.forecast_history(spark, small_dir).collect(), key=lambda r: r.week)
    assert len(rows) == C.HORIZON
    for earlier, later in zip(rows, rows[1:]):
        assert later.week - earlier.week == dt.timedelta(days=7)
        assert later.cases_lag1 == pytest.approx(earlier.prediction)
    assert rows[0].cases_lag8 == rows[0].cases_lag8  # not NaN


def test_backtests_use_the_weeks_they_promise(spark, small_dir, small_presets, monkeypatch):
    trained = []
    real = M.fit_boosted_trees

    def spy(spark_, train, *args, **kwargs):
        trained.append(train.select(F.max("week")).first()[0])
        return real(spark_, train, *args, **kwargs)

    monkeypatch.setattr(M, "fit_boosted_trees", spy)
    gap = PM.backtest_gap(spark, small_dir).collect()
    weather = PM.backtest_weather(spark, small_dir).collect()
    assert trained[0] < C.GAP_SKIP_START and trained[1] < C.HOLDOUT_CUTOFF
    for rows in (gap, weather):
        assert rows and all(C.HOLDOUT_CUTOFF <= r.week < C.TEST_END and r.prediction >= 0 for r in rows)
        assert rows[0].mae <= rows[0].rmse
    known = {r.week: r.cases for r in gap}
    assert all(known.get(r.week, r.cases) == r.cases for r in weather)


def test_every_place_gets_its_own_forecast(spark, small_dir, small_presets):
    rows = PM.forecast_by_location(spark, small_dir).collect()
    steps = {}
    for r in rows:
        steps.setdefault(r.location, []).append(r.step)
    assert steps and all(sorted(s) == list(range(1, C.HORIZON + 1)) for s in steps.values())
    errors = PM.backtest_by_location(spark, small_dir).collect()
    assert errors and all(r.mae <= r.rmse + 1e-12 for r in errors)


def test_subsampled_fit_reports_every_tree(spark, small_dir, small_presets):
    rows = sorted(PM.fit_subsampled(spark, small_dir).collect())
    assert [r.trees for r in rows] == list(range(1, C.WEATHER_MODEL["max_trees"] + 1))
    assert rows[-1].train_rmse < rows[0].train_rmse


class CountingModel:
    """A linear stand-in for a tree ensemble that counts its calls."""

    features = ["x", "cases_lag1", "cases_lag2", "cases_mean2"]
    calls = 0

    def predict(self, rows):
        self.calls += 1
        return rows @ np.array([1.0, 0.5, -0.25, 0.1])


def walked_alone(model, history, future):
    """One series, one week at a time."""
    known, out = list(history), []
    for x in future:
        row = [x, known[-1], known[-2] if len(known) > 1 else np.nan, (known[-2] + known[-1]) / 2 if len(known) > 1 else np.nan]
        p = float(np.array(row) @ np.array([1.0, 0.5, -0.25, 0.1]))
        out.append(0.0 if np.isnan(p) else max(0.0, p))
        known.append(out[-1])
    return out


@pytest.mark.parametrize("places", [1, 40])
def test_a_block_of_series_calls_the_model_once_a_step(places):
    rng = np.random.default_rng(places)
    history, horizons = rng.uniform(0, 9, (places, 2)), rng.integers(0, 12, places)
    history[0, 0], horizons[0] = np.nan, 12
    features = np.full((horizons.sum(), 4), np.nan)
    features[:, 0] = rng.normal(size=len(features))
    bounds = np.concatenate([[0], np.cumsum(horizons)])
    model = CountingModel()
    got = walk_horizon(model, history, features.copy(), bounds, {1: 1, 2: 2}, {2: 3})
    assert model.calls == 12
    want = [walked_alone(model, h[~np.isnan(h)], features[a:b, 0]) for h, a, b in zip(history, bounds, bounds[1:])]
    assert got == pytest.approx(np.concatenate(want))


def test_forecasts_do_not_depend_on_the_other_series(spark, small_dir, scratch_dir):
    feats, _, fitted = _fit(spark, small_dir, scratch_dir)
    kept, weeks = fitted.kept(), [dt.date(2024, 1, 7) + dt.timedelta(days=7 * i) for i in range(6)]
    from epicast.operators.features import calendar_columns

    def forecast(names):
        # series "b" has a short history, "c" a short horizon, "d" no future and "e" no past
        seeds = [(n, weeks[0] - dt.timedelta(days=7 * k), float(ord(n) % 7 + k)) for n in names if n != "e" for k in range(1, 4 if n == "b" else 10)]
        future = [(n, i + 1, w) for n in names if n != "d" for i, w in enumerate(weeks[: 2 if n == "c" else 6])]
        future = spark.createDataFrame(future, "s STRING, step INT, week DATE").select("s", "step", "week", *calendar_columns("week", with_month=True))
        seeds = spark.createDataFrame(seeds, "s STRING, week DATE, cases DOUBLE")
        out = ["step", "week", *PM.HISTORY_FEATURES, "prediction"]
        return {(r.s, r.step): str(r) for r in recursive_tree_forecast(spark, seeds, future, ["s"], kept, [1, 2, 3, 4, 8], [4, 8], out).collect()}

    together = forecast("abcde")
    assert len(together) == 6 + 6 + 2 + 6
    alone = {}
    for name in "abc":
        alone |= forecast(name)
    assert alone == {k: v for k, v in together.items() if k[0] in "abc"}


def test_recursive_backtest_knows_nothing_after_its_origins(spark, small_dir, small_presets, monkeypatch):
    origins = C.BACKTEST_ORIGINS[:2]
    monkeypatch.setattr(C, "BACKTEST_ORIGINS", origins)
    rows = PM.backtest_recursive(spark, small_dir).collect()
    curves = PM.place_curves(spark, small_dir)
    counts = {(r.location, r.week): r.cases for r in curves.collect()}
    per_series = {}
    for r in rows:
        assert r.week == r.origin + dt.timedelta(weeks=r.step) and r.prediction >= 0
        assert r.cases == counts.get((r.location, r.week), 0)
        per_series.setdefault((r.origin, r.location), set()).add(r.step)
    assert {o for o, _ in per_series} == set(origins) and all(s == set(range(1, 14)) for s in per_series.values())
    for step in (1, 13):
        of_step = [r for r in rows if r.step == step]
        assert of_step[0].step_mae == pytest.approx(sum(abs(r.cases - r.prediction) for r in of_step) / len(of_step))

    # other counts after the last origin change the errors but no prediction
    later = F.when(F.col("week") > F.lit(origins[-1]), F.col("cases") * 9 + 5).otherwise(F.col("cases"))
    monkeypatch.setattr(PM, "place_curves", lambda *a: curves.withColumn("cases", later.cast("long")))
    again = PM.backtest_recursive(spark, small_dir).collect()
    key = lambda r: (r.origin, r.location, r.step)
    assert {key(r): r.prediction for r in again} == pytest.approx({key(r): r.prediction for r in rows})
    assert any(a.cases != b.cases for a, b in zip(sorted(again, key=key), sorted(rows, key=key)))
