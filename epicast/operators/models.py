"""Boosted regression trees: fitting, early stopping by patience, and scoring
from the model's node table.

MLlib fits the trees of large tables as distributed jobs, several for every
tree. Where one task can hold the table, as it can the weekly series of a few
thousand places, the same trees grow in one job (``operators/boosting.py``).
The fitted model is written as its node table, a table whose size depends on the number and depth
of trees, never on the data. That table serves three purposes: scoring a
*prefix* of the trees (the early stopped model), scoring inside pandas UDFs for
recursive forecasts, and counting splits per feature.

MLlib gives the first tree of a fit weight 1.0 and only the later ones the
learning rate. Here that first tree is made to be a constant, the mean of the
target, so that every other tree has the learning rate as its weight. It also
makes fits resumable: trees fitted on what earlier trees leave over continue
them, and growing a model further never fits a tree twice.
"""

from __future__ import annotations

import hashlib
import math
import threading
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicast.operators.boosting import NODES, boosting_task
from epicast.session import ship_package
from epicast.sources.sinks import work_dir


@dataclass
class TreeEnsemble:
    """Arrays of a fitted ensemble, one row per tree, one column per node."""

    features: list[str]
    feature: np.ndarray  # int32 [trees, nodes]; split feature index
    threshold: np.ndarray  # float64 [trees, nodes]; go left when x <= threshold
    left: np.ndarray  # int32 [trees, nodes]
    right: np.ndarray  # int32 [trees, nodes]
    value: np.ndarray  # float64 [trees, nodes]; leaf prediction
    leaf: np.ndarray  # bool [trees, nodes]
    weights: np.ndarray  # float64 [trees]
    depth: int
    base: float = 0.0  # prediction without any tree

    @property
    def n_trees(self) -> int:
        return int(self.weights.shape[0])

    def prefix(self, n: int) -> "TreeEnsemble":
        return TreeEnsemble(
            self.features,
            self.feature[:n],
            self.threshold[:n],
            self.left[:n],
            self.right[:n],
            self.value[:n],
            self.leaf[:n],
            self.weights[:n],
            self.depth,
            self.base,
        )

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """Leaf prediction of every tree for every row: [rows, trees]."""
        x = np.asarray(x, dtype=np.float64)
        rows = x.shape[0]
        trees = np.arange(self.n_trees)[None, :]
        node = np.zeros((rows, self.n_trees), dtype=np.int32)
        ridx = np.arange(rows)[:, None]
        for _ in range(self.depth + 1):
            f = self.feature[trees, node]
            xv = x[ridx, np.maximum(f, 0)]
            go_left = xv <= self.threshold[trees, node]
            nxt = np.where(go_left, self.left[trees, node], self.right[trees, node])
            node = np.where(self.leaf[trees, node], node, nxt)
        return self.value[trees, node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        # added up row by row: a matrix product rounds by the number of rows
        return self.base + (self.leaf_values(x) * self.weights).sum(axis=1)

    def staged_predict(self, x: np.ndarray) -> np.ndarray:
        """Prediction of every prefix of trees: [rows, trees]."""
        return self.base + np.cumsum(self.leaf_values(x) * self.weights[None, :], axis=1)


@dataclass
class FittedTrees:
    ensemble: TreeEnsemble
    node_table: DataFrame  # tree, id, prediction, left, right, feature, threshold, gain, count
    curve: list[float] | None = None  # validation RMSE of the first 1..grown trees
    best_trees: int | None = None
    grown: int | None = None

    def kept(self) -> TreeEnsemble:
        return self.ensemble.prefix(self.best_trees or self.ensemble.n_trees)


def assemble(df: DataFrame, features: list[str], out: str = "features_vec") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


@dataclass
class BoostedModel:
    """Trees of one fit, with nodes as in ``NODES``."""

    nodes: pa.Table
    treeWeights: list[float]
    depth: int

    @property
    def trees(self) -> list["BoostedModel"]:
        """Every tree as a model of its own."""
        alone = [self.nodes.filter(pc.equal(self.nodes["tree"], t)) for t in range(len(self.treeWeights))]
        return [BoostedModel(n.set_column(0, "tree", pa.array([0] * len(n), pa.int32())), [1.0], self.depth) for n in alone]

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction`` to rows with ``features_vec``."""
        ship_package(df.sparkSession)
        width = max(pc.max(self.nodes["feature"]).as_py(), 0) + 1
        bc = df.sparkSession.sparkContext.broadcast(_ensemble(self.nodes.to_pylist(), [str(f) for f in range(width)], self.treeWeights, self.depth))

        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            return pd.Series(bc.value.predict(np.stack(rows.to_list())) if len(rows) else [], dtype=float)

        return df.withColumn("prediction", score(vector_to_array("features_vec")))


# Partitions of training rows up to which one task fits them: a million rows.
TASK_PARTITIONS = 80


@dataclass
class BoostedTrees:
    """Boosted regression trees for squared errors, by MLlib or its rules."""

    trees: int
    step_size: float
    depth: int
    seed: int
    row_fraction: float
    feature_fraction: float | None

    def fit(self, df: DataFrame) -> BoostedModel:
        """``df`` has ``features_vec``, ``label`` and ``weight``."""
        if df.rdd.getNumPartitions() > TASK_PARTITIONS:
            nodes = self._mllib_nodes(df)
        else:
            ship_package(df.sparkSession)
            task = boosting_task(self.trees, self.step_size, self.depth, self.seed, self.row_fraction, self.feature_fraction)
            rows = df.select(vector_to_array("features_vec").alias("x"), "label", "weight").coalesce(1)
            nodes = rows.mapInArrow(task, NODES).toArrow()  # the model itself: trees x nodes
        return BoostedModel(nodes, [1.0] + [self.step_size] * (self.trees - 1), self.depth)

    def _mllib_nodes(self, df: DataFrame) -> pa.Table:
        model = GBTRegressor(
            featuresCol="features_vec",
            labelCol="label",
            weightCol="weight",
            maxIter=self.trees,
            stepSize=self.step_size,
            maxDepth=self.depth,
            seed=self.seed,
            subsamplingRate=self.row_fraction,
            featureSubsetStrategy="all" if self.feature_fraction is None else str(self.feature_fraction),
            cacheNodeIds=False,
            checkpointInterval=10,
        ).fit(df)
        path = work_dir(df.sparkSession, "models/mllib")
        model.save(path)
        nodes = df.sparkSession.read.parquet(f"{path}/data").select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.prediction").alias("prediction"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
            F.col("nodeData.gain").alias("gain"),
            F.try_element_at(F.col("nodeData.impurityStats"), F.lit(1)).alias("count"),
        )
        return nodes.toArrow()


def _node_table(spark: SparkSession, model: BoostedModel, path: str) -> DataFrame:
    spark.createDataFrame(model.nodes, NODES).write.parquet(path)
    return spark.read.schema(NODES).parquet(path)


def _ensemble(node_rows, features: list[str], weights: list[float], depth: int, base: float = 0.0) -> TreeEnsemble:
    trees = len(weights)
    width = max(r["id"] for r in node_rows) + 1
    feat = np.full((trees, width), -1, dtype=np.int32)
    thr = np.zeros((trees, width))
    left = np.zeros((trees, width), dtype=np.int32)
    right = np.zeros((trees, width), dtype=np.int32)
    value = np.zeros((trees, width))
    leaf = np.ones((trees, width), dtype=bool)
    for r in node_rows:
        t, i = r["tree"], r["id"]
        value[t, i] = r["prediction"]
        if r["left"] >= 0:
            leaf[t, i] = False
            # a split by an anchor column sends every real row to the right
            real = r["feature"] < len(features)
            feat[t, i] = r["feature"] if real else 0
            thr[t, i] = r["threshold"] if real else -np.inf
            left[t, i] = r["left"]
            right[t, i] = r["right"]
    return TreeEnsemble(features, feat, thr, left, right, value, leaf, np.asarray(weights, dtype=np.float64), depth, base)


def patience_stop(curve: list[float], patience: int | None) -> tuple[int, int]:
    """(best tree count, trees grown) for a validation curve: growth stops
    ``patience`` trees after the best count; the best is the smallest count
    with the lowest error among the grown ones."""
    best_i, best = 0, float("inf")
    grown = len(curve)
    for i, v in enumerate(curve):
        if v < best:
            best, best_i = v, i
        elif patience is not None and i - best_i >= patience:
            grown = i + 1
            break
    return best_i + 1, grown


_FITS: dict[str, FittedTrees] = {}
_LOCKS: dict[str, threading.Lock] = {}
_GUARD = threading.Lock()


def _fingerprint(spark: SparkSession, frames: list[DataFrame], params: dict) -> str:
    """Hash of parameters, plans and input files (name, size, modification
    time). File statuses come from one listing per input folder, so a large
    table costs a few listings, not one status call per file."""
    h = hashlib.sha256(repr((spark.sparkContext.applicationId, sorted(params.items()))).encode())
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    for df in frames:
        if df is None:
            h.update(b"-")
            continue
        h.update(str(df.semanticHash()).encode())
        folders: dict[str, set[str]] = {}
        for f in df.inputFiles():
            path = jvm.org.apache.hadoop.fs.Path(f)
            folders.setdefault(path.getParent().toString(), set()).add(path.getName())
        for folder in sorted(folders):
            dpath = jvm.org.apache.hadoop.fs.Path(folder)
            listed = {
                st.getPath().getName(): (st.getLen(), st.getModificationTime())
                for st in dpath.getFileSystem(conf).listStatus(dpath)
                if st.getPath().getName() in folders[folder]
            }
            for name in sorted(folders[folder]):
                size, mtime = listed.get(name, (-1, -1))
                h.update(f"{folder}/{name}:{size}:{mtime}".encode())
    return h.hexdigest()


_TABLES: dict[str, DataFrame] = {}


def written(spark: SparkSession, df: DataFrame, model_dir: str) -> DataFrame:
    """``df`` as a table under ``model_dir``, written once for each plan, its
    input files and the Spark application.

    A boosted fit runs thousands of small jobs; on a plain table each of them
    is planned in about half the time that the whole feature plan takes.
    """
    key = _fingerprint(spark, [df], {})
    with _GUARD:
        lock = _LOCKS.setdefault(key, threading.Lock())
    with lock:
        if key not in _TABLES:
            path = f"{model_dir}/features-{uuid.uuid4().hex}"
            df.write.parquet(path)
            _TABLES[key] = spark.read.schema(df.schema).parquet(path)
        return _TABLES[key]


def fit_boosted_trees(
    spark: SparkSession,
    train: DataFrame,
    features: list[str],
    label: str,
    model_dir: str,
    max_trees: int,
    step_size: float,
    max_depth: int,
    seed: int,
    validation: DataFrame | None = None,
    patience: int | None = None,
    row_fraction: float = 1.0,
    feature_fraction: float | None = None,
) -> FittedTrees:
    """Fits boosted regression trees on ``train``.

    With ``validation``, the validation RMSE of every prefix of trees is
    computed and the model is truncated to the best prefix; with
    ``patience``, growth counts as stopped ``patience`` trees after the
    best. Fits are memoised per process by input plan, input files and
    parameters, so jobs sharing a model fit it once.
    """
    params = dict(
        features=tuple(features), label=label, max_trees=max_trees, step_size=step_size,
        max_depth=max_depth, seed=seed, patience=patience, row_fraction=row_fraction,
        feature_fraction=feature_fraction,
    )
    key = _fingerprint(spark, [train, validation], params)
    with _GUARD:
        lock = _LOCKS.setdefault(key, threading.Lock())
    with lock:
        if key in _FITS:
            return _FITS[key]
        fitted = _fit(spark, train, features, label, model_dir, validation, patience, params)
        _FITS[key] = fitted
        return fitted


# Trees added at once to a model that stops early, in multiples of its patience.
GROWTH = 2

# Weight of the anchor rows beside the 1.0 of real rows, and the rows that
# MLlib looks at to choose its split candidates.
_ANCHOR_WEIGHT, _SPLIT_ROWS = 1e-6, 10_000


def _fit(spark, train, features, label, model_dir, validation, patience, params) -> FittedTrees:
    """Grows the model in steps and keeps the best prefix of its trees.

    With patience, ``GROWTH`` times that many trees are added at a time, on
    what the trees at hand leave over of the target, until patience runs out.
    Without row or feature sampling the result is the same as that of a single
    fit of ``max_trees`` trees.
    """
    data = _sized(train.select(*features, F.col(label).cast("double").alias("__label")))
    rows, mean, spread = data.agg(F.count(F.lit(1)), F.avg("__label"), F.stddev_pop("__label")).first()
    left = data.withColumn("__left", F.col("__label") - F.lit(mean))
    held = kept = None
    if validation is not None:
        kept = validation.select(*features, F.col(label).cast("double").alias("__label")).persist()
        held = kept.withColumn("__left", F.col("__label") - F.lit(mean))
    max_trees = params["max_trees"]
    size = max_trees if held is None or patience is None else GROWTH * patience
    sampled = params["row_fraction"] < 1.0 or params["feature_fraction"] is not None
    tables, found, curve, best, grown, cached = [], [], None, None, 0, [data, kept]
    while grown < max_trees:
        step = min(size, max_trees - grown)
        target = _anchors(left, features, rows, mean, spread, params)(F.col("__left"))
        model = _gbt(params, step + 1, params["seed"] + (grown if sampled else 0)).fit(target)
        nodes = _node_table(spark, model, f"{model_dir}/gbt-{uuid.uuid4().hex}").where("tree > 0")
        tables.append(nodes.withColumn("tree", F.col("tree") + (grown - 1)))
        new = [r | {"tree": r["tree"] - 1} for r in model.nodes.to_pylist() if r["tree"] > 0]
        found += [r | {"tree": r["tree"] + grown} for r in new]
        grown += step
        if held is not None:
            added = _ensemble(new, list(features), [params["step_size"]] * step, params["max_depth"])
            curve = (curve or []) + staged_rmse(spark, held, added, "__left")
            best, stop = patience_stop(curve, patience)
            if patience is not None and best + patience <= len(curve):
                curve = curve[:stop]
                break
            if grown < max_trees:
                # only the new trees are scored; the rows carry what all earlier ones leave over
                left, held = (df.withColumn("__left", F.col("__left") - _raw_prediction(spark, added)).persist() for df in (left, held))
                cached += [left, held]
    ensemble = _ensemble(found, list(features), [params["step_size"]] * grown, params["max_depth"], mean)
    for df in cached:
        if df is not None:
            df.unpersist()
    table = tables[0]
    for more in tables[1:]:
        table = table.unionByName(more)
    return FittedTrees(ensemble, table, curve, best, len(curve) if curve else None)


def _anchors(data: DataFrame, features: list[str], rows: int, mean: float, spread: float, params: dict):
    """A function from the target column to the input of a fit, in which the
    first tree is a constant for all real rows.

    The input has a few more rows, the anchors, which a column of their own
    tells apart. Their targets are so large that the first tree spends each of
    its levels on splitting one of them off, and so cannot split real rows.
    That tree fits the anchors exactly, which leaves later trees nothing of
    them, and their weight is too small to move any mean. Anchors lie below
    the real rows in their column: MLlib adds up the lower side of a split and
    gets the upper one as the rest, which would be inexact for such weights.
    There are enough anchor columns and copies for sampling not to miss them.
    """
    depth, fraction = params["max_depth"], params["feature_fraction"]
    columns = 1
    while fraction and columns <= (total := len(features) + columns) - math.ceil(fraction * total):
        columns += 1
    seen = min(params["row_fraction"], _SPLIT_ROWS / max(rows, 1))
    copies = 1 if seen >= 1 else math.ceil(math.log(1e-10) / math.log(1 - seen))
    high = abs(mean or 0.0) + 1 + 100 * (spread or 0.0) * math.sqrt(rows * copies / _ANCHOR_WEIGHT)
    names = [f"__anchor{k}" for k in range(columns)]
    number = F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("__number")
    added = data.limit(1).select(*features, number).select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("__copy"))
    added = added.select(
        *features, *[(-F.col("__number")).cast("double").alias(n) for n in names],
        (F.lit(high) * F.pow(F.lit(10.0), F.col("__number"))).alias("label"), F.lit(_ANCHOR_WEIGHT / copies).alias("weight"),
    )

    def with_target(target) -> DataFrame:
        real = data.select(*features, *[F.lit(0.0).alias(n) for n in names], target.alias("label"), F.lit(1.0).alias("weight"))
        both = assemble(real.unionByName(added), [*features, *names]).select("features_vec", "label", "weight")
        return both.coalesce(data.rdd.getNumPartitions())

    return with_target


def _raw_prediction(spark: SparkSession, ensemble: TreeEnsemble):
    """Prediction of the ensemble as it is, not floored."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(ensemble)

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(bc.value.predict(rows.to_numpy(dtype=np.float64)))

    return score(F.struct(*[F.col(c).cast("double").alias(c) for c in ensemble.features]))


def staged_rmse(spark: SparkSession, rows: DataFrame, ensemble: TreeEnsemble, label: str) -> list[float]:
    """RMSE over ``rows`` of the first 1, 2, ... trees of the ensemble.

    Squared errors are added up in the tasks, so one number for each tree and
    task comes together; empty without rows.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(ensemble)
    features = ensemble.features

    def partial(batches):
        total, n = np.zeros(bc.value.n_trees), 0
        for pdf in batches:
            staged = bc.value.staged_predict(pdf[features].to_numpy(dtype=np.float64))
            total += ((staged - pdf[label].to_numpy(dtype=np.float64)[:, None]) ** 2).sum(axis=0)
            n += len(pdf)
        yield pd.DataFrame({"tree": np.arange(len(total)), "sse": total, "n": n})

    sums = rows.select(*features, label).mapInPandas(partial, "tree long, sse double, n long").groupBy("tree").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n"))
    return [math.sqrt(r["sse"] / r["n"]) for r in sums.orderBy("tree").collect() if r["n"]]


# Training rows per partition, for large fits and for scoring. Row sampling draws
# per partition, so the number depends on the rows alone and one seed gives one
# model on any cluster.
ROWS_PER_PARTITION = 12_500


def _sized(df: DataFrame) -> DataFrame:
    """Persists the training rows in about one partition per
    ``ROWS_PER_PARTITION`` rows (the rows are few: one per series and week)."""
    df = df.persist()
    rows = df.count()
    want = max(1, -(-rows // ROWS_PER_PARTITION))
    have = df.rdd.getNumPartitions()
    if want == have:
        return df
    sized = (df.coalesce(want) if want < have else df.repartition(want)).persist()
    sized.count()
    df.unpersist()
    return sized


def _gbt(params: dict, trees: int, seed: int) -> BoostedTrees:
    return BoostedTrees(trees, params["step_size"], params["max_depth"], seed, params["row_fraction"], params["feature_fraction"])


def save_kept(spark: SparkSession, fitted: FittedTrees, path: str) -> None:
    """Writes the kept prefix of trees (the early-stopped model) as a node
    table with each tree's weight, readable by ``load_ensemble``."""
    kept = fitted.best_trees or fitted.ensemble.n_trees
    weights = spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(fitted.ensemble.weights[:kept])], "tree INT, weight DOUBLE"
    )
    nodes = fitted.node_table.where(F.col("tree") < kept).join(weights, "tree").withColumn("base", F.lit(fitted.ensemble.base))
    nodes.write.parquet(path)


def load_ensemble(spark: SparkSession, path: str, features: list[str], depth: int) -> TreeEnsemble:
    """Reads an ensemble written by ``save_kept``."""
    rows = spark.read.parquet(path).collect()  # the model: trees x nodes
    weights = {r["tree"]: r["weight"] for r in rows}
    return _ensemble(rows, features, [weights[t] for t in sorted(weights)], depth, rows[0]["base"])


def feature_usage(fitted: FittedTrees, trees: int) -> DataFrame:
    """Per feature index over the first ``trees`` trees: number of split
    nodes and the normalised gain importance (gain times node count,
    summed, divided by the total), computed on the node table by Spark."""
    real = F.col("feature") < len(fitted.ensemble.features)
    internal = fitted.node_table.where((F.col("left") >= 0) & (F.col("tree") < trees) & real)
    per = internal.groupBy("feature").agg(
        F.count(F.lit(1)).alias("splits"), F.sum(F.col("gain") * F.col("count")).alias("weighted_gain")
    )
    total = internal.select(F.sum(F.col("gain") * F.col("count"))).scalar()
    return per.select("feature", "splits", (F.col("weighted_gain") / total).alias("gain"))
