"""Exact nearest vectors by inner product.

Vectors are rotated to the principal axes of the corpus, so the first few
components carry most of an inner product, and packed into blocks by
descending length. The longest vectors give every query a first list of
results, whose last score is the one to beat. By the Cauchy-Schwarz inequality
that score asks for a least length of any other result. Queries are packed into
blocks by that length, and a block of candidates that is too short for all
queries of a block never meets it. Within the blocks that meet, the inequality
rules out, first, all vectors from the one that is too short on, and then those
whose leading components plus the lengths of the remainders stay below the
score. Integer products of the rest decide.

Each task holds one block of queries and one of candidates at a time, so memory
does not grow with either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicast.session import ship_package
from epicast.sources.steps import saved

SCALE = 64
LEADING = 16
BLOCK_ROWS = 4096


def _whole(vector: Column) -> Column:
    """Components as whole numbers, or null if any is null or not finite."""
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(good & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of the vectors by falling share of their squared length.

    Every task sums its products, so only one matrix reaches the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, size).astype(float)
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["place", "value"])

    sums = vectors.select("vector").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    matrix = np.zeros(size * size)
    for place, value in sums.collect():
        matrix[place] = value
    return np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1]


def _blocks(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with the ``block`` of each: longest vectors first, and about
    ``BLOCK_ROWS`` rows in each.

    Ranges of length differ in size where many vectors are equally long, so
    every range is dealt out by a hash to as many blocks as its rows need.
    """
    ranges = max(1, count // BLOCK_ROWS)
    edges = sorted(set(rows.approxQuantile("norm", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    shorter = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < F.col("norm"))) if edges else F.lit(0)
    rows = rows.withColumn("length", F.lit(len(edges)) - shorter)
    parts = rows.groupBy("length").agg(F.greatest(F.round(F.count(F.lit(1)) / BLOCK_ROWS), F.lit(1)).cast("long").alias("parts"))
    part = F.pmod(F.xxhash64("id", "vector"), F.col("parts"))
    return rows.join(F.broadcast(parts), "length").withColumn("block", F.shiftleft(F.col("length").cast("long"), 32) + part)


def _packed(rows: DataFrame, block: Column) -> DataFrame:
    """Rows of ``id``, ``vector``, ``norm`` and ``floor`` as one row per block,
    by descending norm, with the largest norm of each."""
    items = F.sort_array(F.collect_list(F.struct("norm", "id", "vector", "floor")), asc=False)
    return rows.groupBy(block.alias("block")).agg(items.alias("items")).select(
        "block", F.col("items")[0]["norm"].alias("norm"), F.col("items.id").alias("ids"),
        F.flatten("items.vector").alias("values"), F.col("items.floor").alias("floors"),
    )


def _meeting(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Numbers of the blocks that have to meet, as ``asking`` and ``block``.

    A query block needs candidates of a least squared length ``need``. Both
    sides are a row per block here. In one order by length, each query block
    sees how far down the ranges of length it has to go; only the pairs up to
    there are made.
    """
    none = F.lit(None).cast("long")
    length = F.shiftright("block", 32)
    reach = candidates.groupBy(length.alias("length")).agg(F.max("norm").alias("at")).select("at", "length", none.alias("asking"))
    need = queries.select(F.col("need").alias("at"), none.alias("length"), F.col("block").alias("asking"))
    down = Window.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    deepest = reach.unionByName(need).withColumn("deepest", F.max("length").over(down)).where("asking is not null and deepest is not null")
    ranges = deepest.select("asking", F.explode(F.sequence(F.lit(0).cast("long"), F.col("deepest"))).alias("length"))
    return ranges.join(candidates.select("block", length.alias("length")), "length").select("asking", "block")


def _best(axes: np.ndarray, size: int, k: int):
    """Arrow function over pairs of a query block and a candidate block."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, values, floors, others, candidates = (batch.column(i)[row].values.to_numpy(zero_copy_only=False) for i in range(5))
                queries, found = values.reshape(-1, size), candidates.reshape(-1, size)
                q, c = queries @ axes, found @ axes
                q_rest, c_rest = (np.linalg.norm(x[:, LEADING:], axis=1) for x in (q, c))
                q_norm, c_norm = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
                out: list[tuple[np.ndarray, ...]] = []
                for i, own in enumerate(ids):
                    # rounding of the rotated values must not rule anything out
                    floor = floors[i] - 1 - 1e-9 * q_norm[i] * c_norm[0]
                    near = len(c) if floor <= 0 else int(np.searchsorted(-c_norm * q_norm[i], -floor, side="right"))
                    bound = c[:near, :LEADING] @ q[i, :LEADING] + c_rest[:near] * q_rest[i]
                    at = np.flatnonzero((bound >= floor) & (others[:near] != own))
                    scores = found[at] @ queries[i]
                    top = np.lexsort((others[at], -scores))[:k]
                    out.append((np.full(len(top), own), others[at[top]], scores[top]))
                columns = [np.concatenate(x) for x in zip(*out)]
                yield pa.record_batch([pa.array(x.astype(np.int64)) for x in columns], names=["query_id", "id", "score"])

    return of_batches


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query.

    Components count as ``floor(64 * x)``. ``is_query`` marks the rows that
    are queries; all other rows are candidates for each, and so are the other
    queries. Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``;
    equal scores go by the smaller id. Rows without an id, with a null or
    non-finite component, or with another number of components than most take
    no part; exact repeats of a row count once. An empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), _whole(F.col(vector_col)).alias("vector"), is_query.alias("query"))
    rows = rows.where("id is not null and vector is not null").distinct()
    rows = rows.withColumn("norm", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = saved(rows, "vectors")
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, id long, score long"
    if usual is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    size = usual["size"]
    rows = rows.where(F.size("vector") == size)
    axes = _principal_axes(rows, size)

    lowest = F.lit(-(1 << 62)).cast("long")
    blocks = _blocks(rows.withColumn("floor", lowest), usual["count"])
    candidates = saved(_packed(blocks, F.col("block")), "candidates")
    asked = rows.where("query")
    count = asked.count()
    groups = max(1, -(-count // BLOCK_ROWS))

    def searched(queries: DataFrame, pairs: DataFrame) -> DataFrame:
        """The given pairs of a query block and a candidate block."""
        left = queries.select(F.col("block").alias("asking"), "ids", "values", "floors").join(pairs, "asking")
        right = candidates.select("block", F.col("ids").alias("others"), F.col("values").alias("candidates")).join(pairs, "block")
        both = left.join(right, ["asking", "block"])
        return both.select("ids", "values", "floors", "others", "candidates").mapInArrow(_best(axes, size, k), result)

    longest = candidates.agg(F.min("block")).first()[0]
    queries = saved(_packed(asked.withColumn("floor", lowest), F.pmod(F.xxhash64("id"), F.lit(groups))), "queries")
    first = saved(searched(queries, queries.select(F.col("block").alias("asking"), F.lit(longest).alias("block"))), "first")

    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(lowest).alias("floor"))
    ready = asked.join(floors.withColumnRenamed("query_id", "id"), "id", "left").withColumn("floor", F.coalesce("floor", lowest))
    # the squared length that a result must have; rounding must not rule anything out
    need = F.when(F.col("floor") > 1, F.pow(F.col("floor") - 1.0, F.lit(2.0)) / F.col("norm") * (1 - 1e-9)).otherwise(0.0)
    ready = saved(ready.withColumn("need", need), "ready")
    ready = _blocks(ready.withColumn("norm", F.col("need")), count)
    needs = ready.groupBy("block").agg(F.min("need").alias("need"))
    pairs = saved(_meeting(needs, candidates.select("block", "norm")).where(F.col("block") != longest), "pairs")
    found = first.unionByName(searched(saved(_packed(ready, F.col("block")), "queries"), pairs))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
