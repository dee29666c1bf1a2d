"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; linked documents form groups. The steps:

1. Every text is hashed to its distinct shingles, the minima of 128 hash
   functions, one key per band of four minima, and the two lowest bits of
   every minimum, packed into 256 bits.
2. Documents with the same shingle set fall into one class at once, whatever
   their number; only one of each class goes on.
3. Each band key that several classes share compares its members with one of
   them, the leader. Comparing the packed bits, corrected for chance
   agreement, discards poor candidates; full shingle sets confirm the rest.
   A large group of near copies so costs one comparison per member and band.
4. Where members of a band key are still in different groups, documents with
   too many shingles that only their own group has cannot reach the threshold
   and are left out. The others are compared with the key's most typical
   member, the one with the smallest share of such shingles.
5. Members that even then are in different groups are compared with each
   other, except that members of the key's largest group meet only those
   outside it.

A pair at the threshold of 0.75 is missed with a probability of about 5 in a
million; confirmed links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicast.llm.text_arrays import mix, row_slices, shingle_sets, words_of
from epicast.operators.components import connected_components
from epicast.session import ship_package
from epicast.sources.steps import saved

BANDS, ROWS = 32, 4
# Standard deviations that the packed-bit estimate may fall below the threshold.
MARGIN = 5

_HASHES = BANDS * ROWS
_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURE = [f"bits{i}" for i in range(_HASHES // 32)]


def _minima(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per document, one column per hash function."""
    starts = bounds[:-1]
    out = np.empty((len(starts), _HASHES), np.uint64)
    product = np.empty_like(shingles)
    for k, factor in enumerate(_FACTORS):
        np.multiply(shingles, factor, out=product)
        out[:, k] = np.minimum.reduceat(product, starts)
    return out


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per document; equal sets have equal keys."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _fingerprints(size: int):
    """Arrow function: id, text -> id, set size, set key, packed bits, band keys.

    Rows without shingles have no keys.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in row_slices(batch.column(1)):
                shingles, bounds = shingle_sets(words_of(texts), size)
                counts = np.diff(bounds)
                some = np.flatnonzero(counts)
                minima = np.empty((0, _HASHES), np.uint64)
                if len(some):
                    minima = _minima(shingles, np.append(bounds[some], bounds[-1]))
                banded = minima.reshape(-1, BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2]).copy()
                for r in range(ROWS):
                    keys = mix(keys ^ banded[:, :, r])
                low = (mix(minima) & np.uint64(3)).reshape(-1, len(_SIGNATURE), 32)
                bits = np.zeros((len(counts), len(_SIGNATURE)), np.int64)
                bits[some] = np.bitwise_or.reduce(low << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=2).view(np.int64)
                lengths = np.where(counts > 0, BANDS, 0)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(keys.ravel().view(np.int64))
                )
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(counts)), pa.array(counts), pa.array(_set_keys(shingles, bounds))]
                    + [pa.array(bits[:, i]) for i in range(len(_SIGNATURE))]
                    + [bands],
                    names=["id", "n_shingles", "set_key", *_SIGNATURE, "bands"],
                )

    return of_batches


def _sets(size: int):
    """Arrow function: id, text -> set key, distinct shingles."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in row_slices(batch.column(1)):
                shingles, bounds = shingle_sets(words_of(texts), size)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.record_batch([pa.array(_set_keys(shingles, bounds)), lists], names=["set_key", "shingles"])

    return of_batches


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard similarity estimated from two packed signatures.

    Minima that differ still agree in both bits by chance in a quarter of the
    cases, which the estimate takes out.
    """
    differing = sum(
        F.bit_count(
            x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        )
        for x in (F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}")) for c in _SIGNATURE)
    )
    return (1 - differing / _HASHES - 0.25) / 0.75


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Near-duplicate group of every document.

    ``docs`` has a long ``id_col`` and a text column; other columns are
    ignored. Returns one row per input row: ``id_col``, ``n_shingles`` (size
    of the shingle set), ``component_id`` (smallest id of the group) and
    ``kept`` (whether the row's id is that smallest one).

    Null and blank texts have no shingles and stay alone. A text shorter than
    a shingle counts as one shingle. Rows without an id stay alone with a
    null ``component_id`` and are kept. Rows that repeat an id share its
    group. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, set_key long, " + "".join(f"{c} long, " for c in _SIGNATURE) + "bands array<long>"
    prints = saved(texts.mapInArrow(_fingerprints(shingle_words), schema), "fingerprints")
    known = prints.where("id is not null and n_shingles > 0")

    # One row for each distinct shingle set, taken from its smallest id.
    classes = saved(known.groupBy("set_key").agg(F.min("id").alias("id")), "classes")
    sets = saved(known.join(classes, ["set_key", "id"], "left_semi").dropDuplicates(["set_key"]), "distinct_sets")
    keys = sets.select("id", "set_key", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_key").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(keys.join(shared, "key"), "members")
    wanted = members.select("id").distinct().hint("shuffle_hash")
    shingles = saved(
        texts.join(wanted, "id", "left_semi").mapInArrow(_sets(shingle_words), "set_key long, shingles array<long>"), "shingles"
    )
    # repeated rows give a set more than once, which would count its shingles twice
    if shingles.groupBy("set_key").count().where("count > 1").take(1):
        shingles = saved(shingles.dropDuplicates(["set_key"]), "shingles")

    signed = sets.select("set_key", "n_shingles", "bands", *_SIGNATURE)
    led = members.where("set_key != leader").select(F.col("set_key").alias("a"), F.col("leader").alias("b")).distinct()
    led = (
        led.join(signed.alias("x"), F.col("a") == F.col("x.set_key"))
        .join(signed.alias("y"), F.col("b") == F.col("y.set_key"))
        .where(estimated_similarity("x", "y") >= _least_estimate(percent / 100))
        .select("a", "b")
    )
    groups = _regrouped(None, led, shingles, percent)
    able = _able_members(members.where("n > 2"), signed, shingles, groups, percent)
    typical = able.groupBy("key").agg(F.min_by("set_key", F.struct(F.expr("common / -n_shingles"), "set_key")).alias("typical"))
    pairs = able.select("key", "set_key", "component").join(typical, "key").where("set_key != typical")
    pairs = pairs.select(F.col("set_key").alias("a"), F.col("typical").alias("b")).distinct()
    profiles = able.drop("key", "bands").distinct()
    pairs = (
        pairs.join(profiles.alias("x"), F.col("a") == F.col("x.set_key"))
        .join(profiles.alias("y"), F.col("b") == F.col("y.set_key"))
        .where(_possible(percent))
        .select("a", "b")
    )
    groups = _regrouped(groups, pairs, shingles, percent)
    able = _able_members(able, signed, shingles, groups, percent)
    groups = _regrouped(groups, _between_groups(able, shingles, percent), shingles, percent)

    grouped = classes.join(groups, F.col("set_key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    of_set = grouped.join(smallest, "component").select("set_key", "component_id", F.lit(True).alias("grouped"))
    return (
        prints.withColumn("grouped", F.expr("id is not null and n_shingles > 0"))
        .join(of_set, ["set_key", "grouped"], "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def _least_estimate(share: float) -> float:
    """The lowest estimate that a pair at the threshold may get."""
    agreeing = 0.25 + 0.75 * share
    return share - MARGIN * (agreeing * (1 - agreeing) / _HASHES) ** 0.5 / 0.75


def _similar(common: str, left: str, right: str, percent: int) -> str:
    return f"({common}) * 100 >= {percent} * ({left} + {right} - ({common}))"


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    return (
        pairs.join(shingles.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
        .join(shingles.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b")
        .withColumn("common", F.size(F.array_intersect("x", "y")))
        .where(_similar("common", "size(x)", "size(y)", percent))
        .select("a", "b")
    )


def _regrouped(groups: DataFrame | None, pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Groups after adding those of the candidate pairs that are confirmed."""
    pairs = saved(pairs, "candidates")
    if groups is not None and not pairs.take(1):
        return groups
    links = _confirmed(pairs, shingles, percent)
    if groups is not None:
        links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return saved(connected_components(links), "groups")


def _labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with their group; a document without links is its own."""
    joined = members.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    return joined.withColumn("component", F.coalesce("component", "set_key"))


def _possible(percent: int) -> Column:
    """Whether members ``x`` and ``y`` of different groups may be similar enough."""
    sizes = F.expr("x.component != y.component and " + _similar("least(x.common, y.common)", "x.n_shingles", "y.n_shingles", percent))
    return sizes & (estimated_similarity("x", "y") >= _least_estimate(percent / 100))


def _able_members(members: DataFrame, signed: DataFrame, shingles: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Members of band keys that hold several groups, without those that
    cannot have a further link.

    Shingles found in one group only are not common to documents of two
    groups; ``common`` counts a document's other shingles.
    """
    grouped = _labelled(members.select("key", "set_key"), groups)
    several = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("key")
    several = saved(grouped.join(several, "key"), "open_members")
    held = shingles.join(several.select("set_key", "component").distinct(), "set_key").select(
        "set_key", "component", F.explode("shingles").alias("shingle")
    )
    own = held.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x = y").select("shingle")
    own = held.join(own, "shingle").groupBy("set_key").agg(F.count(F.lit(1)).alias("own"))
    signed = signed.join(own, "set_key", "left").withColumn("common", F.expr("n_shingles - coalesce(own, 0)")).drop("own")
    several = several.join(signed, "set_key")
    smallest = several.groupBy("key").agg(F.min("n_shingles").alias("smallest"))
    fits = _similar("common", "n_shingles", "greatest(smallest, common)", percent)
    return saved(several.join(smallest, "key").where(fits).drop("smallest"), "able_members")


def _between_groups(able: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of different groups that share a band key.

    ``reach`` counts a document's shingles that the key's largest group holds
    anywhere, which bounds what it has in common with any one of its members.
    """
    sizes = able.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    able = saved(able.join(largest, "key"), "able_members")
    held = shingles.join(able.select("set_key", "component").distinct(), "set_key").select(
        "set_key", "component", F.explode("shingles").alias("shingle")
    )
    facing = able.where("component != largest").select("set_key", "largest").distinct()
    reach = (
        held.join(facing, "set_key")
        .join(held.select("shingle", F.col("component").alias("largest")).distinct(), ["shingle", "largest"])
        .groupBy("set_key", "largest").agg(F.count(F.lit(1)).alias("reach"))
    )
    outside = able.where("component != largest").join(reach, ["set_key", "largest"], "left")
    within = "y.component = y.largest and " + _similar("least(coalesce(x.reach, 0), y.n_shingles)", "x.n_shingles", "y.n_shingles", percent)
    return (
        outside.alias("x")
        .join(able.alias("y"), "key")
        .where(f"({within}) or (y.component != y.largest and x.set_key < y.set_key)")
        .where(_possible(percent))
        # a pair counts only under the first of the keys that it shares
        .where(F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("key"))
        .select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b"))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, with all columns.

    Of rows that repeat both id and text one stays. Rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, **options).where(F.col(id_col).isNotNull())
    # names that no column of the documents has
    stay, rows = ("_" * (1 + max(map(len, docs.columns))) + name for name in ("stays", "rows"))
    stays = groups.groupBy(id_col).agg(F.max("kept").alias(stay), F.count(F.lit(1)).alias(rows)).where(~F.col(stay) | (F.col(rows) > 1))
    stays = saved(stays, "removed")
    marked = docs.join(stays.hint("shuffle_hash"), id_col, "left").where(F.col(stay).isNull() | F.col(stay))
    if stays.where(stay).take(1):
        repeated = marked.where(F.col(rows) > 1).dropDuplicates([id_col, text_col])
        marked = marked.where(F.col(rows).isNull()).unionByName(repeated)
    return marked.select(docs.columns)
