"""Drawing the documents that look most like a target collection.

Runs of words fall into a fixed number of buckets. A bucket's gain says how
much more often it occurs in the target than in the documents, and the gains
of a document's features add up to its weight. With random noise of the right
shape added, the highest scores are a draw without replacement in proportion
to the exponentials of the weights.

The draw is put in order by a radix sort that Spark carries out as a few
passes over written tables. Each pass sorts by one digit of the composite key
of score and document id: rows are counted by digit and block, running sums of
the counts say where each digit of each block begins, and rows of the same
digit keep their order. The place after the last pass is the rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from epicast.llm.text_arrays import Texts, row_slices
from epicast.session import ship_package
from epicast.sources.steps import saved

BUCKETS = 10_000
# Bits of the largest digit, and rows of a block of places.
DIGIT_BITS = 15
BLOCK_ROWS = 1 << 20
# Longer words are hashed one by one.
_LONG_WORD = 32

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[128:] = True
for _chars in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
    _IN_WORD[list(_chars)] = True
_ALL = 0xFFFFFFFF
_CRC = np.array([zlib.crc32(bytes([b]), _ALL) ^ _ALL for b in range(256)], np.uint32)


def _fed(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the bytes from ``starts`` to ``ends``."""
    state = state.copy()
    sizes = ends - starts
    left = np.flatnonzero((sizes > 0) & (sizes <= _LONG_WORD))
    at = 0
    while len(left):
        now = state[left]
        state[left] = _CRC[(now ^ data[starts[left] + at]) & np.uint32(255)] ^ (now >> np.uint32(8))
        at += 1
        left = left[sizes[left] > at]
    for i in np.flatnonzero(sizes > _LONG_WORD):
        state[i] = zlib.crc32(data[starts[i] : ends[i]], int(state[i]) ^ _ALL) ^ _ALL
    return state


def features_of(texts: Texts, max_words: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``max_words`` words, their rows, and the
    number of words of every row.

    A word is a maximal run of ASCII letters, digits and characters beyond
    ASCII, with A-Z lower-cased; the words of a run are joined by a space.
    """
    data = _LOWER[texts.data]
    inside = _IN_WORD[texts.data]
    first = np.zeros(len(data) + 1, bool)
    first[texts.offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    stops[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    state = _fed(np.full(len(starts), _ALL, np.uint32), data, starts, ends)
    found, owners = [state], [rows]
    for size in range(2, max_words + 1):
        state = state[: len(rows) - size + 1]
        state = _CRC[(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8))
        state = _fed(state, data, starts[size - 1 :], ends[size - 1 :])
        whole = rows[: len(state)] == rows[size - 1 :]
        found.append(state[whole])
        owners.append(rows[: len(state)][whole])
    buckets = (np.concatenate(found) ^ np.uint32(_ALL)) % np.uint32(BUCKETS)
    return buckets.astype(np.int64), np.concatenate(owners), np.bincount(rows, minlength=len(texts.offsets) - 1)


def bucket_counts(docs: DataFrame, text_col: str = "text", max_words: int = 1) -> np.ndarray:
    """Features of all texts by bucket, counted by Spark: ``BUCKETS`` numbers."""
    ship_package(docs.sparkSession)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in row_slices(batch.column(0)):
                total += np.bincount(features_of(texts, max_words)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([used, total[used]], names=["bucket", "n"])

    rows = docs.select(F.col(text_col)).mapInArrow(counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"]] = rows["n"]
    return out


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of every bucket in thousandths, rounded down."""
    s, t = counts.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weights_of(text: Column, gains: np.ndarray, max_words: int = 1) -> Column:
    """Struct of the numbers of words and features and the weight of a text
    column; null counts as empty."""

    @arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(column: pa.Array) -> pa.Array:
        out = np.zeros((3, len(column)), np.int64)
        for row, texts in row_slices(column):
            buckets, rows, words = features_of(texts, max_words)
            here = out[:, row : row + len(words)]
            here[0] = words
            here[1] = np.bincount(rows, minlength=len(words))
            np.add.at(here[2], rows, gains[buckets])
        return pa.StructArray.from_arrays(list(map(pa.array, out)), ["n_words", "n_features", "weight"])

    return weigh(text)


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from the id's text."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32))))


def _digit(high: Column, low: Column, low_bits: int, at: int, width: int) -> Column:
    """``width`` bits from bit ``at`` of the number whose last ``low_bits``
    bits are ``low`` and whose other bits are ``high``."""
    if at >= low_bits:
        part = F.shiftright(high, at - low_bits)
    else:
        part = F.shiftright(low, at)
        if at + width > low_bits:
            part = part.bitwiseOR(F.shiftleft(high, low_bits - at))
    return part.bitwiseAND(F.lit((1 << width) - 1)).cast("int")


def radix_sorted(rows: DataFrame, high: Column, low: Column, high_bits: int, low_bits: int) -> DataFrame:
    """``rows`` with their ``place``, from 0, in the order of two keys.

    Both keys are whole numbers from 0 of at most the given bits. Rows whose
    keys are both equal follow each other in any order. The result has the
    columns of ``rows``, ``place`` and ``block``.
    """
    columns = rows.columns
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    rows = saved(rows.withColumn("block", F.shiftright("place", 33)), "unsorted")
    passes = max(1, -(-(high_bits + low_bits) // DIGIT_BITS))
    width = max(1, -(-(high_bits + low_bits) // passes))
    for turn in range(passes):
        rows = _counting_pass(rows, _digit(high, low, low_bits, turn * width, width)).select(*columns, "place", "block")
        rows = saved(rows, "sorted")
    return rows


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Moves every row behind all rows of smaller digits and behind the rows
    of its own digit that stood before it."""
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))

    def before(column: str, window: Window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # one row for each value of the digit, so few enough for one task
    digits = counts.groupBy("digit").agg(F.sum("n").alias("all")).select("digit", before("all", Window.orderBy("digit")).alias("smaller"))
    starts = counts.join(F.broadcast(digits), "digit").select(
        "digit", "block", (F.col("smaller") + before("n", Window.partitionBy("digit").orderBy("block"))).alias("start")
    )
    nth = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place"))
    moved = rows.withColumn("nth", nth).join(starts, ["digit", "block"])
    moved = moved.withColumn("place", F.col("start") + F.col("nth") - 1)
    return moved.withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    max_words: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draws ``percent`` of the documents of at least ``min_words`` words.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank`` of every
    row of ``docs``. Ranks run from 1, from the highest score on, ties to the
    smaller id; rows that are not drawn have none. Null texts count as empty.
    Rows without an id have no score and are never drawn; repeated rows count
    as often as they occur. ``target`` has the texts to resemble in
    ``text_col``; with an empty one only rarity in ``docs`` counts.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, max_words), bucket_counts(target, text_col, max_words))
    scored = docs.select(F.col(id_col).cast("long").alias("id"), weights_of(F.col(text_col), gains, max_words).alias("w"))
    scored = saved(scored.select("id", "w.*", (F.col("w.weight") + _noise("id", seed)).alias("score")), "scores")

    able = scored.where((F.col("n_words") >= min_words) & F.col("id").isNotNull())
    n, low, high, low_id, high_id = able.agg(F.count(F.lit(1)), F.min("score"), F.max("score"), F.min("id"), F.max("id")).first()
    drawn = percent * n // 100
    lowest = _reached(able, drawn, low, high) if drawn else None
    result = ["id", "n_features", "weight", "score"]
    if lowest is None:
        ranked = scored.select(*result, F.lit(None).cast("long").alias("rank"))
    else:
        inside = F.coalesce((F.col("n_words") >= min_words) & (F.col("score") >= lowest), F.lit(False))
        ordered = radix_sorted(
            scored.where(inside).select(*result), high - F.col("score"), F.col("id") - low_id, (high - lowest).bit_length(), (high_id - low_id).bit_length()
        )
        rank = F.when(F.col("place") < drawn, F.col("place") + 1)
        ranked = ordered.select(*result, rank.alias("rank")).unionByName(scored.where(~inside).select(*result, F.lit(None).cast("long").alias("rank")))
    return ranked.withColumnRenamed("id", id_col)


def _reached(able: DataFrame, drawn: int, low: int, high: int) -> int:
    """A score that at least ``drawn`` rows reach, so that rows below it need
    no sorting: the lower end of a class of scores, of 4,096 at most."""
    width = (high - low) // 4096 + 1
    classes = able.groupBy(F.floor((F.lit(high) - F.col("score")) / width).alias("class")).count().orderBy("class").collect()
    above = 0
    for row in classes:
        above += row["count"]
        if above >= drawn:
            return max(low, high - (row["class"] + 1) * width + 1)
    return low
