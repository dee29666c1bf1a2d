"""Toxicity scores from non-negative positive-unlabelled learning.

Only texts marked toxic count as labelled; all others are unlabelled, since
nobody has looked at most of a corpus. A logistic classifier on the presence
of words and word beginnings is trained by minimising the risk that the
class prior corrects: the loss of toxic texts as positives, plus the loss of
unlabelled texts as negatives less the part that toxic texts among them
account for. When that difference falls below zero, the step is reversed,
which keeps the classifier from memorising its sample.

Training uses a bounded sample (``POSITIVE_ROWS`` and ``UNLABELLED_ROWS``)
and a few thousand cues; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from epicast.llm.sampling import sampled
from epicast.llm.text_arrays import Texts, mix, row_slices, words_of
from epicast.session import ship_package

POSITIVE_ROWS, UNLABELLED_ROWS = 2500, 5000
CUES = 2048
# Characters of the word beginnings that serve as cues beside whole words.
BEGINNINGS = (4, 5)

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)


class Model(NamedTuple):
    """Cues in ascending order of their hash, their weights, and the intercept."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float


def _cues_of(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cue hashes of all words with their row numbers: words, then beginnings."""
    words = words_of(texts)
    rows = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.bounds))
    yield words.hashes, rows
    value = np.zeros(len(rows), np.uint64)
    for k in range(max(BEGINNINGS)):
        at = words.starts + k
        inside = at < words.ends
        byte = _FOLDED[texts.data[np.minimum(at, len(texts.data) - 1)]] if len(at) else value
        value = value * np.uint64(257) + np.where(inside, byte + np.uint64(1), np.uint64(0))
        if k + 1 in BEGINNINGS:
            yield mix(value[inside] + np.uint64(k)), rows[inside]


def _cue_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group and text -> group and the distinct cues of the text."""
    for batch in batches:
        for row, texts in row_slices(batch.column(1)):
            cues, rows = (np.concatenate(x) for x in zip(*_cues_of(texts)))
            order = np.argsort(rows, kind="stable")
            bounds = np.searchsorted(rows[order], np.arange(len(texts.offsets)))
            sets = [np.unique(cues[order[a:b]]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())], names=["group", "cues"])


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Model:
    """Fits the classifier.

    ``labels`` has ``id_col`` and ``label_col`` (1: toxic); only its rows of
    label 1 are used as examples, and the share of label 1 as the class prior.
    ``docs`` are the texts to learn from. Without toxic examples the model
    scores everything as not toxic.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    prior = known.agg(F.avg((F.col(label_col) == 1).cast("double"))).first()[0] or 0.0
    nothing = Model(np.empty(0, np.uint64), np.empty(0), -5.0)
    if not prior:
        return nothing
    # at most about POSITIVE_ROWS ids, so small enough to send to every task
    toxic = sampled(known.where(F.col(label_col) == 1).select(id_col).distinct(), id_col, F.lit(1), POSITIVE_ROWS)
    texts = docs.select(id_col, F.col(text_col).alias("text")).where("text is not null")
    some = sampled(texts, id_col, F.lit(0), UNLABELLED_ROWS).select("group", "text")
    rows = texts.join(F.broadcast(toxic), id_col).select("group", "text").unionByName(some)
    found = rows.mapInArrow(_cue_sets, "group int, cues binary").toPandas()
    sets = [np.frombuffer(x, np.uint64) for x in found["cues"]]
    positive = found["group"].to_numpy() == 1
    if not positive.any() or positive.all():
        return nothing
    return _fit(sets, positive, min(float(prior), 0.95))


def _fit(sets: list[np.ndarray], positive: np.ndarray, prior: float, steps: int = 600) -> Model:
    cues, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    among = np.bincount(column[positive[row]], minlength=len(cues))
    share = among / positive.sum()
    other = np.bincount(column[~positive[row]], minlength=len(cues)) / (~positive).sum()
    # the cues that tell toxic texts best from all texts
    gain = np.where((among >= 5) & (share > 2 * other), share * np.log((share + 1e-9) / (other + 1e-4)), 0)
    chosen = np.sort(np.argsort(-gain, kind="stable")[:CUES])
    chosen = chosen[gain[chosen] > 0]
    if not len(chosen):
        return Model(np.empty(0, np.uint64), np.empty(0), -5.0)
    place = np.full(len(cues), -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[column] >= 0
    x = np.zeros((len(sets), len(chosen)), np.float32)
    x[row[kept], place[column[kept]]] = 1
    p, u = x[positive], x[~positive]

    weights, intercept = np.zeros(len(chosen), np.float32), -2.0
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        sp, su = 1 / (1 + np.exp(-(p @ weights + intercept))), 1 / (1 + np.exp(-(u @ weights + intercept)))
        # gradients of the logistic loss with respect to the scores
        negative = -np.log1p(-np.minimum(su, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-9)).mean()
        gp, gu = -prior * sp / len(sp), su / len(su)
        if negative < 0:
            gp, gu = -gp, -gu
        else:
            gp = gp + prior * (sp - 1) / len(sp)
        gradient = np.append(gp.astype(np.float32) @ p + gu.astype(np.float32) @ u + 1e-5 * weights, gp.sum() + gu.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, intercept = (weights - move[:-1]).astype(np.float32), intercept - move[-1]
    return Model(cues[chosen], weights, float(intercept))


def toxicity_of(text: Column, model: Model) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score
    of a text without any cue."""

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = np.full(len(column), model.intercept)
        sieve = np.zeros(1 << 20, bool)
        sieve[(model.cues >> np.uint64(44)).astype(np.int64)] = True
        for row, texts in row_slices(column) if len(model.cues) else ():
            for cues, rows in _cues_of(texts):
                near = np.flatnonzero(sieve[(cues >> np.uint64(44)).astype(np.int64)])
                at = np.minimum(np.searchsorted(model.cues, cues[near]), len(model.cues) - 1)
                hit = model.cues[at] == cues[near]
                pairs = np.unique(rows[near[hit]] * len(model.cues) + at[hit])
                np.add.at(out, row + pairs // len(model.cues), model.weights[pairs % len(model.cues)])
        return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return score(text)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``score`` and ``predicted`` (1 from a score of 0.5) of every row."""
    ship_package(docs.sparkSession)
    scored = docs.select(F.col(id_col), toxicity_of(F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
