"""Document quality from pairwise preferences (Bradley-Terry).

Every text is described by a few figures: the lengths of its words, its
letters, capitals, digits and symbols, and how much of it repeats. The score
of a text is a weighted sum of them. The weights make the preferred text of
each pair of examples score higher: they minimise the logistic loss on the
differences of the two texts' figures. A quantile of the examples' scores
then separates good texts from poor ones.

Training uses every labelled text and every pair of a good and a poor one. How
likely the good text of a pair is preferred depends on the two scores alone, so
it is enough to know the number and the figures' sums of the texts in narrow
steps of the score. Tasks add these up, and no pair is ever written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from epicast.llm.text_arrays import Texts, row_slices, shingles_of, words_of
from epicast.session import ship_package
from epicast.sources.steps import saved

# Steps of the score in training: narrow ones for the slope of the loss, and
# wide ones, of ``WIDE`` narrow ones each, for its curvature.
STEP, STEPS, WIDE = 1 / 16, 2048, 16
# Figures beyond this many standard deviations count as this many.
REACH = 4.0


def _bytes(chars: str) -> np.ndarray:
    """Which byte values stand for one of the characters."""
    found = np.zeros(256, bool)
    found[list(chars.encode("ascii"))] = True
    return found


_CAPITAL = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _bytes("0123456789")
_STOP = _bytes(".,;:?'\"()-")
_SYMBOL = _bytes("!#$%&*+/<=>@[\\]^_`{|}~")
_LINE_END = _bytes("\n")


class Model(NamedTuple):
    """Centre, spread and weight of every figure, and the score that separates
    good from poor texts."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def margins(self, figures: np.ndarray) -> np.ndarray:
        """Scores above (positive) or below the separating one."""
        return _terms((figures - self.centre) / self.spread) @ self.weights - self.threshold


def _distinct_share(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Distinct values of each row as a share of its values; 1 for empty rows."""
    sizes = np.diff(bounds)
    rows = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    keys = np.sort((rows << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    kinds = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(sizes))
    return np.where(sizes > 0, kinds / np.maximum(sizes, 1), 1.0)


def figures_of(texts: Texts) -> np.ndarray:
    """One row of figures for every text."""
    words = words_of(texts)
    number = np.diff(words.bounds)
    size = np.maximum(np.diff(texts.offsets), 1)
    some = np.maximum(number, 1)

    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    lengths = words.ends - words.starts
    last = texts.data[words.ends - 1] if len(lengths) else texts.data[:0]
    again = np.zeros(len(lengths), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    return np.column_stack(
        [
            np.log1p(number),
            np.log1p(per_row(lengths, words.bounds) / some),
            per_row(lengths <= 3, words.bounds) / some,
            per_row(_SYMBOL[last], words.bounds) / some,
            per_row(again, words.bounds) / some,
            per_row(_CAPITAL[texts.data], texts.offsets) / size,
            per_row(_DIGIT[texts.data], texts.offsets) / size,
            per_row(_STOP[texts.data], texts.offsets) / size,
            per_row(_SYMBOL[texts.data], texts.offsets) / size,
            per_row(_LINE_END[texts.data], texts.offsets) / some,
            _distinct_share(words.hashes, words.bounds),
            _distinct_share(*shingles_of(words)),
        ]
    )


def _terms(scaled: np.ndarray) -> np.ndarray:
    """Figures and their squares: too much can be as bad as too little."""
    near = np.clip(scaled, -REACH, REACH)
    return np.hstack([near, near**2])


def _figures(text: Column) -> Column:
    """The figures of a text column."""

    @arrow_udf("array<double>")
    def figures(column: pa.Array) -> pa.Array:
        found = [figures_of(texts) for _, texts in row_slices(column)]
        if not found:
            return pa.array([], pa.list_(pa.float64()))
        values = np.concatenate(found)
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())

    return figures(text)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Model | None:
    """Learns which texts are preferred.

    ``labels`` has ``id_col`` and ``label_col`` (1: good, 0: poor); a text of
    label 1 is preferred to any of label 0. Rows without a text or a label
    teach nothing. Returns None where either label has no text.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    known = known.groupBy(id_col).agg(F.max(label_col).cast("int").alias("group"))
    # texts are long and their figures are not, so only these meet the labels
    described = docs.where(F.col(text_col).isNotNull()).select(id_col, _figures(F.col(text_col)).alias("figures"))
    examples = saved(described.join(known, id_col).select("group", "figures"), "figures")
    number, good = examples.agg(F.count("group"), F.sum("group")).first()
    if not good or good == number:
        return None
    return fit(examples, good / number)


def _added(examples: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` (of labels and figures) over all batches of examples."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                figures = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                new = part(batch.column(0).to_numpy(), figures)
                total = new if total is None else total + new
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    totals = examples.mapInArrow(task, "total binary").rdd.map(lambda row: np.frombuffer(row.total))
    return totals.treeReduce(np.add)


def _step_sums(group: np.ndarray, terms: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Per label and step of the score: number of texts and sums of their
    terms, then per wide step the sums of the terms' products."""
    step = np.clip(np.floor(scores / STEP) + STEPS // 2, 0, STEPS - 1).astype(np.int64)
    sums = np.zeros((2 * STEPS, 1 + terms.shape[1]))
    np.add.at(sums, group * STEPS + step, np.column_stack([np.ones(len(terms)), terms]))
    products = np.zeros((2 * STEPS // WIDE, terms.shape[1], terms.shape[1]))
    wide = (group * STEPS + step) // WIDE
    for k in np.unique(wide):
        products[k] = terms[wide == k].T @ terms[wide == k]
    return np.concatenate([sums.ravel(), products.ravel()])


def _doubt(steps: int, width: float) -> np.ndarray:
    """Chance that a good text (row) is not preferred to a poor one (column)."""
    at = np.arange(steps) * width
    return 1 / (1 + np.exp(np.clip(at[:, None] - at[None, :], -500, 500)))


def fit(examples: DataFrame, share: float, penalty: float = 1e-3) -> Model:
    """Fits the weights on all pairs of a good and a poor text.

    ``examples`` has ``group`` (1: good, 0: poor) and ``figures``; ``share`` of
    them are good, and as large a share scores above the threshold.
    """
    number, *moments = np.split(_added(examples, lambda _, x: np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)])), [1])
    first, second = np.split(moments[0] / number, 2)
    centre, spread = first, np.sqrt(np.maximum(second - first**2, 0)) + 1e-6
    middle = _added(examples, lambda _, x: _terms((x - centre) / spread).sum(axis=0)) / number
    size = len(middle)
    weights = np.zeros(size)
    fine, rough = _doubt(STEPS, STEP), _doubt(STEPS // WIDE, STEP * WIDE)
    rough *= 1 - rough
    for _ in range(30):

        def part(group: np.ndarray, x: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            terms = _terms((x - centre) / spread) - middle
            return _step_sums(group, terms, terms @ weights)

        sums, products = np.split(_added(examples, part), [2 * STEPS * (1 + size)])
        poor, good = sums.reshape(2, STEPS, 1 + size)
        pairs = poor[:, 0].sum() * good[:, 0].sum()
        slope = penalty * weights - ((fine @ poor[:, 0]) @ good[:, 1:] - (good[:, 0] @ fine) @ poor[:, 1:]) / pairs
        poor, good = sums.reshape(2, STEPS // WIDE, WIDE, 1 + size).sum(axis=2)
        poor_products, good_products = products.reshape(2, STEPS // WIDE, size, size)
        across = good[:, 1:].T @ rough @ poor[:, 1:]
        bend = np.tensordot(rough @ poor[:, 0], good_products, 1) + np.tensordot(good[:, 0] @ rough, poor_products, 1) - across - across.T
        step = np.linalg.solve(bend / pairs + penalty * np.eye(size), slope)
        weights = weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    model = Model(centre, spread, weights, 0.0)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch([pa.array(model.margins(figures) if len(figures) else [], pa.float64())], names=["score"])

    scored = examples.mapInArrow(scores, "score double")
    below = scored.agg(F.percentile_approx("score", 1 - share - 1e-9, 1_000_000)).first()[0]
    above = scored.where(F.col("score") > below).agg(F.min("score")).first()[0]
    return model._replace(threshold=float(below if above is None else (below + above) / 2))


def quality_of(text: Column, model: Model | None) -> Column:
    """Quality from 0 to 1 of a text column, 0.5 at the threshold.

    Null texts count as empty and get the score of a text without words.
    Without a model nothing can be told apart, and every text scores 0.5.
    """

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for row, texts in row_slices(column) if model else ():
            out[row : row + len(texts.offsets) - 1] = model.margins(figures_of(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return score(text)


def score_quality(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``score`` and ``predicted`` (1 from a score of 0.5) of every row."""
    ship_package(docs.sparkSession)
    scored = docs.select(F.col(id_col), quality_of(F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
