"""Scores of texts under an n-gram language model of the corpus.

Texts are encoded in chunks of a few megabytes: the distinct words of the
chunk, and every token as a place among them. For every order of n-grams,
each chunk then asks for the counts of its distinct n-grams. The questions
are dealt out to shards by hash; a shard adds up the counts of the training
texts, builds its part of the trie and answers from it. With the answers a
chunk scores its texts alone. No task sees more than its shard or its chunk,
and a very frequent word is one question of each chunk.

An n-gram's probability is smoothed towards that of the shorter one:
``(count + weight * shorter) / (count of the context + weight)``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicast.llm.ngram_trie import NgramLevels, restored
from epicast.llm.text_arrays import mix, row_slices, words_of
from epicast.session import ship_package
from epicast.sources.steps import saved

ORDER = 2
SMOOTHING = 1000.0
CHUNK_BYTES = 3 << 20
# Questions that a shard answers, on average.
SHARD_KEYS = 400_000

_END = np.uint64(0x5E17)
_ENCODED = "chunk long, ids array<long>, learn array<boolean>, lengths array<long>, words binary, tokens binary"


def _planes(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all second ones: compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, text and whether to learn from it -> chunks."""
    for batch in batches:
        for row, texts in row_slices(batch.column(1), CHUNK_BYTES):
            words = words_of(texts)
            lengths = np.diff(words.bounds) + 1
            # every text ends with a token of its own
            tokens = np.insert(words.hashes, words.bounds[1:], _END)
            distinct, places = np.unique(tokens, return_inverse=True)
            n = len(lengths)
            yield pa.record_batch(
                [
                    pa.array([uuid.uuid4().int >> 65]),
                    pa.array([batch.column(0).slice(row, n).to_pylist()], pa.list_(pa.int64())),
                    pa.array([batch.column(2).slice(row, n).to_pylist()], pa.list_(pa.bool_())),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([distinct.tobytes()], pa.binary()),
                    pa.array([_planes(places.astype(np.uint32))], pa.binary()),
                ],
                names=["chunk", "ids", "learn", "lengths", "words", "tokens"],
            )


def _keys(order: int, words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Key of the n-gram that ends at each token; texts start after an end."""
    last = words[tokens]
    if order == 1:
        return last
    context = np.zeros(len(tokens), np.uint64)
    within = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for back in range(1, order):
        before = np.full(len(tokens), _END)
        before[back:] = last[: len(tokens) - back]
        context = mix(context + np.where(within >= back, before, _END) + np.uint64(back))
    return (context >> np.uint64(32) << np.uint64(32)) | (mix(last) >> np.uint64(32))


def _arrays(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, ...]:
    """Learn flags, lengths, words and tokens of an encoded chunk."""
    learn, lengths = (np.array(batch.column(i)[row].as_py()) for i in (2, 3))
    return learn.astype(bool), lengths, np.frombuffer(batch.column(4)[row].as_py(), np.uint64), _from_planes(batch.column(5)[row].as_py(), np.uint32)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix(keys + np.uint64(9)) % np.uint64(shards)).astype(np.int64)


def _questions(order: int, shards: int):
    """Arrow function: chunks -> shard, chunk, distinct keys and their counts
    in texts to learn from."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                learn, lengths, words, tokens = _arrays(batch, row)
                keys, places = np.unique(_keys(order, words, tokens, lengths), return_inverse=True)
                counts = np.bincount(places, np.repeat(learn, lengths), len(keys)).astype(np.uint32)
                shard = _shard(keys, shards)
                sorted_ = np.argsort(shard, kind="stable")
                bounds = np.searchsorted(shard[sorted_], np.arange(shards + 1))
                parts = [(k, sorted_[a:b]) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
                steps = [_planes(np.diff(keys[at], prepend=np.uint64(0))) for _, at in parts]
                yield pa.record_batch(
                    [
                        pa.array([k for k, _ in parts], pa.int64()),
                        pa.array([batch.column(0)[row].as_py()] * len(parts), pa.int64()),
                        pa.array(steps, pa.binary()),
                        pa.array([_planes(counts[at]) for _, at in parts], pa.binary()),
                    ],
                    names=["shard", "chunk", "keys", "counts"],
                )

    return of_batches


def _answers(order: int):
    """Pandas function for all questions of a shard."""

    def answer(questions: pd.DataFrame) -> pd.DataFrame:
        asked = [np.cumsum(_from_planes(k, np.uint64), dtype=np.uint64) for k in questions["keys"]]
        keys, counts = np.concatenate(asked), np.concatenate([_from_planes(c, np.uint32) for c in questions["counts"]])
        order_ = np.argsort(keys[counts > 0], kind="stable")
        keys, counts = keys[counts > 0][order_], counts[counts > 0][order_]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        totals = np.add.reduceat(counts.astype(np.int64), firsts) if len(firsts) else counts.astype(np.int64)
        keys = keys[firsts]
        if order == 1:  # whole counts, as scores are compared with plain word frequencies
            places = [np.minimum(np.searchsorted(keys, a), max(len(keys) - 1, 0)) for a in asked]
            found = [np.where(keys[p] == a, totals[p], 0) if len(keys) else np.zeros(len(a), np.int64) for p, a in zip(places, asked)]
        else:
            found = np.split(NgramLevels(keys, totals).look_up(np.concatenate(asked)), np.cumsum([len(a) for a in asked])[:-1])
        out = pd.DataFrame({"chunk": questions["chunk"], "shard": questions["shard"], "answer": [_planes(f) for f in found]})
        out["known"], out["total"] = 0, 0
        out.loc[out.index[0], ["known", "total"]] = len(keys), int(totals.sum())
        return out

    return answer


def _scored(order: int, shards: int, known: int, total: int, smoothing: float):
    """Arrow function: chunks with their answers -> scores."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                _, lengths, words, tokens = _arrays(batch, row)
                answers = {(a["order"], a["shard"]): a["answer"] for a in batch.column(6)[row].as_py()}
                starts = np.cumsum(lengths) - lengths
                counts = None
                for n in range(1, order + 1):
                    keys, places = np.unique(_keys(n, words, tokens, lengths), return_inverse=True)
                    shard = _shard(keys, shards)
                    found = np.zeros(len(keys))
                    for k in np.unique(shard):
                        data = answers[n, int(k)]
                        found[shard == k] = _from_planes(data, np.int64) if n == 1 else restored(_from_planes(data, np.uint16))
                    previous, counts = counts, found[places]
                    if n == 1:
                        base = chance = (counts + 0.1) / (total + 0.1 * (known + 1))
                        seen = counts > 0
                        ends = np.full(1, counts[lengths[0] - 1])
                        # the context of a text's first word is an end
                        continue
                    context = np.concatenate([ends, previous[:-1]])
                    context[starts] = ends[0]
                    counts = np.minimum(counts, context)
                    chance = (counts + smoothing * chance) / (context + smoothing)
                sums = [np.add.reduceat(x, starts) for x in (np.log10(base), np.log10(chance), seen.astype(np.int64))]
                yield pa.record_batch(
                    [batch.column(1)[row].values, pa.array(lengths), pa.array(sums[2]), pa.array(sums[0]), pa.array(sums[1])],
                    names=["id", "n_tokens", "n_known", "base_score", "score"],
                )

    return of_batches


def score_texts(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, smoothing: float = SMOOTHING
) -> DataFrame:
    """Log10 probability of every text.

    ``learn`` marks the rows that the model learns from (null: no). Returns
    ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (those in the
    training texts), ``train_tokens``, ``base_score`` (from word frequencies
    alone) and ``score``. Null and empty texts have their end only. Repeated
    rows count and are scored each. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = saved(rows.mapInArrow(_encoded, _ENCODED), "encoded_texts")
    size = chunks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    shards = max(8, int(size // SHARD_KEYS))
    answers, known, total = None, 0, 0
    for n in range(1, order + 1):
        asked = chunks.mapInArrow(_questions(n, shards), "shard long, chunk long, keys binary, counts binary")
        found = asked.groupBy("shard").applyInPandas(_answers(n), "chunk long, shard long, answer binary, known long, total long")
        found = saved(found, f"counts_of_{n}")
        if n == 1:
            known, total = found.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
        found = found.select("chunk", F.struct(F.lit(n).alias("order"), "shard", "answer").alias("answer"))
        answers = found if answers is None else answers.unionByName(found)
    answers = answers.groupBy("chunk").agg(F.collect_list("answer").alias("answers"))
    scored = chunks.join(answers, "chunk").select("chunk", "ids", "learn", "lengths", "words", "tokens", "answers")
    scored = scored.mapInArrow(_scored(order, shards, known, total, smoothing), "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
