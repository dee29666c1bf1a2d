"""Near duplicates, benchmark overlap and nearest vectors against plain versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from epicast.llm import near_duplicates as duplicates
from epicast.llm import vector_search
from epicast.llm.decontamination import benchmark_overlap, without_benchmark
from epicast.llm.near_duplicates import near_duplicates, without_near_duplicates
from epicast.llm.vector_search import nearest_vectors
from tests.llm.texts import COLUMNS, ODD, invented, rows, words


def shingles(text):
    found = words(text)
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} if found else set()


def copies(base: str, number: int, edits: int) -> list[str]:
    """Copies of a text with some of its words replaced."""
    out = []
    for k in range(number):
        found = base.split()
        for place in np.random.default_rng(k).choice(len(found), edits, replace=False):
            found[place] = f"edit{k}x{place}"
        out.append(" ".join(found))
    return out


def test_near_duplicates_match_all_pairs(spark):
    base = invented(1, 150)
    texts = ODD + [invented(9, 80)] * 5 + copies(base, 12, 1) + copies(base, 12, 4) + [invented(k, 60) for k in range(20, 40)]
    data = rows(texts)
    sets = [shingles(row[1]) for row in data]
    group = list(range(len(data)))
    for i in range(len(data)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if None not in (data[i][0], data[j][0]) and common and common * 100 >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((data[i][0] for i in range(len(data)) if group[i] == g and data[i][0] is not None), default=None) for g in group}
    want = sorted(((r[0], len(s), smallest[g]) for r, s, g in zip(data, sets, group)), key=str)
    docs = spark.createDataFrame(data, COLUMNS)
    got = near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted({str(i) for i, _, g in want if i == g})
    assert near_duplicates(docs.where("false")).count() == 0


def test_repeated_rows_count_their_shingles_once(spark, monkeypatch):
    found = []

    def able_members(*arguments):
        found.append(arguments[2].groupBy("set_key").count().agg(F.max("count")).first()[0])
        return able(*arguments)

    able = duplicates._able_members
    monkeypatch.setattr(duplicates, "_able_members", able_members)
    docs = spark.createDataFrame(list(enumerate(copies(invented(1, 150), 12, 4))), "doc_id long, text string")
    near_duplicates(docs.unionByName(docs)).count()
    assert set(found) == {1}


def test_benchmark_passages_are_found(spark):
    items = [(k, invented(500 + k, 20 + k)) for k in range(6)] + [(90, None), (91, "too short")]
    texts = ODD + [invented(3, 50) + "\n" + text.upper() + " " + invented(4, 50) for _, text in items[:6]] + [invented(5, 300)]
    docs = spark.createDataFrame(rows(texts), COLUMNS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.similarity) for r in benchmark_overlap(docs, benchmark).collect()}
    assert found == {(len(ODD) + k, k, 50, 1.0) for k in range(6)}
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 6
    assert benchmark_overlap(docs, benchmark.where("false")).count() == 0


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    data = [(i, (rng.normal(size=8) * rng.uniform(0.1, 3)).tolist(), i) for i in range(300)]
    data += [(i + 300, data[i][1], 0) for i in range(50)]  # ties
    odd = [(900, None, 0), (920, [None] * 8, 0), (940, [float("nan")] * 8, 0), (960, [float("inf")] * 8, 0), (None, [9.0] * 8, 0), (980, [], 0)]
    vectors = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, rank long")
    ids, whole = np.array([i for i, _, _ in data]), np.floor(np.array([v for _, v, _ in data]) * 64).astype(int)
    want = []
    for row in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[row]
        top = [k for k in np.lexsort((ids, -scores)) if k != row][:7]
        want += [(ids[row], rank, ids[k], scores[k]) for rank, k in enumerate(top, 1)]
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 7)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert nearest_vectors(vectors.where("false"), F.lit(True)).count() == 0


def test_equal_vectors_are_dealt_to_blocks_of_bounded_size(spark, monkeypatch):
    sizes = []

    def saved(df, name):
        table = write(df, name)
        if name == "candidates":
            sizes.extend(r.n for r in table.select(F.size("ids").alias("n")).collect())
        return table

    write = vector_search.saved
    monkeypatch.setattr(vector_search, "saved", saved)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    data = [(i, [3.0, 4.0] if i % 3 else [i / 100, 1.0]) for i in range(900)]
    got = nearest_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, 3).collect()
    assert sum(sizes) == 900 and max(sizes) <= 100
    whole = np.floor(np.array([v for _, v in data]) * 64).astype(int)
    scores = whole @ whole[1]
    want = [k for k in np.lexsort((np.arange(900), -scores)) if k != 1][:3]
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(n, k, scores[k]) for n, k in enumerate(want, 1)]


def test_blocks_too_short_for_all_queries_are_never_joined(spark, monkeypatch):
    rng = np.random.default_rng(4)
    lengths = np.where(np.arange(600) < 60, 40.0, rng.uniform(0.1, 1.0, 600))
    directions = np.abs(rng.normal(size=(600, 6)))
    vectors = directions / np.linalg.norm(directions, axis=1)[:, None] * lengths[:, None]
    kept = {}
    write = vector_search.saved

    def saved(df, name):
        kept[name] = write(df, name)
        return kept[name]

    monkeypatch.setattr(vector_search, "saved", saved)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 30)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") % 5 == 0, 4)
    whole = np.floor(vectors * 64).astype(int)
    want = set()
    for q in range(0, 600, 5):
        scores = sorted((-int(whole[q] @ whole[c]), c) for c in range(600) if c != q)[:4]
        want |= {(q, rank, c, -score) for rank, (score, c) in enumerate(scores, 1)}
    assert {tuple(r) for r in got.collect()} == want
    blocks = kept["candidates"].count()
    met = {r["block"] for r in kept["pairs"].collect()}
    # the 60 long vectors fill the first blocks; hardly any other is needed
    assert blocks >= 15 and len(met) <= 5
