"""Quality ranking, source differences and resampling against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from epicast.llm import importance_resampling, quality_ranking, source_divergence
from epicast.llm.quality_ranking import score_quality, train
from tests.llm.texts import COLUMNS, ODD, invented, rows

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_quality_is_learned_from_preferences(spark):
    # made-up junk: shouted, decorated and endlessly repeated words
    junk = [lambda t: t.upper() + "!!", lambda t: re.sub(" ", "$$$ ", t), lambda t: (t.split()[0] + " ") * 60]
    texts = [junk[i // 4 % 3](invented(i, 60)) if i % 4 == 0 else invented(i, 60) for i in range(600)]
    docs = spark.createDataFrame([(i, t, None, None, 0.0) for i, t in enumerate(texts)], COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = train(docs.where("doc_id < 400"), labels)
    got = score_quality(docs.unionByName(spark.createDataFrame(rows(ODD), COLUMNS)), model).collect()
    assert all(r.predicted == int(r.doc_id % 4 != 0) for r in got[400:600])
    assert len(got) == 600 + len(ODD) + 2 and all(0 <= r.score <= 1 for r in got)


def test_quality_is_learned_from_every_label(spark, monkeypatch):
    docs = spark.createDataFrame([(i, invented(i, 8) + ("!!" if i % 3 == 0 else "")) for i in range(12_000)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    used = []
    real = quality_ranking.fit
    monkeypatch.setattr(quality_ranking, "fit", lambda examples, share: used.append(examples.count()) or real(examples, share))
    scored = score_quality(docs, train(docs, labels)).join(labels, "doc_id")
    assert used == [12_000] and scored.where("predicted != quality").count() == 0


def test_labels_meet_the_figures_of_texts_not_the_texts(spark, monkeypatch, capsys):
    docs = spark.createDataFrame([(i, invented(i, 30)) for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    written = []
    real = quality_ranking.saved
    monkeypatch.setattr(quality_ranking, "saved", lambda df, name: written.append(df) or real(df, name))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert train(docs, labels)
        capsys.readouterr()
        written[0].explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("figures" in columns for columns in moved) and not any("text#" in columns for columns in moved)


def test_quality_without_both_labels_tells_nothing_apart(spark):
    docs = spark.createDataFrame(rows(ODD), COLUMNS)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    for known in (labels, labels.where("false")):
        model = train(docs, known)
        assert {tuple(r)[1:] for r in score_quality(docs, model).collect()} == {(0.5, 1)}
    assert score_quality(docs.where("false"), None).count() == 0


def differences_by_sql(data):
    connection = duckdb.connect()
    connection.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR, score DOUBLE)")
    if data:
        connection.executemany("INSERT INTO documents VALUES (?, ?, ?, ?, ?)", data)
    return sorted(connection.execute(Path(source_divergence.__file__).with_suffix(".sql").read_text()).fetchall())


@pytest.mark.parametrize("postings", [1 << 20, 40])
def test_source_differences_match_sql(spark, monkeypatch, postings):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", postings)
    data = []
    for i in range(400):
        # one source holds a third of all documents; some share few words with the rest
        source = "hot" if i % 3 == 0 else f"s{i % 7}"
        text = " ".join(invented(k % 60, 1, "abcXYZ") for k in range(i % 50, i % 50 + 12 + i % 5)) + (" Été,eté" if i % 2 else "")
        data.append((i, text, ["aa", "bb", None][i % 5 // 2], source, 0.0))
    data += rows(ODD, lang="cc") + [(900, "", "aa", "empty", None), (901, "word", "aa", None, None)]
    got = source_divergence.source_divergence(spark.createDataFrame(data, COLUMNS))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    want = differences_by_sql(data)
    assert {r[2] for r in want} == {"pair", "term"}
    assert sorted(map(tuple, got.collect())) == want


def test_source_differences_of_nothing(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def resampled_plainly(data, target, max_words, percent=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def features(text):
        found = WORD.findall((text or "").translate(lower))
        runs = [" ".join(found[i : i + n]) for n in range(1, max_words + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    texts = [(row[0], *features(row[1])) for row in data]
    s, t = Counter(b for *_, found in texts for b in found), Counter(b for text in target for b in features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    out = []
    for i, words, found in texts:
        weight, score = sum(gain[b] for b in found), None
        if i is not None:
            h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(found), weight, score, None, words])
    able = sorted((r for r in out if r[5] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize("max_words, digit_bits", [(1, 15), (2, 5)])
def test_resampling_matches_a_plain_sort(spark, monkeypatch, max_words, digit_bits):
    monkeypatch.setattr(importance_resampling, "DIGIT_BITS", digit_bits)
    monkeypatch.setattr(importance_resampling, "BLOCK_ROWS", 7)
    data = rows(ODD + [invented(i % 150, 15 + i % 40) for i in range(400)])
    target = [invented(i, 30) for i in range(20)] + [None]
    docs = spark.createDataFrame(data, COLUMNS)
    got = importance_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), max_words=max_words)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == resampled_plainly(data, target, max_words)


def test_radix_sort_orders_negative_scores_and_ties(spark):
    data = [(i, -(i * 7919 % 5) * 10**9) for i in range(300)]
    table = spark.createDataFrame(data, "id long, score long").repartition(5)
    got = importance_resampling.radix_sorted(table, -F.col("score"), F.col("id"), 33, 9).orderBy("place").collect()
    assert [r.place for r in got] == list(range(300))
    assert [(r.id, r.score) for r in got] == sorted(data, key=lambda r: (-r[1], r[0]))


def test_resampling_few_or_no_documents(spark):
    docs = spark.createDataFrame(rows(ODD), COLUMNS)
    target = docs.select("text")
    assert importance_resampling.resample(docs, target).where("rank is not null").count() == 0
    assert importance_resampling.resample(docs, target.where("false"), percent=100, min_words=0).where("rank is not null").count() == len(ODD) + 1
    assert importance_resampling.resample(docs.where("false"), target).count() == 0
