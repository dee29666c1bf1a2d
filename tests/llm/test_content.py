"""Language models, languages, toxicity, personal data, licences, pages and mixes."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epicast.llm.language_id import identify_languages, in_known_language
from epicast.llm.language_model import score_texts
from epicast.llm.license_scan import license_notices
from epicast.llm.ngram_trie import Monotone
from epicast.llm.page_text import main_text
from epicast.llm.personal_data import personal_data, redact
from epicast.llm.source_mixing import mix_sources, mixing_plan
from epicast.llm.toxicity import score_toxicity, train
from tests.llm.texts import COLUMNS, ODD, invented, rows, words


def test_monotone_sequence_finds_its_numbers():
    import numpy as np

    for top in (50, 1 << 20, 1 << 62):
        values = np.unique(np.random.default_rng(1).integers(0, top, 3000).astype(np.uint64))
        wanted = np.concatenate([values, np.random.default_rng(2).integers(0, 2 * top, 3000).astype(np.uint64)])
        want = [{int(v): i for i, v in enumerate(values)}.get(int(w), -1) for w in wanted]
        assert Monotone(values).find(wanted).tolist() == want
    assert Monotone(np.empty(0, np.uint64)).find(values[:2]).tolist() == [-1, -1]


def test_language_model_counts_and_predicts(spark):
    data = rows(ODD + ["the cat sat on the mat and the cat slept"] * 30 + [invented(7, 40)])
    docs = spark.createDataFrame(data, COLUMNS)
    got = score_texts(docs, F.col("doc_id") % 5 != 0, smoothing=5.0).collect()
    learned = Counter(w for i, t, *_ in data if i is not None and i % 5 for w in [*words(t), 0])
    total, kinds = sum(learned.values()), len(learned)
    want = []
    for i, text, *_ in data:
        tokens = [*words(text), 0]
        want.append((i, len(tokens), sum(learned[w] > 0 for w in tokens), total, pytest.approx(sum(math.log10((learned[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens))))
    key = lambda r: (str(r[0]), r[1])
    assert [tuple(r)[:5] for r in sorted(got, key=key)] == sorted(want, key=key)
    held = next(r for r in got if r.doc_id == 10)
    assert held.score > held.base_score + 2
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_languages_differ_by_their_letters(spark):
    data = [(i, invented(i, 40, letters), lang, None, 0.0) for i, (lang, letters) in enumerate([("aa", "abcdefg"), ("bb", "efghijk")] * 30)]
    learned = spark.createDataFrame(data[:40], COLUMNS)
    docs = spark.createDataFrame(data[40:] + [(100 + i, t, None, None, None) for i, t in enumerate([None, "", " 12 !? "])], COLUMNS)
    got = {r.doc_id: r for r in identify_languages(docs, learned).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang, *_ in data[40:])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (100, 101, 102))
    assert {r.lang_pred for r in identify_languages(docs, learned.where("false")).collect()} == {"und"}


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame(list(enumerate(["Plain words", "été", None, "", " 12 !? "])), "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in in_known_language(docs, docs).collect()) == [0, 1]


def test_texts_in_unknown_scripts_have_no_known_language(spark):
    data = [(i, invented(i, 40, letters), lang, None, 0.0) for i, (lang, letters) in enumerate([("aa", "abcdefg"), ("bb", "efghijk")] * 20)]
    labelled = spark.createDataFrame(data, COLUMNS)
    texts = ["вполне обычный текст", "Abba fed", "日本語の文章です", invented(99, 5), "ab", None, "12 !"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in in_known_language(docs, labelled).collect()) == [1, 3, 4]


def test_toxicity_is_learned_from_positives_only(spark):
    # "vilest" and "vilely" are invented stand-ins for insults
    data = [(i, invented(i, 60) + (" vilest" if i % 8 == 0 else " vilely" if i % 8 == 4 else ""), None, None, 0.0) for i in range(400)]
    docs = spark.createDataFrame(data, COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = train(docs.where("doc_id < 300"), labels)
    got = score_toxicity(docs.unionByName(spark.createDataFrame(rows(ODD), COLUMNS)), model).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in got[300:400])
    assert all(0 <= r.score <= 1 for r in got)
    assert score_toxicity(docs, train(docs, labels.where("false"))).where("predicted = 1").count() == 0


# Made-up contact data: reserved domains and addresses, test card and account numbers.
PRIVATE = [
    "a@b.example+c@d.example x@y@z.example é a.b@c-d.example-",
    "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and +1 (555) 010-0199.",
    "a@b" + ".c" * 5000,
    "9" * 500,
]


def test_personal_data_matches_plain_patterns(spark):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    docs = spark.createDataFrame(rows(ODD + PRIVATE), COLUMNS)
    texts = dict((r.doc_id, r.text) for r in docs.collect())
    for row in personal_data(docs).collect():
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, texts[row.doc_id] or "") if ok(m[0]))
        assert [tuple(s)[:4] for s in row.entities if s.kind in kinds] == want
    account = spark.createDataFrame([(1, "IBAN GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432")], "doc_id long, text string")
    assert redact(account).first().text == "IBAN <iban>, GB83WEST12345698765432"
    assert redact(docs).columns == docs.columns
    assert [r.text for r in redact(docs).orderBy("doc_id").collect()][1 : len(ODD) + 1] == ODD


def test_texts_with_very_many_addresses_take_linear_time(spark):
    number = 100_000
    docs = spark.createDataFrame([(1, "a1@b.example, " * number)], "doc_id long, text string")
    spans = personal_data(docs).select(F.size("entities").alias("n"), F.element_at("entities", -1).alias("last")).first()
    assert spans.n == number and (spans.last.start, spans.last.stop) == (14 * (number - 1), 14 * number - 2)


def test_context_words_raise_scores_on_both_sides(spark):
    # made-up sentences with reserved addresses
    texts = {"Mail a@b.example": 1.0, "a@b.example is my contact": 1.0, "gmails a@b.example": 0.9, "on board the ship 1.2.3.4": 0.6, "1.2.3.4 (server)": 0.7}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.entities[0].score for r in personal_data(docs).orderBy("doc_id").collect()]
    assert got == pytest.approx(list(texts.values()))


def test_account_numbers_end_where_their_country_has_them_end(spark):
    # published example numbers in made-up sentences
    texts = {
        "DE89370400440532013000 Please pay": "<iban> Please pay",
        "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF": "IBAN <iban> BIC COBADEFF",
        "NO93 8601 1117 947 2 items": "<iban> 2 items",
        "GB82WEST12345698765432 FR14 2004 1010 0505 0001 3M02 606 A": "<iban> <iban> A",
        "MT84MALT011000012345MTLCAST001S OK": "<iban> OK",
        "DE89370400440532013000X": "DE89370400440532013000X",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in redact(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_license_notices_stand_where_their_words_do(spark):
    texts = ["Licensed under CC-BY-NC 4.0. cc by", "All rights\n reserved; all all rights reserved", "GNU General Public License, version 3", "rights all reserved"]
    got = {r.doc_id: r for r in license_notices(spark.createDataFrame(rows(ODD + texts), COLUMNS)).collect()}
    found = [sorted((n.label, n.first) for n in got[len(ODD) + k].notices) for k in range(4)]
    assert found == [[("cc-by", 2), ("cc-by", 7), ("cc-by-nc", 2)], [("reserved", 0), ("reserved", 4)], [("gpl", 1), ("gpl-3.0", 0)], []]
    assert got[0].n_words == 0 and got[4].n_words == 2


GNU_HEADER = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""


def test_standard_notices_are_known_by_their_wording(spark):
    texts = {
        GNU_HEADER.format("", 3): {"gpl", "gpl-3.0"},
        GNU_HEADER.format("", 2): {"gpl", "gpl-2.0"},
        GNU_HEADER.format("Affero ", 3): {"gpl", "agpl-3.0"},
        "text under Creative Commons Attribution 4.0, as agreed": {"cc-by-4.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa-4.0"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this program": {"mit"},
        "Licensed under the Apache License, Version 2.0; you may not use it except in compliance with the License.": {"apache-2.0"},
        # rare words of templates in another order, or without the key phrase
        "commons creative attribution published foundation software redistribute": set(),
        "you can redistribute it and/or modify it under terms published by the Free Software Foundation": set(),
    }
    docs = spark.createDataFrame(rows(ODD + [invented(8, 50) + " " + text + " the end" for text in texts]), COLUMNS)
    got = {r.doc_id: r for r in license_notices(docs).collect()}
    for k, (text, labels) in enumerate(texts.items()):
        assert {n.label for n in got[len(ODD) + k].notices} == labels, text
    (notice,) = got[len(ODD) + 3].notices
    assert (notice.first, notice.size) == (52, 5)
    assert license_notices(docs.where("false")).count() == 0


def test_page_text_leaves_the_frame_out(spark):
    frame = "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a>Home</a></nav><div class=ad>Buy</div>{}<div id='comments'>Hi</div><footer>F</footer>"
    pages = [(i, f"http://a.example/{i}", frame.format(f"<article><h1>Title {i}</h1><p><b>One &amp; \n two<br>three<p>Four</article>")) for i in range(6)]
    pages += [(6, "http://b.example/", frame.format("<div><p>Only text</p></div>")), (7, None, None), (8, "x", "")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nOne & two three\n\nFour" for i in range(6)} | {6: "Only text", 7: "", 8: ""}


def page_texts(spark, pages):
    pages = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}


ARTICLE = """<body><div>All our sites</div><article><header><h1>Dish {0}</h1></header><p>From our own staff</p>
<h2 id="side-effects">Ingredients</h2><ul><li>Salt</li><li>Item {0}</li></ul>
<div class="ad">Buy {0}</div><p>Mix <span class="share-link">Tell a friend</span>well<section id="related-work"><h2>Method</h2><p>Stir {0} times</section>
<div class="notice">We use cookies</div><div id="comments"><p>Nice {0}</p></div><article class="comment">Me too</article></article></body>"""


@pytest.mark.parametrize("number", [1, 3, 8])
def test_articles_are_whole_on_hosts_of_any_size(spark, number):
    want = "Dish {0}\n\nFrom our own staff\n\nIngredients\n\nSalt\n\nItem {0}\n\nMix well\n\nMethod\n\nStir {0} times"
    assert page_texts(spark, [ARTICLE.format(i) for i in range(number)]) == {i: want.format(i) for i in range(number)}


PLAIN = """<body><div>All our sites</div><div><ul><li>Home</li><li>News</li></ul></div>
<div><h1>Dish {0}</h1><p>From our own staff</p>{1}<h2>Method</h2><p>Stir the pot {0} times</p></div>
<table><tr><td>Call us</td></tr></table></body>"""


def test_wrappers_tell_plain_pages_from_their_frame(spark):
    extra = ["", "<ul><li>Only here</li></ul>", "<p>More</p><p>and more</p>"]
    pages = [PLAIN.format(i, extra[i % 3]) for i in range(7)]
    parts = ["", "Only here\n\n", "More\n\nand more\n\n"]
    want = {i: f"Dish {i}\n\nFrom our own staff\n\n{parts[i % 3]}Method\n\nStir the pot {i} times" for i in range(7)}
    # pages with an article on the same host make no difference
    assert page_texts(spark, [*pages, ARTICLE.format(7)]).items() >= want.items()
    assert page_texts(spark, pages[:2]) == {i: want[i] for i in range(2)}


def test_wrappers_find_the_frame_inside_articles(spark):
    # an unnamed box that says the same in every article of the host
    page = "<body><article><h1>Dish {0}</h1><p>Stir the pot {0} times</p><div><ul><li>Send us yours</li></ul></div></article></body>"
    assert page_texts(spark, [page.format(i) for i in range(5)]) == {i: f"Dish {i}\n\nStir the pot {i} times" for i in range(5)}


def test_copies_and_single_pages_keep_their_text(spark):
    assert set(page_texts(spark, ["<body><p>One page</p><div>copied often</div></body>"] * 6).values()) == {"One page\n\ncopied often"}
    assert page_texts(spark, [PLAIN.format(0, "")])[0].startswith("All our sites\n\nHome")


def test_wrappers_do_not_depend_on_the_number_of_tasks(spark):
    pages = [(i, "http://a.example/", PLAIN.format(i, "<p>More</p>" * (i % 2))) for i in range(30)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    one, many = (sorted(map(tuple, main_text(table.repartition(n)).collect())) for n in (1, 8))
    assert one == many and not any("Home" in text or "Call" in text for *_, text in one)
    assert main_text(table.where("false")).count() == 0


def test_mix_meets_the_weights(spark):
    data = [(i, invented(i, 20), None, "big" if i % 10 else "small", 0.0) for i in range(3000)]
    docs = spark.createDataFrame(data, COLUMNS)
    plan, _ = mixing_plan(docs, max_repeats=2.0)
    repeats = {r.source_key: r.quota / r.tokens for r in plan.collect()}
    assert repeats["=small"] == pytest.approx(2.0, rel=1e-3)
    mix = mix_sources(docs, max_repeats=2.0)
    used = dict(mix.groupBy("source").count().collect())
    assert used["small"] == pytest.approx(600, abs=2) and used["big"] == pytest.approx(2400, abs=2)
    odd = spark.createDataFrame(rows(ODD), COLUMNS)
    assert mix_sources(odd).columns == [*odd.columns, "mix_weight", "mix_block", "mix_place"]
    assert mix_sources(odd.where("false")).count() == 0


def test_columns_keep_their_names_through_every_stage(spark, odd_dir):
    data = [(i, invented(i % 25, 40), "en", f"s{i % 2}", i) for i in range(40)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, _stays int")
    for name in ("_rows", "end", "mark", "rest", "source_key", "full_blocks", "key", "id"):
        docs = docs.withColumn(name, F.col("_stays"))
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns[: len(docs.columns)] == docs.columns
        assert all(r.end == r.mark == r._stays == r._rows == r.source_key == r.doc_id for r in kept.collect())
        assert stage(spark, docs.where("false"), odd_dir).count() == 0
    assert kept.count() > 0


def test_pipeline_runs_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
