"""How far the sources of a language differ in the words they use.

Each language keeps the terms that occur in enough of its documents. A
source gives every kept term a smoothed probability, a whole number of
billionths, and two sources differ by the sum of absolute differences over
all kept terms, those included that neither of them uses.

The sum is accumulated row by row, as in Gustavson's product of sparse
matrices. The terms are dealt out in blocks. In a block, each source walks
through its own terms, looks up who else uses them in an index ordered by
term, and adds the differences to one dense array with a place for every
other source. No pair of postings is ever written out. Terms that a source
does not use have the same probability in it, its baseline, so the arrays
only hold what differs from the baselines; their part is a product.

The number of sources of a language is bounded by the result itself, which
has a row for each pair of them; the terms may be any number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicast.llm.text_arrays import Texts, row_slices
from epicast.session import ship_package
from epicast.sources.steps import saved

SCALE = 1_000_000_000
SMOOTHING = 5
# Postings (a source's use of a term) of one block of terms, if few sources
# share it and at most. In between, a block has as many as it has pairs of
# sources, so that its sums are no more rows than its postings.
BLOCK_POSTINGS, MOST_POSTINGS = 1 << 16, 1 << 22

_LETTER = np.zeros(256, bool)
_LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
for _first in (ord("A"), ord("a")):
    _LETTER[_first : _first + 26] = True
_LOWER[ord("A") : ord("Z") + 1] += 32


def terms_of(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Terms of all rows in order, and the row of each.

    A term is a maximal run of ASCII letters and characters beyond ASCII,
    with A-Z lower-cased.
    """
    data, offsets = texts
    inside = _LETTER[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    at = np.flatnonzero(starts)
    letters = _LOWER[data[inside]]
    ends = np.append(np.cumsum(inside)[at] - 1, len(letters)).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(letters))
    return terms, np.searchsorted(offsets, at, side="right") - 1


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language, source and text -> language, source, term, how often it
    occurs and in how many of these documents."""
    for batch in batches:
        for row, texts in row_slices(batch.column(2)):
            terms, rows = terms_of(texts)
            if not len(terms):
                continue
            words = terms.dictionary_encode()
            size = len(words.dictionary)
            part = batch.slice(row, len(texts.offsets) - 1)
            langs, sources = part.column(0).dictionary_encode(), part.column(1).dictionary_encode()
            kinds = len(sources.dictionary)
            group = langs.indices.to_numpy().astype(np.int64) * kinds + sources.indices.to_numpy()
            in_text, uses = np.unique(rows * size + words.indices.to_numpy(), return_counts=True)
            keys, where = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
            yield pa.record_batch(
                [
                    langs.dictionary.take(pa.array(keys // size // kinds)),
                    sources.dictionary.take(pa.array(keys // size % kinds)),
                    words.dictionary.take(pa.array(keys % size)).cast(pa.string()),
                    np.bincount(where, uses).astype(np.int64),
                    np.bincount(where),
                ],
                names=["lang", "source", "term", "uses", "docs"],
            )


def term_uses(docs: DataFrame, min_docs: int, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Kept terms of every language by source: lang, source, term, uses.

    A language keeps the terms that occur in at least ``min_docs`` of its
    documents. Nulls in any column count as empty texts and names.
    """
    ship_package(docs.sparkSession)
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = named.mapInArrow(_term_counts, "lang string, source string, term string, uses long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return counts.withColumn("in_lang", in_lang).where(F.col("in_lang") >= min_docs).select("lang", "source", "term", "uses")


def _chance(uses: Column) -> Column:
    """Smoothed probability in billionths, from exact whole numbers; zero
    where the language keeps no term."""
    share = (uses.cast("decimal(19,0)") + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)")
    total = (F.col("total") + SMOOTHING * F.col("kept")).cast("decimal(19,0)")
    return F.when(F.col("kept") > 0, 1 + F.call_function("div", share, total)).otherwise(F.lit(0)).cast("long")


def _add_peers(key: tuple, uses: pa.Table, peers: pa.Table) -> pa.Table:
    """Sums of one block of terms for every pair of sources.

    ``uses``: term, peer and chance of every posting of the block; ``peers``:
    number, baseline and terms of every source of the language. Returns
    ``a`` < ``b`` and their sum, all pairs from block 0, else those that meet.
    """
    order = np.argsort(peers["number"].to_numpy())
    base, kept = peers["baseline"].to_numpy()[order], peers["terms"].to_numpy()[0]
    term = np.unique(uses["term"].to_numpy(), return_inverse=True)[1]
    peer, chance = uses["peer"].to_numpy() - 1, uses["chance"].to_numpy()
    # the index ordered by term: the postings first[t] up to first[t + 1] are of term t
    by_term = np.argsort(term, kind="stable")
    first = np.searchsorted(term[by_term], np.arange(term.max() + 2 if len(term) else 1))
    users, values = peer[by_term], chance[by_term]
    by_peer = np.argsort(peer, kind="stable")
    rows = np.searchsorted(peer[by_peer], np.arange(len(base) + 1))
    out = []
    for a in range(len(base)):
        mine = by_peer[rows[a] : rows[a + 1]]
        if not len(mine) and key[1] > 0:
            continue
        apart = np.abs(base - base[a])
        # own terms against every peer's baseline, from sums over the sorted chances
        own = np.sort(chance[mine])
        sums = np.concatenate([[0], np.cumsum(own)])
        below = np.searchsorted(own, base)
        total = base * (2 * below - len(own)) + sums[-1] - 2 * sums[below] - len(own) * apart
        if key[1] == 0:
            total[a + 1 :] += kept * apart[a + 1 :]
        # terms that the peers after this source use too
        sizes = first[term[mine] + 1] - first[term[mine]]
        stops = np.cumsum(sizes)
        place = np.arange(sizes.sum()) + np.repeat(first[term[mine]] - stops + sizes, sizes)
        own_chance = np.repeat(chance[mine], sizes)
        later = users[place] > a
        place, own_chance = place[later], own_chance[later]
        who, theirs = users[place], values[place]
        change = np.abs(own_chance - theirs) - np.abs(own_chance - base[who]) - np.abs(base[a] - theirs) + apart[who]
        np.add.at(total, who, change)
        others = np.flatnonzero(np.arange(len(base)) != a)
        out.append(np.column_stack([np.minimum(a, others) + 1, np.maximum(a, others) + 1, total[others]]))
    found = np.vstack(out) if out else np.empty((0, 3), np.int64)
    return pa.table([pa.array([key[0]] * len(found), pa.string()), *found.T], names=["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, **columns: str) -> DataFrame:
    """Differences between the sources of every language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has a row for every other source of the language (item)
    with the sum of absolute differences. Part ``term`` has the ``top_terms``
    terms that the source uses more than its language as a whole, with the
    surplus. Ranks run from the largest value, ties by item.

    Nulls count as empty texts and names; a source without any kept term
    still has its pairs, and a language without kept terms has zeros. An
    empty table gives an empty result.
    """
    uses = saved(term_uses(docs, min_docs, **columns), "term_uses")
    lang_uses = uses.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"))
    kept = lang_uses.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_uses").alias("lang_total"))
    lang, source = (F.coalesce(F.col(columns.get(f"{n}_col", n)).cast("string"), F.lit("")).alias(n) for n in ("lang", "source"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"), F.count(F.lit(1)).alias("postings"))
    groups = docs.select(lang, source).distinct().join(totals.drop("postings"), ["lang", "source"], "left")
    groups = groups.join(kept, "lang", "left").fillna(0, ["total", "kept", "lang_total"])
    groups = groups.withColumn("peer", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
    size = F.greatest(F.lit(BLOCK_POSTINGS), F.least(F.count(F.lit(1)) * F.count(F.lit(1)), F.lit(MOST_POSTINGS)))
    blocks = totals.groupBy("lang").agg(F.ceil(F.sum("postings") / size).cast("int").alias("blocks"))
    groups = saved(groups.join(blocks, "lang", "left").fillna(1, ["blocks"]), "source_groups")
    postings = uses.join(groups, ["lang", "source"]).withColumn("chance", _chance(F.col("uses")))

    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    in_block = postings.select("lang", block, F.xxhash64("term").alias("term"), "peer", "chance")
    numbers = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    # aliases tell these columns from those of the postings
    peers = groups.select(F.col("lang").alias("lang"), F.col("peer").alias("number"), _chance(F.lit(0)).alias("baseline"), F.col("kept").alias("terms"), numbers)
    sums = in_block.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block")).applyInArrow(
        lambda key, a, b: _add_peers((key[0].as_py(), key[1].as_py()), a, b), "lang string, a long, b long, value long"
    )
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.select("lang", "value", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
    names = groups.select("lang", "source", "peer")
    pairs = both.select("lang", "value", F.col("x.a").alias("peer"), F.col("x.b").alias("other")).join(names, ["lang", "peer"])
    pairs = pairs.join(names.select("lang", F.col("source").alias("item"), F.col("peer").alias("other")), ["lang", "other"])

    whole = postings.join(lang_uses, ["lang", "term"]).withColumn("total", F.col("lang_total"))
    terms = whole.select("lang", "source", F.col("term").alias("item"), (F.col("chance") - _chance(F.col("lang_uses"))).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))
