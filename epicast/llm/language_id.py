"""Language of a text by cross-parsing.

For every language a suffix automaton holds all substrings of a training
text. A new text is parsed against each automaton into the longest phrases
that occur in the training text; the language that needs the fewest phrases
per character wins.

The automata are fitted on a bounded sample: ``PIECES`` pieces of
``PIECE_CHARS`` characters per language. Only that sample travels to the
tasks, which build the automata once per worker.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from epicast.llm.sampling import sampled
from epicast.llm.text_arrays import row_slices
from epicast.session import ship_package

PIECES, PIECE_CHARS = 160, 250
UNKNOWN = "und"
# A text in a known language has phrases of more bytes than this, on average.
PHRASE_BYTES = 1.5

_CHUNK = 256
# ASCII characters other than letters all count as one separator.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[[c for c in range(128) if not chr(c).isalpha()]] = 32


class _Automata:
    """Transition tables of the suffix automata, one per language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        texts = [_FOLDED[np.frombuffer(text.lower().encode(), np.uint8)] for _, text in samples]
        used = np.unique(np.concatenate(texts))
        # symbol 0: padding, 1: a byte that no sample has
        self.symbols = np.ones(256, np.uint8)
        self.symbols[used] = np.arange(2, len(used) + 2)
        self.width = len(used) + 2
        self.tables = [self._table(self.symbols[text].tolist()) for text in texts]

    def _table(self, text: list[int]) -> np.ndarray:
        """Next state by state and symbol; state 1 is the start, 0 is no match."""
        moves, links, lengths = [{}, {}], [0, 0], [0, 0]
        last = 1
        for symbol in text:
            new = len(moves)
            moves.append({})
            links.append(1)
            lengths.append(lengths[last] + 1)
            at = last
            while at and symbol not in moves[at]:
                moves[at][symbol] = new
                at = links[at]
            if at:
                target = moves[at][symbol]
                if lengths[target] == lengths[at] + 1:
                    links[new] = target
                else:
                    copy = len(moves)
                    moves.append(dict(moves[target]))
                    links.append(links[target])
                    lengths.append(lengths[at] + 1)
                    while at and moves[at].get(symbol) == target:
                        moves[at][symbol] = copy
                        at = links[at]
                    links[target] = links[new] = copy
            last = new
        table = np.zeros((len(moves), self.width), np.int32)
        for state, row in enumerate(moves):
            table[state, list(row)] = list(row.values())
        table[:, 0] = 1
        return table.ravel()

    def phrases(self, texts) -> np.ndarray:
        """Number of phrases by row and language.

        Texts are parsed in pieces of equal length side by side, so each row
        has at most one phrase more per piece.
        """
        sizes = np.diff(texts.offsets)
        pieces = -(-sizes // _CHUNK)
        rows = np.repeat(np.arange(len(sizes)), pieces)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = texts.offsets[rows] + within * _CHUNK
        stops = np.minimum(starts + _CHUNK, texts.offsets[rows + 1])
        data = np.append(self.symbols[_FOLDED[texts.data]], np.uint8(0))
        places = starts + np.arange(_CHUNK)[:, None]
        columns = data[np.where(places < stops, places, len(data) - 1)]
        out = np.zeros((len(sizes), len(self.tables)))
        for k, table in enumerate(self.tables):
            again = np.maximum(table[self.width : 2 * self.width], 1)
            state = np.ones(len(rows), np.int32)
            count = np.zeros(len(rows), np.int32)
            for column in columns:
                state = table[state * self.width + column]
                missed = state == 0
                count += missed
                state = np.where(missed, again[column], state)
            out[:, k] = np.bincount(rows, count, len(sizes))
        return out


@lru_cache(maxsize=2)
def _automata(samples: tuple[tuple[str, str], ...]) -> _Automata:
    return _Automata(samples)


def training_samples(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[tuple[str, str], ...]:
    """Training text of every language, from a bounded sample of its rows."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - PIECE_CHARS, F.lit(1))).cast("int") + 1
    pieces = sampled(rows, "id", F.col("lang"), 2 * PIECES).select("group", F.substring("text", start, F.lit(PIECE_CHARS)).alias("piece"))
    found: dict[str, list[str]] = {}
    for row in pieces.distinct().orderBy(F.xxhash64("piece"), "piece").limit(1_000_000 // PIECE_CHARS * 10).collect():
        found.setdefault(row["group"], []).append(row["piece"])
    return tuple((lang, "\n".join(texts[:PIECES])) for lang, texts in sorted(found.items()))


def language_of(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct of ``lang``, ``score`` and ``phrase`` for a text column.

    ``score`` (0 to 1) falls from 1 as other languages need nearly as few
    phrases. A null text, a text without letters, and any text when there are
    no samples get ``und`` with a score of 0. ``phrase`` is the mean length in
    bytes of the phrases that the text shares with its language; it is near 1
    for writing unlike that of any sample, and 0 without a language.
    """

    @arrow_udf("struct<lang:string,score:double,phrase:double>")
    def predict(column: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, score, phrase = np.zeros(len(column), np.int64), np.zeros(len(column)), np.zeros(len(column))
        names = [UNKNOWN]
        if samples and letters.any():
            automata = _automata(samples)
            names = [*automata.languages, UNKNOWN]
            for row, texts in row_slices(pc.utf8_lower(column)):
                phrases = automata.phrases(texts)
                least = phrases.min(axis=1)
                stop = row + len(phrases)
                phrase[row:stop] = np.diff(texts.offsets) / np.maximum(least, 1)
                best[row:stop] = phrases.argmin(axis=1)
                score[row:stop] = 1 / np.exp2(np.maximum(least[:, None] - phrases, -1000)).sum(axis=1)
            best[~letters], score[~letters], phrase[~letters] = len(names) - 1, 0, 0
        lang = pa.array(names).take(pa.array(best))
        return pa.StructArray.from_arrays([lang, pa.array(score), pa.array(phrase)], ["lang", "score", "phrase"])

    return predict(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Id, predicted language and score of every row of ``docs``.

    Learns from ``labelled`` only. Repeated rows and rows without an id are
    predicted like others; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    samples = training_samples(labelled, id_col, text_col, lang_col)
    found = docs.select(F.col(id_col), language_of(F.col(text_col), samples).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def in_known_language(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in a language of ``labelled``, with
    all columns.

    Texts without letters go, and so do those that share only single
    characters with the samples of every language, as texts in another script
    do. Without labelled rows every text with letters counts as known.
    """
    ship_package(docs.sparkSession)
    samples = training_samples(labelled, id_col, text_col, lang_col)
    if not samples:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    # a single use of the function's result, which a filter would else compute twice
    return docs.where(language_of(F.col(text_col), samples)["phrase"] > PHRASE_BYTES)
