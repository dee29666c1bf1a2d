"""Personal data in texts: patterns, checksums and context.

Patterns propose spans, value checks confirm them (address ranges, digit
counts, the Luhn sum of card numbers, the mod-97 sum of account numbers), and
words just before or after a span raise its score. All of it is column
expressions.

Splitting a text at a pattern gives the pieces between its matches, so the
running length of pieces and matches gives every position. It is summed over
blocks of pieces first and then within each block, since a fold that appends to
an array copies it every time. The
patterns never give characters back (``++``), which keeps them linear and
free of recursion on very long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """A kind of personal data: ``needs`` is a character class without which a
    text has none, ``context`` the words that make a span likelier."""

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _account_sum(match: Column) -> Column:
    """Remainder by 97 of an account number, letters read as 10 to 35, after
    its first four characters have moved to the end."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    return F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda acc, c: F.when(c == "", acc)
        .when(c.between("0", "9"), (acc * 10 + F.ascii(c) - 48) % 97)
        .otherwise((acc * 100 + F.ascii(c) - 55) % 97),
    )


_LOCAL = "[A-Za-z0-9._%+-]"
# Length of an account number by the countries that use it.
_ACCOUNT_CHARS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{chars - 4}}}+" for chars, codes in _ACCOUNT_CHARS.items())
# codes without a known length may have any
_ACCOUNT += rf"|(?!{'|'.join(_ACCOUNT_CHARS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
KINDS = [
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "address|host|server|ip"),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m)), 0.8, "card|credit|visa|pay"),
    Kind("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), 0.7, "phone|tel|call|fax|mobile"),
    Kind("iban", "[A-Z]", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", lambda m: _account_sum(m) == 1, 0.9, "iban|account|bank"),
]
BASE_KINDS = [kind.name for kind in KINDS[:4]]
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.1
# Matches of one block.
_BLOCK = 32

_SPAN = "array<struct<start:long,rank:int,stop:long,kind:string,score:double>>"


def _pieces(text: Column, kind: Kind) -> Column:
    """Matches of a pattern, each with the text before it; the last piece has no match."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.zip_with(F.split(text, kind.pattern, -1), found, lambda before, match: F.struct(before.alias("before"), match.alias("match")))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order; code points, end exclusive."""
    words = rf"(?i)\b(?:{kind.context})\b"

    def span(piece: Column, after: Column, at: Column) -> Column:
        start = at + F.length(piece["before"])
        near = F.substring(piece["before"], -CONTEXT_CHARS, CONTEXT_CHARS).rlike(words) | F.substring(after["before"], 1, CONTEXT_CHARS).rlike(words)
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        stop = start + F.length(piece["match"])
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind.name).alias("kind"), score.alias("score"))
        return F.when(kind.valid(piece["match"]), found)

    def size(piece: Column) -> Column:
        return (F.length(piece["before"]) + F.length(piece["match"])).cast("long")

    def running(sizes: Column) -> Column:
        """Sum of the sizes before each place."""
        first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("all"))
        return F.aggregate(sizes, first, lambda acc, n: F.struct((acc["at"] + n).alias("at"), F.concat(acc["all"], F.array(acc["at"])).alias("all")), lambda acc: acc["all"])

    def located(pieces: Column) -> Column:
        # the last piece has no match and only ends the one before
        starts = F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(_BLOCK))
        blocks = F.transform(starts, lambda start: F.slice(pieces, start, F.least(F.lit(_BLOCK + 1), F.size(pieces) - start + 1)))

        def in_blocks(blocks: Column) -> Column:
            sizes = F.transform(blocks, lambda block: F.aggregate(F.slice(block, 1, F.size(block) - 1), F.lit(0).cast("long"), lambda acc, piece: acc + size(piece)))
            return _bound(running(sizes), lambda before: F.flatten(F.transform(blocks, lambda block, k: in_block(block, before[k]))))

        return _bound(blocks, in_blocks)

    def in_block(block: Column, at: Column) -> Column:
        matched = F.slice(block, 1, F.size(block) - 1)
        places = running(F.transform(matched, size))
        return _bound(places, lambda before: F.array_compact(F.transform(matched, lambda piece, i: span(piece, block[i + 1], at + before[i]))))

    empty = F.array().cast(_SPAN)
    found = _bound(_pieces(text, kind), lambda pieces: F.when(F.size(pieces) > 1, located(pieces)).otherwise(empty))
    return F.when(text.rlike(kind.needs), found).otherwise(empty)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns ``id_col`` and ``entities``, an array of ``start``, ``rank`` (of
    the kind), ``stop``, ``kind`` and ``score``, in order of ``start`` and
    rank. A null text has none, like an empty one. Spans of different kinds
    may overlap. Repeated rows each get their own result.
    """
    # one column for each kind first: every pattern then runs once per text
    found = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = found.select(id_col, *[_spans(F.col("text"), rank, kind).alias(f"spans_{kind.name}") for rank, kind in enumerate(KINDS)])
    return found.select(id_col, F.sort_array(F.concat(*[f"spans_{kind.name}" for kind in KINDS])).alias("entities"))


def _without(text: Column, kind: Kind) -> Column:
    """A text in which the kind's name stands for each of its spans."""

    def shown(piece: Column) -> Column:
        hidden = F.when(piece["match"].isNotNull() & kind.valid(piece["match"]), F.lit(f"<{kind.name}>")).otherwise(piece["match"])
        return F.concat(piece["before"], F.coalesce(hidden, F.lit("")))

    return F.when(text.rlike(kind.needs), F.array_join(F.transform(_pieces(text, kind), shown), "")).otherwise(text)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every confirmed span replaced by its kind, as in ``<email>``.

    Kinds are replaced one after another, so overlapping spans are all gone.
    Null stays null; other columns are unchanged.
    """
    for kind in KINDS:
        docs = docs.withColumn(text_col, _without(F.col(text_col), kind))
    return docs
