"""Small made-up texts and plain versions of the word rules."""

from __future__ import annotations

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, score double"
# Blank, null and very long texts that every operator has to take.
ODD = [None, "", " \n\t ", "one", "One two", "x" * 9000, "word " * 6000, "ünï cödé 😀"]


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def invented(seed: int, size: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(size))


def rows(texts: list[str | None], **values) -> list[tuple]:
    """Rows with a repeated id, a row without id, and columns beside the text."""
    out = [(i, t, values.get("lang"), f"s{i % 3}" if i % 4 else None, 0.5) for i, t in enumerate(texts)]
    return out + [out[-1], (None, "a text that has no number of its own", None, None, None)]
