"""Place-key normalisation.

Landed extracts spell the same place code with stray padding: spaces, tabs
and no-break spaces around the digits. A clean key is the raw text with
leading and trailing whitespace removed and nothing else changed, so a
seven-digit spelling, float text such as ``612345.0`` or the text ``nan``
stay as they are and match no place. Spark's one-argument ``trim`` removes
only the space character, so the whitespace set is spelled out here and
trimmed with ``btrim`` (a character-set trim, no regular expression).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters plus the ASCII file/group/record/unit
# separators: the set Python's str.strip() removes.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class (Java and RE2 syntax).
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE_CHARS) + "]"

def clean_key(col: Column | str) -> Column:
    """Raw key text without leading and trailing whitespace; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c.cast("string"), F.lit(WHITESPACE_CHARS))
