"""Column expressions shared by the operators; all run inside the JVM."""

from epicast.functions.keys import clean_key, WHITESPACE_CLASS
from epicast.functions.dates import (
    parse_event_day,
    parse_event_day_strict,
    week_ending,
    epoch_to_utc_date,
    iso_week,
    cyclic_week,
)
from epicast.functions.numeric import clip_nonnegative, nan_to_null

__all__ = [
    "clean_key",
    "WHITESPACE_CLASS",
    "parse_event_day",
    "parse_event_day_strict",
    "week_ending",
    "epoch_to_utc_date",
    "iso_week",
    "cyclic_week",
    "clip_nonnegative",
    "nan_to_null",
]
