"""Date parsing and the weekly calendar.

A week runs Monday to Sunday and is labelled by its Sunday. Event dates land
as raw text; a valid event day is text that is exactly ``yyyy-MM-dd`` or
``yyyyMMdd``, names a real calendar date, and has a year from 1678 to 2261
(the span a nanosecond timestamp can hold, so the weekly series never
stretches over centuries because of a typo such as ``0202``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_VALID_YEAR = 1678
MAX_VALID_YEAR = 2261

# Divisor of the cyclic week encoding; always 53, also in 52-week years.
WEEKS_PER_CYCLE = 53


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_day(text: Column | str) -> Column:
    """DATE for strict ``yyyy-MM-dd`` / ``yyyyMMdd`` text, else null."""
    t = _col(text)
    # the year is compared as text, since every use of the parsed day parses again
    in_years = F.substring(t, 1, 4).between(str(MIN_VALID_YEAR), str(MAX_VALID_YEAR))
    iso = t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & in_years
    compact = t.rlike("^[0-9]{8}$") & in_years
    return F.when(iso, F.try_to_date(t, "yyyy-MM-dd")).when(compact, F.try_to_date(t, "yyyyMMdd"))


def parse_event_day_strict(text: Column | str) -> Column:
    """Like ``parse_event_day``, but non-empty text that is not a valid event
    day fails the query instead of becoming null; null or blank text is
    missing. For extracts whose dates must all be good."""
    t = _col(text)
    day = parse_event_day(t)
    blank = t.isNull() | (F.trim(t) == F.lit(""))
    return F.when(blank, F.lit(None).cast("date")).when(day.isNotNull(), day).otherwise(
        F.raise_error(F.concat(F.lit("invalid event date: "), t)).cast("date")
    )


def week_ending(day: Column | str) -> Column:
    """The Sunday on or after a date (the label of its Monday-to-Sunday week)."""
    return F.next_day(F.date_sub(_col(day), 1), "Sun")


def epoch_to_utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    secs = _col(epoch_seconds).cast("long")
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def iso_week(day: Column | str) -> Column:
    """ISO-8601 week number (1 to 53)."""
    return F.weekofyear(_col(day))


def cyclic_week(week_number: Column | str) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*week/53."""
    angle = F.lit(2.0 * math.pi) * _col(week_number).cast("double") / F.lit(float(WEEKS_PER_CYCLE))
    return F.sin(angle), F.cos(angle)
