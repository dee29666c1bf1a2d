"""Column functions on small hand-made rows (edge cases of keys and dates)."""

from __future__ import annotations

import datetime as dt

import pytest

from epicast.functions import (
    clean_key,
    epoch_to_utc_date,
    iso_week,
    parse_event_day,
    parse_event_day_strict,
    week_ending,
)
from epicast.functions.labels import day_month_year, dotted_thousands, month_abbrev, one_decimal
from epicast.functions.numeric import clip_nonnegative


def test_clean_key_strips_unicode_whitespace_only(spark):
    raw = ["260001", " 260001\t", " 260001 ", "2600017", "260001.0", "nan", None, " 26 0001 "]
    df = spark.createDataFrame([(r,) for r in raw], "k STRING")
    got = [r[0] for r in df.select(clean_key("k")).collect()]
    assert got == ["260001", "260001", "260001", "2600017", "260001.0", "nan", None, "26 0001"]
    assert got == [None if r is None else r.strip() for r in raw]


def test_clean_key_equals_python_strip_on_random_text(spark):
    import random

    from epicast.functions.keys import WHITESPACE_CHARS

    rng = random.Random(7)
    alphabet = WHITESPACE_CHARS + "0123456789.an\u200b\ufeff"
    raw = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(400)]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "i INT, k STRING")
    got = [r[0] for r in df.orderBy("i").select(clean_key("k")).collect()]
    assert got == [r.strip() for r in raw]


def test_parse_event_day_is_strict(spark):
    raw = ["2024-01-05", "20240105", "", "2024-02-30", "0202-01-01", "2024-13-01", "2024-01-05 10:00:00", None, "2261-12-31", "1677-12-31"]
    df = spark.createDataFrame([(r,) for r in raw], "d STRING")
    got = [r[0] for r in df.select(parse_event_day("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None, None, dt.date(2261, 12, 31), None]


def test_strict_parse_keeps_blanks_missing_and_fails_on_bad_text(spark):
    good = spark.createDataFrame([("2024-01-05",), ("20240106",), ("",), ("  ",), (None,)], "d STRING")
    got = [r[0] for r in good.select(parse_event_day_strict("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 6), None, None, None]
    bad = spark.createDataFrame([("2024-01-05",), ("05/01/2024",)], "d STRING")
    with pytest.raises(Exception, match="invalid event date"):
        bad.select(parse_event_day_strict("d")).collect()


def test_week_ending_is_sunday_on_or_after(spark):
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8)]
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    got = [r[0] for r in df.select(week_ending("d")).collect()]
    assert got == [dt.date(2023, 12, 31), dt.date(2024, 1, 7), dt.date(2024, 1, 7), dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_iso_week_numbers(spark):
    days = [dt.date(2021, 1, 3), dt.date(2023, 1, 1), dt.date(2025, 1, 5)]
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    assert [r[0] for r in df.select(iso_week("d")).collect()] == [53, 52, 1]


def test_epoch_to_date_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "America/Sao_Paulo", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(1704078000 + i * 86400,) for i in range(3)], "t LONG")
            got = [r[0] for r in df.select(epoch_to_utc_date("t")).collect()]
            assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_clip_nonnegative(spark):
    df = spark.createDataFrame([(-1.5,), (2.25,), (float("nan"),), (0.0,)], "x DOUBLE")
    assert [r[0] for r in df.select(clip_nonnegative("x")).collect()] == [0.0, 2.25, 0.0, 0.0]


def test_labels(spark):
    df = spark.createDataFrame(
        [(12345, dt.date(2024, 3, 5), 0.35, 3), (999, dt.date(2024, 12, 1), 0.25, 12), (None, None, None, None)],
        "n LONG, d DATE, m DOUBLE, mo INT",
    )
    rows = df.select(
        dotted_thousands("n"), day_month_year("d"), one_decimal("m"), month_abbrev("mo")
    ).collect()
    assert tuple(rows[0]) == ("12.345", "05/03/2024", "0.3", "Mar")
    assert tuple(rows[1]) == ("999", "01/12/2024", "0.2", "Dez")
    assert tuple(rows[2]) == (None, None, None, None)
