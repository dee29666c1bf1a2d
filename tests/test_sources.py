"""Reading drifting and broken extract files, and partition rewrites."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from epicast.plans.extracts import read_regional_extract, write_regional_extract
from epicast.sources.extracts import read_extracts
from epicast.sources.schemas import NOTIFICATION_COLUMNS


def _row(no, year, loc):
    return (no, "DENG", year, f"{year}-03-01", f"{year}09", f"{year}-02-27", loc, "F", 30, "10", dt.datetime(year, 3, 5), None)


DDL = (
    "notif_no BIGINT, disease STRING, year INT, event_date STRING, epi_week STRING, onset_date STRING, "
    "location {loc}, sex STRING, age_years INT, final_class STRING, received_at TIMESTAMP_NTZ, notes STRING"
)


def _write(spark, rows, path, loc_type="STRING", extra=False, drop_key=False):
    df = spark.createDataFrame(rows, DDL.format(loc=loc_type))
    if extra:
        df = df.withColumn("extra_col", F.lit("x"))
    if drop_key:
        df = df.drop("location")
    df.coalesce(1).write.parquet(path)


def test_integer_key_file_is_kept_as_text(spark, scratch_dir):
    _write(spark, [_row(1, 2019, "260001")], os.path.join(scratch_dir, "y2019"))
    _write(spark, [(2, "DENG", 2020, "2020-03-01", "202009", "2020-02-27", 260001, "M", 3, "5", dt.datetime(2020, 3, 5), None)],
           os.path.join(scratch_dir, "y2020"), loc_type="BIGINT")
    out = read_extracts(spark, scratch_dir, "DENG", [2019, 2020]).collect()
    assert sorted((r.notif_no, r.location) for r in out) == [(1, "260001"), (2, "260001")]
    assert read_extracts(spark, scratch_dir).columns == NOTIFICATION_COLUMNS


def test_tolerant_mode_skips_broken_and_keyless_files(spark, scratch_dir):
    _write(spark, [_row(1, 2019, "260001")], os.path.join(scratch_dir, "good"))
    _write(spark, [_row(2, 2019, "260001")], os.path.join(scratch_dir, "extra"), extra=True)
    _write(spark, [_row(3, 2019, "260001")], os.path.join(scratch_dir, "nokey"), drop_key=True)
    os.makedirs(os.path.join(scratch_dir, "broken"))
    with open(os.path.join(scratch_dir, "broken", "part-0.parquet"), "wb") as fh:
        fh.write(b"made-up bytes for the test; not a parquet file")
    tolerant = read_extracts(spark, scratch_dir, "DENG", [2019], tolerant=True).collect()
    assert sorted(r.notif_no for r in tolerant) == [1, 2]
    with pytest.raises(Exception):
        read_extracts(spark, scratch_dir, "DENG", [2019]).collect()


def test_missing_year_and_empty_folder(spark, scratch_dir):
    _write(spark, [_row(1, 2019, "260001")], os.path.join(scratch_dir, "y2019"))
    assert read_extracts(spark, scratch_dir, "DENG", [2019, 2021]).count() == 1
    empty = read_extracts(spark, os.path.join(scratch_dir, "none"), "DENG", [2019])
    assert empty.count() == 0 and empty.columns == NOTIFICATION_COLUMNS


def test_rewriting_one_year_keeps_the_others(spark, scratch_dir):
    table = os.path.join(scratch_dir, "regional")
    rows = [_row(1, 2019, "260001"), _row(2, 2020, "260001"), _row(3, 2021, "260001")]
    df = spark.createDataFrame(rows, DDL.format(loc="STRING"))
    write_regional_extract(df, table)
    write_regional_extract(spark.createDataFrame([_row(9, 2020, "260002")], DDL.format(loc="STRING")), table)
    back = read_regional_extract(spark, table).collect()
    assert sorted((r.year, r.notif_no) for r in back) == [(2019, 1), (2020, 9), (2021, 3)]
    assert read_regional_extract(spark, table).columns == NOTIFICATION_COLUMNS


def test_partitioned_folders_read_like_one_file(spark, small_dir, scratch_dir):
    from epicast.sources.extracts import read_extracts
    from epicast.sources.schemas import NOTIFICATION_SCHEMA
    from epicast.streaming.sources import landing_stream

    landed = spark.read.schema(NOTIFICATION_SCHEMA).parquet(f"{small_dir}/notifications.parquet")
    folders = f"{scratch_dir}/landing"
    landed.write.partitionBy("disease", "year").parquet(folders)
    one = read_extracts(spark, f"{small_dir}/notifications.parquet", "DENG", [2020, 2021])
    many = read_extracts(spark, folders, "DENG", [2020, 2021])
    assert many.columns == one.columns and one.count() > 0
    assert many.exceptAll(one).count() == 0 and one.exceptAll(many).count() == 0
    stream = landing_stream(spark, folders, NOTIFICATION_SCHEMA)
    query = stream.writeStream.format("memory").queryName("landed_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.table("landed_rows").groupBy("disease", "year").count()
    assert got.exceptAll(landed.groupBy("disease", "year").count()).count() == 0
    assert spark.table("landed_rows").count() == landed.count()


def test_disease_codes_keep_leading_zeros(spark, scratch_dir):
    from epicast.plans.extracts import read_regional_extract
    from epicast.sources.schemas import NOTIFICATION_SCHEMA

    row = {"notif_no": 1, "disease": "0123", "year": 2020}
    rows = spark.createDataFrame([tuple(row.get(c) for c in NOTIFICATION_SCHEMA.fieldNames())], NOTIFICATION_SCHEMA)
    rows.write.partitionBy("disease", "year").parquet(f"{scratch_dir}/kept")
    assert read_regional_extract(spark, f"{scratch_dir}/kept").first().disease == "0123"


def test_an_empty_selection_has_no_reports(spark):
    from epicast.operators.resample import series_summary

    events = spark.createDataFrame([], "event_day date")
    assert series_summary(events, []).first().total_reports == 0


def test_partitioned_writes_sort_bounded_parts(spark, scratch_dir):
    from epicast.sources.sinks import write_partitioned

    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    table = spark.range(0, 160_000, 1, 1).selectExpr("id", "sha2(string(id), 256) AS text", "1 AS year")
    spark.conf.set(name, "1MB")
    try:
        write_partitioned(table, f"{scratch_dir}/t", ["year"])
    finally:
        spark.conf.unset(name)
    back = spark.read.parquet(f"{scratch_dir}/t")
    # one input task held all rows; each output task has a part of them
    assert len(back.inputFiles()) > 3
    assert back.count() == 160_000 and back.exceptAll(table.select(back.columns)).count() == 0
