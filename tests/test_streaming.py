"""Streaming jobs equal their batch versions and survive restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from epicast import config as C
from epicast.operators.cleaning import region_rows
from epicast.operators.weather import daily_weather
from epicast.sources.schemas import NOTIFICATION_COLUMNS
from epicast.sources.tables import read_locations, read_notifications, read_weather_responses
from epicast.streaming import jobs as S
from epicast.streaming.sources import UpsertLog


def _land(df, folder, parts):
    """Splits ``df`` into ``parts`` landing files and returns their folders."""
    out = []
    pieces = df.withColumn("__part", F.abs(F.hash(*df.columns)) % parts)
    for i in range(parts):
        path = os.path.join(folder, f"batch{i}")
        pieces.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_incremental_extract_restart_no_loss_no_duplicates(spark, small_dir, scratch_dir):
    locations = read_locations(spark, small_dir)
    notes = read_notifications(spark, small_dir)
    staging = os.path.join(scratch_dir, "staging")
    parts = _land(notes, staging, 4)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for i, p in enumerate(parts):
        os.rename(p, os.path.join(landing, f"batch{i}"))
        S.start_regional_extract(spark, landing, locations, table, ckpt, max_files_per_trigger=1).awaitTermination()
        if i == 1:
            # A second run with nothing new lands nothing twice.
            S.start_regional_extract(spark, landing, locations, table, ckpt).awaitTermination()
    got = _bag(S.read_regional_table(spark, table))
    batch = region_rows(notes, locations, C.WATCHED_DISTRICT, C.DISEASE, None)
    want = _bag(batch.withColumn("location", F.col("clean_location")).select(*NOTIFICATION_COLUMNS))
    assert got == want


def test_weekly_counts_stream_restart_counts_once(spark, small_dir, scratch_dir):
    locations = read_locations(spark, small_dir)
    notes = read_notifications(spark, small_dir)
    parts = _land(notes, os.path.join(scratch_dir, "staging"), 3)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for i, p in enumerate(parts):
        os.rename(p, os.path.join(landing, f"batch{i}"))
        S.start_weekly_counts(spark, landing, locations, table, ckpt).awaitTermination()
    streamed = _bag(S.read_weekly_counts(spark, table))
    from epicast.plans.streams import stream_weekly_counts

    once = _bag(stream_weekly_counts(spark, small_dir))
    assert streamed == once
    assert sum(r[2] for r in streamed if r[0] is None) == sum(r[2] for r in streamed if r[0] is not None)


def test_daily_weather_stream_order_free(spark, small_dir, scratch_dir):
    responses = read_weather_responses(spark, small_dir)
    locations = read_locations(spark, small_dir)
    newest_first = responses.orderBy(F.desc("fetched_at"))
    parts = _land(newest_first, os.path.join(scratch_dir, "staging"), 3)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for i, p in enumerate(parts):
        os.rename(p, os.path.join(landing, f"batch{i}"))
        S.start_daily_weather(spark, landing, table, ckpt).awaitTermination()
    got = _bag(S.read_daily_weather(spark, table, locations))
    want = _bag(daily_weather(responses, locations))
    assert len(got) == len(want)
    assert got == want


def test_counts_survive_restarts_across_snapshots(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(UpsertLog.__init__, "__defaults__", (2,))
    locations = read_locations(spark, small_dir)
    parts = _land(read_notifications(spark, small_dir), os.path.join(scratch_dir, "staging"), 5)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for i, p in enumerate(parts):
        os.rename(p, os.path.join(landing, f"batch{i}"))
        S.start_weekly_counts(spark, landing, locations, table, ckpt, max_files_per_trigger=1).awaitTermination()
    from epicast.plans.streams import stream_weekly_counts

    assert _bag(S.read_weekly_counts(spark, table)) == _bag(stream_weekly_counts(spark, small_dir))
    assert sorted(os.listdir(f"{table}/snapshots")) == ["0", "1"]
    read = S.read_weekly_counts(spark, table).inputFiles()
    assert read and all("/snapshots/1/" in f or "/segments/2/" in f for f in read)


def test_upsert_log_ignores_broken_snapshots_and_replays(spark, scratch_dir):
    log = UpsertLog(os.path.join(scratch_dir, "log"), ["k"], segment_batches=3)
    ddl = "k INT, v STRING"
    schema = spark.createDataFrame([], ddl).schema
    assert log.read(spark, schema).count() == 0
    want = {}
    for batch in range(8):
        rows = {batch % 4: f"b{batch}", 100 + batch: "once"}
        want |= rows
        if batch == 3:
            # a run that failed while it wrote a snapshot
            os.makedirs(f"{log.path}/snapshots/0/0000")
        for _ in range(2 if batch in (2, 3, 6) else 1):
            log.write_batch(spark.createDataFrame(list(rows.items()), ddl), batch)
        assert dict(map(tuple, log.read(spark, schema).collect())) == want
    assert sorted(os.listdir(f"{log.path}/snapshots")) == ["0", "1"]
