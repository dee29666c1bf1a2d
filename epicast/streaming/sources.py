"""File-stream sources and an idempotent upsert sink."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _has_value_folders(spark: SparkSession, path: str) -> bool:
    """Whether the folder is partitioned, as in ``year=2021``."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return any(s.isDirectory() and "=" in s.getPath().getName() for s in fs.listStatus(p))


def landing_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the Parquet files landing in ``path``.

    ``path`` is a landing folder; a single landed file is streamed from its
    folder with a filter on its name. Columns that the folders of a
    partitioned table give are read as such; other folders are searched at any
    depth. At most ``max_files_per_trigger`` files enter one micro-batch
    (default: four for each task that the cluster runs at once, 64 at least),
    so a backlog is worked off in bounded steps.
    """
    max_files_per_trigger = max_files_per_trigger or max(64, 4 * spark.sparkContext.defaultParallelism)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        if _has_value_folders(spark, path):
            return reader.parquet(path)
        return reader.option("recursiveFileLookup", "true").parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none where it does not exist."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


class UpsertLog:
    """A table of keyed rows maintained by micro-batches.

    Every micro-batch writes its changed rows into its own ``batch_id``
    partition (a replayed batch overwrites that partition, so replays add
    nothing). The current table is, per key, the row of the latest batch.

    Batches lie in segments of ``segment_batches``. The first batch after a
    segment writes a snapshot of the table up to there, and readers open the
    latest snapshot and the segments after it, however long the stream has
    run. A snapshot is a new folder that counts once it is complete, so a run
    that fails while writing one leaves nothing to repair. Segments before
    the latest snapshot are never read again and may be archived.
    """

    def __init__(self, path: str, keys: list[str], segment_batches: int = 200):
        self.path = path.rstrip("/")
        self.keys = keys
        self.segment_batches = segment_batches

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        segment = int(batch_id) // self.segment_batches
        spark = batch.sparkSession
        if segment and self._snapshot(spark, segment)[0] < segment - 1:
            until = self._read(spark, batch.schema, segment)
            until.write.parquet(f"{self.path}/snapshots/{segment - 1}/{uuid.uuid4().hex}")
        (
            batch.withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.path}/segments/{segment}")
        )

    def _snapshot(self, spark: SparkSession, before: int | None) -> tuple[int, str | None]:
        """Last segment of the latest complete snapshot (-1: none) and its folder."""
        found = sorted((int(name) for name in _folders(spark, f"{self.path}/snapshots")), reverse=True)
        for segment in found:
            if before is None or segment < before:
                for name in sorted(_folders(spark, f"{self.path}/snapshots/{segment}")):
                    folder = f"{self.path}/snapshots/{segment}/{name}"
                    if _exists(spark, f"{folder}/_SUCCESS"):
                        return segment, folder
        return -1, None

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The current table; empty before the first batch."""
        return self._read(spark, schema, None)

    def _read(self, spark: SparkSession, schema: T.StructType, before: int | None) -> DataFrame:
        """The table as it was before a segment (None: as it is)."""
        last, folder = self._snapshot(spark, before)
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        log = spark.createDataFrame([], full)
        if folder:
            log = spark.read.schema(schema).parquet(folder).withColumn("batch_id", F.lit(-1).cast("long"))
        for segment in sorted(int(name) for name in _folders(spark, f"{self.path}/segments")):
            if segment > last and (before is None or segment < before):
                log = log.unionByName(spark.read.schema(full).parquet(f"{self.path}/segments/{segment}"))
        cols = [c for c in schema.fieldNames() if c not in self.keys]
        latest = F.max(F.struct("batch_id", *cols)).alias("w")
        return log.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"w.{c}").alias(c) for c in cols]).select(
            *schema.fieldNames()
        )
