"""Sinks and the shared working folder.

Jobs that materialise a table (feature tables, forecasts, the regional
extract) write under the cluster's shared checkpoint folder, the one named
by ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a job
never overwrites or deletes anything it did not create itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _checkpoint_base(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    base = _checkpoint_base(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/epicast/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``df`` as Parquet; by default refuses to replace an existing table."""
    df.write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    mode: str = "errorifexists",
    max_records_per_file: int = 5_000_000,
) -> None:
    """Writes ``df`` partitioned by ``partition_cols``.

    With ``mode="overwrite"`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite), so rewriting one source year
    leaves the other years untouched. Rows are not shuffled by partition
    value, which would put a whole hot year into one task, but by all their
    values into parts of like size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``):
    each task sorts its own rows by the partition columns, and a few small
    compressed files would otherwise give it millions of rows to sort. It
    writes at most one file per value it holds, split at
    ``max_records_per_file`` rows.
    """
    (
        df.withColumn("__spread", F.xxhash64(*df.columns))
        .hint("rebalance", "__spread")
        .drop("__spread")
        .sortWithinPartitions(*partition_cols)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_cols)
        .parquet(path)
    )
