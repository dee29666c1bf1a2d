"""Intermediate results written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epicast.sources.sinks import work_dir, write_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    Later steps then start from the files: nothing behind them is computed
    twice, and a lost executor costs only the tasks it was running.
    """
    path = f"{work_dir(df.sparkSession, 'steps')}/{name}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
