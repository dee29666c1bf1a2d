"""Named end-to-end jobs.

Each job is a function ``(spark, data_dir) -> DataFrame`` over a folder
holding the landed tables (``notifications``, ``locations``,
``weather_responses``, ``forecast_runs``). Jobs whose result can be stated
as plain SQL ship that statement beside their code (``*.sql`` in this
folder), written for DuckDB over views of the same names; the test suite
compares both.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """SQL text that states what job ``name`` returns."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
