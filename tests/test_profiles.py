"""Profiles of the extracts that have no SQL statement."""

from __future__ import annotations

import duckdb

from epicast.plans.extracts import raw_key_cardinality


def test_approx_key_cardinality_within_five_percent(spark, mid_dir):
    got = {(r.disease, r.year): (r.rows, r.approx_keys) for r in raw_key_cardinality(spark, mid_dir).collect()}
    con = duckdb.connect()
    exact = con.execute(
        f"SELECT disease, year, count(*), count(DISTINCT location) FROM read_parquet('{mid_dir}/notifications.parquet') GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(got)
    for disease, year, rows, distinct in exact:
        n, approx = got[(disease, year)]
        assert n == rows
        assert abs(approx - distinct) <= 0.05 * distinct
