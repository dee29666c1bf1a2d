"""Every job that ships a SQL statement returns what the statement returns.

Both sides run over the same table folder: the job on Spark, the statement
on DuckDB. Rows are compared as bags after rounding doubles.
"""

from __future__ import annotations

import pytest

from epicast.plans import reference_sql, reference_sql_names
from tests.compare import assert_same
from tests.jobs import job

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_small(spark, small_dir, name):
    assert_same(job(name)(spark, small_dir), small_dir, reference_sql(name))


ODD = [
    "region_summary", "weekly_counts", "series_kpis", "surveillance_summary", "report_labels",
    "clean_notifications", "key_spellings", "date_quality", "sample_keys", "extract_diagnosis",
    "features_history", "features_history_by_location", "daily_weather", "weekly_weather",
    "features_weather", "weather_gaps", "latest_forecasts", "impact_gap", "error_metrics",
    "forecast_leaderboard", "forecast_fixed_scorer", "forecast_exog_fixed_scorer",
    "seasonal_naive_forecast", "stream_weekly_counts", "endemic_channel", "nowcast_weekly_cases",
    "weather_rain_correlation", "weekly_bulletin", "forecast_intervals",
]
