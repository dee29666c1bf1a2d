"""Named settings of the surveillance jobs.

These are the parameters the standard jobs run with: the watched district,
the disease, the history years and the cutoffs of the backtests. Every
operator takes them as arguments; the plans pass these values.
"""

from __future__ import annotations

import datetime as dt

DISEASE = "DENG"
WATCHED_DISTRICT = "DS07"
HISTORY_YEARS = [2019, 2020, 2021, 2022, 2023]
ACTUALS_YEAR = 2024

HOLDOUT_CUTOFF = dt.date(2023, 1, 1)
GAP_SKIP_START = dt.date(2022, 1, 1)
TEST_END = dt.date(2024, 1, 1)
FORECAST_CUTOFF = dt.date(2024, 1, 1)
FORECAST_ORIGIN = dt.date(2023, 12, 31)
WEATHER_START = dt.date(2019, 1, 1)
WEATHER_END = dt.date(2024, 12, 31)

# Outbreak warning: the year watched and the years that give its normal range.
CHANNEL_YEAR = 2024
CHANNEL_HISTORY = [2019, 2020, 2021, 2022, 2023]
# Nowcast: the last day whose reports are in, the weeks estimated, and the
# year whose reports show how fast they arrive.
NOWCAST_DAY = dt.date(2024, 6, 30)
NOWCAST_WEEKS = 8
NOWCAST_DELAY_YEAR = 2023

# Bulletin: its first and last week.
BULLETIN_WEEKS = (dt.date(2024, 1, 7), dt.date(2024, 12, 29))
# Places this close to each other belong to one outbreak.
OUTBREAK_KM = 25.0
# Leading places: the weeks compared and the longest lead.
LEADING_WEEKS = (dt.date(2019, 1, 6), dt.date(2024, 12, 29))
MAX_LEAD = 8
# A missing weather value may come from a place this far away.
WEATHER_REACH_KM = 100.0

# Recursive backtest: the last known week of each trial and the weeks forecast.
BACKTEST_ORIGINS = [dt.date(2023, 1, 1), dt.date(2023, 4, 2), dt.date(2023, 7, 2), dt.date(2023, 10, 1)]
BACKTEST_HORIZON = 13

HORIZON = 53
SEED_WEEKS = 8

CASE_LAGS_HISTORY = [1, 2, 3, 4, 8]
CASE_LAGS_WEATHER = [1, 2, 4, 8]
WEATHER_LAGS = [2, 3, 4, 8]
MAX_RAIN_LAG = 12
LAGGED_MEASURES = ["rain_mm", "temp_mean", "humidity"]
TRAILING_WINDOWS = [4, 8]
MEASURES = ["temp_max", "temp_min", "temp_mean", "rain_mm", "humidity"]

# Boosted-tree presets: history-only (early stopped) and weather-aware.
HISTORY_MODEL = dict(max_trees=1000, step_size=0.01, max_depth=5, patience=50, seed=42)
WEATHER_MODEL = dict(
    max_trees=1000, step_size=0.01, max_depth=6, seed=42, row_fraction=0.8, feature_fraction=0.8
)
