"""DuckDB SQL for the arrivals models' holdout and backtest days, with actual and baseline values."""

from wardcast.jobs.history_sql import ENRICHED_SERIES
from wardcast.plans import datasets_sql as shared
from wardcast.plans.features_sql import VOLUME_FEATURE_MATRIX

HELD_OUT_DAYS = f"""
WITH complete AS (
    SELECT site_id, day, chegadas AS actual, lag(chegadas, 7) OVER w AS baseline
    FROM ({ENRICHED_SERIES}) WINDOW w AS (PARTITION BY site_id ORDER BY day)
    QUALIFY count(chegadas) OVER (w ROWS 28 PRECEDING) = 29 AND list_count([{shared.WEATHER_COLUMNS}]) = 8)
SELECT site_id, day, if(day <= DATE '2026-02-28', 'validation', 'test') AS split, actual, baseline
FROM complete QUALIFY min(day) OVER (PARTITION BY site_id) <= DATE '2025-12-31' AND day > DATE '2025-12-31'"""

BACKTEST_DAYS = f"""
SELECT site_id, day, date_trunc('week', day)::DATE AS origin, chegadas AS actual, lag_7d::BIGINT AS baseline
FROM ({VOLUME_FEATURE_MATRIX}) WHERE complete
QUALIFY min(day) OVER (PARTITION BY site_id) < origin - 14
    AND origin BETWEEN DATE '2026-03-23' AND DATE '2026-04-06'"""
