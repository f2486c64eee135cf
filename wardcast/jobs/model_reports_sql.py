"""DuckDB SQL for the days used to evaluate the saved arrivals model, with their actual and baseline values."""

from datetime import date

from wardcast.plans import datasets_sql as shared
from wardcast.plans.features_sql import SERVING_FEATURES, VOLUME_FEATURE_MATRIX

SERVED_TEST_DAYS = f"""
SELECT site_id, day, chegadas AS actual, lag_7d::BIGINT AS baseline FROM ({VOLUME_FEATURE_MATRIX}) WHERE complete
QUALIFY min(day) OVER (PARTITION BY site_id) <= DATE '2026-03-20' AND day > DATE '2026-04-03'"""


def build_backtest_days_sql(origin: date) -> str:
    """Build a query for the days forecast from ``origin`` that now have actuals, using point-in-time features."""
    return f"""
WITH {shared.DAILY_HISTORY_CTE},
loaded AS (FROM arrivals WHERE loaded_at::DATE <= DATE '{origin}'),
landed AS (FROM weather_payloads WHERE fetched_at::DATE <= DATE '{origin}'),
seen AS (
    WITH arrivals AS (FROM loaded), weather_payloads AS (FROM landed)
    FROM ({SERVING_FEATURES.replace("2026-04-14", str(origin))}))
SELECT seen.site_id, DATE '{origin}' AS origin, dt_alvo, horizonte_dias, chegadas AS actual, lag_7d::BIGINT AS baseline,
    15 - list_count([{shared.WEATHER_COLUMNS}, lag_1d, lag_2d, lag_7d, lag_14d,
        media_movel_7d, media_movel_28d, std_movel_7d]) AS null_features
FROM seen JOIN history ON history.site_id = seen.site_id AND day = dt_alvo AND chegadas > 0"""
