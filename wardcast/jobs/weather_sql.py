"""DuckDB SQL equivalents of the weather jobs."""

from wardcast.plans import datasets_sql as shared

WEATHER_PARSE = f"""
WITH {shared.WEATHER_RESPONSE_DAYS_CTE}
SELECT payload_id, pos, location_id, endpoint, fetched_at, weather_date, {shared.WEATHER_COLUMNS} FROM answer_days"""

WEATHER_CACHE_REFRESH = f"""
WITH {shared.CACHED_WEATHER_CTE}, {shared.FETCHED_WEATHER_CTE},
ends AS (SELECT location_id, max(day) AS cached_until FROM cached GROUP BY ALL)
SELECT location_id, day AS weather_date, {shared.WEATHER_COLUMNS}, 'cache' AS origin FROM cached
UNION ALL
SELECT location_id, day, {shared.WEATHER_COLUMNS}, endpoint FROM fetched JOIN ends USING (location_id)
WHERE cached_until < DATE '2026-04-13' AND day > cached_until AND day <= DATE '2026-04-24'"""
