"""DuckDB SQL versions of the weather reports."""

from wardcast.plans import datasets_sql as shared

_SITE_DAY_LOCATIONS_CTES = f"""{shared.COUNTS_CTE},
located AS (SELECT site_id, day, location_id FROM {shared.date_spine("counts")} LEFT JOIN sites USING (site_id))"""

WEATHER_COMBINE = f"WITH {shared.FETCHED_WEATHER_CTE} SELECT * RENAME (day AS weather_date) FROM fetched"

WEATHER_MISSING_RANGES = """
WITH stale AS (
    SELECT location_id, max(weather_date) AS cached_until FROM weather_cache
    GROUP BY ALL HAVING cached_until < DATE '2026-04-13'),
requests AS (
    SELECT location_id, 'archive' AS endpoint, cached_until, cached_until + 1 AS start_date,
        DATE '2026-04-13' AS end_date
    FROM stale
    UNION ALL
    SELECT location_id, 'forecast', cached_until, DATE '2026-04-14', DATE '2026-04-24' FROM stale)
SELECT *, (end_date - start_date + 1)::INT AS days FROM requests"""

WEATHER_ALIGN_FILL = f"""
WITH {_SITE_DAY_LOCATIONS_CTES}, {shared.filled_weather_cte("located")}
SELECT site_id, day, {shared.WEATHER_COLUMNS}, (list_count([{shared.WEATHER_COLUMNS}]) - known)::INT AS filled
FROM filled_in"""

WEATHER_COVERAGE = f"""
WITH {_SITE_DAY_LOCATIONS_CTES}, {shared.CACHED_WEATHER_CTE}
SELECT site_id, measure, count(*) AS days, count(*) - count(reading) AS missing_days
FROM (SELECT * FROM located LEFT JOIN cached USING (location_id, day))
    UNPIVOT INCLUDE NULLS (reading FOR measure IN ({shared.WEATHER_COLUMNS}))
GROUP BY site_id, measure"""
