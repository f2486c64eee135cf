"""DuckDB SQL for the revenue models' test days, with actual and baseline values."""

from wardcast.jobs.weather_sql import WEATHER_CACHE_REFRESH
from wardcast.plans.features_sql import SEGMENT_FEATURE_MATRIX

TEST_DAYS = f"""
WITH refreshed AS ({WEATHER_CACHE_REFRESH}),
usable AS (WITH weather_cache AS (FROM refreshed) SELECT * FROM ({SEGMENT_FEATURE_MATRIX}) WHERE usable),
baselines AS (
    SELECT site_id, segment, list_avg(max_by(vl_total, day, 7)) AS baseline
    FROM usable WHERE day <= DATE '2026-01-20' GROUP BY ALL)
SELECT site_id, segment, day, vl_total AS actual, baseline
FROM usable JOIN baselines USING (site_id, segment) WHERE day > DATE '2026-02-20'"""
