"""DuckDB SQL for the hours scored by the hourly model, with their actual and baseline values."""

from wardcast.plans import datasets_sql as shared

SCORED_HOURS = f"""
WITH counts AS (
    SELECT site_id, dt_entrada::DATE AS day, hour(dt_entrada) AS hour, count(*) AS arrived FROM arrivals
    WHERE {shared.IS_IN_SCOPE} AND dt_entrada < DATE '2026-04-14' GROUP BY ALL),
days AS (
    SELECT site_id, max(day) AS last_day, min(day) + unnest(range(max(day) - min(day) + 8))::INT AS day
    FROM counts GROUP BY site_id HAVING min(counts.day) <= DATE '2026-03-20'),
hours AS (SELECT *, unnest(range(24)) AS hour FROM days)
SELECT site_id, day, hour, if(day > last_day, 'future', 'test') AS split,
    if(day > last_day, NULL, coalesce(arrived, 0)) AS actual,
    lag(coalesce(arrived, 0), 7) OVER (PARTITION BY site_id, hour ORDER BY day) AS baseline
FROM hours LEFT JOIN counts USING (site_id, day, hour)
QUALIFY day >= DATE '2026-04-14' OR day BETWEEN DATE '2026-04-04' AND last_day"""
