"""DuckDB SQL equivalents of the history jobs."""

from wardcast.plans import datasets_sql as shared

FIRST_VERSIONS = """first_versions AS (
    SELECT * FROM arrival_feed
    WHERE nr_atendimento IS NOT NULL AND dt_entrada BETWEEN extracted_at::DATE - 7 AND extracted_at
    QUALIFY row_number() OVER (PARTITION BY nr_atendimento ORDER BY extracted_at, row_id) = 1)"""

LOAD_ARRIVALS = f"""
WITH {FIRST_VERSIONS}
SELECT *, false AS is_new FROM arrivals
UNION ALL
SELECT * EXCLUDE (row_id), true FROM first_versions ANTI JOIN arrivals USING (nr_atendimento)"""

ARRIVALS_OVERVIEW = f"""
WITH {shared.COUNTS_CTE},
spans AS (
    SELECT site_id, count(*) AS arrivals, min(dt_entrada) AS first_at, max(dt_entrada) AS last_at,
        date_sub('day', first_at, last_at) AS span_days, count(*) / nullif(span_days, 0) AS per_day
    FROM arrivals GROUP BY site_id),
spreads AS (
    SELECT site_id, max(day) - min(day) + 1 AS days_in_range, count(*) AS days_with_rows,
        days_in_range - days_with_rows AS gap_days, avg(chegadas) AS mean_count, stddev_samp(chegadas) AS std_count,
        min(chegadas) AS min_count, quantile_cont(chegadas, 0.25) AS q1_count,
        quantile_cont(chegadas, 0.5) AS median_count, quantile_cont(chegadas, 0.75) AS q3_count,
        max(chegadas) AS max_count
    FROM counts GROUP BY site_id)
SELECT * FROM spans JOIN spreads USING (site_id)"""

ENRICHED_SERIES = f"""
WITH {shared.COUNTS_CTE}, {shared.COMPLETE_DAYS_CTE}, {shared.FETCHED_WEATHER_CTE},
series AS (SELECT * FROM {shared.date_spine("whole_days")} LEFT JOIN whole_days USING (site_id, day)),
{shared.dated("series")}
SELECT site_id, day, chegadas, flag_surto_dengue_2024, is_feriado, is_vespera_feriado, is_pos_feriado,
    {shared.WEATHER_COLUMNS}
FROM dated LEFT JOIN (SELECT * FROM fetched WHERE endpoint = 'archive') USING (location_id, day)"""
