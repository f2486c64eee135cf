"""DuckDB SQL queries for the arrival reports."""

from wardcast.plans import datasets_sql as shared
from wardcast.sources.schemas import ARRIVALS

_COMPLETE_DAYS_CTE = f"{shared.COUNTS_CTE}, {shared.COMPLETE_DAYS_CTE}"
_DATE_FEATURES_CTE = f"{_COMPLETE_DAYS_CTE}, {shared.dated('whole_days')}"

_ZERO_FILLED_CTE = f"""{_COMPLETE_DAYS_CTE},
zero_filled AS (
    SELECT site_id, day, coalesce(chegadas, 0) AS chegadas
    FROM {shared.date_spine("whole_days")} LEFT JOIN whole_days USING (site_id, day))"""

_ACF_CTE = f"""{_ZERO_FILLED_CTE},
ordinary AS (SELECT * FROM zero_filled WHERE NOT {shared.IN_OUTBREAK}),
{shared.acf_cte("ordinary", "site_id", "chegadas")}"""

_DECOMPOSED_CTE = f"""{_ZERO_FILLED_CTE},
trended AS (
    SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(chegadas) OVER w END AS trend, isodow(day) AS phase
    FROM zero_filled WINDOW w AS (PARTITION BY site_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY site_id) >= 14),
phases AS (
    SELECT site_id, phase, avg(chegadas - trend) - avg(avg(chegadas - trend)) OVER (PARTITION BY site_id) AS effect
    FROM trended GROUP BY site_id, phase),
decomposed AS (
    SELECT site_id, day, chegadas, trend, {shared.zero_out_float_noise("effect")} AS seasonal,
        {shared.zero_out_float_noise("chegadas - trend - effect")} AS residual
    FROM trended JOIN phases USING (site_id, phase))"""

_RECENT_ARRIVALS_CTE = """recent AS (
    SELECT site_id, dt_entrada::DATE AS day, ds_clinica, nr_atendimento FROM arrivals
    QUALIFY dt_entrada >= max(dt_entrada) OVER (PARTITION BY site_id) - INTERVAL 180 DAY AND ds_clinica IS NOT NULL)"""

ARRIVALS_LATEST_ROWS = (
    "SELECT * FROM arrivals ORDER BY dt_entrada DESC, nr_atendimento DESC LIMIT 10"
)

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT site_id, '{name}' AS column_name, count(*) AS total_rows, count({name}) AS non_null,
        count(DISTINCT {name}) AS distinct_values FROM arrivals GROUP BY site_id"""
    for name in ARRIVALS
    if name != "site_id"
)
ARRIVALS_COLUMN_PROFILE = f"""
SELECT site_id, column_name, total_rows, non_null,
    ((2000 * non_null + total_rows) // (2 * total_rows) * 0.1)::DECIMAL(4, 1) AS pct_filled, distinct_values,
    (row_number() OVER (PARTITION BY site_id ORDER BY non_null DESC, column_name))::INT AS fill_rank
FROM ({_COLUMN_COUNTS})"""

ARRIVALS_DAILY_HISTORY = f"WITH {shared.DAILY_HISTORY_CTE} SELECT * FROM history"

ARRIVALS_GAP_DAYS = f"""
WITH {shared.COUNTS_CTE}
SELECT site_id, day, (row_number() OVER (w ORDER BY day))::INT AS gap_number, count(*) OVER w AS site_gaps
FROM {shared.date_spine("counts")} ANTI JOIN counts USING (site_id, day)
WINDOW w AS (PARTITION BY site_id)"""

ARRIVALS_SPIKE_DAYS = f"""
WITH {shared.COUNTS_CTE},
series AS (
    SELECT site_id, day, coalesce(chegadas, 0) AS chegadas
    FROM {shared.date_spine("counts")} LEFT JOIN counts USING (site_id, day)),
limits AS (SELECT site_id, avg(chegadas) + 3 * stddev_samp(chegadas) AS threshold FROM series GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY chegadas DESC, day))::INT AS spike_rank
FROM series JOIN limits USING (site_id) WHERE chegadas > round(threshold, 9)"""

ARRIVALS_HOUR_PROFILE = """
SELECT site_id, hora_entrada, count(*) AS chegadas,
    row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, hora_entrada) = 1 AS is_peak,
    row_number() OVER (PARTITION BY site_id ORDER BY count(*), hora_entrada) = 1 AS is_quietest
FROM arrivals WHERE hora_entrada IS NOT NULL GROUP BY site_id, hora_entrada"""

ARRIVALS_WEEKDAY_COUNTS = """
SELECT site_id, dia_semana,
    CASE WHEN dia_semana > 0 THEN ['Dom', 'Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb'][dia_semana] END AS day_name,
    count(*) AS chegadas
FROM arrivals WHERE dia_semana IS NOT NULL GROUP BY ALL"""

_HOUR_CELLS = ", ".join(
    f"nullif(count(*) FILTER (hora_entrada = {hour}), 0) AS h{hour:02d}"
    for hour in range(24)
)
ARRIVALS_WEEKDAY_HOUR_MATRIX = f"""
SELECT site_id, dia_semana, {_HOUR_CELLS}
FROM arrivals WHERE dia_semana BETWEEN 1 AND 7 AND hora_entrada BETWEEN 0 AND 23 GROUP BY site_id, dia_semana"""

CLINIC_DAY_MATRIX = f"""
WITH {_RECENT_ARRIVALS_CTE}
SELECT site_id, day, ds_clinica, count(nr_atendimento) AS chegadas
FROM (SELECT DISTINCT site_id, day FROM recent) JOIN (SELECT DISTINCT site_id, ds_clinica FROM recent) USING (site_id)
    LEFT JOIN recent USING (site_id, day, ds_clinica)
GROUP BY ALL"""

DISCONTINUED_CLINICS = f"""
WITH {_RECENT_ARRIVALS_CTE},
edges AS (
    SELECT *, dense_rank() OVER (PARTITION BY site_id ORDER BY day) <= 30 AS early,
        dense_rank() OVER (PARTITION BY site_id ORDER BY day DESC) <= 30 AS late
    FROM recent)
SELECT site_id, ds_clinica, count(*) FILTER (early) AS early_arrivals, max(day) AS last_active_day
FROM edges GROUP BY ALL HAVING early_arrivals > 50 AND NOT bool_or(late)"""

ARRIVALS_DAY_TYPE_STATS = f"""
WITH {_DATE_FEATURES_CTE}
SELECT site_id, {shared.DAY_TYPE} AS day_type, count(*) AS days, avg(chegadas) AS mean_count,
    stddev_samp(chegadas) AS std_count, min(chegadas) AS min_count, max(chegadas) AS max_count
FROM dated WHERE NOT {shared.IN_OUTBREAK} GROUP BY ALL"""

ARRIVALS_DAY_TYPE_BOX_STATS = f"""
WITH {_DATE_FEATURES_CTE},
typed AS (SELECT site_id, {shared.DAY_TYPE} AS day_type, chegadas FROM dated WHERE NOT {shared.IN_OUTBREAK})
{shared.box_stats_query("typed", "site_id, day_type", "chegadas", mean="mean_count")}"""

OUTBREAK_EXCESS = f"""
WITH {_COMPLETE_DAYS_CTE},
inside AS (
    SELECT site_id, count(*) AS days_inside, avg(chegadas) AS mean_inside,
        max(chegadas) AS max_count, first(day ORDER BY chegadas DESC, day) AS max_day,
        min(chegadas) AS min_count, first(day ORDER BY chegadas, day) AS min_day
    FROM whole_days WHERE day BETWEEN DATE '2023-12-01' AND DATE '2024-05-31' GROUP BY ALL),
outside AS (
    SELECT site_id, avg(chegadas) AS mean_outside
    FROM whole_days WHERE day NOT BETWEEN DATE '2023-12-01' AND DATE '2024-05-31' GROUP BY ALL)
SELECT *, mean_inside - mean_outside AS excess, 100 * (mean_inside / mean_outside - 1) AS excess_pct
FROM inside LEFT JOIN outside USING (site_id)"""

ARRIVALS_FLAG_SUMMARY = f"""
WITH {_DATE_FEATURES_CTE}
SELECT site_id, flag, count(*) FILTER (setting = 1) AS days_on, count(*) FILTER (setting = 0) AS days_off,
    avg(chegadas) FILTER (setting = 1) AS mean_on, avg(chegadas) FILTER (setting = 0) AS mean_off
FROM dated UNPIVOT (setting FOR flag IN (
    is_feriado, is_vespera_feriado, is_pos_feriado, flag_surto_dengue_2024, flag_clinica_removida))
GROUP BY site_id, flag"""

WEATHER_CORRELATION_RANKING = f"""
WITH {_COMPLETE_DAYS_CTE}, {shared.CACHED_WEATHER_CTE},
paired AS (
    SELECT * FROM whole_days JOIN sites USING (site_id) JOIN cached USING (location_id, day)
    WHERE NOT {shared.IN_OUTBREAK}),
links AS (
    SELECT site_id, measure, count(*) AS pairs, {shared.correlation("reading", "chegadas")} AS r
    FROM paired UNPIVOT (reading FOR measure IN ({shared.WEATHER_COLUMNS})) GROUP BY site_id, measure)
SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY round(abs(r), 9) DESC, measure))::INT AS measure_rank,
    CASE WHEN round(abs(r), 9) > 0.3 THEN 'strong' WHEN round(abs(r), 9) > 0.15 THEN 'moderate' ELSE 'weak' END
        AS strength
FROM links WHERE r IS NOT NULL"""

WEATHER_CORRELATION_MATRIX = f"""
WITH {_COMPLETE_DAYS_CTE}, {shared.CACHED_WEATHER_CTE},
paired AS (
    SELECT site_id, day, chegadas::DOUBLE AS chegadas, {shared.WEATHER_COLUMNS}
    FROM whole_days LEFT JOIN sites USING (site_id) LEFT JOIN cached USING (location_id, day)
    WHERE NOT {shared.IN_OUTBREAK}),
measures AS (FROM paired UNPIVOT INCLUDE NULLS (reading FOR measure IN (chegadas, {shared.WEATHER_COLUMNS})))
{shared.CORRELATION_MATRIX}"""

ARRIVALS_DECOMPOSITION = f"WITH {_DECOMPOSED_CTE} SELECT * FROM decomposed"

DECOMPOSITION_STRENGTH = f"""
WITH {_DECOMPOSED_CTE}
SELECT site_id, count(*) AS days, avg(chegadas) AS mean_count, max(seasonal) - min(seasonal) AS seasonal_amplitude,
    stddev_samp(trend) AS trend_std, stddev_samp(residual) AS residual_std
FROM decomposed GROUP BY ALL"""

ARRIVALS_AUTOCORRELATION = f"WITH {_ACF_CTE} {shared.acf_with_bands_query('site_id')}"

ARRIVALS_PARTIAL_AUTOCORRELATION = f"""
WITH RECURSIVE {_ACF_CTE},
orders AS (
    SELECT site_id, min(n) AS n, list(r ORDER BY lag) AS rs, 1 AS k, [first(r ORDER BY lag)] AS a
    FROM acfs WHERE n > 60 GROUP BY site_id
    UNION ALL
    SELECT site_id, n, rs, k + 1, list_append([a[j] - p * a[k + 1 - j] FOR j IN range(1, k + 1)], p)
    FROM (
        SELECT *, (rs[k + 1] - list_dot_product(a, list_reverse(rs[1:k]))) / (1 - list_dot_product(a, rs[1:k])) AS p
        FROM orders WHERE k < 30))
SELECT site_id, k AS lag, {shared.zero_out_float_noise("a[k]")} AS pacf, 1.96 / sqrt(n) AS band, abs(pacf) > band AS significant
FROM orders"""
