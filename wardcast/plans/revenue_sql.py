"""DuckDB SQL versions of the exact (non-approximate) billing and revenue reports."""

from wardcast.plans import datasets_sql as shared
from wardcast.settings import REVENUE_GROUPS

_REVENUE_CALENDAR_CTES = f"{shared.REVENUE_SERIES_CTE}, {shared.dated('revenue')}"

_MEASURES_CTES = f"""{shared.REVENUE_SERIES_CTE},
measures AS (
    SELECT site_id, day, unnest(['vl_total', 'qt_atendimentos', 'qt_itens', 'ticket_medio']) AS measure,
        unnest([vl_total::DOUBLE, qt_atendimentos, qt_itens, ticket_medio]) AS reading
    FROM revenue)"""

_RANKED_CLINICS_CTE = """clinics AS (
    SELECT site_id, ds_clinica, coalesce(sum(vl_produzido), 0)::DECIMAL(18, 2) AS vl_total,
        (row_number() OVER (PARTITION BY site_id ORDER BY vl_total DESC, ds_clinica))::INT AS clinic_rank
    FROM billing_items WHERE ds_clinica IS NOT NULL GROUP BY site_id, ds_clinica)"""

BILLING_OVERVIEW = """
SELECT site_id, count(*) AS item_rows, count(DISTINCT nr_atendimento) AS encounters,
    count(DISTINCT dt_entrada) AS days, min(dt_entrada) AS first_day, max(dt_entrada) AS last_day,
    sum(vl_produzido)::DECIMAL(18, 2) AS vl_total,
    (sign(vl_total) * ((abs(200 * vl_total)::BIGINT + count(vl_produzido)) // nullif(2 * count(vl_produzido), 0))
        * 0.01)::DECIMAL(18, 2) AS mean_item,
    encounters / days AS encounters_per_day, vl_total::DOUBLE / days AS revenue_per_day
FROM billing_items GROUP BY site_id"""

BILLING_CARE_TYPES = """
SELECT site_id, tipo_atendimento, min(dt_entrada) AS first_day, max(dt_entrada) AS last_day
FROM billing_items GROUP BY ALL"""

REVENUE_DAILY_BY_CLINIC = """
SELECT site_id, dt_entrada AS day, ds_clinica, coalesce(sum(vl_produzido), 0)::DECIMAL(18, 2) AS vl_total,
    count(DISTINCT nr_atendimento) AS qt_atendimentos
FROM billing_items GROUP BY ALL"""

CLINIC_WEEKLY_REVENUE = """
SELECT site_id, date_trunc('week', dt_entrada)::DATE AS week_start, tipo_atendimento,
    sum(vl_produzido)::DECIMAL(18, 2) AS vl_total
FROM billing_items WHERE ds_clinica = 'Cardiologia' AND dt_entrada >= DATE '2025-10-01' GROUP BY ALL"""

REVENUE_COMPOSITION = f"""
WITH totals AS (
    SELECT site_id, revenue_group, upper(revenue_group[1]) || revenue_group[2:] AS label,
        sum(vl_produzido)::DECIMAL(18, 2) AS vl_total
    FROM billing_items WHERE revenue_group IN {REVENUE_GROUPS} GROUP BY ALL HAVING vl_total > 0),
shares AS (
    SELECT *, 100 * vl_total::DOUBLE / sum(vl_total) OVER (PARTITION BY site_id) AS share_pct,
        (row_number() OVER (PARTITION BY site_id ORDER BY vl_total DESC, revenue_group))::INT AS group_rank
    FROM totals)
SELECT *, sum(share_pct) FILTER (group_rank <= 5) OVER (PARTITION BY site_id) AS top5_pct FROM shares"""

TOP_CLINICS = (
    f"WITH {_RANKED_CLINICS_CTE} SELECT * FROM clinics WHERE clinic_rank <= 10"
)

TOP_CLINIC_TRENDS = f"""
WITH {_RANKED_CLINICS_CTE}
SELECT site_id, ds_clinica, day, clinic_rank, d.vl_total, {shared.rolling_aggregate("avg", "d.vl_total", 13, 0)} AS smooth_14
FROM ({REVENUE_DAILY_BY_CLINIC}) d JOIN clinics USING (site_id, ds_clinica) WHERE clinic_rank <= 5
WINDOW w AS (PARTITION BY site_id, ds_clinica ORDER BY day)"""

REVENUE_DAILY_SUMMARY = f"""
WITH {_MEASURES_CTES}
SELECT site_id, measure, count(reading) AS days, avg(reading) AS mean_value, stddev_samp(reading) AS std_value,
    min(reading) AS min_value, quantile_cont(reading, 0.25) AS q1_value, median(reading) AS median_value,
    quantile_cont(reading, 0.75) AS q3_value, max(reading) AS max_value
FROM measures GROUP BY ALL"""

REVENUE_MOVING_AVERAGES = f"""
WITH {shared.REVENUE_SERIES_CTE}
SELECT site_id, day, vl_total, qt_atendimentos, ticket_medio,
    {shared.rolling_aggregate("avg", "vl_total", 6, 0)} AS total_7d,
    {shared.rolling_aggregate("avg", "vl_total", 29, 0)} AS total_30d,
    {shared.rolling_aggregate("avg", "ticket_medio", 6, 0)} AS ticket_7d,
    {shared.rolling_aggregate("avg", "ticket_medio", 29, 0)} AS ticket_30d,
    {shared.rolling_aggregate("avg", "qt_atendimentos", 6, 0)} AS encounters_7d
FROM revenue WINDOW w AS (PARTITION BY site_id ORDER BY day)"""

REVENUE_CALENDAR_EFFECT = f"""
WITH {_REVENUE_CALENDAR_CTES}
SELECT site_id, avg(vl_total) FILTER (is_feriado = 0 AND is_fim_semana = 0) AS workday_mean,
    coalesce(avg(vl_total) FILTER (is_feriado = 1), 0) AS holiday_mean,
    avg(vl_total) FILTER (is_fim_semana = 1) AS weekend_mean,
    100 * (holiday_mean / nullif(workday_mean, 0) - 1) AS holiday_pct,
    100 * (weekend_mean / nullif(workday_mean, 0) - 1) AS weekend_pct
FROM dated GROUP BY site_id"""

REVENUE_WEEKDAY_BOX_STATS = f"""
WITH {shared.REVENUE_SERIES_CTE},
weekdays AS (SELECT site_id, (isodow(day) - 1)::INT AS weekday, vl_total FROM revenue)
{shared.box_stats_query("weekdays", "site_id, weekday", "vl_total", mean="mean_total")}"""

REVENUE_CALENDAR_BOX_STATS = f"""
WITH {_REVENUE_CALENDAR_CTES},
sides AS (
    SELECT site_id, 'holiday' AS contrast, is_feriado = 1 AS applies, vl_total FROM dated
    UNION ALL
    SELECT site_id, 'weekend', is_fim_semana = 1, vl_total FROM dated)
{shared.box_stats_query("sides", "site_id, contrast, applies", "vl_total", mean="mean_total")}"""

REVENUE_CORRELATION_MATRIX = f"WITH {_MEASURES_CTES} {shared.CORRELATION_MATRIX}"

REVENUE_FINDINGS = f"""
WITH {shared.REVENUE_SERIES_CTE},
weekdays AS (
    SELECT site_id, first(name ORDER BY mean DESC, name) AS peak_weekday,
        first(name ORDER BY mean, name) AS trough_weekday, max(mean) / nullif(min(mean), 0) AS peak_ratio
    FROM (SELECT site_id, dayname(day) AS name, avg(vl_total) AS mean FROM revenue GROUP BY ALL) GROUP BY site_id),
levels AS (
    SELECT site_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, avg(vl_total) AS mean_total,
        stddev_samp(vl_total) AS std_total, 100 * std_total / nullif(mean_total, 0) AS cv_pct,
        count(*) FILTER (vl_total = 0) AS zero_days, count(*) FILTER (vl_total < 10000) AS low_days
    FROM revenue GROUP BY site_id),
volumes AS (
    SELECT site_id, {shared.correlation("vl_total", "qt_atendimentos")} AS volume_r,
        coalesce(abs(volume_r) > 0.7, false) AS strong, sum(vl_total)::DOUBLE / sum(qt_atendimentos) AS ticket
    FROM revenue GROUP BY site_id)
SELECT * FROM levels JOIN weekdays USING (site_id) JOIN volumes USING (site_id)"""
