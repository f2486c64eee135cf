"""Common table expressions (CTEs) shared by the DuckDB queries for reports and jobs.

The queries hard-code the default dates and favor simplicity over performance.
"""

from wardcast.settings import WEATHER_MEASURES

WEATHER_COLUMNS = ", ".join(WEATHER_MEASURES)


def date_spine(table: str) -> str:
    """Return a subquery that generates every date from each site's first to last day in ``table``."""
    return f"""(
    SELECT site_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM {table} GROUP BY site_id)"""


def zero_out_float_noise(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def nan_to_null(expr: str) -> str:
    # Compare as text: DuckDB can optimize isnan() away based on Parquet statistics, which do not record NaN.
    return f"nullif({expr}::VARCHAR, 'nan')::DOUBLE"


def correlation(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    is_defined = f"count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1"
    return f"CASE WHEN {is_defined} THEN {zero_out_float_noise(f'corr({x}, {y})')} END"


CORRELATION_MATRIX = f"""
SELECT site_id, a.measure AS measure_a, b.measure AS measure_b, count(a.reading + b.reading) AS pairs,
    {correlation("a.reading", "b.reading")} AS r
FROM measures a JOIN measures b USING (site_id, day) GROUP BY site_id, measure_a, measure_b"""


def rolling_aggregate(agg_func: str, column: str, max_lag: int, min_lag: int) -> str:
    """Return an expression that aggregates ``column`` from ``max_lag`` to ``min_lag`` rows preceding in window ``w``.

    The result is null if the frame is incomplete or contains a null.
    """
    frame = f"OVER (w ROWS BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {max_lag - min_lag + 1} THEN {agg_func}({column}) {frame} END"


def counts(condition: str = "true") -> str:
    return f"""counts AS (
    SELECT site_id, dt_entrada::DATE AS day, count(*) AS chegadas FROM arrivals WHERE {condition} GROUP BY ALL)"""


IS_IN_SCOPE = "ds_clinica IS DISTINCT FROM 'Cardiologia'"
IN_OUTBREAK = "day BETWEEN DATE '2023-12-15' AND DATE '2024-04-15'"

COUNTS_CTE = counts()
IN_SCOPE_COUNTS_CTE = counts(f"{IS_IN_SCOPE} AND dt_entrada < DATE '2026-04-14'")

COMPLETE_DAYS_CTE = "whole_days AS (SELECT * FROM counts QUALIFY day < max(day) OVER (PARTITION BY site_id))"

DAILY_HISTORY_CTE = f"""{IN_SCOPE_COUNTS_CTE},
history AS (
    SELECT site_id, day, coalesce(chegadas, 0) AS chegadas
    FROM {date_spine("counts")} LEFT JOIN counts USING (site_id, day))"""

# Easter dates are computed with the anonymous Gregorian algorithm.
HOLIDAYS_CTE = """easters AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
        (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
        (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
        h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS n,
        make_date(y, n // 31, n % 31 + 1) AS easter
    FROM range(1950, 2101) years(y)),
holidays AS (
    SELECT * FROM (
        SELECT region_code, holiday_name,
            CASE WHEN easter_offset IS NOT NULL THEN easter + easter_offset
                ELSE try_cast(y || '-' || rule_month || '-' || rule_day AS DATE) END AS holiday
        FROM holiday_rules JOIN easters ON y BETWEEN coalesce(first_year, y) AND coalesce(last_year, y))
    WHERE holiday IS NOT NULL)"""


def dated(table: str) -> str:
    """Build the ``dated`` CTE, which adds the site's location and all date features to ``table``."""

    def holiday_flag(date_expr: str) -> str:
        region_matches = "(h.region_code IS NULL OR h.region_code = s.region_code)"
        return f"(EXISTS (SELECT 1 FROM holidays h WHERE h.holiday = {date_expr} AND {region_matches}))::INT"

    return f"""{HOLIDAYS_CTE},
dated AS (
    SELECT d.*, s.location_id,
        year(day)::INT AS ano, month(day)::INT AS mes, dayofmonth(day)::INT AS dia_mes,
        (isodow(day) - 1)::INT AS dia_semana, dayofyear(day)::INT AS dia_ano,
        weekofyear(day)::INT AS semana_ano, quarter(day)::INT AS trimestre,
        (dia_semana = 0)::INT AS is_segunda, (dia_semana >= 5)::INT AS is_fim_semana,
        (dia_mes <= 15)::INT AS is_primeira_quinzena,
        {zero_out_float_noise("sin(2 * pi() * dia_semana / 7)")} AS dia_semana_sin,
        {zero_out_float_noise("cos(2 * pi() * dia_semana / 7)")} AS dia_semana_cos,
        {zero_out_float_noise("sin(2 * pi() * mes / 12)")} AS mes_sin,
        {zero_out_float_noise("cos(2 * pi() * mes / 12)")} AS mes_cos,
        {holiday_flag("d.day")} AS is_feriado,
        {holiday_flag("d.day + 1")} AS is_vespera_feriado,
        {holiday_flag("d.day - 1")} AS is_pos_feriado,
        ({IN_OUTBREAK})::INT AS flag_surto_dengue_2024,
        (day >= DATE '2026-01-21')::INT AS flag_clinica_removida
    FROM {table} d LEFT JOIN sites s USING (site_id))"""


DAY_TYPE = "CASE WHEN is_feriado = 1 THEN 'holiday' WHEN is_fim_semana = 1 THEN 'weekend' ELSE 'workday' END"

CALENDAR_COLUMNS = """ano, mes, dia_mes, dia_semana, dia_ano, semana_ano, trimestre,
    is_segunda, is_fim_semana, is_primeira_quinzena, dia_semana_sin, dia_semana_cos, mes_sin, mes_cos,
    is_feriado, is_vespera_feriado, is_pos_feriado"""
DATE_COLUMNS = f"{CALENDAR_COLUMNS}, flag_surto_dengue_2024, flag_clinica_removida"

_CLEAN_WEATHER_COLUMNS = ", ".join(
    f"{nan_to_null(name)} AS {name}" for name in WEATHER_MEASURES
)
CACHED_WEATHER_CTE = f"cached AS (SELECT location_id, weather_date AS day, {_CLEAN_WEATHER_COLUMNS} FROM weather_cache)"


def filled_weather_cte(table: str) -> str:
    """Build the ``filled_in`` CTE, which joins cached weather to ``table``, then forward- and backward-fills it."""
    filled_columns = ", ".join(f"""coalesce(
            last_value({name} IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
            first_value({name} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        ) AS {name}""" for name in WEATHER_MEASURES)
    return f"""{CACHED_WEATHER_CTE},
filled_in AS (
    SELECT l.*, list_count([{WEATHER_COLUMNS}]) AS known, {filled_columns}
    FROM {table} l LEFT JOIN cached USING (location_id, day)
    WINDOW w AS (PARTITION BY site_id ORDER BY day))"""


WEATHER_RESPONSE_DAYS_CTE = r"""answers AS (
    SELECT DISTINCT payload_id, location_id, endpoint, fetched_at,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.daily') AS daily
    FROM weather_payloads WHERE http_status = 200),
entries AS (
    SELECT payload_id, location_id, endpoint, fetched_at,
        unnest(range(json_array_length(daily, '$.time')::BIGINT))::INT AS pos,
        unnest(daily->>'$.time[*]') AS listed,
        try_cast(unnest(daily->>'$.temperature_2m_max[*]') AS DOUBLE) AS temp_max,
        try_cast(unnest(daily->>'$.temperature_2m_min[*]') AS DOUBLE) AS temp_min,
        try_cast(unnest(daily->>'$.temperature_2m_mean[*]') AS DOUBLE) AS temp_media,
        try_cast(unnest(daily->>'$.precipitation_sum[*]') AS DOUBLE) AS precipitacao_mm,
        try_cast(unnest(daily->>'$.rain_sum[*]') AS DOUBLE) AS chuva_mm,
        try_cast(unnest(daily->>'$.precipitation_hours[*]') AS DOUBLE) AS horas_chuva,
        try_cast(unnest(daily->>'$.relative_humidity_2m_mean[*]') AS DOUBLE) AS umidade_media,
        try_cast(unnest(daily->>'$.wind_speed_10m_max[*]') AS DOUBLE) AS wind,
        try_cast(unnest(daily->>'$.windspeed_10m_max[*]') AS DOUBLE) AS old_wind
    FROM answers),
answer_days AS (
    SELECT *, try_cast(listed AS DATE) AS weather_date, coalesce(wind, old_wind) AS vento_max
    FROM entries WHERE regexp_full_match(listed, '\d{4}-\d\d-\d\d') AND weather_date IS NOT NULL)"""

FETCHED_WEATHER_CTE = f"""{WEATHER_RESPONSE_DAYS_CTE},
fetched AS (
    SELECT location_id, weather_date AS day, endpoint, payload_id, {WEATHER_COLUMNS}
    FROM answer_days WHERE endpoint IN ('archive', 'forecast')
    QUALIFY row_number() OVER (
        PARTITION BY location_id, weather_date ORDER BY endpoint, fetched_at DESC, payload_id DESC, pos) = 1)"""

REVENUE_SERIES_CTE = f"""billed AS (
    SELECT site_id, dt_entrada AS day, sum(vl_produzido) AS total,
        count(DISTINCT nr_atendimento) AS encounters, count(*) AS items
    FROM billing_items GROUP BY ALL),
revenue AS (
    SELECT site_id, day, coalesce(total, 0)::DECIMAL(18, 2) AS vl_total,
        coalesce(encounters, 0) AS qt_atendimentos, coalesce(items, 0) AS qt_itens,
        vl_total::DOUBLE / encounters AS ticket_medio
    FROM {date_spine("billed")} LEFT JOIN billed USING (site_id, day))"""

PANEL_CTE = f"""segments(tipo_atendimento, segment) AS (VALUES
    ('Internado', 'internado'), ('Pronto socorro', 'ps'),
    ('Atendimento Ambulatorial', 'ambulatorial'), ('Externo', 'externo')),
items AS (SELECT *, dt_entrada AS day FROM billing_items),
panel AS (
    SELECT site_id, segment, day,
        coalesce(sum(vl_produzido), 0)::DECIMAL(18, 2) AS vl_total,
        count(DISTINCT nr_atendimento) AS qt_atendimentos,
        coalesce(vl_total::DOUBLE / nullif(qt_atendimentos, 0), 0) AS ticket_medio,
        coalesce(sum(vl_produzido) FILTER (sector = 'uti'), 0)::DECIMAL(18, 2) AS vl_uti,
        count(DISTINCT nr_atendimento) FILTER (sector = 'uti') AS qt_atend_uti,
        coalesce(sum(vl_produzido) FILTER (sector = 'centro_cirurgico'), 0)::DECIMAL(18, 2) AS vl_centro_cirurgico,
        coalesce(sum(vl_produzido) FILTER (sector = 'hemodinamica'), 0)::DECIMAL(18, 2) AS vl_hemodinamica
    FROM (SELECT *, unnest((SELECT list(segment) FROM segments)) AS segment FROM {date_spine("items")})
        JOIN segments USING (segment) LEFT JOIN items USING (site_id, day, tipo_atendimento)
    GROUP BY site_id, segment, day)"""

SCORED_LEDGER_CTE = f"""{IN_SCOPE_COUNTS_CTE},
scored AS (
    SELECT l.site_id, modelo_id, horizonte_dias, dt_alvo, dt_alvo AS day, valor_previsto,
        c.chegadas AS actual, coalesce(b.chegadas, 0) AS baseline, abs(actual - valor_previsto) AS miss
    FROM forecast_ledger l
        JOIN counts c ON c.site_id = l.site_id AND c.day = dt_alvo
        LEFT JOIN counts b ON b.site_id = l.site_id AND b.day = dt_alvo - 7)"""

SCORED_REVENUE_CTE = f"""{PANEL_CTE},
scored AS (
    SELECT p.site_id, p.segment, day, vl_total AS actual, valor_previsto AS forecast,
        CASE WHEN day > DATE '2026-02-20' THEN 'test' ELSE 'validation' END AS split
    FROM revenue_forecasts f JOIN segments s USING (tipo_atendimento)
        JOIN panel p ON p.site_id = f.site_id AND p.segment = s.segment AND day = dt_alvo
    WHERE valor_previsto IS NOT NULL AND (p.segment <> 'ambulatorial' OR vl_total > 0))"""


def robust_metrics_cte(table: str, keys: str) -> str:
    return f"""robust AS (
    SELECT {keys}, count(*) AS days, avg(actual) AS mean_actual, avg(forecast) AS mean_forecast,
        avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse, median(miss) AS median_error,
        100 * mae / nullif(mean_actual, 0) AS relative_mae,
        100 * avg(miss / actual) FILTER (actual > 0 AND 500 * actual >= median_cents) AS filtered_mape
    FROM (
        SELECT *, abs(actual - forecast)::DOUBLE AS miss,
            median((100 * actual)::DOUBLE) OVER (PARTITION BY {keys}) AS median_cents
        FROM {table})
    GROUP BY {keys})"""


def box_stats_query(table: str, keys: str, column: str, mean: str) -> str:
    """Return a query for box plot statistics of ``column`` by ``keys``. IQR fences are compared in hundredths."""
    return f"""
SELECT {keys}, count(*) AS days, avg({column}) AS {mean},
    min(q[1]) / 100 AS q1, min(q[2]) / 100 AS median, min(q[3]) / 100 AS q3,
    min({column}) FILTER (inside) AS whisker_low, max({column}) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, 100 * {column} BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM {table} JOIN (
        SELECT {keys}, quantile_cont((100 * {column})::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM {table} GROUP BY ALL
    ) USING ({keys}))
GROUP BY {keys}"""


def acf_cte(table: str, keys: str, column: str) -> str:
    """Build the ``acfs`` CTE: autocorrelations at lags 1 to 30 and length ``n`` for each non-constant series."""
    return f"""deviations AS (
    SELECT {keys}, row_number() OVER (w ORDER BY day) AS t, count(*) OVER w AS n,
        {column}::DOUBLE - avg({column}) OVER w AS deviation
    FROM {table} WINDOW w AS (PARTITION BY {keys}) QUALIFY min({column}) OVER w < max({column}) OVER w),
covariances AS (
    SELECT {keys}, lag, min(n) AS n, sum(deviation * later) AS covariance
    FROM (
        SELECT {keys}, lag, t - lag AS t, deviation AS later FROM (SELECT *, unnest(range(31)) AS lag FROM deviations)
    ) JOIN deviations USING ({keys}, t)
    GROUP BY ALL),
acfs AS (
    SELECT {keys}, n, lag::INT AS lag,
        covariance / first(covariance) OVER (PARTITION BY {keys} ORDER BY lag) AS r
    FROM covariances QUALIFY lag > 0)"""


def acf_with_bands_query(keys: str) -> str:
    return f"""
SELECT {keys}, lag, {zero_out_float_noise("r")} AS acf,
    1.96 * sqrt((1 + 2 * (sum(r * r) OVER (PARTITION BY {keys} ORDER BY lag) - r * r)) / n) AS band,
    abs(r) > band AS significant
FROM acfs"""


METADATA_CTE = r"""documents AS (
    SELECT file_id, site_id, file_path,
        CASE WHEN (whole->>'nome') IS NOT NULL AND (whole->>'versao') IS NOT NULL THEN whole END AS doc
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS whole FROM model_files)),
metadata AS (
    SELECT file_id, site_id, file_path, doc IS NOT NULL AS is_valid,
        regexp_replace(doc->>'nome', '_v\d+$', '') AS nome_modelo, doc->>'versao' AS versao,
        try_cast(doc->>'num_features' AS INT) AS num_features, try_cast(doc->>'num_arvores' AS INT) AS num_arvores,
        try_strptime(doc->>'data_treino', '%Y-%m-%d %H:%M') AS trained_at,
        try_cast(coalesce(doc->>'periodo_treino_inicio', split(doc->>'periodo_treino', ' a ')[1]) AS DATE)
            AS train_start,
        try_cast(coalesce(doc->>'periodo_treino_fim', split(doc->>'periodo_treino', ' a ')[2]) AS DATE) AS train_end,
        try_cast(coalesce(doc->>'periodo_teste_inicio', split(doc->>'periodo_teste', ' a ')[1]) AS DATE)
            AS test_start,
        try_cast(coalesce(doc->>'periodo_teste_fim', split(doc->>'periodo_teste', ' a ')[2]) AS DATE) AS test_end,
        CASE WHEN is_valid THEN coalesce(json_array_length(doc, '$.features') = num_features, false) END
            AS features_ok,
        try_cast(doc->>'$.metricas.mae_teste' AS DOUBLE) AS mae_teste,
        try_cast(doc->>'$.metricas.mape_teste' AS DOUBLE) AS mape_teste,
        try_cast(doc->>'$.metricas.rmse_teste' AS DOUBLE) AS rmse_teste,
        coalesce(try_cast(doc->>'$.metricas.mae_baseline' AS DOUBLE),
            try_cast(doc->>'$.metricas.mae_baseline_teste' AS DOUBLE)) AS baseline_mae,
        coalesce(try_cast(doc->>'$.metricas.ganho_sobre_baseline_pct' AS DOUBLE),
            try_cast(rtrim(doc->>'$.metricas.melhoria_sobre_baseline', '%') AS DOUBLE)) AS gain_pct
    FROM documents),
latest_documents AS (
    SELECT * FROM metadata WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY site_id, nome_modelo, versao ORDER BY trained_at DESC NULLS LAST, file_id DESC) = 1)"""
