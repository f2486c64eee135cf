"""DuckDB SQL versions of the forecast and model reports."""

from wardcast.plans import datasets_sql as shared

_ERROR_METRICS = """count(*) AS days, avg(actual) AS mean_actual, avg(miss) AS mae,
    sqrt(avg(miss::DOUBLE ** 2)) AS rmse, 100 * avg(miss::DOUBLE / actual) AS mape"""

VOLUME_NAIVE_BASELINE = f"""
WITH {shared.COUNTS_CTE}, {shared.COMPLETE_DAYS_CTE},
scored AS (
    SELECT a.site_id, a.day, a.chegadas AS actual, abs(a.chegadas - b.chegadas) AS miss
    FROM whole_days a JOIN whole_days b ON a.site_id = b.site_id AND a.day = b.day + 7)
SELECT site_id, CASE WHEN day <= DATE '2026-02-28' THEN 'validation' ELSE 'test' END AS split, {_ERROR_METRICS}
FROM scored WHERE day >= DATE '2026-01-01' GROUP BY site_id, split"""

FORECAST_ACCURACY_BY_HORIZON = f"""
WITH {shared.SCORED_LEDGER_CTE}
SELECT site_id, modelo_id, horizonte_dias, {_ERROR_METRICS}, avg(abs(actual - baseline)) AS baseline_mae,
    {shared.zero_out_float_noise("100 * (1 - mae / nullif(baseline_mae, 0))")} AS gain_pct
FROM scored GROUP BY site_id, modelo_id, horizonte_dias"""

FORECAST_RESIDUAL_BREAKDOWN = f"""
WITH {shared.SCORED_LEDGER_CTE}, {shared.dated("scored")},
buckets AS (
    SELECT site_id, modelo_id, miss, 'weekday' AS breakdown, dayname(day) AS bucket FROM dated
    UNION ALL
    SELECT site_id, modelo_id, miss, 'day_type', {shared.DAY_TYPE} FROM dated)
SELECT site_id, modelo_id, breakdown, bucket, count(*) AS forecasts, avg(miss) AS mae,
    max(miss)::DECIMAL(18, 2) AS max_error
FROM buckets GROUP BY ALL"""

WORST_FORECASTS = f"""
WITH {shared.SCORED_LEDGER_CTE}
SELECT site_id, modelo_id,
    (row_number() OVER (PARTITION BY site_id, modelo_id ORDER BY miss DESC, dt_alvo, horizonte_dias))::INT
        AS error_rank,
    dt_alvo, horizonte_dias, actual, valor_previsto, (actual - valor_previsto)::DECIMAL(18, 2) AS residual,
    dayname(dt_alvo) AS day_name
FROM scored QUALIFY error_rank <= 5"""

FORECAST_CALIBRATION = f"""
WITH {shared.SCORED_LEDGER_CTE}
SELECT modelo_id, dt_alvo, horizonte_dias, site_id, actual, valor_previsto, baseline,
    avg(miss) OVER (PARTITION BY site_id, modelo_id, horizonte_dias) AS mae,
    {shared.zero_out_float_noise("valor_previsto - mae")} AS band_low, {shared.zero_out_float_noise("valor_previsto + mae")} AS band_high
FROM scored"""

FORECAST_DRIFT_ALERTS = f"""
WITH {shared.SCORED_LEDGER_CTE},
weeks AS (
    SELECT site_id, modelo_id, date_trunc('week', dt_alvo)::DATE AS week_start, count(*) AS forecasts,
        avg(miss) AS mae
    FROM scored GROUP BY ALL)
SELECT weeks.*, {shared.nan_to_null("mae_teste")} AS threshold,
    coalesce(mae > threshold + 1e-9, false) AS alert
FROM weeks LEFT JOIN model_registry ON id = modelo_id"""

LEDGER_MISSING_FEATURES = """
WITH objects AS (
    SELECT modelo_nome, modelo_versao, horizonte_dias, json_keys(doc) AS names, json_type(doc, '$.*') AS kinds
    FROM (SELECT *, CASE WHEN json_valid(features_usadas) THEN features_usadas END AS doc FROM forecast_ledger)
    WHERE json_type(doc) = 'OBJECT'),
entries AS (
    SELECT modelo_nome, modelo_versao, horizonte_dias, unnest(names) AS feature, unnest(kinds) AS kind
    FROM objects WHERE NOT list_has_any(kinds, ['OBJECT', 'ARRAY']))
SELECT modelo_nome, modelo_versao, horizonte_dias, feature, count(*) AS snapshots,
    count(*) FILTER (kind = 'NULL') AS missing, 100 * missing / snapshots AS missing_pct
FROM entries GROUP BY modelo_nome, modelo_versao, horizonte_dias, feature"""

REVENUE_ROBUST_METRICS = f"""
WITH {shared.SCORED_REVENUE_CTE}, {shared.robust_metrics_cte("scored", "site_id, segment, split")}
SELECT * EXCLUDE (mean_forecast) FROM robust"""

MODEL_METADATA_READ = (
    f"WITH {shared.METADATA_CTE} SELECT * EXCLUDE (file_path) FROM metadata"
)

MODEL_VERSION_COMPARE = f"""
WITH {shared.METADATA_CTE},
compared AS (
    SELECT site_id, unnest(['mae', 'mape', 'rmse']) AS metric,
        unnest([o.mae_teste, o.mape_teste, o.rmse_teste]) AS old_value,
        unnest([n.mae_teste, n.mape_teste, n.rmse_teste]) AS new_value,
        o.test_start AS old_test_start, o.test_end AS old_test_end,
        n.test_start AS new_test_start, n.test_end AS new_test_end
    FROM latest_documents o JOIN latest_documents n USING (site_id, nome_modelo)
    WHERE nome_modelo = 'ps_volume' AND o.versao = 'v1.0' AND n.versao = 'v2.0')
SELECT site_id, metric, old_value, new_value, new_value - old_value AS delta,
    old_test_start, old_test_end, new_test_start, new_test_end
FROM compared"""
