"""DuckDB SQL for the ledger state after the daily baseline run."""

from datetime import date

from wardcast.jobs.ledger_sql import build_reconcile_sql
from wardcast.plans import datasets_sql as shared
from wardcast.settings import TODAY


def build_baseline_run_sql(run_date: date) -> str:
    today = f"DATE '{run_date}'"
    return f"""
WITH {shared.counts(f"{shared.IS_IN_SCOPE} AND dt_entrada < {today}")},
models AS (
    SELECT site_id, id AS modelo_id, try_cast(mae_teste::VARCHAR AS DECIMAL(18, 2)) AS margin
    FROM model_registry WHERE nome_modelo = 'ps_volume' AND versao = 'v2.0'
    QUALIFY id = min(id) OVER (PARTITION BY site_id)),
targets AS (
    SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY dt_alvo))::INT AS horizonte_dias
    FROM (
        SELECT site_id, min(day) AS first_day, max(day) + unnest(range(1, 8))::INT AS dt_alvo
        FROM counts GROUP BY site_id)
    WHERE dt_alvo >= {today}),
issued AS (
    SELECT modelo_id, dt_alvo, horizonte_dias, t.site_id, coalesce(chegadas, 0)::DECIMAL(18, 2) AS valor_previsto,
        (valor_previsto - margin)::DECIMAL(18, 2) AS intervalo_inferior,
        (valor_previsto + margin)::DECIMAL(18, 2) AS intervalo_superior, {today} + TIME '04:30' AS dt_geracao
    FROM targets t JOIN models USING (site_id) LEFT JOIN counts c ON c.site_id = t.site_id AND day = dt_alvo - 7
    WHERE dt_alvo - 7 >= first_day),
others AS (SELECT * FROM forecast_ledger ANTI JOIN issued USING (modelo_id, dt_alvo, horizonte_dias))
SELECT modelo_id, dt_alvo, horizonte_dias, site_id, valor_previsto, intervalo_inferior, intervalo_superior,
    dt_geracao, valor_realizado, erro_absoluto, erro_percentual, dt_atualizacao_real, false AS written
FROM {build_reconcile_sql("others", "counts", today)}
UNION ALL BY NAME
SELECT *, true AS written FROM issued"""


FORECAST_ARRIVALS_BY_BASELINE = build_baseline_run_sql(TODAY)
