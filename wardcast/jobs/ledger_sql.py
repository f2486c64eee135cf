"""DuckDB SQL equivalents of the ledger jobs."""

from wardcast.plans import datasets_sql as shared


def build_reconcile_sql(ledger_table: str, counts_table: str, today: str) -> str:
    """Build a subquery that reconciles ``ledger_table`` with the actuals in ``counts_table`` as of ``today``."""
    return f"""(
    SELECT * EXCLUDE (chegadas, miss) REPLACE (
        if(closed_now, chegadas, valor_realizado)::DECIMAL(18, 2) AS valor_realizado,
        if(closed_now, miss, erro_absoluto)::DECIMAL(18, 2) AS erro_absoluto,
        CASE WHEN NOT closed_now THEN erro_percentual WHEN chegadas >= 10
            THEN least(((200000 * miss)::HUGEINT + chegadas) // (2 * chegadas), 9999999)::INT * 0.001
        END::DECIMAL(7, 3) AS erro_percentual,
        if(closed_now, {today} + TIME '04:30', dt_atualizacao_real) AS dt_atualizacao_real)
    FROM (
        SELECT l.*, chegadas, abs(valor_previsto - chegadas) AS miss,
            coalesce(valor_realizado IS NULL AND dt_alvo < {today} AND chegadas > 0, false) AS closed_now
        FROM {ledger_table} l LEFT JOIN {counts_table} c ON c.site_id = l.site_id AND day = dt_alvo))"""


LEDGER_UPSERT = """
WITH models AS (
    SELECT site_id, nome_modelo AS modelo_nome, versao AS modelo_versao, min(id) AS modelo_id
    FROM model_registry GROUP BY ALL),
winners AS (
    SELECT * FROM forecast_batches JOIN models USING (site_id, modelo_nome, modelo_versao)
    WHERE dt_alvo IS NOT NULL AND horizonte_dias IS NOT NULL AND valor_previsto IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY modelo_id, dt_alvo, horizonte_dias ORDER BY dt_geracao DESC, row_id DESC) = 1)
SELECT modelo_id, dt_alvo, horizonte_dias, coalesce(l.site_id, w.site_id) AS site_id,
    coalesce(l.modelo_nome, w.modelo_nome) AS modelo_nome, coalesce(l.modelo_versao, w.modelo_versao) AS modelo_versao,
    w.valor_previsto, w.intervalo_inferior, w.intervalo_superior, w.features_usadas, w.hash_features, w.dt_geracao,
    NULL AS valor_realizado, NULL AS erro_absoluto, NULL AS erro_percentual, NULL AS dt_atualizacao_real,
    if(l.site_id IS NULL, 'inserted', 'updated') AS outcome
FROM winners w LEFT JOIN forecast_ledger l USING (modelo_id, dt_alvo, horizonte_dias)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM forecast_ledger ANTI JOIN winners USING (modelo_id, dt_alvo, horizonte_dias)"""

LEDGER_RECONCILE = f"""
WITH {shared.IN_SCOPE_COUNTS_CTE}
SELECT modelo_id, dt_alvo, horizonte_dias, site_id, valor_previsto,
    valor_realizado, erro_absoluto, erro_percentual, dt_atualizacao_real, closed_now
FROM {build_reconcile_sql("forecast_ledger", "counts", "DATE '2026-04-14'")}"""
