"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from wardcast.jobs.history_sql import FIRST_VERSIONS
from wardcast.jobs.ledger_sql import LEDGER_UPSERT
from wardcast.plans import datasets_sql as shared

STREAM_DAILY_COUNTS = f"""
WITH {FIRST_VERSIONS}
SELECT site_id, dt_entrada::DATE AS day, count(*) AS chegadas,
    count(*) FILTER ({shared.IS_IN_SCOPE}) AS without_cardiology
FROM first_versions GROUP BY site_id, day"""

STREAM_SEGMENT_REVENUE = """
SELECT site_id, dt_entrada AS day, tipo_atendimento, coalesce(sum(vl_produzido), 0)::DECIMAL(18, 2) AS vl_total,
    count(*) AS qt_itens, count(DISTINCT nr_atendimento) AS qt_atendimentos
FROM billing_items GROUP BY ALL"""

STREAM_LEDGER_UPSERT = f"SELECT * EXCLUDE (outcome) FROM ({LEDGER_UPSERT})"

STREAM_WEATHER_MERGE = f"""
WITH {shared.WEATHER_RESPONSE_DAYS_CTE}, {shared.CACHED_WEATHER_CTE}
SELECT location_id, weather_date, payload_id, fetched_at, {shared.WEATHER_COLUMNS}
FROM (SELECT * FROM answer_days UNION ALL BY NAME SELECT * RENAME (day AS weather_date) FROM cached)
QUALIFY row_number() OVER (
    PARTITION BY location_id, weather_date ORDER BY fetched_at DESC NULLS LAST, payload_id DESC, pos DESC) = 1"""
