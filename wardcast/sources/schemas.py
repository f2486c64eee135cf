"""Declared schemas of the input tables, as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardcast.functions.numbers import MONEY
from wardcast.settings import WEATHER_MEASURES

Schema = Mapping[str, str]

SITES = {
    "site_id": "bigint",
    "site_name": "string",
    "location_id": "bigint",
    "region_code": "string",
}

HOLIDAY_RULES = {
    "rule_id": "bigint",
    "region_code": "string",
    "holiday_name": "string",
    "rule_month": "int",
    "rule_day": "int",
    "easter_offset": "int",
    "first_year": "int",
    "last_year": "int",
}

_ENCOUNTER = {
    "nr_atendimento": "bigint",
    "site_id": "bigint",
    "dt_entrada": "timestamp_ntz",
    "ds_clinica": "string",
    "hora_entrada": "int",
    "dia_semana": "int",
    "triage": "string",
    "stay_minutes": "int",
    "notes": "string",
}
ARRIVALS = {**_ENCOUNTER, "loaded_at": "timestamp_ntz"}
ARRIVAL_FEED = {"row_id": "bigint", **_ENCOUNTER, "extracted_at": "timestamp_ntz"}

BILLING_ITEMS = {
    "nr_atendimento": "bigint",
    "site_id": "bigint",
    "dt_entrada": "date",
    "tipo_atendimento": "string",
    "ds_clinica": "string",
    "revenue_group": "string",
    "sector": "string",
    "vl_produzido": MONEY,
}

WEATHER_PAYLOADS = {
    "payload_id": "bigint",
    "location_id": "bigint",
    "endpoint": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
WEATHER_CACHE = {
    "location_id": "bigint",
    "weather_date": "date",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
}

# The stored cache also tracks each row's source API response; these columns are null for seed rows.
STORED_WEATHER_CACHE = {
    **WEATHER_CACHE,
    "endpoint": "string",
    "payload_id": "bigint",
    "fetched_at": "timestamp_ntz",
}

MODEL_REGISTRY = {
    "id": "bigint",
    "site_id": "bigint",
    "nome_modelo": "string",
    "versao": "string",
    "descricao": "string",
    "categoria": "string",
    "algoritmo": "string",
    "caminho_pkl": "string",
    "caminho_metadata": "string",
    "periodo_treino_inicio": "date",
    "periodo_treino_fim": "date",
    "num_amostras_treino": "int",
    "mae_teste": "double",
    "mape_teste": "double",
    "rmse_teste": "double",
    "num_features": "int",
    "status": "string",
    "criado_por": "string",
    "observacoes": "string",
}
MODEL_FILES = {
    "file_id": "bigint",
    "site_id": "bigint",
    "file_path": "string",
    "body": "string",
}

_FORECAST = {
    "dt_alvo": "date",
    "horizonte_dias": "int",
    "site_id": "bigint",
    "modelo_nome": "string",
    "modelo_versao": "string",
    "valor_previsto": MONEY,
    "intervalo_inferior": MONEY,
    "intervalo_superior": MONEY,
    "features_usadas": "string",
    "hash_features": "string",
    "dt_geracao": "timestamp_ntz",
}
FORECAST_BATCHES = {"row_id": "bigint", **_FORECAST}
FORECAST_LEDGER = {
    "modelo_id": "bigint",
    **_FORECAST,
    "valor_realizado": MONEY,
    "erro_absoluto": MONEY,
    "erro_percentual": "decimal(7,3)",
    "dt_atualizacao_real": "timestamp_ntz",
}

# The stored ledger also tracks the ingestion sequence number of forecasts loaded from a batch; null otherwise.
STORED_LEDGER = {**FORECAST_LEDGER, "row_id": "bigint"}

REVENUE_FORECASTS = {
    "site_id": "bigint",
    "tipo_atendimento": "string",
    "dt_alvo": "date",
    "valor_previsto": MONEY,
}

INPUT_TABLES: Mapping[str, Schema] = {
    "sites": SITES,
    "holiday_rules": HOLIDAY_RULES,
    "arrivals": ARRIVALS,
    "arrival_feed": ARRIVAL_FEED,
    "billing_items": BILLING_ITEMS,
    "weather_payloads": WEATHER_PAYLOADS,
    "weather_cache": WEATHER_CACHE,
    "model_registry": MODEL_REGISTRY,
    "model_files": MODEL_FILES,
    "forecast_ledger": FORECAST_LEDGER,
    "forecast_batches": FORECAST_BATCHES,
    "revenue_forecasts": REVENUE_FORECASTS,
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Return ``df`` if it has every ``schema`` column with the declared type; otherwise raise, listing all mismatches."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df


def conform_to_schema(df: DataFrame, schema: Schema, *extra_cols: str) -> DataFrame:
    """Select and cast the ``schema`` columns in order, filling missing ones with null, then append ``extra_cols``."""
    existing_cols = set(df.columns)
    schema_cols = [
        (col(name) if name in existing_cols else lit(None)).cast(dtype).alias(name)
        for name, dtype in schema.items()
    ]
    return df.select(*schema_cols, *extra_cols)
