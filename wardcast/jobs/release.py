"""Job that trains and deploys a new version of the arrivals model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardcast.jobs.daily_forecast import forecast_arrivals
from wardcast.jobs.registry import TRAINED_MODEL_FILES
from wardcast.jobs.volume_models import retrain_volume_model
from wardcast.operators.registry import models_from_metadata, build_new_registrations
from wardcast.settings import (
    NEXT_VERSION,
    RETRAINING_CUTOFFS,
    SERVED_VERSION,
    SITE,
    TODAY,
    VOLUME_MODEL,
    Cutoffs,
)
from wardcast.sources.model_documents import parse_metadata
from wardcast.sources.tables import Folder, Outputs, Source, Tables

FORECAST_COLUMNS = (
    "valor_previsto",
    "intervalo_inferior",
    "intervalo_superior",
    "dt_geracao",
)
REGISTRATION_COLUMNS = (
    "status",
    "periodo_treino_inicio",
    "periodo_treino_fim",
    "num_amostras_treino",
    "mae_teste",
)


def release_volume_model(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    version: str = NEXT_VERSION,
    previous_version: str = SERVED_VERSION,
    cutoffs: Cutoffs = RETRAINING_CUTOFFS,
    today: date = TODAY,
    max_rounds: int | None = None,
) -> DataFrame:
    """Train a new arrivals model, register it for the sites it was tested on, and run the daily forecast with it.

    Each step detects work completed by earlier runs, so the job is safe to rerun after an interruption. Returns the
    forecasts written by this run, joined to each site's registry entry.
    """
    tables = Tables(spark, source)
    outputs = Outputs(spark, output)
    current_tables = outputs.ahead_of(tables)
    versions = {"version": version, "previous_version": previous_version}
    retrain_volume_model(
        spark,
        source,
        outputs.folder,
        **versions,
        cutoffs=cutoffs,
        max_rounds=max_rounds,
    )

    registry = outputs.continued("model_registry", tables)
    is_release_model = (col("nome_modelo") == VOLUME_MODEL) & (col("versao") == version)
    trained_df = models_from_metadata(
        parse_metadata(current_tables.read(TRAINED_MODEL_FILES)).filter(
            is_release_model
        )
    )
    # The ledger may reference ids missing from the registry. Reusing one would attribute its rows to the new model.
    max_ledger_model_id = (
        current_tables.read("forecast_ledger").agg(F.max("modelo_id")).first()[0]
    )
    registry.append(
        build_new_registrations(
            registry.read(), trained_df, above=max_ledger_model_id or 0
        )
    )

    written_df = forecast_arrivals(
        spark, source, outputs.folder, version=version, today=today
    ).filter("written")
    registrations_df = registry.read().withColumnsRenamed(
        {"id": "modelo_id", "versao": "modelo_versao"}
    )
    keys = (*SITE, "dt_alvo", "horizonte_dias", "modelo_id", "modelo_versao")
    return (
        written_df.drop(*SITE)
        .join(registrations_df, "modelo_id")
        .select(*keys, *FORECAST_COLUMNS, *REGISTRATION_COLUMNS)
    )
