"""Job that syncs the ``model_registry`` table with the trained models' metadata documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardcast.models.specs import ModelSpec
from wardcast.operators.registry import (
    COMPARED_METRICS,
    REGISTRY_KEY,
    models_from_metadata,
    build_new_registrations,
)
from wardcast.sources.model_documents import parse_metadata
from wardcast.sources.tables import Folder, Outputs, Source, Tables
from wardcast.sources.workspace import materialize

TRAINED_MODEL_FILES = "trained_model_files"

# Fields of a site's metadata document: those copied from the saved model's metadata, and the site-specific ones.
_MODEL_METADATA_COLUMNS = (
    "nome",
    "versao",
    "descricao",
    "algoritmo",
    "data_treino",
    "num_features",
    "num_arvores",
    "features",
)
_SITE_METADATA_COLUMNS = (
    "periodo_treino_inicio",
    "periodo_treino_fim",
    "periodo_teste_inicio",
    "periodo_teste_fim",
)

SUMMARY_COLUMNS = (
    "id",
    *REGISTRY_KEY,
    "status",
    "caminho_metadata",
    "periodo_treino_inicio",
    "periodo_treino_fim",
    "num_features",
    "mae_teste",
    "mape_teste",
    "rmse_teste",
)


def read_model_documents(tables: Tables) -> DataFrame:
    """Read ``model_files``, unioned with ``trained_model_files`` if that table exists."""
    model_files_df = tables.read("model_files")
    return (
        model_files_df.unionByName(tables.read(TRAINED_MODEL_FILES))
        if tables.has(TRAINED_MODEL_FILES)
        else model_files_df
    )


def register_models(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Register models that have a metadata document but no registry entry, and report ``invalid_model_files``.

    Includes the arrivals models that training wrote to the output folder.
    Returns the registry, with ``is_new`` flagging the rows added by this run.
    """
    tables = Tables(spark, source)
    outputs = Outputs(spark, output)
    metadata_df = materialize(
        parse_metadata(read_model_documents(outputs.ahead_of(tables)))
    )
    outputs.report(
        "invalid_model_files",
        metadata_df.filter(~col("is_valid")).select("file_id", "site_id", "file_path"),
    )
    registry = outputs.continued("model_registry", tables)
    existing_df = registry.read()
    added_df = registry.append(
        build_new_registrations(existing_df, models_from_metadata(metadata_df))
    )
    flagged_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        added_df.withColumn("is_new", lit(True))
    )
    return flagged_df.select(*SUMMARY_COLUMNS, "is_new")
