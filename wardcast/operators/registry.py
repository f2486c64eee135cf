"""The model registry: one row per site and registered model version."""

from collections.abc import Container, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_user,
    desc,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)

from wardcast.functions.numbers import to_number
from wardcast.operators.joins import join_lookup
from wardcast.operators.ranking import first_per_key
from wardcast.sources.schemas import MODEL_REGISTRY, conform_to_schema

REGISTRY_KEY = ("site_id", "nome_modelo", "versao")
_LEDGER_MODEL_KEY = ("site_id", "modelo_nome", "modelo_versao")
PRODUCTION_STATUS = "producao"

# Maps model name prefixes to registry categories.
CATEGORY_BY_PREFIX = {"ps_": "demanda", "fat_": "receita"}

COMPARED_METRICS = ("mae", "mape", "rmse")


def _get_registered_models(registry_df: DataFrame) -> DataFrame:
    """Deduplicate by site, model name and version, keeping the lowest id, and apply the ledger's column names."""
    return first_per_key(registry_df, REGISTRY_KEY, ["id"]).select(
        *[
            col(name).alias(ledger_name)
            for name, ledger_name in zip(REGISTRY_KEY, _LEDGER_MODEL_KEY, strict=True)
        ],
        col("id").alias("modelo_id"),
        to_number("mae_teste").alias("mae_teste"),
    )


def resolve_model_ids(batch_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Look up each pending forecast's ``modelo_id`` by site, model name and version; null if unregistered."""
    return join_lookup(
        batch_df,
        _get_registered_models(registry_df).drop("mae_teste"),
        _LEDGER_MODEL_KEY,
        spread_by="row_id",
        how="left",
    )


def resolve_version(
    df: DataFrame, registry_df: DataFrame, model_name: str, version: str
) -> DataFrame:
    """Label rows with a model version and the site's ``modelo_id`` and ``mae_teste``. Expects few rows per site."""
    labelled_df = df.withColumns(
        {"modelo_nome": lit(model_name), "modelo_versao": lit(version)}
    )
    return labelled_df.join(
        _get_registered_models(registry_df), list(_LEDGER_MODEL_KEY), "left"
    )


def get_next_version(
    registry_df: DataFrame,
    model_names: Sequence[str],
    reserved_versions: Container[str] = (),
) -> str:
    """Return the next major version (e.g. 'v3.0') above all registered for these models, skipping reserved ones."""
    major = regexp_extract("versao", r"^v(\d+)", 1).try_cast("bigint")
    max_major = (
        registry_df.filter(col("nome_modelo").isin(*model_names))
        .agg(F.max(major))
        .first()[0]
    )
    return next(
        version
        for number in count((max_major or 0) + 1)
        if (version := f"v{number}.0") not in reserved_versions
    )


def latest_documents(metadata_df: DataFrame) -> DataFrame:
    """Return the latest valid metadata document, by training time, for each site, model name and version."""
    return first_per_key(
        metadata_df.filter("is_valid"),
        REGISTRY_KEY,
        [desc("trained_at"), desc("file_id")],
    )


def models_from_metadata(metadata_df: DataFrame) -> DataFrame:
    """Return the latest valid metadata for each model, using the registry's column names."""
    return latest_documents(metadata_df).withColumnsRenamed(
        {
            "file_path": "caminho_metadata",
            "train_start": "periodo_treino_inicio",
            "train_end": "periodo_treino_fim",
        }
    )


def build_new_registrations(
    registry_df: DataFrame, models_df: DataFrame, above: int = 0
) -> DataFrame:
    """Build full registry rows for unregistered models, with ids greater than all existing ids and ``above``.

    Ids are generated per partition, so they are unique but not consecutive, and nondeterministic until written.
    """
    max_id = registry_df.agg(greatest(F.max("id"), lit(above))).scalar()
    category_exprs = [
        when(col("nome_modelo").startswith(prefix), category)
        for prefix, category in CATEGORY_BY_PREFIX.items()
    ]
    registered_df = registry_df.select(*REGISTRY_KEY).distinct()
    unregistered_df = models_df.join(
        registered_df, list(REGISTRY_KEY), "left_anti"
    ).sortWithinPartitions(*REGISTRY_KEY)
    registrations_df = unregistered_df.withColumns(
        {
            "id": max_id + 1 + monotonically_increasing_id(),
            "categoria": coalesce(*category_exprs),
            "status": lit(PRODUCTION_STATUS),
            "criado_por": current_user(),
        }
    )
    return conform_to_schema(registrations_df, MODEL_REGISTRY)


def compare_versions(
    metadata_df: DataFrame, model_name: str, old_version: str, new_version: str
) -> DataFrame:
    """Compare the test metrics of two model versions for the sites that have both.

    The test periods are included because they may differ, which by itself can change the metrics.
    """
    documents_df = latest_documents(
        metadata_df.filter(
            (col("nome_modelo") == model_name)
            & col("versao").isin(old_version, new_version)
        )
    )
    test_results = struct(
        "test_start", "test_end", *[f"{metric}_teste" for metric in COMPARED_METRICS]
    )
    paired_df = documents_df.groupBy("site_id").agg(
        F.max(when(col("versao") == old_version, test_results)).alias("old"),
        F.max(when(col("versao") == new_version, test_results)).alias("new"),
    )
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(f"old.{metric}_teste").alias("old_value"),
            col(f"new.{metric}_teste").alias("new_value"),
            (col(f"new.{metric}_teste") - col(f"old.{metric}_teste")).alias("delta"),
        )
        for metric in COMPARED_METRICS
    ]
    bounds = ("test_start", "test_end")
    period_cols = [
        col(f"{side}.{bound}").alias(f"{side}_{bound}")
        for side in ("old", "new")
        for bound in bounds
    ]
    return paired_df.dropna(subset=["old", "new"]).select(
        "site_id", inline(array(*metric_structs)), *period_cols
    )
