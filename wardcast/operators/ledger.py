"""The forecast ledger: one row per model, target day and horizon, closed once the day's actual is known.

These operators compute only the rows that change. A job upserts them into the stored ledger.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_keys,
    struct,
    try_element_at,
    when,
)

from wardcast.functions.dates import local_timestamp
from wardcast.functions.documents import is_flat_json, parse_json_strict
from wardcast.functions.errors import absolute_error, percent_error
from wardcast.functions.numbers import MONEY, percent
from wardcast.operators.ranking import first_per_key
from wardcast.operators.registry import resolve_version
from wardcast.settings import RUN_TIME
from wardcast.sources.schemas import STORED_LEDGER, conform_to_schema

LEDGER_KEY = ("modelo_id", "dt_alvo", "horizonte_dias")
# Deduplication order: for each key, the forecast with the highest values in these columns is kept.
RUN_ORDER = ("dt_geracao", "row_id")
# Change types that a run can apply to a row.
OUTCOMES = ("inserted", "updated", "closed", "reopened")
# These columns are null until a row is closed.
CLOSING_COLUMNS = (
    "valor_realizado",
    "erro_absoluto",
    "erro_percentual",
    "dt_atualizacao_real",
)
# These columns are set on insert and never updated.
_MODEL_KEY = ("site_id", "modelo_nome", "modelo_versao")


def _reject_reason() -> Column:
    return (
        when(col("modelo_id").isNull(), "model is not registered")
        .when(col("dt_alvo").isNull(), "no target day")
        .when(col("horizonte_dias").isNull(), "no horizon")
        .when(col("valor_previsto").isNull(), "no forecast")
    )


def rejected_forecasts(resolved_df: DataFrame) -> DataFrame:
    """Return the distinct forecasts that fail ledger validation, with the rejection ``reason``."""
    return (
        resolved_df.withColumn("reason", _reject_reason())
        .dropna(subset="reason")
        .distinct()
    )


def get_latest_forecasts(resolved_df: DataFrame) -> DataFrame:
    """Return the latest valid forecast for each ledger key."""
    return first_per_key(
        resolved_df.filter(_reject_reason().isNull()),
        LEDGER_KEY,
        list(map(desc, RUN_ORDER)),
    )


def issue_forecasts(
    predictions_df: DataFrame,
    registry_df: DataFrame,
    model_name: str,
    version: str,
    today: date,
) -> DataFrame:
    """Convert today's predictions to ledger forecasts; ``modelo_id`` is null for sites without the model.

    ``predictions_df`` must contain ``site_id``, ``day``, ``horizonte_dias`` and ``forecast``. The band is the
    forecast +/- the registered test MAE at every horizon. It is not a calibrated interval and may go below 0.
    """
    forecast = col("forecast").cast(MONEY)
    margin = col("mae_teste").try_cast(MONEY)
    return resolve_version(
        predictions_df, registry_df, model_name, version
    ).withColumns(
        {
            "dt_alvo": col("day"),
            "valor_previsto": forecast,
            "intervalo_inferior": forecast - margin,
            "intervalo_superior": forecast + margin,
            "dt_geracao": local_timestamp(today, RUN_TIME),
        }
    )


def build_upsert_rows(ledger_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Convert forecasts (at most one per key) to ledger rows with ``outcome`` 'inserted' or 'updated'.

    Updating a row reopens it, because its actual and errors belonged to the replaced forecast.
    """
    stored_df = ledger_df.select(*LEDGER_KEY, struct(*_MODEL_KEY).alias("_stored"))
    column_exprs = {name: coalesce(f"_stored.{name}", name) for name in _MODEL_KEY}
    column_exprs["outcome"] = when(col("_stored").isNull(), "inserted").otherwise(
        "updated"
    )
    return conform_to_schema(
        forecasts_df.join(stored_df, list(LEDGER_KEY), "left").withColumns(
            column_exprs
        ),
        STORED_LEDGER,
        "outcome",
    )


def get_open_rows(ledger_df: DataFrame) -> DataFrame:
    """Return the ledger rows that have no actual yet."""
    return ledger_df.filter(col("valor_realizado").isNull())


def build_closed_rows(
    ledger_df: DataFrame, counts_df: DataFrame, today: date
) -> DataFrame:
    """Fill in actuals and errors for open rows of past days with arrivals, setting ``outcome`` to 'closed'.

    ``counts_df`` must contain ``site_id``, ``day`` and ``chegadas``. A day without arrivals stays open, because
    a late export is more likely than an empty emergency room.
    """
    actuals_df = counts_df.filter(col("chegadas") > 0).select(
        "site_id", col("day").alias("dt_alvo"), "chegadas"
    )
    matched_df = (
        get_open_rows(ledger_df)
        .filter(col("dt_alvo") < today)
        .join(actuals_df, ["site_id", "dt_alvo"])
    )
    closed_df = matched_df.withColumns(
        {
            "valor_realizado": col("chegadas"),
            "erro_absoluto": absolute_error("chegadas", "valor_previsto"),
            "erro_percentual": percent_error("chegadas", "valor_previsto"),
            "dt_atualizacao_real": local_timestamp(today, RUN_TIME),
            "outcome": lit("closed"),
        }
    )
    return conform_to_schema(closed_df, STORED_LEDGER, "outcome")


def build_reopened_rows(ledger_df: DataFrame, run_date: date) -> DataFrame:
    """Reopen the rows closed by the run on ``run_date``, setting ``outcome`` to 'reopened'."""
    closed_df = ledger_df.filter(
        col("dt_atualizacao_real") == local_timestamp(run_date, RUN_TIME)
    )
    return conform_to_schema(
        closed_df.drop(*CLOSING_COLUMNS).withColumn("outcome", lit("reopened")),
        STORED_LEDGER,
        "outcome",
    )


def with_outcome(ledger_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add each ledger row's ``outcome`` from ``changes_df``, defaulting to 'kept' for unchanged rows."""
    outcomes_df = changes_df.select(*LEDGER_KEY, "outcome")
    return ledger_df.join(outcomes_df, list(LEDGER_KEY), "left").fillna(
        {"outcome": "kept"}
    )


def count_missing_features(ledger_df: DataFrame) -> DataFrame:
    """Count nulls for each feature in the stored snapshots, per model version and horizon.

    Snapshots that are not flat JSON objects are skipped.
    """
    group_cols = ("modelo_nome", "modelo_versao", "horizonte_dias")
    snapshot = when(
        is_flat_json("features_usadas"),
        parse_json_strict("features_usadas", "map<string, string>"),
    )
    is_missing = try_element_at("_snapshot", "feature").isNull()
    return (
        ledger_df.select(*group_cols, snapshot.alias("_snapshot"))
        .withColumn("feature", explode(array_distinct(map_keys("_snapshot"))))
        .groupBy(*group_cols, "feature")
        .agg(count("*").alias("snapshots"), count_if(is_missing).alias("missing"))
        .withColumn("missing_pct", percent("missing", "snapshots"))
    )
