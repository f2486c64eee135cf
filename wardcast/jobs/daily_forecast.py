"""Daily job: forecast the coming week per site, upsert the forecasts into the ledger, and reconcile completed days.

New forecasts and reconciled rows are committed to the ledger atomically, so an interrupted run leaves no partial
changes and reruns are idempotent.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardcast.jobs.arrival_counts import get_arrival_counts
from wardcast.jobs.ledger import (
    upsert_changes,
    get_first_unreconciled_day,
    get_ledger_table,
)
from wardcast.jobs.volume_models import train_served_model
from wardcast.models import features, specs
from wardcast.models.forecaster import Forecaster
from wardcast.models.store import ModelStore
from wardcast.operators import ledger, series
from wardcast.operators.baselines import seasonal_naive
from wardcast.operators.registry import resolve_version
from wardcast.plans import datasets
from wardcast.settings import HORIZON_DAYS, SERVED_VERSION, SITE, TODAY, VOLUME_MODEL
from wardcast.sources.tables import Folder, Outputs, Source, Tables
from wardcast.sources.workspace import materialize

SUMMARY_COLUMNS = (
    *ledger.LEDGER_KEY,
    *SITE,
    "valor_previsto",
    "intervalo_inferior",
    "intervalo_superior",
    "dt_geracao",
    *ledger.CLOSING_COLUMNS,
)


class UnregisteredVersionError(LookupError):
    """Raised when no site is registered for the requested model version."""


class DailyRun:
    """Steps shared by the model job, the baseline job and the streaming service.

    A history or registry table in the output folder takes precedence over the input table.
    """

    def __init__(self, tables: Tables, outputs: Outputs, version: str):
        self.tables = outputs.ahead_of(tables)
        self.outputs = outputs
        self.version = version
        self.ledger = get_ledger_table(tables, outputs)

    def first_needed_day(self, today: date) -> date:
        """Return the earliest date whose count is needed for forecasting or reconciliation."""
        return get_first_unreconciled_day(
            self.ledger, at_latest=today - timedelta(days=features.SCORING_DAYS)
        )

    def daily_counts(self, today: date) -> DataFrame:
        """Materialize the daily counts used by both forecasting and reconciliation."""
        counts_df = get_arrival_counts(self.tables, self.outputs)
        return materialize(
            datasets.recent_counts(counts_df, today, self.first_needed_day(today))
        )

    def served_model(self, folder: Folder | None = None) -> Forecaster:
        """Load this model version, by default from the output folder. At least one site must be registered for it."""
        model = ModelStore(self.outputs.spark, str(folder or self.outputs.folder)).load(
            specs.VOLUME_SPEC, self.version
        )
        is_served_version = (col("nome_modelo") == VOLUME_MODEL) & (
            col("versao") == self.version
        )
        if self.tables.read("model_registry").filter(is_served_version).isEmpty():
            raise UnregisteredVersionError(
                f"no site is registered for {VOLUME_MODEL} {self.version}"
            )
        return model

    def report_unregistered_sites(self, counts_df: DataFrame) -> None:
        sites_df = counts_df.select(*SITE).distinct()
        resolved_df = resolve_version(
            sites_df, self.tables.read("model_registry"), VOLUME_MODEL, self.version
        )
        unregistered_df = resolved_df.filter(col("modelo_id").isNull())
        self.outputs.report(
            "unregistered_sites",
            unregistered_df.select(*SITE, "modelo_nome", "modelo_versao"),
        )

    def record(
        self,
        predictions_df: DataFrame,
        counts_df: DataFrame,
        today: date,
        progress: int | None = None,
    ) -> DataFrame:
        """Upsert predictions and reconcile past rows. Return the ledger with upserted forecasts flagged ``written``."""
        registry_df = self.tables.read("model_registry")
        ledger_df = self.ledger.read()
        forecasts_df = ledger.issue_forecasts(
            predictions_df, registry_df, VOLUME_MODEL, self.version, today
        )
        upserts_df = ledger.build_upsert_rows(
            ledger_df.filter(col("dt_alvo") >= today),
            forecasts_df.dropna(subset="modelo_id"),
        )
        changes_df = upserts_df.unionByName(
            ledger.build_closed_rows(ledger_df, counts_df, today)
        )
        is_written = col("outcome").isin("inserted", "updated").alias("written")
        return upsert_changes(self.ledger, changes_df, progress).select(
            *SUMMARY_COLUMNS, is_written
        )


def baseline_predictions(
    counts_df: DataFrame, today: Column | date, keys: Sequence[str] = SITE
) -> DataFrame:
    """Return seasonal naive (same day last week) forecasts, skipping days whose 7-day lag predates the history."""
    extended_df = series.extend_horizon(
        series.densify(counts_df, keys, fill=0), keys, HORIZON_DAYS
    )
    return series.select_forecast_days(
        seasonal_naive(extended_df, keys, "chegadas"), today
    )


def model_predictions(model: Forecaster, serving_df: DataFrame) -> DataFrame:
    """Score the forecast days, attaching a snapshot of each row's features taken before imputation."""
    return model.predict(
        features.impute_last_known(
            features.with_feature_snapshot(serving_df, model.spec.features)
        )
    )


def forecast_arrivals(
    spark: SparkSession,
    source: Source,
    output: Folder,
    *,
    version: str = SERVED_VERSION,
    today: date = TODAY,
) -> DataFrame:
    """Run the daily forecast with the arrivals model saved in the output folder and return the ledger.

    Fails if the version has not been trained or no site is registered for it.
    """
    run = DailyRun(Tables(spark, source), Outputs(spark, output), version)
    model = run.served_model()
    counts_df = run.daily_counts(today)
    run.report_unregistered_sites(counts_df)
    return run.record(
        model_predictions(
            model, datasets.volume_serving_rows(run.tables, counts_df, today)
        ),
        counts_df,
        today,
    )


def train_and_forecast_arrivals(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    today: date = TODAY,
    max_rounds: int | None = None,
) -> DataFrame:
    """Train the served model version from scratch, then run the daily forecast with it."""
    folder = Outputs(spark, output).folder
    train_served_model(Tables(spark, source), folder, max_rounds=max_rounds)
    return forecast_arrivals(spark, source, folder, today=today)


def forecast_arrivals_by_baseline(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    version: str = SERVED_VERSION,
    today: date = TODAY,
) -> DataFrame:
    """Run the daily forecast with the seasonal naive baseline, as a fallback and benchmark for the model."""
    run = DailyRun(Tables(spark, source), Outputs(spark, output), version)
    counts_df = run.daily_counts(today)
    run.report_unregistered_sites(counts_df)
    return run.record(baseline_predictions(counts_df, today), counts_df, today)
