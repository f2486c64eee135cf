"""Long-running service that ingests each nightly extract and runs that day's forecast.

Each run uses the history as of its run date, whether a batch contains several extracts or part of one. An extract that
arrives after a later date has run is ingested but not forecast, as its forecasts would be stale. Failures are recorded
in ``failed_runs`` without stopping the service, but an error is raised on exit if the latest run failed. Cancellation
is not a failure: it aborts the batch immediately, and the interrupted date is reprocessed on restart.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, try_element_at, when

from wardcast.functions.dates import to_day
from wardcast.jobs.arrival_counts import get_arrival_counts
from wardcast.jobs.daily_forecast import (
    SUMMARY_COLUMNS,
    DailyRun,
    baseline_predictions,
    model_predictions,
)
from wardcast.jobs.history import load_feed
from wardcast.jobs.ledger import upsert_changes, get_ledger_table
from wardcast.jobs.volume_models import train_served_model
from wardcast.operators.ledger import LEDGER_KEY, build_reopened_rows
from wardcast.operators.registry import resolve_version
from wardcast.plans import datasets
from wardcast.settings import SERVED_VERSION, VOLUME_MODEL
from wardcast.sources.tables import Folder, Outputs, Source, Tables
from wardcast.sources.workspace import materialize
from wardcast.streaming.runner import is_cancellation, run_stream

log = logging.getLogger(__name__)

FAILED_RUNS = "failed_runs"
# Columns that distinguish ledger rows written by this service from pre-existing rows.
ISSUED_SNAPSHOTS = {
    "modelo_id": "bigint",
    "dt_alvo": "date",
    "horizonte_dias": "int",
    "hash_features": "string",
}
AUDITED_FEATURES = ("lag_7d", "media_movel_28d", "temp_max")

# Takes a run, the counts as of each run date, and the run dates; returns predictions by ``origin``.
Predictor = Callable[[DailyRun, DataFrame, Sequence[date]], DataFrame]


class LedgerBehind(RuntimeError):
    """Raised when all available extracts were processed but the latest run failed."""


def _run_nightly_forecasts(
    run: DailyRun, run_dates: Sequence[date], predict: Predictor
) -> None:
    """Compute predictions for all run dates in one pass, then write them to the ledger one date at a time."""
    if run.ledger.has_reached(run_dates[0].toordinal()):
        # More data arrived for a processed date, so its run may have reconciled rows against partial counts.
        upsert_changes(run.ledger, build_reopened_rows(run.ledger.read(), run_dates[0]))
    loads_df = datasets.aggregate_recent_loads(
        get_arrival_counts(run.tables, run.outputs),
        run_dates[0],
        run.first_needed_day(run_dates[0]),
    )
    counts_df = materialize(datasets.counts_as_of(loads_df, run_dates))
    run.report_unregistered_sites(counts_df)
    get_predictions = cache(lambda: predict(run, counts_df, run_dates))
    for run_date in run_dates:
        is_run_date = col("origin") == run_date
        try:
            run.record(
                get_predictions().filter(is_run_date),
                counts_df.filter(is_run_date),
                run_date,
                progress=run_date.toordinal(),
            )
        except Exception as error:
            if is_cancellation(run.outputs.spark, error):
                raise
            log.exception("the run of %s failed", run_date)
            failure_df = run.outputs.spark.createDataFrame(
                [(run_date, repr(error))], "night date, error string"
            )
            run.outputs.set_aside(FAILED_RUNS, failure_df, key="night")


def _run_forecast_stream(
    tables: Tables,
    outputs: Outputs,
    version: str,
    predict: Predictor,
    files_per_batch: int | None,
    poll_seconds: int | None,
) -> DataFrame:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        history_table = outputs.continued("arrivals", tables)
        run = DailyRun(tables, outputs, version)
        load_feed(batch_df, history_table, outputs)
        extract_dates = sorted(
            row[0]
            for row in batch_df.select(to_day("extracted_at")).distinct().collect()
        )
        if pending_dates := [
            run_date
            for run_date in extract_dates
            if not run.ledger.has_reached(run_date.toordinal() + 1)
        ]:
            _run_nightly_forecasts(run, pending_dates, predict)

    run_stream(
        tables.stream("arrival_feed", files_per_batch),
        "forecast_refresh",
        outputs,
        process_batch,
        poll_seconds,
    )
    ledger_table = get_ledger_table(tables, outputs)
    failures_table = outputs.table(FAILED_RUNS)
    if failures_table.exists():
        last_failed_date = failures_table.read().agg(F.max("night")).first()[0]
        if not ledger_table.has_reached(last_failed_date.toordinal()):
            raise LedgerBehind(
                f"the run of {last_failed_date} failed and no later one has succeeded; see {FAILED_RUNS}"
            )
    return ledger_table.read()


def stream_forecast_refresh(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    version: str = SERVED_VERSION,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Load each nightly extract into the stored history, run the baseline forecast, reconcile and return the ledger."""

    def predict(
        _run: DailyRun, counts_df: DataFrame, _run_dates: Sequence[date]
    ) -> DataFrame:
        return materialize(
            baseline_predictions(counts_df, col("origin"), datasets.SITE_ORIGIN_KEY)
        )

    ledger_df = _run_forecast_stream(
        Tables(spark, source),
        Outputs(spark, output),
        version,
        predict,
        files_per_batch,
        poll_seconds,
    )
    return ledger_df.select(*SUMMARY_COLUMNS)


def stream_model_service(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    models: Folder | None = None,
    version: str = SERVED_VERSION,
    train: bool = True,
    max_rounds: int | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Load each nightly extract into the stored history, forecast with the saved model and reconcile.

    The model is not retrained between runs, and each run uses only weather fetched by its run date. Returns the ledger
    with a ``written`` flag on rows forecast by any run of this service, plus the audited feature values for those rows.
    """
    tables = Tables(spark, source)
    outputs = Outputs(spark, output)
    if train:
        train_served_model(tables, models or outputs.folder, version, max_rounds)
    model = DailyRun(tables, outputs, version).served_model(models)
    snapshots_table = outputs.table("issued_snapshots").create_if_missing(
        ISSUED_SNAPSHOTS
    )

    def predict(
        run: DailyRun, counts_df: DataFrame, run_dates: Sequence[date]
    ) -> DataFrame:
        scored_df = model_predictions(
            model, datasets.volume_serving_rows_as_of(run.tables, counts_df, run_dates)
        )
        predictions_df = materialize(scored_df.drop(*model.spec.features))
        resolved_df = resolve_version(
            predictions_df, run.tables.read("model_registry"), VOLUME_MODEL, version
        )
        snapshots_table.append(resolved_df.withColumnRenamed("day", "dt_alvo"))
        return predictions_df

    ledger_df = _run_forecast_stream(
        tables, outputs, version, predict, files_per_batch, poll_seconds
    )
    written_keys_df = snapshots_table.read().distinct().withColumn("written", lit(True))
    flagged_df = ledger_df.join(
        written_keys_df, [*LEDGER_KEY, "hash_features"], "left"
    ).fillna({"written": False})
    feature_map = from_json(
        when(col("written"), col("features_usadas")), "map<string, double>"
    )
    audit_cols = (
        try_element_at(feature_map, lit(name)).alias(f"seen_{name}")
        for name in AUDITED_FEATURES
    )
    return flagged_df.select(*SUMMARY_COLUMNS, "written", *audit_cols)
