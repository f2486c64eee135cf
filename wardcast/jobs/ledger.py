"""Jobs that update the stored ``forecast_ledger`` table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardcast.jobs.arrival_counts import get_arrival_counts
from wardcast.operators import ledger
from wardcast.operators.joins import prune_by_batch_min
from wardcast.operators.registry import resolve_model_ids
from wardcast.plans import datasets
from wardcast.settings import SITE, TODAY
from wardcast.sources.layouts import partition_by_period
from wardcast.sources.schemas import FORECAST_LEDGER, STORED_LEDGER
from wardcast.sources.stored import StoredTable
from wardcast.sources.tables import Folder, Outputs, Source, Tables
from wardcast.sources.workspace import materialize

log = logging.getLogger(__name__)


def get_ledger_table(tables: Tables, outputs: Outputs) -> StoredTable:
    return outputs.continued("forecast_ledger", tables, STORED_LEDGER)


def get_first_unreconciled_day(table: StoredTable, at_latest: date) -> date:
    """Return the earliest target date still missing an actual, capped at ``at_latest``."""
    earliest_day = ledger.get_open_rows(table.read()).agg(F.min("dt_alvo")).first()[0]
    return min(earliest_day or at_latest, at_latest)


def upsert_changes(
    table: StoredTable, changes_df: DataFrame, progress: int | None = None
) -> DataFrame:
    """Atomically upsert changed rows and log counts by outcome. Return the ledger with each row's ``outcome``."""
    changes_df = materialize(changes_df)
    table.upsert(
        changes_df, ledger.LEDGER_KEY, partition_by_period("dt_alvo", "week"), progress
    )
    outcome_counts = dict(changes_df.groupBy("outcome").count().collect())
    log.info(
        "ledger rows: %s",
        ", ".join(
            f"{outcome_counts.get(outcome, 0)} {outcome}" for outcome in ledger.OUTCOMES
        ),
    )
    return ledger.with_outcome(table.read(), changes_df)


def validate_forecasts(
    batch_df: DataFrame, tables: Tables, outputs: Outputs
) -> DataFrame:
    """Resolve model IDs for pending forecasts, quarantine rejected rows, and return the latest forecast per key."""
    resolved_df = resolve_model_ids(batch_df, tables.read("model_registry"))
    outputs.set_aside(
        "rejected_forecasts", ledger.rejected_forecasts(resolved_df), key="row_id"
    )
    return ledger.get_latest_forecasts(resolved_df)


def ledger_upsert(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Upsert pending forecasts into the ledger and return it with each row's ``outcome``."""
    tables = Tables(spark, source)
    outputs = Outputs(spark, output)
    table = get_ledger_table(tables, outputs)
    batch_df = tables.read("forecast_batches")
    existing_df = prune_by_batch_min(table.read(), batch_df, "dt_alvo")
    changes_df = ledger.build_upsert_rows(
        existing_df, validate_forecasts(batch_df, tables, outputs)
    )
    return upsert_changes(table, changes_df).select(*FORECAST_LEDGER, "outcome")


def ledger_reconcile(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    today: date = TODAY,
) -> DataFrame:
    """Reconcile past forecasts with their actuals and return the ledger with those rows flagged ``closed_now``."""
    tables = Tables(spark, source)
    outputs = Outputs(spark, output)
    table = get_ledger_table(tables, outputs)
    start_date = get_first_unreconciled_day(table, today)
    counts_df = get_arrival_counts(outputs.ahead_of(tables), outputs).filter(
        col("day") >= start_date
    )
    reconciled_df = ledger.build_closed_rows(
        table.read(), datasets.recent_counts(counts_df, today, start_date), today
    )
    closed_now = (col("outcome") == "closed").alias("closed_now")
    columns = (*ledger.LEDGER_KEY, *SITE, "valor_previsto", *ledger.CLOSING_COLUMNS)
    return upsert_changes(table, reconciled_df).select(*columns, closed_now)
