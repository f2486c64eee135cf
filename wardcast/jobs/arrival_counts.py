"""In-scope arrival counts per site, day and load date, maintained incrementally to avoid rescanning the history."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.plans import datasets
from wardcast.sources.layouts import partition_by_period
from wardcast.sources.stored import TablePart, StoredTable
from wardcast.sources.tables import Outputs, Tables
from wardcast.sources.workspace import materialize

ARRIVAL_COUNTS_SCHEMA = {
    "site_id": "bigint",
    "loaded_on": "date",
    "day": "date",
    "chegadas": "bigint",
}


def _part_checkpoint_id(part: TablePart) -> int:
    return int.from_bytes(sha256(part.path.encode()).digest()[:6])


def _sum_arrival_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("site_id", "loaded_on", "day").agg(
        F.sum("chegadas").alias("chegadas")
    )


def update_arrival_counts(history: StoredTable, outputs: Outputs) -> DataFrame:
    """Merge counts from unprocessed history parts into ``arrival_counts`` and return that table.

    The table checkpoints the last history part it processed. It therefore catches up if a job failed between the
    history write and the counts write, and is fully recomputed if the history was replaced.
    """
    counts_table = outputs.table("arrival_counts")
    checkpoint_ids = [_part_checkpoint_id(part) for part in history.parts]
    num_processed = (
        checkpoint_ids.index(counts_table.progress) + 1
        if counts_table.progress in checkpoint_ids
        else 0
    )
    if not num_processed and counts_table.exists():
        counts_table.replace(counts_table.read().limit(0))
    counts_table.create_if_missing(ARRIVAL_COUNTS_SCHEMA)
    if pending_parts := history.parts[num_processed:]:
        new_counts_df = materialize(
            _sum_arrival_counts(
                datasets.counts_by_load_date(history.read(pending_parts))
            )
        )
        counts_table.merge(
            new_counts_df,
            partition_by_period("day"),
            lambda existing_df, new_df: _sum_arrival_counts(
                existing_df.unionByName(new_df)
            ),
            checkpoint_ids[-1],
        )
    return counts_table.read()


def get_arrival_counts(tables: Tables, outputs: Outputs) -> DataFrame:
    """Return counts for the input ``arrivals``. Only plain Parquet is rescanned every run, as any of it may change."""
    history = tables.stored("arrivals")
    return (
        update_arrival_counts(history, outputs)
        if history
        else datasets.counts_by_load_date(tables.read("arrivals"))
    )
