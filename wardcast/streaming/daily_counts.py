"""Incrementally update daily arrival counts from the extraction feed.

Lateness depends on a row's extraction time rather than its processing time, so there is no watermark.
Instead, a state table tracks the counted version of each encounter. If an earlier version arrives out of order,
the count moves to that version's site and day. Each batch reads only the encounter ID range partitions it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from wardcast.functions.dates import to_day
from wardcast.operators.ingest import ENCOUNTER_KEY, LANDING_ORDER, first_versions
from wardcast.operators.joins import prune_by_batch_keys
from wardcast.settings import REMOVED_CLINIC, SITE
from wardcast.sources.layouts import (
    PartitionLayout,
    partition_by_period,
    partition_by_range,
)
from wardcast.sources.stored import StoredTable
from wardcast.sources.tables import Folder, Outputs, Source, Tables
from wardcast.sources.workspace import materialize
from wardcast.streaming.runner import run_stream

DAILY_COUNTS = {
    "site_id": "bigint",
    "day": "date",
    "chegadas": "bigint",
    "without_cardiology": "bigint",
}

# Versions are compared as structs of these fields, so the field order makes them sort by ingestion order.
_ENCOUNTER_VERSION_FIELDS = {
    "extracted_at": "timestamp_ntz",
    "row_id": "bigint",
    "site_id": "bigint",
    "day": "date",
    "is_served": "boolean",
}
COUNTED_ENCOUNTERS = {ENCOUNTER_KEY: "bigint", **_ENCOUNTER_VERSION_FIELDS}
ENCOUNTERS_PER_RANGE = 1 << 22


def _partition_by_encounter() -> PartitionLayout:
    return partition_by_range(ENCOUNTER_KEY, ENCOUNTERS_PER_RANGE)


def _get_encounter_upserts(batch_df: DataFrame, state_table: StoredTable) -> DataFrame:
    """Return new or earlier encounter versions (``taken``) with the stored version each replaces (``withdrawn``), if any."""
    versions_df = first_versions(batch_df).withColumns(
        {
            "day": to_day("dt_entrada"),
            "is_served": ~col("ds_clinica").eqNullSafe(REMOVED_CLINIC),
        }
    )
    candidates_df = materialize(
        versions_df.select(
            ENCOUNTER_KEY, struct(*_ENCOUNTER_VERSION_FIELDS).alias("taken")
        )
    )
    stored_df = prune_by_batch_keys(
        state_table.read(
            state_table.touched_by(candidates_df, _partition_by_encounter())
        ),
        candidates_df,
        [ENCOUNTER_KEY],
    )
    joined_df = candidates_df.join(
        stored_df.select(
            ENCOUNTER_KEY, struct(*_ENCOUNTER_VERSION_FIELDS).alias("withdrawn")
        ),
        ENCOUNTER_KEY,
        "left",
    )
    return joined_df.filter(
        col("withdrawn").isNull() | (col("taken") < col("withdrawn"))
    )


def _compute_count_deltas(upserts_df: DataFrame) -> DataFrame:
    def build_delta(version_col: str, sign: int) -> Column:
        served_delta = sign * col(f"{version_col}.is_served").cast("int")
        return struct(
            f"{version_col}.site_id",
            f"{version_col}.day",
            lit(sign).alias("chegadas"),
            served_delta.alias("without_cardiology"),
        )

    deltas_df = upserts_df.select(
        inline(array(build_delta("taken", 1), build_delta("withdrawn", -1)))
    )
    return _sum_daily_counts(deltas_df.dropna(subset="day"))


def _sum_daily_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*SITE, "day").agg(
        *[F.sum(name).alias(name) for name in ("chegadas", "without_cardiology")]
    )


def _apply_count_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _sum_daily_counts(stored.unionByName(changes)).filter(col("chegadas") > 0)


def stream_daily_counts(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update ``daily_counts`` from the arrival feed, counting each encounter once, and return the table."""
    outputs = Outputs(spark, output)
    counts_table = outputs.table("daily_counts").create_if_missing(DAILY_COUNTS)
    state_table = outputs.table("counted_encounters").create_if_missing(
        COUNTED_ENCOUNTERS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Encounter state is committed last, so a replayed batch produces either the same upserts or none.
        upserts_df = materialize(_get_encounter_upserts(batch_df, state_table))
        if not counts_table.has_reached(batch_id):
            counts_table.merge(
                _compute_count_deltas(upserts_df),
                partition_by_period("day"),
                _apply_count_deltas,
                progress=batch_id,
            )
        state_table.upsert(
            upserts_df.select(ENCOUNTER_KEY, "taken.*"),
            [ENCOUNTER_KEY],
            _partition_by_encounter(),
        )

    feed_df = Tables(spark, source).stream("arrival_feed", files_per_batch)
    projected_df = feed_df.select(
        ENCOUNTER_KEY, *LANDING_ORDER, *SITE, "dt_entrada", "ds_clinica"
    )
    run_stream(projected_df, "daily_counts", outputs, process_batch, poll_seconds)
    return counts_table.read()
