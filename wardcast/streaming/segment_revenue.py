"""Daily revenue per care type, updated incrementally as billing items are posted.

Items can arrive arbitrarily late, so the encounter deduplication state can never expire. It is stored in a table
rather than in executor state, and each micro-batch reads only the weekly partitions it has items in.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
)

from wardcast.functions.aggregates import money_sum
from wardcast.functions.bitsets import bit_mask, block_index
from wardcast.functions.numbers import MONEY
from wardcast.operators.joins import prune_by_batch_keys
from wardcast.operators.revenue import AMOUNT, ENCOUNTER, ENTRY_DAY
from wardcast.sources.layouts import partition_by_period
from wardcast.sources.stored import StoredTable
from wardcast.sources.tables import Folder, Outputs, Source, Tables
from wardcast.sources.workspace import materialize
from wardcast.streaming.runner import run_stream

_DAY_KEY = {"site_id": "bigint", "day": "date", "tipo_atendimento": "string"}
CARE_TYPE_REVENUE = {
    **_DAY_KEY,
    "vl_total": MONEY,
    "qt_itens": "bigint",
    "qt_atendimentos": "bigint",
}

# Bitmaps of the encounters counted so far.
_BLOCK_KEY = {**_DAY_KEY, "block": "bigint"}
BILLED_ENCOUNTERS = {**_BLOCK_KEY, "bits": "bigint"}


def _aggregate_by_block(
    items_df: DataFrame, encounters_table: StoredTable
) -> DataFrame:
    """Return revenue and item count per encounter block, with the bitmap (``bits``) and count of new encounters."""
    totals_df = materialize(
        items_df.withColumn("block", block_index(ENCOUNTER))
        .groupBy(*_BLOCK_KEY)
        .agg(
            money_sum(AMOUNT).alias("vl_total"),
            count("*").alias("qt_itens"),
            bit_or(bit_mask(ENCOUNTER)).alias("billed"),
        )
    )
    stored_df = encounters_table.read(
        encounters_table.touched_by(totals_df, partition_by_period("day", "week"))
    )
    known_df = prune_by_batch_keys(
        stored_df, totals_df, ["site_id", "day", "block"]
    ).withColumnRenamed("bits", "counted")
    join_conditions = [
        col(f"batch.{name}").eqNullSafe(col(f"known.{name}")) for name in _BLOCK_KEY
    ]
    new_bits = col("billed").bitwiseAND(bitwise_not(coalesce("counted", lit(0))))
    joined_df = totals_df.alias("batch").join(
        known_df.alias("known"), join_conditions, "left"
    )
    return joined_df.select(
        "batch.*", new_bits.alias("bits"), bit_count(new_bits).alias("qt_atendimentos")
    )


def _sum_daily_totals(totals_df: DataFrame) -> DataFrame:
    count_aggs = [F.sum(name).alias(name) for name in ("qt_itens", "qt_atendimentos")]
    return totals_df.groupBy(*_DAY_KEY).agg(
        money_sum("vl_total").alias("vl_total"), *count_aggs
    )


def _merge_encounter_bitmaps(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new).groupBy(*_BLOCK_KEY).agg(bit_or("bits").alias("bits"))
    )


def stream_segment_revenue(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``care_type_revenue``: revenue, item count and exact distinct encounters per site, day and care type."""
    output_dir = Outputs(spark, output)
    revenue_table = output_dir.table("care_type_revenue").create_if_missing(
        CARE_TYPE_REVENUE
    )
    encounters_table = output_dir.table("billed_encounters").create_if_missing(
        BILLED_ENCOUNTERS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write the encounter state last so that a replayed batch is counted exactly once.
        totals_df = materialize(_aggregate_by_block(batch_df, encounters_table))
        if not revenue_table.has_reached(batch_id):
            revenue_table.merge(
                totals_df,
                partition_by_period("day"),
                lambda stored, new: _sum_daily_totals(stored.unionByName(new)),
                batch_id,
            )
        encounters_table.merge(
            totals_df.filter(col("qt_atendimentos") > 0),
            partition_by_period("day", "week"),
            _merge_encounter_bitmaps,
        )

    items_df = (
        Tables(spark, source)
        .stream("billing_items", files_per_batch)
        .withColumnRenamed(ENTRY_DAY, "day")
    )
    run_stream(
        items_df.select(*_DAY_KEY, ENCOUNTER, AMOUNT),
        "care_type_revenue",
        output_dir,
        process_batch,
        poll_seconds,
    )
    return revenue_table.read()
