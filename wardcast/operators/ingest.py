"""Incremental ingestion of the nightly extraction feed into the arrival history.

Nightly extracts overlap, so an encounter appears multiple times. Deduplication keeps its first valid version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, when

from wardcast.functions.dates import to_day
from wardcast.operators.joins import prune_by_batch_min
from wardcast.operators.ranking import first_per_key

ENCOUNTER_KEY = "nr_atendimento"
LANDING_ORDER = ("extracted_at", "row_id")
LOOKBACK_DAYS = 7


def _reject_reason(lookback_days: int) -> Column:
    arrived_at = col("dt_entrada")
    extracted_at = col("extracted_at")
    return (
        when(col(ENCOUNTER_KEY).isNull(), "no encounter number")
        .when(arrived_at.isNull(), "no arrival time")
        .when(arrived_at > extracted_at, "arrival after the extraction")
        .when(
            to_day(arrived_at) < date_sub(to_day(extracted_at), lookback_days),
            "arrival before the window",
        )
    )


def get_invalid_feed_rows(
    feed_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the distinct feed rows that fail validation, with the rejection ``reason``."""
    return (
        feed_df.withColumn("reason", _reject_reason(lookback_days))
        .dropna(subset="reason")
        .distinct()
    )


def get_valid_feed_rows(
    feed_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return rows with an encounter number and an arrival between the lookback start and the extraction time."""
    return feed_df.filter(_reject_reason(lookback_days).isNull())


def first_versions(feed_df: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Deduplicate the feed, keeping the earliest valid row for each encounter."""
    return first_per_key(
        get_valid_feed_rows(feed_df, lookback_days), [ENCOUNTER_KEY], LANDING_ORDER
    )


def get_new_encounters(
    feed_df: DataFrame, history_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return rows to append for encounters not yet in the history. Only the history's key column is read."""
    existing_keys_df = prune_by_batch_min(
        history_df, get_valid_feed_rows(feed_df, lookback_days), ENCOUNTER_KEY
    ).select(ENCOUNTER_KEY)
    new_df = first_versions(feed_df, lookback_days).join(
        existing_keys_df, ENCOUNTER_KEY, "left_anti"
    )
    return new_df.withColumnRenamed("extracted_at", "loaded_at").select(
        *history_df.columns
    )
