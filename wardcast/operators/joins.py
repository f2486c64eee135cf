"""Join and query plan helpers that avoid unnecessary shuffles and scans of fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, struct

from wardcast.sources.workspace import fits_broadcast, materialize

NUM_SALT_BUCKETS = 64


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join raw facts to a narrow lookup ('inner' or 'left'), avoiding data skew from hot keys.

    Spark does not know an aggregated lookup's size until it has started shuffling the facts, so the lookup is
    materialized and counted first. A small lookup is broadcast. A large one is replicated across salt buckets,
    and the facts are salted by a hash of their ``spread_by`` column.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return facts_df.join(broadcast(lookup_df), list(keys), how)
    salted_df = facts_df.withColumn("_salt", pmod(F.hash(spread_by), NUM_SALT_BUCKETS))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def reuse_exchange(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate so that a second branch of the plan reuses the first branch's scan and shuffle.

    Spark reuses an exchange only between identical branches, and column pruning would make this one differ.
    A filter that references every column but passes any row with a non-null key keeps the two identical.
    """
    return aggregated_df.dropna(how="all")


def prune_by_batch_min(
    stored_df: DataFrame, batch_df: DataFrame, incremental_col: str
) -> DataFrame:
    """Keep stored rows at or above the batch minimum of a column that increases over time, such as a date or id.

    The predicate is pushed down to the scan, so older data is not read or shuffled.
    """
    return stored_df.filter(
        col(incremental_col) >= batch_df.agg(F.min(incremental_col)).scalar()
    )


def prune_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join stored rows to a materialized batch's keys before the shuffle, if the keys can be broadcast."""
    batch_keys_df = batch_df.select(*keys)
    return (
        stored_df.join(broadcast(batch_keys_df), list(keys), "left_semi")
        if fits_broadcast(batch_keys_df)
        else stored_df
    )


def filter_newer_than_stored(
    batch_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    recency_cols: Sequence[str],
) -> DataFrame:
    """Keep batch rows that are newer than the stored row with the same key, ordered by ``recency_cols``.

    A row is always kept if the stored row is missing or has a null in any of those columns.
    """
    stored_recency_df = stored_df.dropna(subset=list(recency_cols)).select(
        *keys, struct(*recency_cols).alias("_standing")
    )
    is_newer = col("_standing").isNull() | (struct(*recency_cols) > col("_standing"))
    return (
        batch_df.join(stored_recency_df, list(keys), "left")
        .filter(is_newer)
        .drop("_standing")
    )
