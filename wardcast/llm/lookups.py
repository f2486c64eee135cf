"""Lookup tables for joining aggregates back to their source rows on a potentially skewed key."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, count

from wardcast.sources.workspace import materialize

# Each row holds only a few numbers, so a broadcast is at most a few megabytes.
BROADCAST_ROWS = 100_000


class LookupTable(NamedTuple):
    rows: DataFrame
    size: int


def materialize_lookup(df: DataFrame) -> LookupTable:
    """Materialize and count a DataFrame with a few fixed-width columns, adding a broadcast hint if it is small.

    Large lookups use a shuffle join and still need materializing: Spark splits a skewed join only if both sides come
    directly from a shuffle, which is not the case for an aggregate on the join key.
    """
    observation = Observation()
    materialized = materialize(df.observe(observation, count("*").alias("size")))
    row_count = observation.get["size"]
    return LookupTable(
        broadcast(materialized) if row_count <= BROADCAST_ROWS else materialized,
        row_count,
    )
