"""Partition layouts for stored tables, so that an update reads and rewrites only the affected partitions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, floor, pmod, trunc

# ID ranges map to partitions modulo this value, which bounds the partition count even for sparse IDs.
NUM_RANGE_PARTITIONS = 256


class PartitionLayout(NamedTuple):
    """A partition column name and expression. Each row is stored in the directory ``<name>=<value>``."""

    name: str
    value: Column


def partition_by_period(date_col: str, period: str = "month") -> PartitionLayout:
    return PartitionLayout(
        period, trunc(col(date_col).cast("date"), period).cast("string")
    )


def partition_by_range(key_col: str, width: int) -> PartitionLayout:
    return PartitionLayout(
        "range", pmod(floor(col(key_col) / width), NUM_RANGE_PARTITIONS).cast("string")
    )


def combine_layouts(first: PartitionLayout, second: PartitionLayout) -> PartitionLayout:
    return PartitionLayout(
        f"{first.name}_{second.name}", concat_ws("_", first.value, second.value)
    )
