"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Broadcast row limit. With a few numeric columns, this uses tens of megabytes per executor.
BROADCAST_ROWS = 500_000
# Tasks read whole row groups, so small groups distribute highly compressed data evenly across tasks.
ROW_GROUP_BYTES = 2 * 1024**2


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be shared by all executors and survive executor loss.

    Only local sessions may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wardcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, sort_col: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, for wide data that benefits from column pruning or predicate pushdown.

    Partitioning and row order are not preserved. If ``sort_col`` is given, each file is sorted by that column
    so that filters on it can skip non-matching row groups.
    """
    path = new_scratch_path(df.sparkSession)
    output_df = df.sortWithinPartitions(sort_col) if sort_col else df
    output_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Assumes it is materialized, with a few fixed-width columns."""
    return df.count() <= BROADCAST_ROWS
