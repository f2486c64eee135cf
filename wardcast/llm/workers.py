"""Utilities for running Python operators in Spark tasks with bounded memory and disk usage."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from wardcast.llm.arrays import Ragged, runs
from wardcast.sources.files import Location
from wardcast.sources.workspace import new_scratch_path

# Intermediate arrays can be tens of times larger than the slice of texts they are derived from.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of very short texts also stay small.
_ROW_BYTES = 8
# The JVM and Python each buffer several batches per task off-heap, and retain that memory afterwards.
BATCH_BYTES = 3 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, unless it already runs from a ``--py-files`` archive."""
    package = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    zip_path = Location(spark, new_scratch_path(spark)) / f"{package.name}-tasks.zip"
    zip_path.publish_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _contexts_with_library.add(spark.sparkContext)


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split an array into contiguous row slices, each holding at most ``target_bytes`` plus one text."""
    starts = Ragged.of_bytes(texts).offsets[:-1] + _ROW_BYTES * np.arange(len(texts))
    return [
        slice(*bounds)
        for bounds in pairwise(runs(starts // target_bytes).offsets.tolist())
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each holds about ``target_bytes``."""
    for batch in with_memory_cleanup(batches):
        for rows in slices(batch["text"], target_bytes):
            yield batch[rows]


def with_memory_cleanup[Batch](batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, releasing unused memory to the OS before and after because Python workers are reused."""
    _release_memory()
    yield from batches
    _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each action in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
