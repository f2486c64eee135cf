"""Hash tables from 64-bit hashes to numeric vectors: aggregated by Spark, stored sorted, memory-mapped by workers.

A table is sharded by the leading bits of the hash, and one task writes each shard. Within a shard the next 16 bits
index a bucket directory, and the following 32 are stored in ascending order. Value rows are highly repetitive, so they
are dictionary-encoded: each key stores only an index into the shard's ``palette``. An entry takes five or six bytes,
and the false positive rate for missing keys is about three per billion lookups.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardcast.llm.arrays import Ragged, combine_hashes, from_binary, mix64, runs
from wardcast.llm.workers import releasing_shuffles

BLOCK_SCHEMA = "shard long, buckets binary, remainders binary, sums binary"

_BUCKETS = 1 << 16
_MAPPED_SHARDS = 8192


class _Shard(NamedTuple):
    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    palette: np.ndarray

    def find(
        self, buckets: np.ndarray, remainders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each key's bucket and return the indices of the matched keys and their palette codes."""
        pos = self.directory[buckets].astype(np.int64)
        end = self.directory[1:][buckets].astype(np.int64)
        span = end - pos
        if not span.any():
            return pos[:0], pos[:0]
        for _ in range(int(span.max() - 1).bit_length()):
            half = span >> 1
            pos += half * (self.remainders.take(pos + half, mode="clip") <= remainders)
            span -= half
        matched = np.flatnonzero(
            (pos < end) & (self.remainders.take(pos, mode="clip") == remainders)
        )
        return matched, self.codes[pos[matched]]


@dataclass(frozen=True)
class HashTable:
    """A table with ``width`` values per key, stored as ``2 ** shard_bits`` files in a folder shared by all executors."""

    folder: str
    shard_bits: int
    width: int

    def blocks(self, hashes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Sum a task's ``values`` by hash and pack them for the shuffle, one row per shard."""
        hashes, sums = _sum_by_key(hashes, values)
        shards, buckets, remainders = self._split(hashes)
        columns = {
            "buckets": buckets,
            "remainders": remainders,
            "sums": sums.astype(np.float32),
        }
        packed = {
            name: Ragged(column, shards.offsets).to_binary()
            for name, column in columns.items()
        }
        return pa.record_batch({"shard": shards.values[shards.offsets[:-1]], **packed})

    def write(
        self,
        blocks_df: DataFrame,
        finalize: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Sum the blocks by key, write the shard files and return the statistics summed over all shards.

        ``finalize`` maps a shard's sums to the values to store and that shard's statistics.
        """

        def write_shard(group: pa.Table) -> pa.Table:
            keys = from_binary(group["buckets"], np.uint16).astype(np.uint64) << 32
            keys |= from_binary(group["remainders"], np.uint32)
            keys, sums = _sum_by_key(
                keys, from_binary(group["sums"], np.float32).reshape(-1, self.width)
            )
            values, statistics = finalize(sums)
            self._save(group["shard"][0].as_py(), _build_shard(keys, values))
            return pa.table(
                {
                    "place": np.arange(len(statistics)),
                    "amount": np.asarray(statistics, np.int64),
                }
            )

        spark = blocks_df.sparkSession
        # Write empty shards too, so that a missing file is always an error.
        empty_df = spark.range(1 << self.shard_bits).select("id", *[lit(b"")] * 3)
        stats_df = (
            blocks_df.union(empty_df)
            .groupBy("shard")
            .applyInArrow(write_shard, "place long, amount long")
        )
        with releasing_shuffles(spark):
            totals = stats_df.groupBy("place").sum("amount").collect()
        return np.array([total for _, total in sorted(totals)])

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a lookup function for use in a task. It maps hashes to value rows, with zeros for missing hashes.

        Shards on a local or mounted file system are memory-mapped, so workers on the same machine share their pages.
        Other file systems are read one shard at a time.
        """
        fs, root = FileSystem.from_uri(self.folder)
        is_local = isinstance(fs, LocalFileSystem)

        @lru_cache(_MAPPED_SHARDS if is_local else 1)
        def load_shard(shard_id: int) -> _Shard:
            with (pa.memory_map if is_local else fs.open_input_file)(
                f"{root}/{shard_id}.arrow"
            ) as file:
                batch = pa.ipc.open_file(file.read_buffer()).get_batch(0)
            return _Shard(*(batch[name].values.to_numpy() for name in _Shard._fields))

        def look_up(hashes: np.ndarray) -> np.ndarray:
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            shards, buckets, remainders = self._split(unique_hashes)
            values = np.zeros((len(unique_hashes), self.width))
            for shard_id, start, end in _iter_shard_ranges(shards):
                shard = load_shard(shard_id)
                matched, codes = shard.find(buckets[start:end], remainders[start:end])
                values[start + matched] = shard.palette.reshape(-1, self.width).take(
                    codes, axis=0
                )
            return values.take(inverse, axis=0)

        return look_up

    def _split(
        self, sorted_hashes: np.ndarray
    ) -> tuple[Ragged, np.ndarray, np.ndarray]:
        shards = runs((sorted_hashes >> 32 >> 32 - self.shard_bits).view(np.int64))
        key_bits = sorted_hashes << self.shard_bits
        return (
            shards,
            (key_bits >> 48).astype(np.uint16),
            (key_bits >> 16).astype(np.uint32),
        )

    def _save(self, shard_id: int, shard: _Shard) -> None:
        """Write to a temporary file and rename it, so that a failed or retried task leaves no partial shard."""
        fs, root = FileSystem.from_uri(self.folder)
        fs.create_dir(root)
        arrays = [pa.ListArray.from_arrays([0, len(array)], array) for array in shard]
        batch = pa.record_batch(arrays, names=_Shard._fields)
        temp_path = f"{root}/{shard_id}.{uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, f"{root}/{shard_id}.arrow")


def _iter_shard_ranges(shards: Ragged) -> Iterator[tuple[int, int, int]]:
    for start, end in pairwise(shards.offsets.tolist()):
        yield int(shards.values[start]), start, end


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = [np.bincount(inverse, column, len(unique_keys)) for column in values.T]
    return unique_keys, np.stack(sums, axis=1, dtype=np.float64)


def _build_shard(keys: np.ndarray, values: np.ndarray) -> _Shard:
    row_hashes = np.zeros(len(keys), np.uint64)
    for column in values.view(np.uint64).T:
        row_hashes = combine_hashes(row_hashes, mix64(column))
    unique_hashes, codes = np.unique(row_hashes, return_inverse=True)
    palette = np.empty((len(unique_hashes), values.shape[1]))
    palette[codes] = values
    directory = np.searchsorted(keys, np.arange(_BUCKETS + 1, dtype=np.uint64) << 32)
    return _Shard(
        directory.astype(np.min_scalar_type(len(keys))),
        keys.astype(np.uint32),
        codes.astype(np.min_scalar_type(len(unique_hashes))),
        palette.ravel(),
    )
