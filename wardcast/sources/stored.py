"""Parquet tables with atomic appends and merges.

Spark writes each change to a new directory, then a small versioned manifest is committed that lists the table's
directories. Readers use the latest manifest, so a job that fails midway leaves the previous version intact.
Nothing is overwritten or deleted.
"""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, pmod
from pyspark.sql.types import StructType

from wardcast.sources.files import Location
from wardcast.sources.layouts import PartitionLayout
from wardcast.sources.schemas import Schema, to_ddl
from wardcast.sources.workspace import fits_broadcast

# Number of salt buckets per table partition. Adaptive query execution then coalesces or splits them by size.
WRITERS_PER_PERIOD = 16


class TablePart(NamedTuple):
    """Parquet data at ``path``. ``period`` is its partition, such as 'week=2026-04-13', or None if it has no layout.

    ``external`` marks input data that the table was seeded from.
    """

    path: str
    period: str | None = None
    external: bool = False


class StoredTable:
    """The table at ``location``, as of its latest manifest. Concurrent writers are not supported.

    ``progress`` is a marker, such as a streaming batch ID, that a writer commits together with its change
    so it can check after a restart whether the change was already applied.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = Location(spark, location)
        self._manifests = self._root / "manifests"
        self._version = 0
        self._schema = StructType()
        self.parts: list[TablePart] = []
        self.progress: int | None = None
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        if manifest_names:
            self._follow(json.loads((self._manifests / manifest_names[-1]).read_text()))

    def exists(self) -> bool:
        return self._version > 0

    def has_reached(self, progress: int) -> bool:
        """Return whether a change with this progress marker, or a later one, has been committed."""
        return self.progress is not None and self.progress >= progress

    def read(self, parts: Sequence[TablePart] | None = None) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no table has been published at {self._root}")
        return self._read(self.parts if parts is None else parts)

    def touched_by(
        self, changes_df: DataFrame, layout: PartitionLayout
    ) -> list[TablePart]:
        """Return the parts that may contain rows in the same partitions as ``changes_df``."""
        prefix = f"{layout.name}="
        partitions = {
            f"{prefix}{row[0]}"
            for row in changes_df.select(layout.value).distinct().collect()
        }
        return [
            part
            for part in self.parts
            if part.period in partitions or not (part.period or "").startswith(prefix)
        ]

    def create_if_missing(
        self, schema: Schema, parts: Sequence[TablePart] = ()
    ) -> "StoredTable":
        """Create the table if needed, empty or seeded from ``parts``, which are read in place and never modified."""
        if not self.exists():
            self._publish(parts, schema=StructType.fromDDL(to_ddl(schema)))
        return self

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._publish(self._write(df), schema=df.schema)

    def append(self, df: DataFrame, layout: PartitionLayout | None = None) -> DataFrame:
        """Append ``df`` without rewriting existing data, and return the new rows read back from storage."""
        schema = self._schema if self.exists() else df.schema
        new_parts = self._write(df.select(*schema.names), layout)
        self._publish([*self.parts, *new_parts], schema=schema)
        return self._read(new_parts)

    def merge(
        self,
        changes_df: DataFrame,
        layout: PartitionLayout,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: int | None = None,
    ) -> None:
        """Rewrite only the partitions affected by ``changes_df``, using ``merge_fn(stored_df, changes_df)``.

        Data not yet in ``layout`` is repartitioned as part of the merge. ``changes_df`` is read more than once, so
        pass a materialized DataFrame.
        """
        if changes_df.isEmpty():
            self._publish(self.parts, progress)
            return
        affected_parts = self.touched_by(changes_df, layout)
        merged_parts = self._write(
            merge_fn(
                self._read(affected_parts), changes_df.select(*self._schema.names)
            ),
            layout,
        )
        self._publish(
            [
                *(part for part in self.parts if part not in affected_parts),
                *merged_parts,
            ],
            progress,
        )

    def upsert(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        layout: PartitionLayout,
        progress: int | None = None,
    ) -> None:
        """Insert ``changes_df``, replacing stored rows with the same ``key``. The key must determine the partition."""
        keys_df = changes_df.select(*key)
        join_keys_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df

        def replace_matches(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return stored_df.join(join_keys_df, list(key), "left_anti").unionByName(
                new_df
            )

        self.merge(changes_df, layout, replace_matches, progress)

    def unused_folders(self) -> list[str]:
        """List data directories that the table no longer references, for cleanup by a retention policy."""
        data_dir = self._root / "data"
        paths = [f"{data_dir}/{name}" for name in data_dir.names()]
        return [
            path
            for path in paths
            if not any(part.path.startswith(path) for part in self.parts)
        ]

    def _read(self, parts: Sequence[TablePart]) -> DataFrame:
        # Scan each external part separately because it may have its own partition directories.
        path_groups = [[part.path] for part in parts if part.external]
        if managed_paths := [part.path for part in parts if not part.external]:
            path_groups.append(managed_paths)
        if not path_groups:
            return self._spark.createDataFrame([], self._schema).limit(0)
        dfs = [
            self._spark.read.schema(self._schema).parquet(*paths)
            for paths in path_groups
        ]
        return reduce(DataFrame.unionByName, dfs).select(*self._schema.names)

    def _write(
        self, df: DataFrame, layout: PartitionLayout | None = None
    ) -> list[TablePart]:
        path = f"{self._root}/data/{self._version + 1:08d}-{uuid4().hex}"
        if layout is None:
            df.write.parquet(path, compression="snappy")
            return [TablePart(path)]
        salt = pmod(F.hash(*df.columns), WRITERS_PER_PERIOD)
        salted_df = df.withColumns({layout.name: layout.value, "_writer": salt})
        rebalanced_df = salted_df.hint("rebalance", layout.name, "_writer").drop(
            "_writer"
        )
        rebalanced_df.write.parquet(path, partitionBy=layout.name, compression="snappy")
        names = Location(self._spark, path).names()
        return [
            TablePart(f"{path}/{name}", name)
            for name in names
            if name.startswith(f"{layout.name}=")
        ]

    def _publish(
        self,
        parts: Sequence[TablePart],
        progress: int | None = None,
        schema: StructType | None = None,
    ) -> None:
        manifest = {
            "version": self._version + 1,
            "progress": self.progress if progress is None else progress,
            "schema": (schema or self._schema).jsonValue(),
            "parts": [part._asdict() for part in parts],
        }
        (self._manifests / f"{manifest['version']:08d}.json").publish_text(
            json.dumps(manifest)
        )
        self._follow(manifest)

    def _follow(self, manifest: dict) -> None:
        self._version = manifest["version"]
        self._schema = StructType.fromJson(manifest["schema"])
        self.parts = [TablePart(**part) for part in manifest["parts"]]
        self.progress = manifest["progress"]
