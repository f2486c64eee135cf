"""Resolve a job's input tables and publish its outputs."""

import logging
from collections.abc import Sequence
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.files import Location
from wardcast.sources.schemas import INPUT_TABLES, Schema, to_ddl, require_columns
from wardcast.sources.stored import TablePart, StoredTable
from wardcast.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

Folder = str | PathLike
Source = Folder | Sequence[Folder]

_PUBLISHED_MARKER = "_PUBLISHED"


class Tables:
    """Input tables, resolved by name from one or more directories. The first match takes precedence.

    A table is either plain Parquet at ``<name>.parquet`` or a job's published output at ``<name>``.
    To chain jobs, list the upstream job's output directory before the raw data.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.folders = (
            [str(source)]
            if isinstance(source, Folder)
            else [str(folder) for folder in source]
        )

    def has(self, name: str) -> bool:
        return self._search(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table. Tables in ``INPUT_TABLES`` are returned with exactly their declared columns."""
        table = self._find(name)
        if isinstance(table, StoredTable):
            return table.read().select(*INPUT_TABLES.get(name, "*"))
        reader = (
            self.spark.read.schema(to_ddl(INPUT_TABLES[name]))
            if name in INPUT_TABLES
            else self.spark.read
        )
        return reader.parquet(str(table))

    def read_checked(self, name: str) -> DataFrame:
        """Read a table with all columns in its files, validating them against the declared schema."""
        table = self._find(name)
        df = (
            table.read()
            if isinstance(table, StoredTable)
            else self.spark.read.parquet(str(table))
        )
        return require_columns(df, INPUT_TABLES[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a plain Parquet table as a streaming file source."""
        table = self._find(name)
        if isinstance(table, StoredTable):
            raise ValueError(f"{name} must be plain Parquet to be read as a stream")
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        parent_dir, _, basename = str(table).rpartition("/")
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        return reader.parquet(
            f"{parent_dir}/{{{basename}}}" if table.is_file() else str(table)
        )

    def stored(self, name: str) -> StoredTable | None:
        """Return the table if it is a ``StoredTable``, otherwise None."""
        table = self._find(name)
        return table if isinstance(table, StoredTable) else None

    def parts(self, name: str) -> list[TablePart]:
        """Return the Parquet parts that make up the table."""
        table = self._find(name)
        return (
            table.parts
            if isinstance(table, StoredTable)
            else [TablePart(str(table), external=True)]
        )

    def _find(self, name: str) -> StoredTable | Location:
        table = self._search(name)
        if table is None:
            raise FileNotFoundError(f"no table {name} in {', '.join(self.folders)}")
        return table

    def _search(self, name: str) -> StoredTable | Location | None:
        for folder in self.folders:
            if (stored_table := StoredTable(self.spark, f"{folder}/{name}")).exists():
                return stored_table
            published_path = Location(self.spark, f"{folder}/{name}")
            if (published_path / _PUBLISHED_MARKER).exists():
                return published_path
            if (
                parquet_path := Location(self.spark, f"{folder}/{name}.parquet")
            ).exists():
                return parquet_path
        return None


class Outputs:
    """A job's output directory. Defaults to a new directory under the session's checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: Folder | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark))

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def ahead_of(self, inputs: Tables) -> Tables:
        """Return input tables that search this directory before those of ``inputs``."""
        return Tables(self.spark, [self.folder, *inputs.folders])

    def continued(
        self, name: str, inputs: Tables, schema: Schema | None = None
    ) -> StoredTable:
        """Return an incrementally updated table, seeding it from the input of the same name on the first run."""
        table = self.table(name)
        if table.exists():
            return table
        return table.create_if_missing(schema or INPUT_TABLES[name], inputs.parts(name))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace ``<folder>/<name>`` with ``df`` as plain Snappy-compressed Parquet, and read it back.

        Data is staged first, so a failed write leaves the previous version intact. On success, that version moves to
        ``_replaced`` for cleanup by a retention policy. Input tables use ``StoredTable`` so later runs can update them.
        """
        if name in INPUT_TABLES:
            table = self.table(name)
            table.replace(df)
            return table.read()
        output_dir = Location(self.spark, self.folder)
        version_name = f"{name}-{uuid4().hex}"
        staging_dir = output_dir / "_drafts" / version_name
        target_dir = output_dir / name
        df.write.parquet(
            str(staging_dir), partitionBy=list(partition_by), compression="snappy"
        )
        if partition_by and not any("=" in entry for entry in staging_dir.names()):
            # An empty partitioned write produces no data files, so add an empty one for schema inference.
            df.limit(0).write.parquet(
                str(staging_dir), mode="append", compression="snappy"
            )
        (staging_dir / _PUBLISHED_MARKER).publish_text("")
        if target_dir.exists():
            target_dir.move_to(output_dir / "_replaced" / version_name)
        staging_dir.move_to(target_dir)
        return (
            self.spark.read.schema(df.schema)
            .parquet(str(target_dir))
            .select(*df.columns)
        )

    def report(self, name: str, issues_df: DataFrame) -> None:
        """Publish this run's issues for review and log the row count."""
        self._log_count(name, self.publish(name, issues_df))

    def add_unseen(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append and return the rows whose ``key`` is not already in the table."""
        table = self.table(name)
        return table.append(
            df.join(table.read(), list(key), "left_anti") if table.exists() else df
        )

    def set_aside(self, name: str, rejected_df: DataFrame, key: str) -> None:
        """Quarantine rejected rows, skipping any ``key`` already quarantined, and log the number of new rows."""
        self._log_count(name, self.add_unseen(name, rejected_df, [key]))

    def _log_count(self, name: str, df: DataFrame) -> None:
        count = df.count()
        log.log(
            logging.WARNING if count else logging.INFO,
            "%s: %d rows, in %s",
            name,
            count,
            self.folder,
        )
