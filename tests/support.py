"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.files import Location
from wardcast.sources.schemas import INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(7,3)": pa.decimal128(7, 3),
}
DUCKDB_TO_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}

MONDAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def series(spark: SparkSession, values: Sequence, dtype: str = "double") -> DataFrame:
    """Create a single daily time series of ``values`` with key ``k`` = 1, starting on a Monday."""
    convert = float if dtype == "double" else lambda value: value
    rows = [
        (1, day(offset), None if value is None else convert(value))
        for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, f"k int, day date, value {dtype}")


def collect_column(df: DataFrame, column: str, order_by: str = "day") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table to a Parquet file, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in INPUT_TABLES[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    columns: Sequence[str] = (),
) -> None:
    """Assert that rows match in any order: doubles within a 1e-9 tolerance, all other values exactly."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        column_values = zip(
            columns or range(len(actual_row)), actual_row, expected_row, strict=True
        )
        differences = {
            name: (a, b) for name, a, b in column_values if not _values_match(a, b)
        }
        assert not differences, f"{differences} in {actual_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``sql`` run in DuckDB on the tables in ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        DUCKDB_TO_SPARK_TYPES.get(dtype, dtype)
        for dtype in map(str.lower, map(str, expected.types))
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files in a test's own directory so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_publication(
    number: int, of: str = "", stop: Callable[[], None] | None = None
) -> Iterator[None]:
    """Inject a failure at the ``number``-th publish to a path containing ``of``, after its data has been written.

    If ``stop`` is provided, call it instead of raising ``SimulatedCrash``.
    """
    original_publish_text = Location.publish_text
    call_counter = count(1)

    def publish_or_crash(location: Location, text: str) -> None:
        if of in str(location) and next(call_counter) == number:
            if stop is None:
                raise SimulatedCrash("stopped by the test")
            stop()
        original_publish_text(location, text)

    with patch.object(Location, "publish_text", publish_or_crash):
        yield
