from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.support import assert_same_rows, write_tables
from wardcast.sources.layouts import partition_by_period
from wardcast.sources.stored import TablePart, StoredTable
from wardcast.sources.tables import Outputs, Tables
from wardcast.sources.workspace import new_scratch_path, get_checkpoint_dir

JANUARY, FEBRUARY, MARCH = (date(2026, month, 5) for month in (1, 2, 3))


def create_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, value int")


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path).create_if_missing(
        {"day": "date", "value": "int"}
    )
    table.upsert(
        create_df(spark, (JANUARY, 1), (FEBRUARY, 2)),
        ["day"],
        partition_by_period("day"),
    )
    january_part, february_part = table.parts
    table.upsert(
        create_df(spark, (FEBRUARY, 20), (MARCH, 30)),
        ["day"],
        partition_by_period("day"),
        progress=4,
    )
    reopened = StoredTable(spark, tmp_path)
    assert january_part in reopened.parts and february_part not in reopened.parts
    assert_same_rows(
        reopened.read().collect(), [(JANUARY, 1), (FEBRUARY, 20), (MARCH, 30)]
    )
    assert reopened.has_reached(4) and not reopened.has_reached(5)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(create_df(spark, (JANUARY, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("stopped").cast("int"))
        )
    assert StoredTable(spark, tmp_path).read().collect() == [(JANUARY, 1)]


def test_replaced_data_is_listed_as_unused_and_remains_readable(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(create_df(spark, (JANUARY, 1)))
    [original_part], snapshot_df = table.parts, table.read()
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert table.unused_folders() == [original_part.path]
    assert (snapshot_df.first().value, table.read().first().value) == (1, 2)


def test_write_conflict_rejects_second_commit(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.append(create_df(spark, (JANUARY, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(create_df(spark, (FEBRUARY, 2)))
    assert StoredTable(spark, tmp_path).read().collect() == [(JANUARY, 1)]


def test_table_can_be_initialized_from_partitioned_parquet(spark, tmp_path):
    create_df(spark, (JANUARY, 1)).write.partitionBy("day").parquet(
        str(tmp_path / "raw")
    )
    initial_parts = [TablePart(str(tmp_path / "raw"), external=True)]
    table = StoredTable(spark, tmp_path / "table").create_if_missing(
        {"day": "date", "value": "int"}, initial_parts
    )
    table.append(create_df(spark, (FEBRUARY, 2)))
    assert_same_rows(table.read().collect(), [(JANUARY, 1), (FEBRUARY, 2)])


def test_table_is_read_from_first_matching_directory(spark, tmp_path):
    raw_dir = write_tables(tmp_path / "raw", sites=[{"site_id": 1, "site_name": "raw"}])
    input_dirs = [tmp_path / "out", raw_dir]
    renamed_df = (
        Tables(spark, input_dirs)
        .read("sites")
        .withColumn("site_name", lit("published"))
    )
    Outputs(spark, tmp_path / "out").publish("sites", renamed_df)
    assert Tables(spark, input_dirs).read("sites").first().site_name == "published"
    with pytest.raises(FileNotFoundError, match="arrivals"):
        Tables(spark, input_dirs).read("arrivals")


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_publish_writes_plain_parquet_and_overwrites_only_on_success(
    spark, tmp_path, partition_by
):
    outputs = Outputs(spark, tmp_path)
    assert outputs.publish("totals", create_df(spark), partition_by).collect() == []
    assert Tables(spark, tmp_path).read("totals").columns == ["day", "value"]
    outputs.publish("totals", create_df(spark, (JANUARY, 1)), partition_by)
    latest_df = outputs.publish(
        "totals", create_df(spark, (FEBRUARY, 2), (MARCH, 3)), partition_by
    )
    with pytest.raises(PySparkException):
        outputs.publish(
            "totals",
            latest_df.withColumn("value", raise_error("stopped").cast("int")),
            partition_by,
        )
    parquet_df = spark.read.parquet(str(tmp_path / "totals")).select("day", "value")
    assert_same_rows(parquet_df.collect(), [(FEBRUARY, 2), (MARCH, 3)])
    assert (tmp_path / "totals" / f"day={MARCH}").exists() == bool(partition_by)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.sparkContext.getCheckpointDir())


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.fixture(scope="module")
def visits(spark):
    rows = [
        (
            None if i % 50 == 0 else i,
            datetime(2026, 3, 1 + i % 9, 2, 30),
            Decimal(i) / 4,
        )
        for i in range(200)
    ]
    return spark.createDataFrame(
        [*rows, rows[1]], "ID bigint, SEEN timestamp_ntz, AMOUNT decimal(18,2)"
    )
