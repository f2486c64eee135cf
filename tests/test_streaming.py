"""Check that streaming results match batch results regardless of row order, micro-batch boundaries and restarts."""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    stop_at_publication,
    unreadable,
    write_rows,
    write_tables,
)
from wardcast.jobs.daily_forecast import forecast_arrivals
from wardcast.jobs.daily_forecast_sql import build_baseline_run_sql
from wardcast.jobs.history_sql import LOAD_ARRIVALS
from wardcast.settings import TODAY
from wardcast.sources.tables import Tables
from wardcast.streaming import results_sql
from wardcast.streaming.daily_counts import ENCOUNTERS_PER_RANGE, stream_daily_counts
from wardcast.streaming.forecast_refresh import (
    LedgerBehind,
    stream_forecast_refresh,
    stream_model_service,
)
from wardcast.streaming.merges import (
    LOCATIONS_PER_RANGE,
    stream_ledger_upsert,
    stream_weather_merge,
)
from wardcast.streaming.segment_revenue import stream_segment_revenue


def write_batch_file(
    source_dir, table: str, batch_index: int, rows: list[dict]
) -> None:
    """Write rows as a new file of the source table. Files are processed in ``batch_index`` order."""
    staging_path = source_dir / f"{table}.parquet" / f".{batch_index}"
    write_rows(staging_path, table, rows)
    os.utime(staging_path, (1_700_000_000 + batch_index,) * 2)
    staging_path.rename(staging_path.with_name(f"{batch_index}.parquet"))


@pytest.mark.parametrize(
    ("stream", "table", "stopped_in"),
    [
        (stream_daily_counts, "arrival_feed", "daily_counts"),
        (stream_daily_counts, "arrival_feed", "counted_encounters"),
        (stream_segment_revenue, "billing_items", "care_type_revenue"),
        (stream_segment_revenue, "billing_items", "billed_encounters"),
        (stream_ledger_upsert, "forecast_batches", "forecast_ledger"),
        (stream_weather_merge, "weather_payloads", "weather_cache"),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, odd_data, tmp_path, stream, table, stopped_in
):
    rows = read_rows(odd_data, table)
    random.Random(1).shuffle(rows)
    source_dirs = [tmp_path / "landed", odd_data]
    output_dir = tmp_path / "out"
    for batch_index in range(3):
        write_batch_file(source_dirs[0], table, batch_index, rows[batch_index::3])
    with pytest.raises(StreamingQueryException), stop_at_publication(
        3, of=f"/out/{stopped_in}/"
    ):
        stream(spark, source_dirs, output_dir, files_per_batch=1)
    result_df = stream(spark, source_dirs, output_dir, files_per_batch=1)
    assert_matches_sql(
        result_df, getattr(results_sql, stream.__name__.upper()), odd_data
    )


def test_polling_stream_updates_table_as_files_arrive(spark, odd_data, tmp_path):
    items = read_rows(odd_data, "billing_items")
    outputs = Tables(spark, tmp_path / "out")

    def wait_for_item_count(expected_count: int) -> None:
        deadline = time.monotonic() + 120
        table = "care_type_revenue"
        while (
            not outputs.has(table)
            or sum(row.qt_itens for row in outputs.read(table).collect())
            != expected_count
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    write_batch_file(tmp_path, "billing_items", 0, items[:100])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_segment_revenue, spark, tmp_path, tmp_path / "out", poll_seconds=1
        )
        try:
            wait_for_item_count(100)
            write_batch_file(tmp_path, "billing_items", 1, items[100:])
            wait_for_item_count(len(items))
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(
        stream_future.result(), results_sql.STREAM_SEGMENT_REVENUE, odd_data
    )


def read_nightly_batches(data_dir: str) -> dict:
    nightly_batches = {}
    for row in sorted(
        read_rows(data_dir, "arrival_feed"), key=lambda row: row["extracted_at"]
    ):
        nightly_batches.setdefault(row["extracted_at"].date(), []).append(row)
    return nightly_batches


def compute_expected_ledger(data_dir: str, run_dates) -> list[tuple]:
    """Replay the daily baseline run in SQL, using the arrival history as of each run date."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE loaded AS {LOAD_ARRIVALS}")
    for run_index, run_date in enumerate(run_dates):
        connection.execute(
            f"CREATE OR REPLACE VIEW arrivals AS FROM loaded WHERE loaded_at::DATE <= DATE '{run_date}'"
        )
        connection.execute(
            f"CREATE TABLE ledger_{run_index} AS SELECT * EXCLUDE (written) FROM ({build_baseline_run_sql(run_date)})"
        )
        connection.execute(
            f"CREATE OR REPLACE VIEW forecast_ledger AS FROM ledger_{run_index}"
        )
    return connection.sql("FROM forecast_ledger").fetchall()


def test_refresh_processes_run_dates_in_order_within_micro_batch(spark, small_data):
    result_df = stream_forecast_refresh(spark, small_data)
    assert_same_rows(
        result_df.collect(),
        compute_expected_ledger(small_data, read_nightly_batches(small_data)),
    )


def test_refresh_handles_restart_with_split_and_replayed_batches(
    spark, odd_data, tmp_path
):
    nightly_batches = read_nightly_batches(odd_data)
    first_batch, second_batch, third_batch = nightly_batches.values()
    source_dirs = [tmp_path / "landed", odd_data]
    output_dir = tmp_path / "out"
    split_batches = [
        [row for row in third_batch if (row["nr_atendimento"] or 0) % 2 == parity]
        for parity in (0, 1)
    ]
    for batch_index, rows in enumerate(
        [first_batch, second_batch, second_batch, *split_batches, first_batch]
    ):
        write_batch_file(source_dirs[0], "arrival_feed", batch_index, rows)
    with pytest.raises(StreamingQueryException), stop_at_publication(
        3, of="/out/arrivals/"
    ):
        stream_forecast_refresh(spark, source_dirs, output_dir, files_per_batch=1)
    result_df = stream_forecast_refresh(
        spark, source_dirs, output_dir, files_per_batch=1
    )
    assert_same_rows(
        result_df.collect(), compute_expected_ledger(odd_data, nightly_batches)
    )
    history_df = Tables(spark, output_dir).read("arrivals")
    assert_matches_sql(
        history_df, f"SELECT * EXCLUDE (is_new) FROM ({LOAD_ARRIVALS})", odd_data
    )


def test_refresh_records_failed_run_and_continues(spark, odd_data, tmp_path):
    with stop_at_publication(3, of="/forecast_ledger/"):
        result_df = stream_forecast_refresh(spark, odd_data, tmp_path)
    assert [
        row.night for row in Tables(spark, tmp_path).read("failed_runs").collect()
    ] == [TODAY]
    assert_same_rows(
        result_df.collect(),
        compute_expected_ledger(
            odd_data, [TODAY - timedelta(days=1), TODAY + timedelta(days=2)]
        ),
    )


def test_refresh_raises_stale_ledger_error_when_last_run_fails(
    spark, odd_data, tmp_path
):
    with pytest.raises(LedgerBehind, match="2026-04-16"), stop_at_publication(
        4, of="/forecast_ledger/"
    ):
        stream_forecast_refresh(spark, odd_data, tmp_path)


def run_and_stop_mid_batch(spark, run_service) -> None:
    """Run the service and call ``stop`` on its streaming query during the second nightly run."""
    with ThreadPoolExecutor(1) as pool:

        def stop_from_another_thread() -> None:
            pool.submit(spark.streams.active[0].stop)
            spark._jvm.java.lang.Thread.sleep(60_000)

        with stop_at_publication(
            3, of="/forecast_ledger/", stop=stop_from_another_thread
        ), suppress(StreamingQueryException):
            run_service()


def test_refresh_resumes_without_data_loss_after_query_stop_mid_run(
    spark, odd_data, tmp_path
):
    run_service = partial(stream_forecast_refresh, spark, odd_data, tmp_path)
    run_and_stop_mid_batch(spark, run_service)
    assert (
        Tables(spark, tmp_path).stored("forecast_ledger").progress
        == min(read_nightly_batches(odd_data)).toordinal()
    )
    assert_same_rows(
        run_service().collect(),
        compute_expected_ledger(odd_data, read_nightly_batches(odd_data)),
    )
    assert not Tables(spark, tmp_path).has("failed_runs")


def make_late_data_case(table: str, rows: list[dict]) -> tuple[list[dict], dict, str]:
    """Return rows spanning multiple state partitions, one very late row, and the only partition that row affects."""
    if table == "billing_items":
        late_row = {
            **min(rows, key=lambda row: row["dt_entrada"]),
            "nr_atendimento": 4242,
        }
        return (
            rows,
            late_row,
            f"week={late_row['dt_entrada'] - timedelta(days=late_row['dt_entrada'].weekday())}",
        )
    if table == "arrival_feed":
        rekeyed_rows = [
            {
                **row,
                "nr_atendimento": row["row_id"] % 5 * ENCOUNTERS_PER_RANGE
                + row["row_id"],
            }
            for row in rows
        ]
        timestamp = datetime(2025, 1, 1)
        late_row = {
            "row_id": -1,
            "nr_atendimento": 0,
            "site_id": 1,
            "dt_entrada": timestamp,
            "extracted_at": timestamp,
        }
        return rekeyed_rows, late_row, "range=0"
    rekeyed_rows = [
        {**row, "location_id": row["location_id"] * LOCATIONS_PER_RANGE} for row in rows
    ]
    body = json.dumps({"daily": {"time": ["2025-09-01"], "rain_sum": [77]}})
    return (
        rekeyed_rows,
        {**rekeyed_rows[0], "payload_id": 99, "body": body},
        "month_range=2025-09-01_10",
    )


@pytest.mark.parametrize(
    ("stream", "table", "state"),
    [
        (stream_segment_revenue, "billing_items", "billed_encounters"),
        (stream_daily_counts, "arrival_feed", "counted_encounters"),
        (stream_weather_merge, "weather_payloads", "weather_cache"),
    ],
)
def test_late_row_reads_only_affected_state_partition(
    spark, odd_data, tmp_path, stream, table, state
):
    rows, late_row, affected_partition = make_late_data_case(
        table, read_rows(odd_data, table)
    )
    source_dir = tmp_path / "landed"
    output_dir = tmp_path / "out"
    write_tables(source_dir, weather_cache=read_rows(odd_data, "weather_cache"))
    write_batch_file(source_dir, table, 0, rows)
    stream(spark, source_dir, output_dir)
    write_batch_file(source_dir, table, 1, [late_row])
    with unreadable(
        file
        for file in (output_dir / state).rglob("part-*.parquet")
        if file.parent.name != affected_partition
    ):
        result_df = stream(spark, source_dir, output_dir)
    assert_matches_sql(
        result_df, getattr(results_sql, stream.__name__.upper()), str(source_dir)
    )
