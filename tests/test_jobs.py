"""Test batch job outputs, idempotency and crash recovery."""

import logging
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    stop_at_publication,
)
from wardcast.jobs import (
    daily_forecast,
    daily_forecast_sql,
    ledger,
    ledger_sql,
    registry,
)
from wardcast.jobs.revenue import revenue_bottom_up, segment_daily_panel
from wardcast.operators.ledger import CLOSING_COLUMNS
from wardcast.plans import segments, segments_sql
from wardcast.sources.schemas import MODEL_REGISTRY
from wardcast.sources.tables import Tables


def stored(spark, data_dir, table):
    return Tables(spark, data_dir).read(table)


def count_rejection_reasons(spark, data_dir, table) -> Counter:
    return Counter(row.reason for row in stored(spark, data_dir, table).collect())


def test_segment_reports_require_only_published_panel(spark, odd_data, tmp_path):
    segment_daily_panel(spark, odd_data, tmp_path)
    assert_matches_sql(
        segments.segment_findings(spark, tmp_path),
        segments_sql.SEGMENT_FINDINGS,
        odd_data,
    )
    assert_matches_sql(
        segments.segment_naive_backtest(spark, tmp_path),
        segments_sql.SEGMENT_NAIVE_BACKTEST,
        odd_data,
    )


def test_bottom_up_forecasts_are_stored_with_mae_bands(spark, odd_data, tmp_path):
    mae_by_site_split = {
        row[:2]: row.mae
        for row in revenue_bottom_up(spark, odd_data, tmp_path).collect()
    }
    totals = stored(spark, tmp_path, "revenue_totals").collect()
    assert totals
    for row in totals:
        forecast = float(row.forecast)
        mae = mae_by_site_split[row.site_id, row.split]
        assert (row.band_low, row.band_high) == pytest.approx(
            (forecast - mae, forecast + mae)
        )


def test_ledger_upsert_is_idempotent_after_crash(spark, odd_data, tmp_path):
    with pytest.raises(SimulatedCrash), stop_at_publication(2, of="/forecast_ledger/"):
        ledger.ledger_upsert(spark, odd_data, tmp_path)
    for _ in range(2):
        ledger.ledger_upsert(spark, odd_data, tmp_path)
    expected_sql = f"SELECT * EXCLUDE (outcome) FROM ({ledger_sql.LEDGER_UPSERT})"
    assert_matches_sql(
        stored(spark, tmp_path, "forecast_ledger"), expected_sql, odd_data
    )
    assert set(count_rejection_reasons(spark, tmp_path, "rejected_forecasts")) == {
        "model is not registered",
        "no target day",
        "no horizon",
        "no forecast",
    }


def test_ledger_reconcile_is_idempotent_logs_count_and_preserves_other_columns(
    spark, odd_data, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "wardcast"):
        closed_count = (
            ledger.ledger_reconcile(spark, odd_data, tmp_path)
            .filter("closed_now")
            .count()
        )
    assert closed_count > 0 and f"{closed_count} closed" in caplog.text
    assert (
        ledger.ledger_reconcile(spark, odd_data, tmp_path)
        .filter("closed_now")
        .isEmpty()
    )
    unchanged_df = stored(spark, tmp_path, "forecast_ledger").drop(*CLOSING_COLUMNS)
    assert_matches_sql(
        unchanged_df,
        f"SELECT {', '.join(unchanged_df.columns)} FROM forecast_ledger",
        odd_data,
    )


def test_baseline_forecast_is_idempotent_after_crash_and_reports_unregistered_sites(
    spark, odd_data, tmp_path
):
    with pytest.raises(SimulatedCrash), stop_at_publication(2, of="/forecast_ledger/"):
        daily_forecast.forecast_arrivals_by_baseline(spark, odd_data, tmp_path)
    for _ in range(2):
        result_df = daily_forecast.forecast_arrivals_by_baseline(
            spark, odd_data, tmp_path
        )
        assert_matches_sql(
            result_df, daily_forecast_sql.FORECAST_ARRIVALS_BY_BASELINE, odd_data
        )
    assert {
        row.site_id for row in stored(spark, tmp_path, "unregistered_sites").collect()
    } == {6, 99}


def test_register_models_assigns_new_ids_and_is_idempotent(spark, odd_data, tmp_path):
    first_run = registry.register_models(spark, odd_data, tmp_path).collect()
    assert (
        len({row.id for row in first_run})
        == len(first_run)
        == len(read_rows(odd_data, "model_registry")) + 2
    )
    assert_same_rows(
        [row[1:9] for row in first_run if row.is_new],
        [
            (
                1,
                "fat_ps",
                "v1.1",
                "producao",
                "models/4.json",
                date(2025, 1, 29),
                None,
                37,
            ),
            (
                2,
                "ps_volume",
                "v1.0",
                "producao",
                "models/5.json",
                date(2025, 1, 1),
                date(2025, 12, 31),
                2,
            ),
        ],
    )
    second_run = registry.register_models(spark, odd_data, tmp_path).collect()
    assert_same_rows(second_run, [(*row[:-1], False) for row in first_run])
    assert stored(spark, tmp_path, "model_registry").dtypes == list(
        MODEL_REGISTRY.items()
    )
    assert {
        row.file_id for row in stored(spark, tmp_path, "invalid_model_files").collect()
    } == {6, 7, 8, 9}
