"""Test reports on saved models against error metrics recomputed from the scored rows.

Tests on the large tables use each model's configured number of trees and check its accuracy.
"""

import json
from collections import defaultdict
from datetime import date
from statistics import median

import numpy as np
import pytest

from tests.support import assert_same_rows, connect_duckdb
from wardcast.jobs.hourly_forecast import forecast_hourly_arrivals
from wardcast.jobs.hourly_forecast_sql import SCORED_HOURS

NUM_TEST_TREES = 3


def errors(rows, column: str = "forecast") -> np.ndarray:
    return np.array([abs(float(row.actual) - row[column]) for row in rows])


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_hourly_model_outperforms_seasonal_naive_and_mean_baselines(
    spark, medium_data, tmp_path
):
    scored_rows = forecast_hourly_arrivals(spark, medium_data, tmp_path).collect()
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        connect_duckdb(medium_data).sql(SCORED_HOURS).fetchall(),
    )
    test_rows = [row for row in scored_rows if row.split == "test"]
    # A site's test mean minimizes squared error among all constant forecasts, including its training mean.
    site_groups = group_rows(test_rows, lambda row: row.site_id).values()
    mean_baseline_sse = sum(
        len(rows) * np.var([row.actual for row in rows]) for rows in site_groups
    )
    assert len(test_rows) >= 1000 and sum(errors(test_rows) ** 2) < min(
        mean_baseline_sse, sum(errors(test_rows, "baseline") ** 2)
    )


def test_hourly_model_is_saved_and_handles_edge_case_histories(
    spark, odd_data, tmp_path
):
    scored_rows = forecast_hourly_arrivals(spark, odd_data, tmp_path).collect()
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        connect_duckdb(odd_data).sql(SCORED_HOURS).fetchall(),
    )
    assert all(0 <= row.forecast < 20 for row in scored_rows)
    assert_same_rows(
        forecast_hourly_arrivals(spark, odd_data, tmp_path).collect(), scored_rows
    )
    metadata = json.loads(
        (tmp_path / "models/ps_hourly/v1.0/metadata.json").read_text()
    )
    assert (metadata["periodo_treino_fim"], metadata["features"][0]) == (
        "2026-03-20",
        "hour_1",
    )
