"""Test that the hourly model stores one row per day and that its fit on aggregates matches MLlib's on hourly rows."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import day, connect_duckdb
from wardcast.jobs.hourly_forecast import forecast_hourly_arrivals
from wardcast.models.hourly import HOURS, GLM_PARAMS, with_hourly_history
from wardcast.models.poisson import PoissonRegression
from wardcast.settings import HORIZON_DAYS

REGRESSION = PoissonRegression(
    "visits", "exposure", {"shift": 3, "is_open": 2}, ("size",)
)
SCHEMA = "visits bigint, exposure double, shift int, is_open int, size double"


def coefficients(spark, rows, max_steps: int = GLM_PARAMS["maxIter"]) -> list[float]:
    return REGRESSION.fit(
        spark.createDataFrame(rows, SCHEMA),
        GLM_PARAMS["regParam"],
        max_steps,
        GLM_PARAMS["tol"],
    )


@pytest.mark.parametrize("max_steps", [1, GLM_PARAMS["maxIter"]])
def test_poisson_coefficients_match_mllib(spark, max_steps):
    rng = np.random.default_rng(3)
    rows = []
    mllib_rows = []
    for i in range(300):
        exposure = rng.random()
        shift = i % 3
        is_open = i % 2
        size = rng.normal()
        visits = rng.poisson(
            np.exp(exposure - 0.4 * shift + 0.7 * is_open + 0.3 * size)
        )
        rows.append((visits, exposure, shift, is_open, size))
        mllib_rows.append(
            (visits, exposure, Vectors.dense(shift == 1, shift == 2, is_open, size))
        )
    estimator = GeneralizedLinearRegression(
        offsetCol="exposure", **GLM_PARAMS | {"maxIter": max_steps}
    )
    expected = estimator.fit(
        spark.createDataFrame(mllib_rows, ["label", "exposure", "features"])
    )
    assert REGRESSION.features == ["shift_1", "shift_2", "is_open", "size"]
    assert coefficients(spark, rows, max_steps) == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=1e-9
    )


def test_constant_features_and_counts_fit_intercept_only(spark):
    assert coefficients(spark, [(4, 0.0, 2, 0, 1.5)] * 9) == pytest.approx(
        [np.log(4), 0, 0, 0, 0]
    )


def test_hourly_rate_is_four_week_rolling_mean_lagged_one_week(spark):
    counts = np.random.default_rng(4).poisson(2, (50, HOURS))
    daily_rows = [
        (1, day(t), sum(hourly_counts), hourly_counts)
        for t, hourly_counts in enumerate(counts.tolist())
    ]
    daily_rows += [(1, day(t), None, None) for t in range(50, 57)]
    schema = "site_id bigint, day date, chegadas bigint, actuals array<bigint>"
    history = (
        with_hourly_history(spark.createDataFrame(daily_rows, schema))
        .orderBy("day")
        .collect()
    )
    assert [(row.baselines, row.log_hour_rates) for row in history[:7]] == [
        (None, [0] * HOURS)
    ] * 7
    for t in range(7, 57):
        window = counts[max(t - 34, 0) : t - 6]
        assert history[t].baselines == window[-1].tolist()
        assert history[t].log_hour_rates == pytest.approx(
            np.log(window.mean(axis=0) + 0.01)
        )
        assert (history[t].rate_7d, history[t].rate_28d) == pytest.approx(
            (window[-7:].mean(), window.mean())
        )


def test_job_does_not_materialize_hourly_training_rows(
    spark, odd_data, tmp_path, monkeypatch
):
    row_counts = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    def write_parquet_and_count(writer, path, **options):
        original_parquet(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_count)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_parquet_and_count)
    row_counts.remove(forecast_hourly_arrivals(spark, odd_data, tmp_path).count())
    date_spans_sql = "SELECT max(dt_entrada)::DATE - min(dt_entrada)::DATE + 1 AS days FROM arrivals GROUP BY site_id"
    [(site_days,)] = (
        connect_duckdb(odd_data)
        .sql(f"SELECT sum(days + {HORIZON_DAYS}) FROM ({date_spans_sql})")
        .fetchall()
    )
    assert 0 < max(row_counts) <= site_days
