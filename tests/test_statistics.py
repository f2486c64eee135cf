from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import collect_column, day, connect_duckdb, series, write_tables
from wardcast.operators import distributions, evaluation, timeseries
from wardcast.plans import revenue

KEYS = ["k"]


def test_decomposition_recovers_known_trend_and_weekly_seasonality(spark):
    seasonality = (30, 10, 5, 0, -5, -15, -25)
    components_df = timeseries.decompose(
        series(spark, [100 + t + seasonality[t % 7] for t in range(28)]), KEYS, "value"
    )
    assert (
        collect_column(components_df, "trend")
        == [None] * 3 + [pytest.approx(100 + t) for t in range(3, 25)] + [None] * 3
    )
    assert collect_column(components_df, "seasonal") == pytest.approx(seasonality * 4)
    strength = timeseries.decomposition_strength(components_df, KEYS, "value").first()
    assert (strength.seasonal_amplitude, strength.residual_std) == pytest.approx(
        (55, 0)
    )


def test_decomposition_requires_two_periods(spark):
    assert timeseries.decompose(series(spark, range(13)), KEYS, "value").isEmpty()


def test_acf_and_pacf_of_short_linear_series(spark):
    linear_df = series(spark, [1, 2, 3, 4, 5])
    assert collect_column(
        timeseries.acf(linear_df, KEYS, "value"), "acf", "lag"
    ) == pytest.approx([0.4, -0.1, -0.4, -0.4])
    assert collect_column(
        timeseries.pacf(linear_df, KEYS, "value", lags=2), "pacf", "lag"
    ) == pytest.approx([0.4, -0.309524])


def test_pacf_matches_yule_walker_solution(spark):
    values = np.random.default_rng(3).normal(size=200).cumsum() + 5 * (
        np.arange(200) % 7 == 0
    )
    deviations = values - values.mean()
    r = np.correlate(deviations, deviations, "full")[199:230] / (
        deviations @ deviations
    )
    expected = [
        np.linalg.solve(
            r[np.abs(np.subtract.outer(range(order), range(order)))], r[1 : order + 1]
        )[-1]
        for order in range(1, 31)
    ]
    assert collect_column(
        timeseries.pacf(series(spark, values), KEYS, "value"), "pacf", "lag"
    ) == pytest.approx(expected)


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    tenths_df = series(spark, [step / 10 for step in range(1, 12)])
    assert collect_column(
        distributions.histogram(tenths_df, KEYS, "value", bins=10), "days", "bin"
    ) == [1] * 9 + [2]


def test_value_at_upper_iqr_fence_is_not_an_outlier(spark):
    def compute_box_stats(max_value: str):
        values = [Decimal(text) for text in ("0.10", "0.10", "0.20", "0.30", max_value)]
        return distributions.box_stats(
            series(spark, values, "decimal(18,2)"), KEYS, "value"
        ).first()

    assert compute_box_stats("0.60")[-2:] == (Decimal("0.60"), 0)
    assert compute_box_stats("0.61")[-2:] == (Decimal("0.30"), 1)


def test_robust_metrics_match_expected_values(spark):
    pairs = [(100, 110), (200, 180), (10, 40), (300, 300)]
    scored_df = spark.createDataFrame(
        [(1, *pair, 150) for pair in pairs],
        "k int, actual int, forecast int, naive int",
    )
    assert evaluation.robust_metrics(
        scored_df, KEYS, baseline="naive"
    ).first().asDict() == pytest.approx(
        {
            "k": 1,
            "days": 4,
            "mean_actual": 152.5,
            "mean_forecast": 157.5,
            "mae": 15,
            "rmse": 18.708287,
            "mape": 80,
            "relative_mae": 9.836066,
            "median_error": 15,
            "filtered_mape": 6.666667,
            "baseline_mae": 97.5,
            "gain_pct": 84.615385,
        }
    )


def test_bottom_up_aggregation_drops_days_with_missing_segments(spark):
    rows = [
        (1, "a", day(0), 1, 2),
        (1, "b", day(0), 10, 20),
        (1, "a", day(1), 5, 5),
        (1, "other", day(1), 5, 5),
    ]
    scored_df = spark.createDataFrame(
        rows, "k int, segment string, day date, actual int, forecast int"
    )
    assert evaluation.aggregate_bottom_up(scored_df, KEYS, ["a", "b"]).collect() == [
        (1, day(0), 11, 22)
    ]


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    profile = revenue.billing_profile_approx(spark, data).collect()
    assert len(profile) == 8
    for column, total_rows, non_null_count, estimate in profile:
        query = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM billing_items"
        [exact] = connect_duckdb(data).sql(query).fetchall()
        assert (total_rows, non_null_count) == exact[:2]
        assert is_close_count(estimate, exact[2])


def test_approx_distinct_count_includes_empty_string_but_not_null(spark, tmp_path):
    item = {"nr_atendimento": 1, "site_id": 1, "dt_entrada": day(0), "ds_clinica": ""}
    profile_df = revenue.billing_profile_approx(
        spark, write_tables(tmp_path, billing_items=[item])
    )
    estimates = {row.column_name: row.distinct_estimate for row in profile_df.collect()}
    assert (estimates["ds_clinica"], estimates["sector"]) == (1, 0)


def test_monthly_totals_are_exact_and_encounter_counts_within_tolerance(spark, data):
    query = """SELECT date_trunc('month', dt_entrada)::DATE, tipo_atendimento, count(*),
        coalesce(sum(vl_produzido), 0), count(DISTINCT nr_atendimento) FROM billing_items GROUP BY ALL"""
    exact_counts = {
        row[:4]: row[4] for row in connect_duckdb(data).sql(query).fetchall()
    }
    monthly_rows = revenue.encounter_counts_approx(spark, data).collect()
    assert {row[:4] for row in monthly_rows} == set(exact_counts)
    for row in monthly_rows:
        assert is_close_count(row.encounters_estimate, exact_counts[row[:4]])
        assert row.ticket_estimate == pytest.approx(
            float(row.vl_total) / row.encounters_estimate
        )


def test_approx_quartiles_are_observed_amounts_within_rank_tolerance(spark, data):
    query = """SELECT revenue_group, list(vl_produzido ORDER BY vl_produzido)
        FROM billing_items WHERE vl_produzido IS NOT NULL GROUP BY ALL"""
    amounts_by_group = dict(connect_duckdb(data).sql(query).fetchall())
    group_stats = revenue.billing_amount_quartiles_approx(spark, data).collect()
    assert {row.revenue_group for row in group_stats} == set(amounts_by_group)
    for row in group_stats:
        amounts = amounts_by_group[row.revenue_group]
        assert (row.n, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert row.mean_amount == pytest.approx(float(sum(amounts) / row.n))
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            candidates = [
                value
                for rank, value in enumerate(amounts, 1)
                if abs(rank - quantile * row.n) <= 0.001 * row.n + 1
            ]
            assert estimate in candidates


def test_revenue_briefing_formats_metrics_as_text(spark, tmp_path):
    items = [
        {
            "nr_atendimento": encounter_id,
            "site_id": 1,
            "dt_entrada": entry_day,
            "vl_produzido": Decimal(amount),
        }
        for encounter_id, (entry_day, amount) in enumerate(
            [(day(0), 1000), (day(0), 2000), (day(1), 2000)]
        )
    ]
    items.append({"nr_atendimento": 9, "site_id": 2, "dt_entrada": date(2024, 1, 7)})
    briefing_df = revenue.revenue_briefing(
        spark, write_tables(tmp_path, billing_items=items)
    )
    assert briefing_df.orderBy(col("site_id")).collect() == [
        (
            1,
            "2024-01-01 a 2024-01-02",
            "R$ 2,500.00",
            "R$ 1,666.67",
            "Monday",
            "Tuesday",
            "+50.0%",
        ),
        (2, "2024-01-07 a 2024-01-07", "R$ 0.00", "R$ 0.00", "Sunday", "Sunday", None),
    ]
