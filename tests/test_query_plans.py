"""Check that executed Spark plans retain the optimizations they need to scale."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from wardcast.jobs import ledger
from wardcast.plans import arrivals, features, forecasts, revenue, weather
from wardcast.streaming.forecast_refresh import stream_forecast_refresh

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "Pandas",
)
# These first scan only key and timestamp columns to find each site's latest arrival or the encounters already loaded.
WITH_KEY_SCAN = (
    arrivals.clinic_day_matrix,
    arrivals.discontinued_clinics,
    stream_forecast_refresh,
)


def nodes(plan) -> Iterator[tuple[str, object]]:
    node_type = plan.getClass().getSimpleName()
    yield node_type, plan
    if node_type == "AdaptiveSparkPlanExec":
        yield from nodes(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from nodes(plan.plan())
    for subplans in (plan.children(), plan.subqueries()):
        for index in range(subplans.size()):
            yield from nodes(subplans.apply(index))


def get_executed_plan_nodes(df) -> list[tuple[str, object]]:
    df.collect()
    return list(nodes(df._jdf.queryExecution().executedPlan()))


def get_table_scans(plan_nodes) -> list[tuple[str, object]]:
    scans = [
        node for node_type, node in plan_nodes if node_type == "FileSourceScanExec"
    ]
    return [
        (
            node.relation()
            .location()
            .rootPaths()
            .head()
            .getName()
            .removesuffix(".parquet"),
            node,
        )
        for node in scans
    ]


@pytest.fixture
def hidden_steps(monkeypatch) -> list[tuple[str, object]]:
    """Capture the plan nodes of every DataFrame checkpointed or written to Parquet during a test."""
    plan_nodes = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        plan_nodes.extend(nodes(df._jdf.queryExecution().executedPlan()))
        return checkpointed_df

    def parquet_spy(writer, *args, **kwargs):
        plan_nodes.extend(get_executed_plan_nodes(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plan_nodes


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    [(_, scan)] = get_table_scans(
        get_executed_plan_nodes(revenue.clinic_weekly_revenue(spark, small_data))
    )
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert (
        "EqualTo(ds_clinica,Cardiologia)" in pushed_filters
        and "GreaterThanOrEqual(dt_entrada,2025-10-01)" in pushed_filters
    )
    [(_, scan)] = get_table_scans(
        get_executed_plan_nodes(arrivals.arrivals_gap_days(spark, small_data))
    )
    assert list(scan.requiredSchema().fieldNames()) == ["site_id", "dt_entrada"]


@pytest.mark.parametrize(
    "report", [revenue.top_clinics, weather.weather_combine, forecasts.worst_forecasts]
)
def test_top_n_applies_partial_group_limit_before_shuffle(spark, small_data, report):
    modes = [
        node.mode().toString()
        for node_type, node in get_executed_plan_nodes(report(spark, small_data))
        if "GroupLimit" in node_type
    ]
    assert "Partial" in modes


def test_serving_shuffles_only_feature_lookback_window(spark, medium_data):
    plan_nodes = get_executed_plan_nodes(features.serving_features(spark, medium_data))
    site_shuffles = [
        node
        for node_type, node in plan_nodes
        if node_type == "ShuffleExchangeExec" and "site_id" in node.simpleString(9)
    ]
    assert (
        0
        < max(
            node.metrics().apply("shuffleRecordsWritten").value()
            for node in site_shuffles
        )
        <= 10 * 29
    )
