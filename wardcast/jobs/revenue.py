"""Jobs that publish the daily revenue tables."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import evaluation
from wardcast.operators.revenue import daily_revenue
from wardcast.plans import datasets
from wardcast.settings import REVENUE_CUTOFFS, REVENUE_GROUPS, SEGMENTS, SITE, Cutoffs
from wardcast.sources.tables import Folder, Outputs, Source, Tables


def revenue_daily_view(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Publish ``revenue_daily``: total and per-group revenue, encounters, items and average ticket by site and day."""
    daily_df = daily_revenue(
        Tables(spark, source).read("billing_items"), SITE, REVENUE_GROUPS
    )
    return Outputs(spark, output).publish("revenue_daily", daily_df)


def segment_daily_panel(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Publish ``segment_panel``, the zero-filled daily metrics per segment used by the segment reports."""
    panel_df = datasets.build_segment_panel(
        datasets.billed_segment_days(Tables(spark, source).read("billing_items"))
    )
    return Outputs(spark, output).publish(datasets.PANEL_TABLE, panel_df)


def revenue_bottom_up(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    cutoffs: Cutoffs = REVENUE_CUTOFFS
) -> DataFrame:
    """Aggregate the issued segment forecasts into site totals and compute their error metrics.

    Publishes the daily totals with a one-MAE error band as ``revenue_totals``, and returns ``revenue_total_errors``.
    """
    outputs = Outputs(spark, output)
    keys = [*SITE, "split"]
    totals_df = evaluation.aggregate_bottom_up(
        datasets.scored_revenue_forecasts(Tables(spark, source), cutoffs),
        keys,
        SEGMENTS,
    )
    published_df = outputs.publish(
        "revenue_totals", evaluation.with_error_band(totals_df, keys)
    )
    metric_columns = (
        "days",
        "mean_actual",
        "mean_forecast",
        "mae",
        "rmse",
        "relative_mae",
        "filtered_mape",
    )
    return outputs.publish(
        "revenue_total_errors",
        evaluation.robust_metrics(published_df, keys).select(*keys, *metric_columns),
    )
