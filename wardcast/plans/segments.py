"""Reports on the daily revenue of the four care segments, used to decide how to model each one.

The reports read the published segment panel if it is among the inputs, and otherwise derive it from billing items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, log1p

from wardcast.functions.aggregates import pearson
from wardcast.functions.numbers import exceeds
from wardcast.operators import (
    baselines,
    correlation,
    distributions,
    filters,
    series,
    summaries,
    timeseries,
)
from wardcast.operators.evaluation import error_metrics
from wardcast.operators.windows import rolling_mean
from wardcast.plans import datasets
from wardcast.settings import (
    CLINIC_REMOVED_ON,
    PART_TIME_SEGMENTS,
    REVENUE_CUTOFFS,
    SITE,
    SITE_SEGMENT,
    Cutoffs,
)
from wardcast.sources.tables import Source, Tables
from wardcast.sources.workspace import materialize

# Correlation threshold above which a sector is considered a driver of inpatient revenue.
STRONG_SECTOR_CORRELATION = 0.5


def _totals(spark: SparkSession, source: Source) -> DataFrame:
    return datasets.segment_totals(Tables(spark, source))


def _screen_segment_features(panel: DataFrame) -> DataFrame:
    same_day_cols = [name for name in datasets.PANEL_MEASURES if name != "vl_total"]
    return correlation.screen_features(
        panel, SITE_SEGMENT, "vl_total", same_day_cols, ["vl_total", "qt_atendimentos"]
    )


def segment_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's daily revenue with 14- and 30-day rolling means, to reveal level shifts."""
    total = col("vl_total").cast("double")
    rolling_means = {
        f"total_{days}d": rolling_mean("_total", SITE_SEGMENT, days)
        for days in (14, 30)
    }
    return filters.zero_out_float_noise(
        _totals(spark, source)
        .withColumn("_total", total)
        .withColumns(rolling_means)
        .drop("_total")
    )


def segment_weekday_index(spark: SparkSession, source: Source) -> DataFrame:
    """Express each weekday's revenue as a percentage of the segment average, to compare weekly seasonality."""
    return summaries.weekday_index(_totals(spark, source), SITE_SEGMENT, "vl_total")


def segment_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Build histograms of raw and ln(1 + x) daily revenue, to assess whether a log transform is needed."""
    scales = {"raw": col("vl_total"), "log": log1p("vl_total")}
    scaled = _totals(spark, source).withColumns(scales)
    unpivoted = series.to_long(
        scaled, SITE_SEGMENT, list(scales), "value_scale", "value"
    )
    return filters.zero_out_float_noise(
        distributions.histogram(unpivoted, [*SITE_SEGMENT, "value_scale"], "value")
    )


def clinic_removal_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean revenue in the 60 days before and after the clinic's removal; other segments act as controls."""
    return summaries.compare_before_after(
        _totals(spark, source), SITE_SEGMENT, "vl_total", CLINIC_REMOVED_ON
    )


def intensive_care_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate inpatient revenue with intensive care revenue and encounter counts."""
    inpatients = datasets.segment_panel(Tables(spark, source)).filter(
        col("segment") == "internado"
    )
    correlations = inpatients.groupBy(*SITE).agg(
        count("*").alias("days"),
        pearson("vl_uti", "vl_total").alias("revenue_r"),
        pearson("qt_atend_uti", "vl_total").alias("encounters_r"),
    )
    is_strong = exceeds(
        greatest("revenue_r", "encounters_r"), STRONG_SECTOR_CORRELATION
    )
    return filters.zero_out_float_noise(correlations).withColumn("strong", is_strong)


def segment_feature_screen(spark: SparkSession, source: Source) -> DataFrame:
    """Rank same-day measures and lag features by their correlation with each segment's daily revenue."""
    return filters.zero_out_float_noise(
        _screen_segment_features(datasets.segment_panel(Tables(spark, source)))
    )


def segment_autocorrelation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the autocorrelation of each segment's daily revenue, for selecting lag features."""
    return filters.zero_out_float_noise(
        timeseries.acf(_totals(spark, source), SITE_SEGMENT, "vl_total")
    )


def segment_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each segment for modelling: mean, zero-revenue days, skewness, log transform flag and top features."""
    panel = materialize(datasets.segment_panel(Tables(spark, source)))
    skew_stats = distributions.skew_report(panel, SITE_SEGMENT, "vl_total")
    findings = skew_stats.join(
        correlation.summarize_top_features(
            _screen_segment_features(panel), SITE_SEGMENT
        ),
        list(SITE_SEGMENT),
        "left",
    )
    return filters.zero_out_float_noise(findings.fillna({"top_features": ""}))


def segment_naive_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the seasonal naive (same day last week) baseline on each segment's last 60 days."""
    return baselines.naive_backtest(_totals(spark, source), SITE_SEGMENT, "vl_total")


def segment_mean_baseline(
    spark: SparkSession, source: Source, *, cutoffs: Cutoffs = REVENUE_CUTOFFS
) -> DataFrame:
    """Compute the constant baseline for revenue models (mean of the last seven training days) and its test error."""
    active_days = filters.filter_active_days(
        _totals(spark, source), "vl_total", PART_TIME_SEGMENTS
    )
    with_baseline = baselines.mean_baseline(
        filters.temporal_split(active_days, cutoffs), SITE_SEGMENT, "vl_total"
    )
    test_set = with_baseline.filter(
        (col("split") == "test") & col("baseline").isNotNull()
    )
    scored = test_set.withColumns(
        {"actual": col("vl_total"), "forecast": col("baseline")}
    )
    metrics = error_metrics(scored, [*SITE_SEGMENT, "baseline"])
    return metrics.select(
        *SITE_SEGMENT, "baseline", col("days").alias("test_days"), "mean_actual", "mae"
    )
