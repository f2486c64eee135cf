"""Forecast evaluation. Every row of ``scored_df`` has an ``actual`` (count or monetary value) and a ``forecast``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, median, percentile, stack, when

from wardcast.functions.aggregates import money_mean, alias_columns
from wardcast.functions.dates import day_type, week_start
from wardcast.functions.errors import (
    absolute_error,
    gain_over_baseline,
    mae,
    mape,
    rmse,
)
from wardcast.functions.labels import weekday_name
from wardcast.functions.numbers import MONEY, to_cents, exceeds, percent
from wardcast.operators.ranking import SortOrder, with_row_number

# The filtered MAPE excludes days whose actual is below this percentage of the median actual.
TYPICAL_DAY_MIN_PCT = 20


def _error_aggregates() -> dict[str, Column]:
    return {
        "days": count("*"),
        "mean_actual": money_mean("actual"),
        "mae": mae("actual", "forecast"),
        "rmse": rmse("actual", "forecast"),
        "mape": mape("actual", "forecast"),
    }


def _baseline_aggregates(baseline: str | None) -> dict[str, Column]:
    if baseline is None:
        return {}
    baseline_mae = mae("actual", baseline)
    return {
        "baseline_mae": baseline_mae,
        "gain_pct": gain_over_baseline(mae("actual", "forecast"), baseline_mae),
    }


def error_metrics(
    scored_df: DataFrame, keys: Sequence[str], baseline: str | None = None
) -> DataFrame:
    """Compute MAE, RMSE and MAPE per key. Given a ``baseline`` column, add its MAE and the gain over it."""
    return scored_df.groupBy(*keys).agg(
        *alias_columns(_error_aggregates() | _baseline_aggregates(baseline))
    )


def robust_metrics(
    scored_df: DataFrame, keys: Sequence[str], baseline: str | None = None
) -> DataFrame:
    """Compute ``error_metrics`` per series, plus metrics that are robust to near-zero actuals.

    These are the median absolute error, the MAE as a percentage of the mean actual, and the MAPE of typical days.
    """
    actual_cents = to_cents("actual")
    is_typical_day = (actual_cents > 0) & (
        100 * actual_cents >= TYPICAL_DAY_MIN_PCT * col("_median_cents")
    )
    agg_exprs = {
        **_error_aggregates(),
        "mean_forecast": avg(col("forecast").cast("double")),
        "median_error": median(absolute_error("actual", "forecast")),
        "relative_mae": percent(mae("actual", "forecast"), money_mean("actual")),
        "filtered_mape": mape(when(is_typical_day, col("actual")), "forecast"),
        **_baseline_aggregates(baseline),
    }
    median_cents = percentile(actual_cents, 0.5).over(Window.partitionBy(*keys))
    return (
        scored_df.withColumn("_median_cents", median_cents)
        .groupBy(*keys)
        .agg(*alias_columns(agg_exprs))
    )


def with_error_band(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' ``mae`` and an error band of forecast +/- MAE."""
    abs_error = absolute_error("actual", "forecast").cast("double")
    with_mae_df = scored_df.withColumn(
        "mae", avg(abs_error).over(Window.partitionBy(*keys))
    )
    forecast = col("forecast").cast("double")
    return with_mae_df.withColumns(
        {"band_low": forecast - col("mae"), "band_high": forecast + col("mae")}
    )


def _group_by_day_buckets(scored_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    buckets = stack(
        lit(2),
        lit("weekday"),
        weekday_name("day"),
        lit("day_type"),
        day_type("day", "is_feriado"),
    )
    return scored_df.select("*", buckets.alias("breakdown", "bucket")).groupBy(
        *keys, "breakdown", "bucket"
    )


def residual_breakdown(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the forecast count, MAE and max absolute error by weekday and by day type. Requires ``is_feriado``."""
    return _group_by_day_buckets(scored_df, keys).agg(
        count("*").alias("forecasts"),
        mae("actual", "forecast").alias("mae"),
        F.max(absolute_error("actual", "forecast").cast(MONEY)).alias("max_error"),
    )


def residual_profile(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``residual_breakdown`` metrics for unrounded forecasts, plus bias and the ``baseline`` MAE."""
    return _group_by_day_buckets(scored_df, keys).agg(
        count("*").alias("forecasts"),
        avg("actual").alias("mean_actual"),
        avg(col("actual") - col("forecast")).alias("mean_residual"),
        mae("actual", "forecast").alias("mae"),
        F.max(absolute_error("actual", "forecast")).alias("max_error"),
        mae("actual", "baseline").alias("baseline_mae"),
    )


def worst_forecasts(
    scored_df: DataFrame, keys: Sequence[str], ties: SortOrder = ("day",), top: int = 5
) -> DataFrame:
    """Return the ``top`` rows per key by absolute error, with their ``residual`` and ``error_rank``."""
    residuals_df = scored_df.withColumn(
        "residual", (col("actual") - col("forecast")).cast(MONEY)
    )
    worst_df = with_row_number(
        residuals_df, keys, [F.abs("residual").desc(), *ties], "error_rank", top
    )
    return worst_df.withColumn("day_name", weekday_name("day"))


def drift_alerts(
    scored_df: DataFrame, keys: Sequence[str], thresholds_df: DataFrame
) -> DataFrame:
    """Compute weekly MAE per key and set ``alert`` where it exceeds the ``threshold``.

    ``thresholds_df`` must contain ``threshold`` and a subset of the key columns.
    """
    weekly_df = scored_df.groupBy(*keys, week_start("day").alias("week_start")).agg(
        count("*").alias("forecasts"), mae("actual", "forecast").alias("mae")
    )
    joined_df = weekly_df.join(
        thresholds_df, [name for name in keys if name in thresholds_df.columns], "left"
    )
    return joined_df.select(
        *weekly_df.columns, "threshold", exceeds("mae", col("threshold")).alias("alert")
    )


def aggregate_bottom_up(
    scored_df: DataFrame,
    keys: Sequence[str],
    segments: Sequence[str],
    forecast_cols: Sequence[str] = ("forecast",),
) -> DataFrame:
    """Sum segment actuals and forecasts per key and day, keeping only days on which every segment is present."""
    sum_exprs = [
        F.sum("actual").cast(MONEY).alias("actual"),
        *[F.sum(name).alias(name) for name in forecast_cols],
    ]
    return (
        scored_df.filter(col("segment").isin(*segments))
        .groupBy(*keys, "day")
        .agg(*sum_exprs, count("*").alias("_segments"))
        .filter(col("_segments") == len(segments))
        .drop("_segments")
    )
