"""Distribution statistics for daily series: box plot statistics, histograms and skewness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    least,
    lit,
    log1p,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from wardcast.functions.aggregates import (
    QUARTILES,
    summary_stats,
    money_mean,
    alias_columns,
    quartiles,
    sample_skewness,
)
from wardcast.functions.numbers import exceeds

# Whiskers extend up to this many interquartile ranges beyond Q1 and Q3.
WHISKER_IQR_MULTIPLIER = 1.5
# Above this skewness a series is better modelled on the log scale.
LOG_TARGET_SKEW_THRESHOLD = 0.8

# IQR fences for counts and monetary values have at most five decimals, so rounding to six restores the exact value.
_FENCE_DECIMALS = 6
# Tolerance, as a fraction of the bin width, for floating-point error that puts a value just below its bin edge.
_EDGE_TOLERANCE = 1e-11


def describe_series(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, suffix: str
) -> DataFrame:
    """Compute the non-null day count, mean, standard deviation, min, max and quartiles of each series."""
    return daily_df.groupBy(*keys).agg(
        count(value_col).alias("days"), *alias_columns(summary_stats(value_col, suffix))
    )


def box_stats(daily_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the mean, quartiles, whiskers and outlier count per key for a count or monetary column."""
    quartile_cols = {
        name: col("_quartiles")[index] for index, name in enumerate(QUARTILES)
    }
    margin = WHISKER_IQR_MULTIPLIER * (quartile_cols["q3"] - quartile_cols["q1"])
    lower_fence = F.round(quartile_cols["q1"] - margin, _FENCE_DECIMALS)
    upper_fence = F.round(quartile_cols["q3"] + margin, _FENCE_DECIMALS)
    inlier_value = when(col("_inside"), col(value_col))
    agg_exprs = {
        "days": count(value_col),
        "mean": money_mean(value_col),
        **{name: first(quartile) for name, quartile in quartile_cols.items()},
        "whisker_low": F.min(inlier_value),
        "whisker_high": F.max(inlier_value),
        "outliers": count_if(~col("_inside")),
    }
    return (
        daily_df.withColumn(
            "_quartiles", quartiles(value_col).over(Window.partitionBy(*keys))
        )
        .withColumn(
            "_inside", col(value_col).cast("double").between(lower_fence, upper_fence)
        )
        .groupBy(*keys)
        .agg(*alias_columns(agg_exprs))
    )


def histogram(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, bins: int = 50
) -> DataFrame:
    """Count each series' days in equal-width bins between its min and max, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant series has no bins.
    """
    series_window = Window.partitionBy(*keys)
    min_value = col("_low")
    value_range = col("_high") - col("_low")
    bin_index = floor(
        bins * (col(value_col) - min_value) / value_range + _EDGE_TOLERANCE
    )
    return (
        daily_df.dropna(subset=value_col)
        .withColumns(
            {
                "_low": F.min(value_col).over(series_window),
                "_high": F.max(value_col).over(series_window),
            }
        )
        .filter(value_range > 0)
        .groupBy(*keys, least(bin_index + 1, lit(bins)).cast("int").alias("bin"))
        .agg(
            count("*").alias("days"),
            F.min("_low").alias("_low"),
            F.min("_high").alias("_high"),
        )
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct("bin", "days"))).alias("_days_by_bin"),
            F.min("_low").alias("_low"),
            F.min("_high").alias("_high"),
        )
        .withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .select(
            *keys,
            "bin",
            (min_value + (col("bin") - 1) * value_range / bins).alias("bin_low"),
            (min_value + col("bin") * value_range / bins).alias("bin_high"),
            coalesce(try_element_at("_days_by_bin", "bin"), lit(0)).alias("days"),
        )
    )


def skew_report(daily_df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Report each revenue series' mean, zero-day count, raw and log1p skewness, and whether to log-transform it."""
    agg_exprs = {
        "days": count("*"),
        "mean_total": money_mean(amount_col),
        "zero_days": count_if(col(amount_col) == 0),
        "skew": sample_skewness(col(amount_col).cast("double")),
        "log_skew": sample_skewness(log1p(amount_col)),
    }
    return (
        daily_df.groupBy(*keys)
        .agg(*alias_columns(agg_exprs))
        .withColumn("use_log", exceeds("skew", LOG_TARGET_SKEW_THRESHOLD))
    )
