"""Summaries of daily series: anomalies, event impact, and weekday and holiday effects."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    stddev_samp,
    weekday,
    when,
)

from wardcast.functions.aggregates import (
    label_of_max,
    label_of_min,
    money_mean,
    money_sum,
    alias_columns,
    pearson,
)
from wardcast.functions.dates import day_type, is_weekend, is_in_period
from wardcast.functions.labels import WEEKDAY_NAMES, weekday_name
from wardcast.functions.numbers import (
    exceeds,
    percent,
    percent_change,
    safe_divide,
    snap_to_zero,
)
from wardcast.operators.ranking import with_row_number
from wardcast.operators.series import to_long
from wardcast.settings import Period

# Days below this amount count as low-revenue days.
LOW_DAILY_REVENUE_THRESHOLD = 10_000
# Absolute correlation between revenue and encounter volume above which it is flagged as strong.
STRONG_VOLUME_CORRELATION = 0.7


def detect_sigma_anomalies(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3
) -> DataFrame:
    """Return days above a ``threshold`` of the series mean plus ``sigmas`` standard deviations, ranked descending."""
    series_window = Window.partitionBy(*keys)
    threshold = avg(value_col).over(series_window) + sigmas * stddev_samp(
        value_col
    ).over(series_window)
    spikes_df = daily_df.withColumn("threshold", threshold).filter(
        exceeds(value_col, col("threshold"))
    )
    return with_row_number(spikes_df, keys, [desc(value_col), "day"], "spike_rank")


def day_type_stats(
    daily_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Compute daily count statistics for workdays, weekends and holidays. Requires ``is_feriado``."""
    return daily_df.groupBy(*keys, day_type("day", "is_feriado").alias("day_type")).agg(
        count("*").alias("days"),
        avg(count_col).alias("mean_count"),
        stddev_samp(count_col).alias("std_count"),
        F.min(count_col).alias("min_count"),
        F.max(count_col).alias("max_count"),
    )


def event_excess(
    daily_df: DataFrame, keys: Sequence[str], count_col: str, period: Period
) -> DataFrame:
    """Compute the mean, max and min within ``period``, and the excess over the mean of all other days.

    Series with no data in the period are excluded.
    """
    in_period = is_in_period("day", period)
    event_count = when(in_period, col(count_col))
    baseline_count = when(~in_period, col(count_col))
    measures = {
        "days_inside": count(event_count),
        "mean_inside": avg(event_count),
        "max_count": F.max(event_count),
        "max_day": label_of_max("day", event_count),
        "min_count": F.min(event_count),
        "min_day": label_of_min("day", event_count),
        "mean_outside": avg(baseline_count),
        "excess": avg(event_count) - avg(baseline_count),
        "excess_pct": percent_change(avg(event_count), avg(baseline_count)),
    }
    return (
        daily_df.groupBy(*keys)
        .agg(*alias_columns(measures))
        .filter(col("days_inside") > 0)
    )


def flag_summary(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, flags: Sequence[str]
) -> DataFrame:
    """Compute the day count and mean of ``value_col`` with each 0/1 flag set and unset."""
    is_set = col("_setting") == 1
    return (
        to_long(daily_df, [*keys, value_col], flags, "flag", "_setting")
        .groupBy(*keys, "flag")
        .agg(
            count_if(is_set).alias("days_on"),
            count_if(~is_set).alias("days_off"),
            avg(when(is_set, col(value_col))).alias("mean_on"),
            avg(when(~is_set, col(value_col))).alias("mean_off"),
        )
    )


def _mean_where(condition: Column, amount_col: str) -> Column:
    return money_mean(when(condition, col(amount_col)))


def calendar_effect(
    daily_df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Compare mean revenue on holidays and weekends with regular workdays. Requires ``is_feriado``.

    A holiday on a weekend counts as both, and the holiday mean of a series without holidays is 0.
    """
    is_holiday = col("is_feriado") == 1
    is_weekend_day = is_weekend("day")
    means_df = daily_df.groupBy(*keys).agg(
        _mean_where(~is_holiday & ~is_weekend_day, amount_col).alias("workday_mean"),
        coalesce(_mean_where(is_holiday, amount_col), lit(0.0)).alias("holiday_mean"),
        _mean_where(is_weekend_day, amount_col).alias("weekend_mean"),
    )
    return means_df.withColumns(
        {
            f"{category}_pct": percent_change(f"{category}_mean", "workday_mean")
            for category in ("holiday", "weekend")
        }
    )


def compare_before_after(
    daily_df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    change_date: date,
    days: int = 60,
    material_pct: float = 10,
) -> DataFrame:
    """Compare mean revenue over the ``days`` days before and after ``change_date``, excluding that date."""
    is_before = is_in_period(
        "day", Period(change_date - timedelta(days), change_date - timedelta(1))
    )
    is_after = is_in_period(
        "day", Period(change_date + timedelta(1), change_date + timedelta(days))
    )
    return (
        daily_df.groupBy(*keys)
        .agg(
            count_if(is_before).alias("days_before"),
            count_if(is_after).alias("days_after"),
            _mean_where(is_before, amount_col).alias("mean_before"),
            _mean_where(is_after, amount_col).alias("mean_after"),
        )
        .withColumn("delta", col("mean_after") - col("mean_before"))
        .withColumn("delta_pct", percent("delta", "mean_before"))
        .withColumn("material", exceeds(F.abs("delta_pct"), material_pct))
    )


def weekday_index(
    daily_df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Express each weekday's mean revenue (0 if absent) as a percentage of the unweighted mean of all seven."""
    weekdays = range(len(WEEKDAY_NAMES))
    weekday_means = array(
        *[
            coalesce(_mean_where(weekday("day") == day, amount_col), lit(0.0))
            for day in weekdays
        ]
    )
    baseline_mean = aggregate("_means", lit(0.0), lambda acc, mean: acc + mean) / len(
        weekdays
    )
    return (
        daily_df.groupBy(*keys)
        .agg(weekday_means.alias("_means"))
        .withColumn("_usual", baseline_mean)
        .select(*keys, "_usual", posexplode("_means").alias("weekday", "mean_total"))
        .withColumn("index_pct", percent("mean_total", snap_to_zero("_usual")))
        .drop("_usual")
    )


def summarize_revenue(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics for each gap-free revenue series.

    Includes mean, variability, low-revenue days, peak and trough weekdays, correlation with encounter volume,
    and revenue per encounter.
    """
    total = col("vl_total")
    encounter_count = col("qt_atendimentos")
    weekday_window = Window.partitionBy(*keys, weekday("day"))
    volume_corr = pearson(total, encounter_count)
    measures = {
        "first_day": F.min("day"),
        "last_day": F.max("day"),
        "days": count("*"),
        "mean_total": money_mean(total),
        "std_total": stddev_samp(total),
        "cv_pct": percent(stddev_samp(total), money_mean(total)),
        "zero_days": count_if(total == 0),
        "low_days": count_if(total < LOW_DAILY_REVENUE_THRESHOLD),
        "peak_weekday": label_of_max("_weekday", "_weekday_mean"),
        "trough_weekday": label_of_min("_weekday", "_weekday_mean"),
        "peak_ratio": safe_divide(F.max("_weekday_mean"), F.min("_weekday_mean")),
        "volume_r": volume_corr,
        "strong": exceeds(F.abs(volume_corr), STRONG_VOLUME_CORRELATION),
        "ticket": safe_divide(money_sum(total), F.sum(encounter_count)),
    }
    weekday_cols = {
        "_weekday": weekday_name("day"),
        "_weekday_mean": money_mean(total, weekday_window),
    }
    return (
        daily_df.withColumns(weekday_cols).groupBy(*keys).agg(*alias_columns(measures))
    )
