"""Category activity over time within a series, such as a site's clinics.

Category cardinality is unbounded, so a series' categories are never collected into a single task. Values are
only collected across days, which are bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)

from wardcast.operators.joins import reuse_exchange
from wardcast.operators.ranking import top_groups
from wardcast.operators.windows import rolling_mean


def distinct_values(
    rows: DataFrame, keys: Sequence[str], category_col: str, date_col: str
) -> DataFrame:
    """Return the distinct categories in each series, including null, with the first and last day of each."""
    return rows.groupBy(*keys, category_col).agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )


def _observed_days(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        reuse_exchange(counts_df)
        .groupBy(*keys)
        .agg(sort_array(collect_set("day")).alias("_days"))
    )


def build_category_matrix(
    counts_df: DataFrame, keys: Sequence[str], category_col: str, value_col: str
) -> DataFrame:
    """Return one row per category and observed day of each series, filling missing values with 0."""
    values_by_day = map_from_entries(collect_list(struct("day", value_col)))
    return (
        counts_df.groupBy(*keys, category_col)
        .agg(values_by_day.alias("_by_day"))
        .join(_observed_days(counts_df, keys), list(keys))
        .withColumn("day", explode("_days"))
        .select(
            *keys,
            "day",
            category_col,
            coalesce(try_element_at("_by_day", "day"), lit(0)).alias(value_col)
        )
    )


def find_discontinued_categories(
    counts_df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value_col: str,
    window_days: int = 30,
    min_volume: int = 50,
) -> DataFrame:
    """Find categories with more than ``min_volume`` events at the start of a series and none at the end.

    Each period spans up to ``window_days`` observed days. Returns ``early_volume`` and ``last_active_day``.
    """
    window_size = least(array_size("_days"), lit(window_days))
    bounds_df = _observed_days(counts_df, keys).select(
        *keys,
        element_at("_days", window_size).alias("_early_end"),
        element_at("_days", -window_size).alias("_late_start")
    )
    early_entries = F.filter(
        "_entries", lambda entry: entry["day"] <= col("_early_end")
    )
    early_volume = aggregate(
        early_entries, lit(0).cast("bigint"), lambda acc, entry: acc + entry[value_col]
    )
    return (
        counts_df.groupBy(*keys, category_col)
        .agg(
            collect_list(struct("day", value_col)).alias("_entries"),
            F.max("day").alias("last_active_day"),
        )
        .join(bounds_df, list(keys))
        .filter(col("last_active_day") < col("_late_start"))
        .select(
            *keys, category_col, early_volume.alias("early_volume"), "last_active_day"
        )
        .filter(col("early_volume") > min_volume)
    )


def top_group_series(
    daily_df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    amount_col: str,
    top: int = 5,
    rows: int = 14,
) -> DataFrame:
    """Return the daily rows of each key's largest groups, with ``group_rank`` and a rolling mean in ``smooth``."""
    daily_df = daily_df.filter(col(group_col).isNotNull())
    top_groups_df = top_groups(daily_df, keys, group_col, amount_col, top).drop("total")
    filtered_df = daily_df.join(top_groups_df, [*keys, group_col]).withColumn(
        "_amount", col(amount_col).cast("double")
    )
    return filtered_df.withColumn(
        "smooth", rolling_mean("_amount", [*keys, group_col], rows)
    ).drop("_amount")
