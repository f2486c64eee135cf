"""Row filtering, labelling and column cleanup."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, when

from wardcast.functions.dates import local_timestamp, is_in_period
from wardcast.functions.labels import map_to_label
from wardcast.functions.numbers import snap_to_zero
from wardcast.operators.joins import join_lookup
from wardcast.settings import Cutoffs, Period


def exclude_category(df: DataFrame, category_col: str, category: str) -> DataFrame:
    """Drop rows that exactly match ``category``. Rows with a null category are kept."""
    return df.filter(~col(category_col).eqNullSafe(category))


def filter_completed_days(
    events_df: DataFrame, timestamp_col: str, today: date
) -> DataFrame:
    """Keep events that occurred before the start of ``today``."""
    return events_df.filter(col(timestamp_col) < local_timestamp(today))


def filter_period(
    daily_df: DataFrame, period: Period, invert: bool = False, date_col: str = "day"
) -> DataFrame:
    """Keep the days inside the period or, with ``invert``, those outside it."""
    in_period = is_in_period(date_col, period)
    return daily_df.filter(~in_period if invert else in_period)


def exclude_flagged(df: DataFrame, flag_col: str) -> DataFrame:
    """Keep rows where the binary flag is 0."""
    return df.filter(col(flag_col) == 0)


def recent(
    events_df: DataFrame, keys: Sequence[str], timestamp_col: str, lookback_days: int
) -> DataFrame:
    """Keep events at most ``lookback_days`` before their series' latest event, comparing exact timestamps."""
    cutoff = F.max(timestamp_col) - make_dt_interval(lit(lookback_days))
    cutoffs_df = events_df.groupBy(*keys).agg(cutoff.alias("_start"))
    recent_df = join_lookup(
        events_df, cutoffs_df, keys, spread_by=timestamp_col
    ).filter(col(timestamp_col) >= col("_start"))
    return recent_df.drop("_start")


def label_segments(
    df: DataFrame, category_col: str, segment_by_category: Mapping[str, str]
) -> DataFrame:
    """Add the ``segment`` code for each category, or null for unmapped categories."""
    return df.withColumn("segment", map_to_label(category_col, segment_by_category))


def select_segments(
    df: DataFrame, category_col: str, segment_by_category: Mapping[str, str]
) -> DataFrame:
    """Keep rows with a mapped category and add their ``segment`` code."""
    return label_segments(
        df.filter(col(category_col).isin(*segment_by_category)),
        category_col,
        segment_by_category,
    )


def is_active(value_col: str, part_time_segments: Sequence[str]) -> Column:
    """Check whether a panel row's segment was active. Part-time segments require a positive value that day."""
    return ~col("segment").isin(*part_time_segments) | (col(value_col) > 0)


def filter_active_days(
    panel_df: DataFrame, value_col: str, part_time_segments: Sequence[str]
) -> DataFrame:
    """Keep the days on which each segment was active."""
    return panel_df.filter(is_active(value_col, part_time_segments))


def drop_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column, which removes the warm-up period of lag features."""
    return df.dropna(subset=list(required_cols))


def zero_fill(df: DataFrame, prefixes: Sequence[str] = ("",)) -> DataFrame:
    """Fill nulls with 0 in numeric columns that start with any of ``prefixes`` (all numeric columns by default)."""
    return df.fillna(
        0, subset=[name for name in df.columns if name.startswith(tuple(prefixes))]
    )


def temporal_split(daily_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add a chronological ``split`` ('train', 'validation' or 'test') to prevent leakage of future data."""
    day = col("day")
    split = when(day <= cutoffs.train_end, "train").when(
        day <= cutoffs.validation_end, "validation"
    )
    return daily_df.withColumn("split", split.otherwise("test"))


def zero_out_float_noise(df: DataFrame) -> DataFrame:
    """Replace near-zero floating-point noise with an exact 0 in every double column."""
    return df.withColumns(
        {name: snap_to_zero(name) for name, dtype in df.dtypes if dtype == "double"}
    )
