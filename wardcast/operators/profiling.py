"""Data profiling for fact tables: column completeness, date coverage and event distribution over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    extract,
    get,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from wardcast.functions.aggregates import (
    summary_stats,
    distinct_estimate,
    alias_columns,
)
from wardcast.functions.dates import to_day
from wardcast.functions.numbers import safe_divide
from wardcast.operators.ranking import mark_extremes, with_row_number

HOURS = range(24)


def profile_columns(
    df: DataFrame, keys: Sequence[str], unique: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, fill rate and exact distinct count per key and non-key column, ranked by fill rate.

    Aggregating by value before aggregating by column reduces skew from hot keys. Columns known to be
    ``unique`` need no distinct count, so their values are excluded from the shuffle.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in keys}
    # One struct field per data type keeps values exact; casting to string would be slow and could merge distinct values.
    field_by_dtype = {
        dtype: f"_value_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }

    def build_cell_struct(position: int, name: str) -> Column:
        value_fields = {
            field: (
                col(name)
                if dtype == dtypes[name] and name not in unique
                else lit(None).cast(dtype)
            )
            for dtype, field in field_by_dtype.items()
        }
        return struct(
            *alias_columns(
                {
                    "_position": lit(position),
                    "_filled": col(name).isNotNull(),
                    **value_fields,
                }
            )
        )

    unpivoted_df = df.select(
        *keys,
        inline(array(*[build_cell_struct(*entry) for entry in enumerate(dtypes)])),
    )
    counts_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy(*keys, "_position")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(col("_filled"), col("count")).otherwise(0)).alias("non_null"),
            count_if("_filled").alias("_values"),
        )
    )
    column_name = get(lit(list(dtypes)), "_position")
    profile_df = counts_df.select(
        *keys,
        column_name.alias("column_name"),
        "total_rows",
        "non_null",
        (100 * col("non_null").cast("decimal(19,0)") / col("total_rows"))
        .cast("decimal(4,1)")
        .alias("pct_filled"),
        when(column_name.isin(*unique), col("non_null"))
        .otherwise(col("_values"))
        .alias("distinct_values"),
    )
    return with_row_number(
        profile_df, keys, [desc("non_null"), "column_name"], "fill_rank"
    )


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Compute exact non-null counts and approximate distinct counts for every column of the table in one pass."""
    profile_structs = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count(name).alias("non_null"),
            distinct_estimate(name).alias("distinct_estimate"),
        )
        for name in df.columns
    ]
    # Hashing lets the sketch accept any data type and count empty strings, which it would otherwise skip.
    hashed_df = df.withColumns(
        {name: when(col(name).isNotNull(), xxhash64(name)) for name in df.columns}
    )
    return hashed_df.agg(array(*profile_structs).alias("_profiles")).select(
        inline("_profiles")
    )


def profile_coverage(
    events_df: DataFrame, keys: Sequence[str], timestamp_col: str, count_col: str
) -> DataFrame:
    """Compute each series' event count (as ``count_col``), time range and daily count statistics.

    ``span_days`` counts full 24-hour periods, while ``days_in_range`` counts calendar days. The daily count
    statistics exclude days without events.
    """
    daily_df = events_df.groupBy(*keys, to_day(timestamp_col).alias("day")).agg(
        count("*").alias("count"),
        F.min(timestamp_col).alias("first_at"),
        F.max(timestamp_col).alias("last_at"),
    )
    span_days = extract(lit("DAY"), F.max("last_at") - F.min("first_at")).cast("bigint")
    days_in_range = (datediff(F.max("day"), F.min("day")) + 1).cast("bigint")
    agg_exprs = {
        count_col: F.sum("count"),
        "first_at": F.min("first_at"),
        "last_at": F.max("last_at"),
        "span_days": span_days,
        "per_day": safe_divide(F.sum("count"), span_days),
        "days_in_range": days_in_range,
        "days_with_rows": count("*"),
        "gap_days": days_in_range - count("*"),
        **summary_stats("count", suffix="count"),
    }
    return daily_df.groupBy(*keys).agg(*alias_columns(agg_exprs))


def value_counts(
    events_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Count events per key and non-null value of ``value_col``, as ``count_col``."""
    return (
        events_df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias(count_col))
    )


def hour_profile(
    events_df: DataFrame, keys: Sequence[str], hour_col: str, count_col: str
) -> DataFrame:
    """Count events per hour of the day and flag each key's busiest and quietest hour."""
    flagged_df = mark_extremes(
        value_counts(events_df, keys, hour_col, count_col), keys, hour_col, count_col
    )
    return flagged_df.withColumnsRenamed(
        {"is_highest": "is_peak", "is_lowest": "is_quietest"}
    )


def weekday_hour_matrix(
    events_df: DataFrame, keys: Sequence[str], weekday_col: str, hour_col: str
) -> DataFrame:
    """Count events per weekday (1 to 7), pivoted into hour columns ``h00`` to ``h23``. Empty cells are null."""
    valid_df = events_df.filter(
        col(weekday_col).between(1, 7) & col(hour_col).between(HOURS[0], HOURS[-1])
    )
    pivoted_df = (
        valid_df.groupBy(*keys, weekday_col).pivot(hour_col, list(HOURS)).count()
    )
    return pivoted_df.toDF(*keys, weekday_col, *[f"h{hour:02d}" for hour in HOURS])
