"""Aggregate events into daily series and fill in missing dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    unix_date,
    when,
)

from wardcast.functions.dates import to_day
from wardcast.operators.joins import reuse_exchange
from wardcast.operators.windows import day_ordered_window


def daily_counts(
    events_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Count events per series and day into ``output_col``. Days without events have no row."""
    return events_df.groupBy(*keys, to_day(timestamp_col).alias("day")).agg(
        count("*").alias(output_col)
    )


def collapse_events_before(
    events_df: DataFrame, timestamp_col: str, since: Column | date
) -> DataFrame:
    """Truncate ``timestamp_col`` to a date and clamp dates earlier than ``since`` to the day before ``since``.

    Use this when a query reads only recent days but must know that a series started earlier. Older history then
    aggregates to one row before the shuffle; its measures must be cleared with ``nullify_measures_before``.
    """
    return events_df.withColumn(
        timestamp_col, greatest(to_day(timestamp_col), date_sub(lit(since), 1))
    )


def nullify_measures_before(
    daily_df: DataFrame, keys: Sequence[str], since: date
) -> DataFrame:
    """Set measures before ``since`` to null so window functions do not treat collapsed history as a daily value."""
    return daily_df.select(
        *keys, "day", *_fill_measure_columns(daily_df, keys, col("day") >= since, None)
    )


def get_date_spans(
    events_df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each series."""
    return events_df.groupBy(*keys).agg(
        to_day(F.min(timestamp_col)).alias("first_day"),
        to_day(F.max(timestamp_col)).alias("last_day"),
    )


def explode_date_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each span into one row per ``day`` from ``first_day`` to ``last_day``, inclusive."""
    # Repartition explicitly: AQE sizes tasks by their input and would explode all these small rows in one task.
    repartitioned_df = spans_df.repartitionByRange(
        int(spans_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    return repartitioned_df.withColumn(
        "day", explode(sequence("first_day", "last_day"))
    ).drop("first_day", "last_day")


def overall_span(
    aggregated_df: DataFrame, start_col: str = "day", end_col: str = "day"
) -> Column:
    """Return a scalar subquery for ``first_day`` and ``last_day`` across all series of an aggregate."""
    span = struct(F.min(start_col).alias("first_day"), F.max(end_col).alias("last_day"))
    return reuse_exchange(aggregated_df).agg(span).scalar()


def _with_next_day(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return daily_df.withColumn("_next_day", lead("day").over(day_ordered_window(keys)))


def _fill_measure_columns(
    daily_df: DataFrame, keys: Sequence[str], is_observed: Column, fill: int | None
) -> list[Column]:
    """Return all columns except the keys and ``day``, replacing values with ``fill`` unless ``is_observed``."""
    return [
        when(is_observed, col(name)).otherwise(lit(fill).cast(dtype)).alias(name)
        for name, dtype in daily_df.dtypes
        if name not in (*keys, "day")
    ]


def drop_partial_day(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the latest day of each series, which was incomplete at extraction time."""
    return _with_next_day(daily_df, keys).dropna(subset="_next_day").drop("_next_day")


def densify(
    daily_df: DataFrame, keys: Sequence[str], fill: int | None = None
) -> DataFrame:
    """Add a row for every missing day in each series' date range, with measures set to ``fill``.

    Each row is exploded into the days up to the next row, which avoids a date spine and a join.
    """
    end_day = coalesce(date_sub("_next_day", 1), "day")
    return _explode_days(daily_df, keys, end_day, fill)


def extend_horizon(
    daily_df: DataFrame, keys: Sequence[str], horizon_days: int
) -> DataFrame:
    """Append ``horizon_days`` days with null measures after the last day of each series."""
    end_day = date_add(
        "day", when(col("_next_day").isNull(), horizon_days).otherwise(0)
    )
    return _explode_days(daily_df, keys, end_day, None)


def _explode_days(
    daily_df: DataFrame, keys: Sequence[str], end_day: Column, fill: int | None
) -> DataFrame:
    exploded_df = _with_next_day(daily_df, keys).withColumn(
        "_day", explode(sequence("day", end_day))
    )
    measures = _fill_measure_columns(daily_df, keys, col("_day") == col("day"), fill)
    return exploded_df.select(*keys, col("_day").alias("day"), *measures)


def densify_panel(
    daily_df: DataFrame, keys: Sequence[str], segments: Sequence[str]
) -> DataFrame:
    """Return a row for every listed ``segment`` and day in each key's date range, zero-filling missing rows.

    Rows with a null segment extend the date range and are then dropped. Each key's day-by-segment grid is
    flattened to a linear index so that, as in ``densify``, each row can be exploded into the cells up to the next row.
    """
    grid_width = len(segments) + 1
    segment_array = lit(list(segments))
    day_offset = unix_date("day").cast("bigint") * grid_width
    cell_window = Window.partitionBy(*keys).orderBy("_cell")
    exploded_df = (
        daily_df.withColumn(
            "_cell",
            day_offset
            + coalesce(array_position(segment_array, col("segment")), lit(0)),
        )
        .withColumns(
            {
                "_from": when(
                    lag("_cell").over(cell_window).isNull(), day_offset
                ).otherwise(col("_cell")),
                "_through": coalesce(
                    lead("_cell").over(cell_window), day_offset + grid_width
                )
                - 1,
            }
        )
        .withColumn("_emitted", explode(sequence("_from", "_through")))
    )
    segment_position = pmod("_emitted", grid_width).cast("int")
    return exploded_df.filter(segment_position > 0).select(
        *keys,
        get(segment_array, segment_position - 1).alias("segment"),
        date_from_unix_date(floor(col("_emitted") / grid_width).cast("int")).alias(
            "day"
        ),
        *_fill_measure_columns(
            daily_df, [*keys, "segment"], col("_emitted") == col("_cell"), 0
        ),
    )


def gap_days(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the missing days in each series' date range, with their ``gap_number`` and total count ``gaps``."""
    missing_days = sequence(date_add("day", 1), date_sub("_next_day", 1))
    gaps_df = (
        _with_next_day(daily_df, keys)
        .filter(datediff("_next_day", "day") > 1)
        .select(*keys, explode(missing_days).alias("day"))
    )
    return gaps_df.withColumns(
        {
            "gap_number": row_number().over(day_ordered_window(keys)),
            "gaps": count("*").over(Window.partitionBy(*keys)),
        }
    )


def select_forecast_days(extended_df: DataFrame, today: Column | date) -> DataFrame:
    """Keep rows from ``today`` onward and add ``horizonte_dias`` (1 = today). Assumes history ends before today."""
    return extended_df.filter(col("day") >= today).withColumn(
        "horizonte_dias", datediff("day", lit(today)) + 1
    )


def to_long(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    measures: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot measure columns to long format, with names in ``name_col`` and double values in ``value_col``.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so grouping by series afterwards needs no shuffle.
    """
    stack_args = [
        expr
        for measure in measures
        for expr in (lit(measure), col(measure).cast("double"))
    ]
    return df.select(
        *id_cols, stack(lit(len(measures)), *stack_args).alias(name_col, value_col)
    )
