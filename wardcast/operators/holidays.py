"""Build holiday calendars from rules and derive holiday flags from them.

A rule specifies a fixed month and day or an offset from Easter, and may be limited to a range of years. A
calendar has the columns ``day`` and ``region_code``. In both, a null region denotes a national holiday.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    lit,
    make_date,
    sequence,
    sort_array,
    trunc,
    when,
)

from wardcast.functions.dates import date_or_null, easter_sunday

# Maps each flag column to its offset in days from the holiday.
HOLIDAY_FLAGS = {"is_feriado": 0, "is_vespera_feriado": -1, "is_pos_feriado": 1}


def _expand_rules(
    rules_df: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Expand each rule into one row per occurrence (``day``) from ``first_day`` to ``last_day``, inclusive."""
    # A large offset can put a holiday in a different year from the Easter it is based on.
    offset = coalesce("easter_offset", lit(0))
    years = sequence(
        F.year(date_sub(first_day, offset)), F.year(date_sub(last_day, offset))
    )
    year = col("_year")
    fixed_date = date_or_null(year, col("rule_month"), col("rule_day"))
    holiday_date = when(col("easter_offset").isNull(), fixed_date).otherwise(
        date_add(easter_sunday(year), offset)
    )
    return (
        rules_df.withColumn("_year", explode(years))
        .filter(year.between(coalesce("first_year", year), coalesce("last_year", year)))
        .withColumn("day", holiday_date)
        .filter(col("day").between(first_day, last_day))
    )


def build_holiday_dates(rules_df: DataFrame, date_range: Column) -> DataFrame:
    """Build the calendar for all regions over ``date_range``, a struct of ``first_day`` and ``last_day``.

    The range is padded by one day on each side so that flags are correct on the boundary dates. The output
    size depends only on the rules and years, not on the number of sites.
    """
    first_day = date_sub("_span.first_day", 1)
    last_day = date_add("_span.last_day", 1)
    holidays_df = _expand_rules(
        rules_df.withColumn("_span", date_range), first_day, last_day
    )
    return holidays_df.select("day", "region_code", "holiday_name")


def build_holiday_calendar(
    date_ranges_df: DataFrame, keys: Sequence[str], rules_df: DataFrame
) -> DataFrame:
    """Build each series' national and regional holidays for the full calendar years that it overlaps.

    ``date_ranges_df`` must contain ``first_day``, ``last_day`` and ``region_code``. Holidays on the same day are
    merged into one row, with sorted ``holiday_names`` and ``is_national`` set if any of them is national.
    """
    scopes = array_distinct(array(lit(None), "region_code"))
    applicable_rules_df = date_ranges_df.withColumn("_scope", explode(scopes)).join(
        rules_df.withColumnRenamed("region_code", "_rule_scope"),
        col("_scope").eqNullSafe(col("_rule_scope")),
    )
    year_end = make_date(F.year("last_day"), lit(12), lit(31))
    return (
        _expand_rules(applicable_rules_df, trunc("first_day", "year"), year_end)
        .groupBy(*keys, "day")
        .agg(
            array_join(sort_array(collect_set("holiday_name")), "; ").alias(
                "holiday_names"
            ),
            bool_or(col("_scope").isNull()).alias("is_national"),
        )
    )


def with_holiday_flags(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add three independent 0/1 flags: holiday, day before a holiday, and day after a holiday.

    ``df`` must contain ``day`` and ``region_code``. The calendar is first aggregated to one row per day, so the
    join never duplicates rows.
    """
    shift = col("_shift")
    agg_exprs, flags = {}, {}
    for flag, offset_days in HOLIDAY_FLAGS.items():
        national_col = f"_{flag}_national"
        regions_col = f"_{flag}_regions"
        agg_exprs[national_col] = bool_or(
            (shift == offset_days) & col("region_code").isNull()
        )
        agg_exprs[regions_col] = collect_set(
            when(shift == offset_days, col("region_code"))
        )
        flags[flag] = when(
            col(national_col) | array_contains(regions_col, col("region_code")), 1
        ).otherwise(0)
    flag_lookup_df = (
        calendar_df.withColumn("_shift", explode(lit(list(HOLIDAY_FLAGS.values()))))
        .groupBy(date_add("day", shift).alias("day"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return (
        df.join(flag_lookup_df, "day", "left")
        .withColumns(flags)
        .select(*df.columns, *flags)
    )
