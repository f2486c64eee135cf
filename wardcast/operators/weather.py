"""Daily weather per location: API response deduplication, incremental cache updates and joins to series."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    desc,
    inline,
    lit,
    struct,
)

from wardcast.functions.numbers import null_count, to_number
from wardcast.operators.ranking import first_per_key
from wardcast.operators.windows import forward_backward_fill
from wardcast.settings import WEATHER_MEASURES

WEATHER_KEY = ("location_id", "weather_date")
ARCHIVE, FORECAST = "archive", "forecast"
FORECAST_DAYS_AHEAD = 10


def clean_weather(weather_df: DataFrame) -> DataFrame:
    """Replace NaN measures with null."""
    return weather_df.withColumns({name: to_number(name) for name in WEATHER_MEASURES})


def deduplicate_prefer_observed(
    responses_df: DataFrame, keys: Sequence[str] = WEATHER_KEY
) -> DataFrame:
    """Keep one entire row per location and day, preferring archive over forecast, then the latest fetch."""
    order_by = [
        col("endpoint") != ARCHIVE,
        desc("fetched_at"),
        desc("payload_id"),
        "pos",
    ]
    return first_per_key(
        responses_df.filter(col("endpoint").isin(ARCHIVE, FORECAST)), keys, order_by
    )


def deduplicate_keep_latest(responses_df: DataFrame) -> DataFrame:
    """Keep the most recently fetched row per location and day, regardless of endpoint."""
    return first_per_key(
        responses_df, WEATHER_KEY, [desc("fetched_at"), desc("payload_id"), desc("pos")]
    )


def find_stale_locations(cache_df: DataFrame, today: date) -> DataFrame:
    """Return locations whose latest cached date, ``cached_until``, is before yesterday."""
    latest_dates_df = cache_df.groupBy("location_id").agg(
        F.max("weather_date").alias("cached_until")
    )
    return latest_dates_df.filter(col("cached_until") < today - timedelta(days=1))


def get_missing_ranges(
    cache_df: DataFrame, today: date, days_ahead: int = FORECAST_DAYS_AHEAD
) -> DataFrame:
    """Return two date ranges to request per stale location: archive through yesterday and forecast from today."""

    def build_request(endpoint: str, start: Column, end: date) -> Column:
        return struct(
            lit(endpoint).alias("endpoint"),
            start.alias("start_date"),
            lit(end).alias("end_date"),
        )

    requests = array(
        build_request(ARCHIVE, date_add("cached_until", 1), today - timedelta(days=1)),
        build_request(FORECAST, lit(today), today + timedelta(days=days_ahead)),
    )
    requests_df = find_stale_locations(cache_df, today).select("*", inline(requests))
    day_count = datediff("end_date", "start_date") + 1
    return requests_df.select(
        "location_id",
        "endpoint",
        "cached_until",
        "start_date",
        "end_date",
        day_count.alias("days"),
    )


def get_new_cache_rows(
    cache_df: DataFrame,
    fetched_df: DataFrame,
    today: date,
    days_ahead: int = FORECAST_DAYS_AHEAD,
) -> DataFrame:
    """Return fetched rows to append for stale locations, without updating cached days or backfilling older gaps."""
    in_missing_range = col("weather_date").between(
        date_add("cached_until", 1), today + timedelta(days=days_ahead)
    )
    return (
        fetched_df.join(find_stale_locations(cache_df, today), "location_id")
        .filter(in_missing_range)
        .drop("cached_until")
    )


def attach_weather(
    df: DataFrame, weather_df: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Left join weather measures on ``location_id``, ``day`` and any extra join keys in ``also_by``."""
    daily_weather_df = weather_df.select(
        *also_by, "location_id", col("weather_date").alias("day"), *WEATHER_MEASURES
    )
    return df.join(daily_weather_df, [*also_by, "location_id", "day"], "left")


def fill_weather(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill, then backward-fill null weather measures within each series.

    ``filled`` counts the imputed measures in each row.
    """
    missing_count = null_count(WEATHER_MEASURES)
    return (
        daily_df.withColumn("_holes_before", missing_count)
        .withColumns(
            {name: forward_backward_fill(name, keys) for name in WEATHER_MEASURES}
        )
        .withColumn("filled", col("_holes_before") - missing_count)
        .drop("_holes_before")
    )
