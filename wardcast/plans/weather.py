"""Reports on cached weather, landed API responses and date ranges still to be fetched."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from wardcast.operators import series, weather
from wardcast.plans import datasets
from wardcast.settings import SITE, TODAY, WEATHER_MEASURES
from wardcast.sources.tables import Source, Tables


def _load_site_weather(tables: Tables) -> DataFrame:
    """Join cached weather to every day in each site's arrival history."""
    date_spans = datasets.with_site(
        series.get_date_spans(tables.read("arrivals"), SITE, "dt_entrada"), tables
    )
    return weather.attach_weather(
        series.explode_date_spans(date_spans, SITE),
        datasets.read_cached_weather(tables),
    )


def weather_combine(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate landed API responses to one row per location and day, preferring observations over forecasts."""
    fetched = datasets.read_fetched_weather(Tables(spark, source))
    return fetched.select(
        *weather.WEATHER_KEY, "endpoint", "payload_id", *WEATHER_MEASURES
    )


def weather_missing_ranges(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return the archive and forecast date ranges to request for each location with a stale cache."""
    return weather.get_missing_ranges(
        Tables(spark, source).read("weather_cache"), today
    )


def weather_align_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Align cached weather to each site's dates, then forward-fill and backward-fill missing values."""
    filled = weather.fill_weather(_load_site_weather(Tables(spark, source)), SITE)
    return filled.select(*SITE, "day", *WEATHER_MEASURES, "filled")


def weather_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the days per site and measure that have no cached value and would be imputed for training."""
    unpivoted = series.to_long(
        _load_site_weather(Tables(spark, source)),
        SITE,
        WEATHER_MEASURES,
        "measure",
        "value",
    )
    null_count = count_if(col("value").isNull())
    return unpivoted.groupBy(*SITE, "measure").agg(
        count("*").alias("days"), null_count.alias("missing_days")
    )
