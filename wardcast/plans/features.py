"""Calendars and feature tables for model training and serving."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from wardcast.functions.numbers import null_count, percent
from wardcast.models.features import (
    DATE_FEATURES,
    LOOKBACK_DAYS,
    VOLUME_FEATURES,
    with_date_features,
    with_feature_snapshot,
)
from wardcast.operators import filters, holidays, series
from wardcast.plans import datasets
from wardcast.settings import RETRAINING_CUTOFFS, SITE, TODAY, Cutoffs
from wardcast.sources.tables import Source, Tables


def holiday_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """List each site's national and regional holidays by name for the years covered by its arrival history."""
    tables = Tables(spark, source)
    spans = datasets.with_site(
        series.get_date_spans(tables.read("arrivals"), SITE, "dt_entrada"), tables
    )
    return holidays.build_holiday_calendar(spans, SITE, tables.read("holiday_rules"))


def calendar_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build date features and region-specific holiday flags for every day in each site's arrival history."""
    tables = Tables(spark, source)
    spans = series.get_date_spans(tables.read("arrivals"), SITE, "dt_entrada")
    holiday_dates = holidays.build_holiday_dates(
        tables.read("holiday_rules"),
        series.overall_span(spans, "first_day", "last_day"),
    )
    date_spine = series.explode_date_spans(datasets.with_site(spans, tables), SITE)
    return with_date_features(
        holidays.with_holiday_flags(date_spine, holiday_dates)
    ).select(*SITE, "day", *DATE_FEATURES)


def volume_feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build the training table for the arrivals model, with 34 features per site and day."""
    return datasets.volume_training_rows(Tables(spark, source))


def volume_split_report(
    spark: SparkSession, source: Source, *, cutoffs: Cutoffs = RETRAINING_CUTOFFS
) -> DataFrame:
    """Summarize complete rows by site and split: row count, date range, mean arrivals and share of the site's rows."""
    complete_rows = datasets.volume_training_rows(Tables(spark, source)).filter(
        "complete"
    )
    grouped = filters.temporal_split(complete_rows, cutoffs).groupBy(*SITE, "split")
    split_stats = grouped.agg(
        count("*").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        avg("chegadas").alias("mean_count"),
    )
    return split_stats.withColumn(
        "share_pct", percent("days", F.sum("days").over(Window.partitionBy(*SITE)))
    )


def serving_features(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Build serving features for the forecast horizon. Features that depend on days not yet observed are null."""
    tables = Tables(spark, source)
    counts = datasets.in_scope_counts(
        tables.read("arrivals"), today, since=today - timedelta(days=LOOKBACK_DAYS)
    )
    features_df = datasets.volume_serving_rows(tables, counts, today)
    return features_df.select(
        *SITE, col("day").alias("dt_alvo"), "horizonte_dias", *VOLUME_FEATURES
    )


def serving_feature_snapshots(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return a JSON snapshot and hash of each forecast's input features for auditing."""
    snapshots = with_feature_snapshot(
        serving_features(spark, source, today=today), VOLUME_FEATURES
    )
    null_feature_count = null_count(VOLUME_FEATURES).alias("null_features")
    return snapshots.select(
        *SITE,
        "dt_alvo",
        "horizonte_dias",
        "features_usadas",
        "hash_features",
        null_feature_count
    )


def segment_feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build the training table for the revenue models: 26 shared features plus per-segment lags and rolling means."""
    tables = Tables(spark, source)
    return datasets.segment_training_rows(tables, datasets.read_cached_weather(tables))
