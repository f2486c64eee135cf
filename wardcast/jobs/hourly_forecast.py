"""Hourly arrivals forecast job, used for shift planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from wardcast.models.hourly import HOURS, HourlyForecaster, with_hourly_history
from wardcast.operators import evaluation, filters, series
from wardcast.plans import datasets
from wardcast.settings import (
    FIRST_VERSION,
    HORIZON_DAYS,
    RETRAINING_CUTOFFS,
    SITE,
    TODAY,
    Cutoffs,
)
from wardcast.sources.tables import Folder, Outputs, Source, Tables
from wardcast.sources.workspace import materialize_parquet


def _build_hourly_grid(tables: Tables, cutoffs: Cutoffs, today: date) -> DataFrame:
    """Build daily rows with hourly arrays covering the history and the next week, for sites with training data."""
    completed_df = filters.filter_completed_days(
        datasets.filter_in_scope_arrivals(tables.read("arrivals")), "dt_entrada", today
    )
    with_hour_df = completed_df.withColumn("hour", F.hour("dt_entrada"))
    counts_df = series.daily_counts(
        with_hour_df, [*SITE, "hour"], "dt_entrada", "actual"
    )
    counts_by_hour = array(
        *(
            F.max(when(col("hour") == hour, col("actual")).otherwise(0))
            for hour in range(HOURS)
        )
    )
    # Shuffle the narrow count rows before pivoting them into arrays. There are at most 24 per site and day.
    grouped_by_day = counts_df.repartition(*SITE, "day").groupBy(*SITE, "day")
    daily_df = materialize_parquet(
        grouped_by_day.agg(
            F.sum("actual").alias("chegadas"), counts_by_hour.alias("actuals")
        )
    )

    extended_df = series.extend_horizon(
        series.densify(daily_df, SITE).fillna({"chegadas": 0}), SITE, HORIZON_DAYS
    )
    date_range = series.overall_span(daily_df.select("day")).withField(
        "last_day", lit(today + timedelta(days=HORIZON_DAYS))
    )
    eligible_df = (
        datasets.with_holidays(extended_df, tables, date_range)
        .withColumn("first_day", F.min("day").over(Window.partitionBy(*SITE)))
        .filter(col("first_day") <= cutoffs.train_end)
    )
    is_past = col("chegadas").isNotNull()
    actuals = when(is_past, coalesce("actuals", lit([0] * HOURS)))
    grid_df = filters.temporal_split(
        with_hourly_history(eligible_df.withColumn("actuals", actuals)), cutoffs
    )
    grid_df = grid_df.withColumn(
        "split", when(is_past, col("split")).otherwise("future")
    )
    is_scored = col("split").isin("test", "future")
    return materialize_parquet(
        grid_df.withColumn("baselines", when(is_scored, col("baselines")))
    )


def forecast_hourly_arrivals(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    version: str = FIRST_VERSION,
    cutoffs: Cutoffs = RETRAINING_CUTOFFS,
    today: date = TODAY,
) -> DataFrame:
    """Forecast hourly arrivals per site for the test period and the coming week, with a same-hour-last-week baseline.

    Trains the model unless the version is already saved. Publishes ``hourly_forecasts``, partitioned by ``split``,
    and per-site test error metrics as ``hourly_model_metrics``.
    """
    outputs = Outputs(spark, output)
    grid_df = _build_hourly_grid(Tables(spark, source), cutoffs, today)
    model = HourlyForecaster.saved_or_fitted(grid_df, outputs.folder, version, cutoffs)
    is_test = col("split") == "test"
    predictions_df = model.predict(grid_df.filter(is_test | (col("day") >= today)))
    columns = (*SITE, "day", "hour", "split", "actual", "baseline", "forecast")
    forecasts_df = outputs.publish(
        "hourly_forecasts", predictions_df.select(*columns), partition_by=["split"]
    )
    outputs.publish(
        "hourly_model_metrics",
        evaluation.error_metrics(forecasts_df.filter(is_test), SITE, "baseline"),
    )
    return forecasts_df
