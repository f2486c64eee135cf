"""Streaming upserts that keep the latest row per key, regardless of arrival order.

The target table stores source metadata for each row, so incoming batches can be compared with it directly. The
streams are stateless, and replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from wardcast.jobs.ledger import validate_forecasts, upsert_changes, get_ledger_table
from wardcast.jobs.weather import stored_weather_cache, usable_days
from wardcast.operators import ledger, weather
from wardcast.operators.joins import (
    prune_by_batch_keys,
    filter_newer_than_stored,
    prune_by_batch_min,
)
from wardcast.settings import WEATHER_MEASURES
from wardcast.sources.layouts import (
    combine_layouts,
    partition_by_period,
    partition_by_range,
)
from wardcast.sources.schemas import FORECAST_LEDGER
from wardcast.sources.tables import Folder, Outputs, Source, Tables
from wardcast.sources.workspace import materialize
from wardcast.streaming.runner import run_stream

LOCATIONS_PER_RANGE = 256


def stream_ledger_upsert(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming forecasts into the stored ledger, keeping the latest run per key, and return the ledger."""
    tables = Tables(spark, source)
    outputs = Outputs(spark, output)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger_table = get_ledger_table(tables, outputs)
        stored_df = prune_by_batch_min(ledger_table.read(), batch_df, "dt_alvo")
        forecasts_df = validate_forecasts(batch_df, tables, outputs)
        newer_df = filter_newer_than_stored(
            forecasts_df, stored_df, ledger.LEDGER_KEY, ledger.RUN_ORDER
        )
        upsert_changes(ledger_table, ledger.build_upsert_rows(stored_df, newer_df))

    run_stream(
        tables.stream("forecast_batches", files_per_batch),
        "ledger_upsert",
        outputs,
        merge_batch,
        poll_seconds,
    )
    return get_ledger_table(tables, outputs).read().select(*FORECAST_LEDGER)


def stream_weather_merge(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming API responses into the stored weather cache, so that observations replace older forecasts."""
    tables = Tables(spark, source)
    outputs = Outputs(spark, output)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        cache_table = stored_weather_cache(tables, outputs)
        daily_df = materialize(
            weather.deduplicate_keep_latest(usable_days(batch_df, outputs))
        )
        # A daily load affects one month for all locations, while a backfill affects all months for a few locations.
        layout = combine_layouts(
            partition_by_period("weather_date"),
            partition_by_range("location_id", LOCATIONS_PER_RANGE),
        )
        stored_df = prune_by_batch_keys(
            cache_table.read(cache_table.touched_by(daily_df, layout)),
            daily_df,
            weather.WEATHER_KEY,
        )
        newer_df = filter_newer_than_stored(
            daily_df, stored_df, weather.WEATHER_KEY, ["fetched_at", "payload_id"]
        )
        cache_table.upsert(materialize(newer_df), weather.WEATHER_KEY, layout)

    run_stream(
        tables.stream("weather_payloads", files_per_batch),
        "weather_merge",
        outputs,
        merge_batch,
        poll_seconds,
    )
    merged_df = weather.clean_weather(stored_weather_cache(tables, outputs).read())
    return merged_df.select(
        *weather.WEATHER_KEY, "payload_id", "fetched_at", *WEATHER_MEASURES
    )
