"""Intermediate datasets built from the input tables and shared by reports and jobs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from wardcast.functions.dates import to_day
from wardcast.functions.numbers import all_not_null
from wardcast.models import features
from wardcast.operators import filters, revenue, series, weather
from wardcast.operators.holidays import build_holiday_dates, with_holiday_flags
from wardcast.operators.timeseries import WEEK
from wardcast.operators.windows import lag_by_calendar_days
from wardcast.settings import (
    HORIZON_DAYS,
    PART_TIME_SEGMENTS,
    REMOVED_CLINIC,
    SECTORS,
    SEGMENT_OF_CARE_TYPE,
    SEGMENTS,
    SITE,
    SITE_SEGMENT,
    WEATHER_MEASURES,
    Cutoffs,
)
from wardcast.sources.tables import Tables
from wardcast.sources.weather_payloads import answer_days, parse_responses

PANEL_TABLE = "segment_panel"
SEGMENT_DAYS_TABLE = "billed_segment_days"
SITE_ORIGIN_KEY = (*SITE, "origin")
PANEL_MEASURES = (
    "vl_total",
    "qt_atendimentos",
    "ticket_medio",
    "vl_uti",
    "qt_atend_uti",
    "vl_centro_cirurgico",
    "vl_hemodinamica",
)


def with_site(df: DataFrame, tables: Tables) -> DataFrame:
    """Add each site's ``location_id`` and ``region_code``; both are null for sites missing from ``sites``."""
    return df.join(
        tables.read("sites").select(*SITE, "location_id", "region_code"),
        list(SITE),
        "left",
    )


def with_holidays(df: DataFrame, tables: Tables, span: Column) -> DataFrame:
    """Add the ``with_site`` columns and each site's holiday flags for days within ``span``."""
    return with_holiday_flags(
        with_site(df, tables), build_holiday_dates(tables.read("holiday_rules"), span)
    )


def read_cached_weather(tables: Tables) -> DataFrame:
    return weather.clean_weather(tables.read("weather_cache"))


def read_fetched_weather(tables: Tables) -> DataFrame:
    """Parse the raw weather API responses into one row per location and day, preferring observations."""
    return weather.deduplicate_prefer_observed(
        answer_days(parse_responses(tables.read("weather_payloads")))
    )


def arrival_counts(arrivals: DataFrame) -> DataFrame:
    """Count arrivals per site and day as ``chegadas``. Days without arrivals have no row."""
    return series.daily_counts(arrivals, SITE, "dt_entrada", "chegadas")


def filter_in_scope_arrivals(arrivals: DataFrame) -> DataFrame:
    """Exclude the removed clinic's arrivals, which are out of scope for forecasting."""
    return filters.exclude_category(arrivals, "ds_clinica", REMOVED_CLINIC)


def in_scope_counts(
    arrivals: DataFrame, today: date, since: date | None = None
) -> DataFrame:
    """Count in-scope arrivals per site and day before ``today``.

    Days before ``since`` are collapsed into one row per site with a null count.
    """
    past_arrivals = filters.filter_completed_days(
        filter_in_scope_arrivals(arrivals), "dt_entrada", today
    )
    if since is None:
        return arrival_counts(past_arrivals)
    return series.nullify_measures_before(
        arrival_counts(
            series.collapse_events_before(past_arrivals, "dt_entrada", since)
        ),
        SITE,
        since,
    )


def counts_by_load_date(arrivals: DataFrame) -> DataFrame:
    """Return one row per in-scope arrival with its site, ``loaded_on`` date, ``day`` and ``chegadas`` set to 1."""
    date_columns = (
        to_day("loaded_at").alias("loaded_on"),
        to_day("dt_entrada").alias("day"),
    )
    return filter_in_scope_arrivals(arrivals).select(
        *SITE, *date_columns, lit(1).cast("bigint").alias("chegadas")
    )


def _sum_counts_since(
    load_counts: DataFrame, keys: Sequence[str], since: date
) -> DataFrame:
    totals = (
        series.collapse_events_before(load_counts, "day", since)
        .groupBy(*keys, "day")
        .agg(F.sum("chegadas").alias("chegadas"))
    )
    return series.nullify_measures_before(totals, keys, since)


def recent_counts(load_counts: DataFrame, today: date, since: date) -> DataFrame:
    """Compute the equivalent of ``in_scope_counts`` from the output of ``counts_by_load_date``."""
    return _sum_counts_since(load_counts.filter(col("day") < today), SITE, since)


def aggregate_recent_loads(
    load_counts: DataFrame, first_origin: date, since: date
) -> DataFrame:
    """Pre-aggregate the output of ``counts_by_load_date`` for forecast origins on or after ``first_origin``."""
    clamped_loads = load_counts.withColumn(
        "loaded_on", greatest("loaded_on", lit(first_origin))
    )
    return _sum_counts_since(clamped_loads, [*SITE, "loaded_on"], since)


def counts_as_of(recent_loads: DataFrame, origins: Sequence[date]) -> DataFrame:
    """Compute point-in-time ``recent_counts`` for each origin from the output of ``aggregate_recent_loads``.

    Only arrivals loaded on or before the origin date are counted.
    """
    loads_by_origin = recent_loads.withColumn("origin", explode(lit(list(origins))))
    available_loads = loads_by_origin.filter(
        (col("loaded_on") <= col("origin")) & (col("day") < col("origin"))
    )
    return available_loads.groupBy(*SITE_ORIGIN_KEY, "day").agg(
        F.sum("chegadas").alias("chegadas")
    )


def volume_training_rows(tables: Tables) -> DataFrame:
    """Build training features for each full day of in-scope arrivals; ``complete`` flags rows without nulls."""
    counts = arrival_counts(filter_in_scope_arrivals(tables.read("arrivals")))
    dense_counts = series.densify(series.drop_partial_day(counts, SITE), SITE)
    enriched = weather.attach_weather(
        with_holidays(dense_counts, tables, series.overall_span(counts)),
        read_cached_weather(tables),
    )
    columns = ("chegadas", *features.VOLUME_FEATURES)
    features_df = features.with_volume_features(
        weather.fill_weather(enriched, SITE), SITE
    )
    return features_df.select(
        *SITE, "day", *columns, all_not_null(columns).alias("complete")
    )


def _forecast_span(first_origin: date, last_origin: date) -> Column:
    last_day = last_origin + timedelta(days=HORIZON_DAYS - 1)
    return struct(lit(first_origin).alias("first_day"), lit(last_day).alias("last_day"))


def _is_in_horizon(origin: Column) -> Column:
    return col("weather_date").between(origin, date_add(origin, HORIZON_DAYS - 1))


def _build_horizon_rows(
    extended: DataFrame, tables: Tables, daily_weather: DataFrame, today: date
) -> DataFrame:
    """Select the forecast days from the extended series and add holiday flags and weather."""
    forecast_days = with_holidays(
        series.select_forecast_days(extended, today),
        tables,
        _forecast_span(today, today),
    )
    return weather.attach_weather(
        forecast_days, daily_weather.filter(_is_in_horizon(lit(today)))
    )


def _extend_volume_features(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    extended = series.extend_horizon(
        series.densify(counts, keys, fill=0), keys, HORIZON_DAYS
    )
    return features.with_last_known(
        features.with_volume_features(extended, keys), keys, features.VOLUME_HISTORY
    )


def volume_serving_rows(tables: Tables, counts: DataFrame, today: date) -> DataFrame:
    """Build serving features for the week after each site's history ends, excluding days before ``today``."""
    return _build_horizon_rows(
        _extend_volume_features(counts, SITE),
        tables,
        read_fetched_weather(tables),
        today,
    )


def volume_serving_rows_as_of(
    tables: Tables, counts: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Build point-in-time ``volume_serving_rows`` for multiple forecast origins.

    ``counts`` is the output of ``counts_as_of``. Only weather fetched on or before each origin date is used.
    """
    origin = col("origin")
    fetched_weather = answer_days(
        parse_responses(tables.read("weather_payloads"))
    ).filter(col("weather_date") >= min(origins))
    weather_by_origin = fetched_weather.withColumn(
        "origin", explode(lit(list(origins)))
    )
    available_weather = weather_by_origin.filter(
        _is_in_horizon(origin) & (to_day("fetched_at") <= origin)
    )
    forecast_days = series.select_forecast_days(
        _extend_volume_features(counts, SITE_ORIGIN_KEY), origin
    )
    return weather.attach_weather(
        with_holidays(
            forecast_days, tables, _forecast_span(min(origins), max(origins))
        ),
        weather.deduplicate_prefer_observed(
            available_weather, ["origin", *weather.WEATHER_KEY]
        ),
        also_by=["origin"],
    )


def scored_ledger(tables: Tables, today: date, holidays: bool = False) -> DataFrame:
    """Join ledger forecasts for past days with arrivals to the ``actual`` count and the prior week's ``baseline``.

    Both are recomputed because stored actuals can be provisional. Arrivals older than needed are filtered out
    before aggregation. ``holidays`` adds holiday flags before the join, so they are computed once per site and day
    rather than once per forecast.
    """
    ledger = tables.read("forecast_ledger")
    forecasts = ledger.withColumns(
        {"day": col("dt_alvo"), "forecast": col("valor_previsto")}
    )
    lookback_start = forecasts.agg(
        date_sub(F.min("day"), WEEK).cast("timestamp_ntz")
    ).scalar()
    counts = in_scope_counts(
        tables.read("arrivals").filter(col("dt_entrada") >= lookback_start), today
    )
    baseline = coalesce(lag_by_calendar_days("chegadas", SITE, WEEK), lit(0))
    actuals = counts.select(
        *SITE, "day", col("chegadas").alias("actual"), baseline.alias("baseline")
    )
    if holidays:
        actuals = with_holidays(
            actuals, tables, series.overall_span(forecasts.select("day"))
        )
    return forecasts.join(actuals, [*SITE, "day"])


def revenue_series(tables: Tables) -> DataFrame:
    """Return zero-filled daily revenue, encounter counts and item counts over each site's date range.

    The average ticket is null on days without billing items.
    """
    daily = revenue.daily_revenue(tables.read("billing_items"), SITE)
    return filters.zero_fill(series.densify(daily, SITE), prefixes=("vl_", "qt_"))


def _with_segment(items: DataFrame) -> DataFrame:
    return filters.label_segments(items, "tipo_atendimento", SEGMENT_OF_CARE_TYPE)


def billed_segment_days(items: DataFrame) -> DataFrame:
    """Aggregate the panel measures for each site, segment and day that has billing items."""
    daily = revenue.daily_revenue(_with_segment(items), SITE_SEGMENT, sectors=SECTORS)
    return daily.select(*SITE_SEGMENT, "day", *PANEL_MEASURES)


def segment_days(tables: Tables) -> DataFrame:
    """Read ``billed_segment_days`` if an upstream step published it; otherwise compute it from billing items."""
    if tables.has(SEGMENT_DAYS_TABLE):
        return tables.read(SEGMENT_DAYS_TABLE)
    return billed_segment_days(tables.read("billing_items"))


def build_segment_panel(daily_billing: DataFrame) -> DataFrame:
    """Build a zero-filled panel of all segments over each site's full date range."""
    return series.densify_panel(daily_billing, SITE, SEGMENTS)


def segment_panel(tables: Tables) -> DataFrame:
    """Read the published segment panel if available; otherwise build it from ``segment_days``."""
    if tables.has(PANEL_TABLE):
        return tables.read(PANEL_TABLE)
    return build_segment_panel(segment_days(tables))


def segment_totals(tables: Tables, since: Column | date | None = None) -> DataFrame:
    """Return the panel's ``vl_total``, optionally from ``since`` onward, avoiding the cost of counting encounters."""
    if tables.has(PANEL_TABLE):
        totals = tables.read(PANEL_TABLE).select(*SITE_SEGMENT, "day", "vl_total")
    else:
        items = _with_segment(tables.read("billing_items"))
        items_to_aggregate = (
            items
            if since is None
            else series.collapse_events_before(items, "dt_entrada", since)
        )
        totals = series.densify_panel(
            revenue.daily_totals(items_to_aggregate, SITE_SEGMENT), SITE, SEGMENTS
        )
    return totals if since is None else totals.filter(col("day") >= since)


def segment_training_rows(tables: Tables, daily_weather: DataFrame) -> DataFrame:
    """Build features for every panel row; ``usable`` flags the rows eligible for training."""
    daily_billing = (
        tables.read(PANEL_TABLE) if tables.has(PANEL_TABLE) else segment_days(tables)
    )
    panel = with_holidays(
        build_segment_panel(daily_billing), tables, series.overall_span(daily_billing)
    )
    features_df = weather.attach_weather(
        features.with_segment_features(panel, SITE_SEGMENT), daily_weather
    )
    is_complete = col("warmed_up") & all_not_null(WEATHER_MEASURES)
    return features_df.select(
        *SITE_SEGMENT,
        "day",
        "vl_total",
        *features.SEGMENT_SHARED_FEATURES,
        *features.REVENUE_HISTORY,
        (is_complete & filters.is_active("vl_total", PART_TIME_SEGMENTS)).alias(
            "usable"
        ),
    )


def segment_serving_rows(
    tables: Tables, daily_weather: DataFrame, today: date
) -> DataFrame:
    """Build serving features for each segment's forecast days, using billing data before ``today``."""
    since = today - timedelta(days=features.SCORING_DAYS)
    completed_days = segment_days(tables).filter(col("day") < today)
    recent_days = series.collapse_events_before(
        series.nullify_measures_before(completed_days, SITE_SEGMENT, since),
        "day",
        since,
    ).distinct()
    extended = series.extend_horizon(
        build_segment_panel(recent_days), SITE_SEGMENT, HORIZON_DAYS
    )
    features_df = features.with_segment_features(extended, SITE_SEGMENT)
    features_df = features.with_last_known(
        features_df, SITE_SEGMENT, features.REVENUE_HISTORY
    )
    return _build_horizon_rows(features_df, tables, daily_weather, today)


def scored_revenue_forecasts(tables: Tables, cutoffs: Cutoffs) -> DataFrame:
    """Join issued segment forecasts to their ``actual`` revenue; ``split`` is 'test' after the validation cutoff."""
    forecasts = filters.select_segments(
        tables.read("revenue_forecasts"), "tipo_atendimento", SEGMENT_OF_CARE_TYPE
    )
    issued_forecasts = forecasts.filter(col("valor_previsto").isNotNull()).select(
        *SITE_SEGMENT,
        col("dt_alvo").alias("day"),
        col("valor_previsto").alias("forecast"),
    )
    totals = segment_totals(tables, since=issued_forecasts.agg(F.min("day")).scalar())
    actuals = filters.filter_active_days(totals, "vl_total", PART_TIME_SEGMENTS)
    split = when(col("day") > cutoffs.validation_end, "test").otherwise("validation")
    scored = issued_forecasts.join(
        actuals.withColumnRenamed("vl_total", "actual"), [*SITE_SEGMENT, "day"]
    )
    return scored.withColumn("split", split)
