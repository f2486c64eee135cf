"""Reports on the arrival history: data quality, seasonality and event impact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.dates import day_type
from wardcast.functions.labels import STORED_WEEKDAY_NAMES, map_to_label
from wardcast.models.features import CLINIC_FLAG, OUTBREAK_FLAG, with_event_flags
from wardcast.operators import (
    categories,
    correlation,
    distributions,
    filters,
    profiling,
    ranking,
    series,
    summaries,
    timeseries,
)
from wardcast.operators.holidays import HOLIDAY_FLAGS
from wardcast.operators.weather import attach_weather
from wardcast.plans import datasets
from wardcast.settings import OUTBREAK, OUTBREAK_SEASON, SITE, TODAY, WEATHER_MEASURES
from wardcast.sources.tables import Source, Tables

# Lookback window for detecting structural breaks at each site (about six months).
RECENT_DAYS = 180


def _daily_counts(tables: Tables) -> DataFrame:
    return datasets.arrival_counts(tables.read("arrivals"))


def _complete_day_counts(tables: Tables) -> DataFrame:
    """Return counts for days with arrivals, excluding each site's latest (partial) day."""
    return series.drop_partial_day(_daily_counts(tables), SITE)


def _complete_days_with_flags(tables: Tables) -> DataFrame:
    """Return the rows of ``_complete_day_counts`` with holiday and event flags."""
    counts_df = _daily_counts(tables)
    complete_days_df = series.drop_partial_day(counts_df, SITE)
    return with_event_flags(
        datasets.with_holidays(complete_days_df, tables, series.overall_span(counts_df))
    )


def _non_outbreak_series(tables: Tables) -> DataFrame:
    """Return zero-filled counts for complete days, excluding the outbreak period."""
    return filters.filter_period(
        series.densify(_complete_day_counts(tables), SITE, fill=0),
        OUTBREAK,
        invert=True,
    )


def _non_outbreak_days_with_weather(tables: Tables) -> DataFrame:
    non_outbreak_df = filters.filter_period(
        _complete_day_counts(tables), OUTBREAK, invert=True
    )
    return attach_weather(
        datasets.with_site(non_outbreak_df, tables),
        datasets.read_cached_weather(tables),
    )


def _decompose_arrivals(tables: Tables) -> DataFrame:
    return timeseries.decompose(
        series.densify(_complete_day_counts(tables), SITE, fill=0), SITE, "chegadas"
    )


def _recent_clinic_counts(tables: Tables) -> DataFrame:
    recent_df = filters.recent(tables.read("arrivals"), SITE, "dt_entrada", RECENT_DAYS)
    return series.daily_counts(
        recent_df.dropna(subset="ds_clinica"),
        [*SITE, "ds_clinica"],
        "dt_entrada",
        "chegadas",
    )


def arrivals_latest_rows(
    spark: SparkSession, source: Source, *, rows: int = 10
) -> DataFrame:
    """Return the latest arrivals across all sites as a quick data freshness check."""
    return ranking.preview(
        Tables(spark, source).read("arrivals"),
        ["dt_entrada", "nr_atendimento"],
        rows,
        tail=True,
    )


def arrivals_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the completeness and cardinality of each arrivals column per site."""
    return profiling.profile_columns(
        Tables(spark, source).read("arrivals"), SITE, unique=["nr_atendimento"]
    )


def arrivals_daily_history(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return the zero-filled daily counts used for forecasting, excluding incomplete days and the removed clinic."""
    return series.densify(
        datasets.in_scope_counts(Tables(spark, source).read("arrivals"), today),
        SITE,
        fill=0,
    )


def arrivals_gap_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return days with no arrivals within each site's date range, which usually indicate a failed export."""
    return series.gap_days(
        _daily_counts(Tables(spark, source)), SITE
    ).withColumnRenamed("gaps", "site_gaps")


def arrivals_spike_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return days more than three standard deviations above the site mean, counting missing days as 0."""
    return summaries.detect_sigma_anomalies(
        series.densify(_daily_counts(Tables(spark, source)), SITE, fill=0),
        SITE,
        "chegadas",
    )


def arrivals_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count arrivals per stored hour of day and identify each site's busiest and quietest hour."""
    return profiling.hour_profile(
        Tables(spark, source).read("arrivals"), SITE, "hora_entrada", "chegadas"
    )


def arrivals_weekday_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count arrivals per stored weekday (1 = Sunday) and add the abbreviated day name."""
    counts_df = profiling.value_counts(
        Tables(spark, source).read("arrivals"), SITE, "dia_semana", "chegadas"
    )
    day_name = map_to_label("dia_semana", STORED_WEEKDAY_NAMES).alias("day_name")
    return counts_df.select(*SITE, "dia_semana", day_name, "chegadas")


def arrivals_weekday_hour_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build the heat map of arrivals by stored weekday and hour, used for staff planning."""
    return profiling.weekday_hour_matrix(
        Tables(spark, source).read("arrivals"), SITE, "dia_semana", "hora_entrada"
    )


def clinic_day_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return zero-filled daily arrivals per clinic over each site's last six months."""
    return categories.build_category_matrix(
        _recent_clinic_counts(Tables(spark, source)), SITE, "ds_clinica", "chegadas"
    )


def discontinued_clinics(spark: SparkSession, source: Source) -> DataFrame:
    """Find clinics that were busy six months ago but are now inactive; such structural breaks require retraining."""
    discontinued_df = categories.find_discontinued_categories(
        _recent_clinic_counts(Tables(spark, source)), SITE, "ds_clinica", "chegadas"
    )
    return discontinued_df.withColumnRenamed("early_volume", "early_arrivals")


def arrivals_day_type_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize daily arrivals on workdays, weekends and holidays, excluding the outbreak."""
    non_outbreak_df = filters.exclude_flagged(
        _complete_days_with_flags(Tables(spark, source)), OUTBREAK_FLAG
    )
    return summaries.day_type_stats(non_outbreak_df, SITE, "chegadas")


def arrivals_day_type_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quartiles, whiskers and outliers of daily arrivals per day type, excluding the outbreak."""
    non_outbreak_df = filters.exclude_flagged(
        _complete_days_with_flags(Tables(spark, source)), OUTBREAK_FLAG
    )
    day_type_df = non_outbreak_df.withColumn("day_type", day_type("day", "is_feriado"))
    return distributions.box_stats(
        day_type_df, [*SITE, "day_type"], "chegadas"
    ).withColumnRenamed("mean", "mean_count")


def outbreak_excess(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean, max and min daily arrivals in the outbreak season, and the excess over all other days."""
    return summaries.event_excess(
        _complete_day_counts(Tables(spark, source)), SITE, "chegadas", OUTBREAK_SEASON
    )


def arrivals_flag_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean arrivals with each holiday and event flag set and unset, for feature selection."""
    flags = [*HOLIDAY_FLAGS, OUTBREAK_FLAG, CLINIC_FLAG]
    return summaries.flag_summary(
        _complete_days_with_flags(Tables(spark, source)), SITE, "chegadas", flags
    )


def weather_correlation_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank weather measures by correlation with arrivals and label the strength, excluding the outbreak."""
    arrivals_weather_df = _non_outbreak_days_with_weather(Tables(spark, source))
    ranked_df = correlation.rank_correlations(
        arrivals_weather_df, SITE, "chegadas", WEATHER_MEASURES, "measure"
    )
    return filters.zero_out_float_noise(
        correlation.with_correlation_strength(ranked_df)
    )


def weather_correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation matrix of arrivals and all weather measures to identify redundant measures."""
    arrivals_weather_df = _non_outbreak_days_with_weather(Tables(spark, source))
    return filters.zero_out_float_noise(
        correlation.correlation_matrix(
            arrivals_weather_df, SITE, ["chegadas", *WEATHER_MEASURES]
        )
    )


def arrivals_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose daily arrivals into additive trend, weekly seasonal and residual components."""
    return filters.zero_out_float_noise(_decompose_arrivals(Tables(spark, source)))


def decomposition_strength(spark: SparkSession, source: Source) -> DataFrame:
    """Report weekly seasonal amplitude alongside trend and residual variability to assess site predictability."""
    return filters.zero_out_float_noise(
        timeseries.decomposition_strength(
            _decompose_arrivals(Tables(spark, source)), SITE, "chegadas"
        )
    )


def arrivals_autocorrelation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the autocorrelation of daily arrivals, excluding the outbreak, for selecting lag features."""
    return filters.zero_out_float_noise(
        timeseries.acf(_non_outbreak_series(Tables(spark, source)), SITE, "chegadas")
    )


def arrivals_partial_autocorrelation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the partial autocorrelation of daily arrivals, excluding the outbreak."""
    return filters.zero_out_float_noise(
        timeseries.pacf(_non_outbreak_series(Tables(spark, source)), SITE, "chegadas")
    )
