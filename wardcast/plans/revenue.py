"""Reports on billing and on each site's total daily revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack, weekday

from wardcast.functions.dates import is_weekend
from wardcast.functions.labels import money_label, percent_label, period_label
from wardcast.operators import (
    categories,
    correlation,
    distributions,
    profiling,
    ranking,
    revenue,
    series,
    summaries,
)
from wardcast.operators.filters import zero_out_float_noise
from wardcast.operators.windows import rolling_mean
from wardcast.plans import datasets
from wardcast.settings import REMOVED_CLINIC, REVENUE_GROUPS, SITE
from wardcast.sources.tables import Source, Tables

# Track the removed clinic's revenue starting a few months before its removal.
CLINIC_WATCHED_FROM = date(2025, 10, 1)

DAILY_MEASURES = ("vl_total", "qt_atendimentos", "qt_itens", "ticket_medio")


def _items(spark: SparkSession, source: Source) -> DataFrame:
    return Tables(spark, source).read("billing_items")


def _build_daily_totals_with_holidays(tables: Tables) -> DataFrame:
    totals = revenue.daily_totals(tables.read("billing_items"), SITE)
    return datasets.with_holidays(
        series.densify(totals, SITE, fill=0), tables, series.overall_span(totals)
    )


def billing_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize billing per site: item, encounter and day counts, totals and daily averages."""
    return revenue.revenue_overview(_items(spark, source), SITE)


def billing_profile_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the completeness and approximate cardinality of every billing column in a single pass."""
    return profiling.profile_columns_approx(_items(spark, source))


def billing_care_types(spark: SparkSession, source: Source) -> DataFrame:
    """List each site's billed care types and their date ranges, to reveal spellings not mapped to a segment."""
    return categories.distinct_values(
        _items(spark, source), SITE, "tipo_atendimento", "dt_entrada"
    )


def billing_amount_quartiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quartiles of item amounts per revenue group across all sites."""
    return revenue.amount_quartiles_approx(_items(spark, source), "revenue_group")


def encounter_counts_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute network-wide monthly revenue per care type, with approximate encounter counts and average ticket."""
    return revenue.monthly_revenue_approx(_items(spark, source), "tipo_atendimento")


def revenue_daily_by_clinic(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue and distinct encounters per site, day and clinic; null clinics form their own group."""
    daily = revenue.daily_revenue(_items(spark, source), [*SITE, "ds_clinica"])
    return daily.select(*SITE, "day", "ds_clinica", "vl_total", "qt_atendimentos")


def clinic_weekly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the removed clinic's weekly revenue per care type, to show where billing actually stopped."""
    clinic_filter = (col("ds_clinica") == REMOVED_CLINIC) & (
        col("dt_entrada") >= CLINIC_WATCHED_FROM
    )
    return revenue.weekly_revenue(
        _items(spark, source).filter(clinic_filter), SITE, "tipo_atendimento"
    )


def revenue_composition(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each revenue group's share of site billing and the combined share of the top five."""
    return revenue.composition(_items(spark, source), SITE, REVENUE_GROUPS)


def top_clinics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten clinics by revenue at each site."""
    ranked_clinics = ranking.top_groups(
        _items(spark, source), SITE, "ds_clinica", revenue.AMOUNT, top=10
    )
    return ranked_clinics.withColumnsRenamed(
        {"total": "vl_total", "group_rank": "clinic_rank"}
    )


def top_clinic_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily revenue for each site's top five clinics, with a rolling mean over 14 billing days."""
    daily = revenue.daily_totals(_items(spark, source), [*SITE, "ds_clinica"])
    trends = categories.top_group_series(
        daily, SITE, "ds_clinica", "vl_total", top=5, rows=14
    )
    selected = trends.select(
        *SITE, "ds_clinica", "day", "group_rank", "vl_total", "smooth"
    )
    return zero_out_float_noise(
        selected.withColumnsRenamed(
            {"group_rank": "clinic_rank", "smooth": "smooth_14"}
        )
    )


def revenue_daily_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for each site's daily revenue, encounters, items and average ticket."""
    unpivoted = series.to_long(
        datasets.revenue_series(Tables(spark, source)),
        SITE,
        DAILY_MEASURES,
        "measure",
        "value",
    )
    return zero_out_float_noise(
        distributions.describe_series(
            unpivoted, [*SITE, "measure"], "value", suffix="value"
        )
    )


def revenue_moving_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily revenue and average ticket with 7- and 30-day rolling means, and encounters with a 7-day mean."""
    daily = datasets.revenue_series(Tables(spark, source)).withColumn(
        "_total", col("vl_total").cast("double")
    )
    rolling_means = {
        "total_7d": rolling_mean("_total", SITE, 7),
        "total_30d": rolling_mean("_total", SITE, 30),
        "ticket_7d": rolling_mean("ticket_medio", SITE, 7),
        "ticket_30d": rolling_mean("ticket_medio", SITE, 30),
        "encounters_7d": rolling_mean("qt_atendimentos", SITE, 7),
    }
    smoothed = daily.withColumns(rolling_means)
    return zero_out_float_noise(
        smoothed.select(
            *SITE, "day", "vl_total", "qt_atendimentos", "ticket_medio", *rolling_means
        )
    )


def revenue_calendar_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean revenue on holidays and weekends with regular workdays."""
    return summaries.calendar_effect(
        _build_daily_totals_with_holidays(Tables(spark, source)), SITE, "vl_total"
    )


def revenue_weekday_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, quartiles, whiskers and outliers of daily revenue per weekday (0 is Monday)."""
    daily = series.densify(
        revenue.daily_totals(_items(spark, source), SITE), SITE, fill=0
    )
    box_stats = distributions.box_stats(
        daily.withColumn("weekday", weekday("day")), [*SITE, "weekday"], "vl_total"
    )
    return box_stats.withColumnRenamed("mean", "mean_total")


def revenue_calendar_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of daily revenue for holidays vs. non-holidays and weekends vs. weekdays."""
    contrasts = stack(
        lit(2),
        lit("holiday"),
        col("is_feriado") == 1,
        lit("weekend"),
        is_weekend("day"),
    )
    daily = _build_daily_totals_with_holidays(Tables(spark, source))
    stacked = daily.select(*SITE, "vl_total", contrasts.alias("contrast", "applies"))
    box_stats = distributions.box_stats(
        stacked, [*SITE, "contrast", "applies"], "vl_total"
    )
    return box_stats.withColumnRenamed("mean", "mean_total")


def revenue_correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation matrix of daily revenue, encounters, items and average ticket per site."""
    daily = datasets.revenue_series(Tables(spark, source))
    return zero_out_float_noise(
        correlation.correlation_matrix(daily, SITE, DAILY_MEASURES)
    )


def revenue_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each site's revenue for modelling: level, variability, weekly seasonality and volume correlation."""
    return summaries.summarize_revenue(
        datasets.revenue_series(Tables(spark, source)), SITE
    )


def revenue_briefing(spark: SparkSession, source: Source) -> DataFrame:
    """Format each site's main revenue findings for a management summary."""
    return revenue_findings(spark, source).select(
        *SITE,
        period_label("first_day", "last_day").alias("period"),
        money_label("mean_total").alias("mean_day"),
        money_label("ticket").alias("ticket"),
        "peak_weekday",
        "trough_weekday",
        percent_label(100 * (col("peak_ratio") - 1)).alias("peak_over_trough"),
    )
