"""Reports on forecast accuracy and model metadata."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardcast.functions.dates import local_timestamp
from wardcast.functions.numbers import to_number
from wardcast.operators import baselines, evaluation, filters, ledger, registry, series
from wardcast.operators.timeseries import WEEK
from wardcast.plans import datasets
from wardcast.settings import (
    FIRST_VERSION,
    REVENUE_CUTOFFS,
    SERVED_VERSION,
    SITE,
    SITE_SEGMENT,
    TODAY,
    VOLUME_CUTOFFS,
    VOLUME_MODEL,
    Cutoffs,
)
from wardcast.sources.model_documents import parse_metadata
from wardcast.sources.tables import Source, Tables

MODEL = (*SITE, "modelo_id")
MODEL_HORIZON = (*MODEL, "horizonte_dias")


def volume_naive_baseline(
    spark: SparkSession, source: Source, *, cutoffs: Cutoffs = VOLUME_CUTOFFS
) -> DataFrame:
    """Compute validation and test errors for the seasonal naive (same day last week) arrivals baseline."""
    date_filter = col("dt_entrada") >= local_timestamp(
        cutoffs.train_end - timedelta(days=WEEK)
    )
    counts = datasets.arrival_counts(
        Tables(spark, source).read("arrivals").filter(date_filter)
    )
    scored = baselines.seasonal_naive(
        series.drop_partial_day(counts, SITE), SITE, "chegadas"
    )
    holdout = filters.temporal_split(scored, cutoffs).filter(col("split") != "train")
    return evaluation.error_metrics(holdout, [*SITE, "split"])


def forecast_accuracy_by_horizon(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Compute ledger forecast errors per model and horizon, with the gain over the seasonal naive baseline."""
    scored = datasets.scored_ledger(Tables(spark, source), today)
    return filters.zero_out_float_noise(
        evaluation.error_metrics(scored, MODEL_HORIZON, baseline="baseline")
    )


def forecast_residual_breakdown(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Break down each model's absolute error by weekday and by day type."""
    return evaluation.residual_breakdown(
        datasets.scored_ledger(Tables(spark, source), today, holidays=True), MODEL
    )


def worst_forecasts(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return each model's five largest absolute errors, with the signed residual and weekday."""
    scored = datasets.scored_ledger(Tables(spark, source), today)
    largest_errors = evaluation.worst_forecasts(
        scored, MODEL, ties=["dt_alvo", "horizonte_dias"]
    )
    return largest_errors.select(
        *MODEL,
        "error_rank",
        "dt_alvo",
        "horizonte_dias",
        "actual",
        "valor_previsto",
        "residual",
        "day_name"
    )


def forecast_calibration(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return past forecasts with their actuals, baselines and a +/- MAE band per model and horizon."""
    with_bands = evaluation.with_error_band(
        datasets.scored_ledger(Tables(spark, source), today), MODEL_HORIZON
    )
    return filters.zero_out_float_noise(
        with_bands.select(
            *ledger.LEDGER_KEY,
            *SITE,
            "actual",
            "valor_previsto",
            "baseline",
            "mae",
            "band_low",
            "band_high"
        )
    )


def forecast_drift_alerts(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Compute each model's weekly MAE and flag weeks that exceed its registered test MAE."""
    tables = Tables(spark, source)
    thresholds = tables.read("model_registry").select(
        col("id").alias("modelo_id"), to_number("mae_teste").alias("threshold")
    )
    return evaluation.drift_alerts(
        datasets.scored_ledger(tables, today), MODEL, thresholds
    )


def ledger_missing_features(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each feature was missing at forecast time, by model version and horizon."""
    return ledger.count_missing_features(Tables(spark, source).read("forecast_ledger"))


def revenue_robust_metrics(
    spark: SparkSession, source: Source, *, cutoffs: Cutoffs = REVENUE_CUTOFFS
) -> DataFrame:
    """Evaluate the issued segment forecasts with error metrics that are robust to near-zero actuals."""
    group_keys = [*SITE_SEGMENT, "split"]
    metrics = evaluation.robust_metrics(
        datasets.scored_revenue_forecasts(Tables(spark, source), cutoffs), group_keys
    )
    return metrics.select(
        *group_keys,
        "days",
        "mean_actual",
        "mae",
        "rmse",
        "median_error",
        "relative_mae",
        "filtered_mape"
    )


def model_metadata_read(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the periods, sizes and metrics in each model metadata document into typed columns."""
    metadata = parse_metadata(Tables(spark, source).read("model_files"))
    return metadata.drop(
        "file_path", "descricao", "algoritmo", "num_amostras_treino", "observacoes"
    )


def model_version_compare(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the test metrics and test periods of the first and served versions of the arrivals model."""
    metadata = parse_metadata(Tables(spark, source).read("model_files"))
    return filters.zero_out_float_noise(
        registry.compare_versions(metadata, VOLUME_MODEL, FIRST_VERSION, SERVED_VERSION)
    )
