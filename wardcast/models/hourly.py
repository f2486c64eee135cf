"""Hourly arrivals model: a Poisson regression shared by all sites, with each site's recent level as exposure.

Hourly counts are small and their effects are multiplicative, which suits a log link. History inputs are lagged by at
least a week, so the features used in training are available for all seven days of the forecast horizon.
"""

import json
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    log,
    posexplode,
    try_divide,
    weekday,
    zip_with,
)

from wardcast.functions.numbers import as_column
from wardcast.models.forecaster import NoTrainingRowsError
from wardcast.models.poisson import PoissonRegression
from wardcast.models.store import SPLIT_NAMES, ModelMismatch
from wardcast.operators.holidays import HOLIDAY_FLAGS
from wardcast.operators.timeseries import WEEK
from wardcast.operators.windows import day_ordered_window, lagged
from wardcast.settings import SITE, Cutoffs
from wardcast.sources.files import Location

HOURLY_MODEL = "ps_hourly"
HOURS = 24
GLM_PARAMS = {
    "family": "poisson",
    "link": "log",
    "regParam": 1e-4,
    "maxIter": 15,
    "tol": 1e-3,
}

# Additive smoothing for mean hourly counts. Avoids log(0) and dampens the hourly profile in low-volume periods.
_PRIOR_RATE = 0.01

# Midnight and Monday are the reference levels.
_REGRESSION = PoissonRegression(
    target="actual",
    offset="log_rate_28d",
    factors={
        "hour": HOURS,
        "weekday": WEEK,
        **dict.fromkeys(HOLIDAY_FLAGS, 2),
        "is_first_week": 2,
    },
    measures=("log_rate_28d", "log_trend", "log_hour_share"),
)


def with_hourly_history(daily_df: DataFrame) -> DataFrame:
    """Add trailing arrival rates to gap-free daily rows with ``chegadas`` and an hourly ``actuals`` array.

    ``baselines`` and ``log_hour_rates`` are also arrays indexed by hour, so each day is sorted and stored as one row.
    """

    def trailing_window(num_days: int) -> WindowSpec:
        return day_ordered_window(SITE).rowsBetween(1 - WEEK - num_days, -WEEK)

    def cumulative_totals(lag_days: int) -> Column:
        # A cumulative sum costs one addition per row, whereas a sliding window re-aggregates its whole frame.
        cumulative_window = day_ordered_window(SITE).rowsBetween(
            Window.unboundedPreceding, -lag_days
        )
        return array(
            *(
                F.sum(get("actuals", hour)).over(cumulative_window)
                for hour in range(HOURS)
            )
        )

    def log_hour_rate(end_total: Column, start_total: Column) -> Column:
        return _log_rate(try_divide(end_total - coalesce(start_total, lit(0)), "_days"))

    history_cols = {
        "baselines": lagged("actuals", SITE, WEEK),
        "rate_7d": avg("chegadas").over(trailing_window(WEEK)) / HOURS,
        "rate_28d": avg("chegadas").over(trailing_window(4 * WEEK)) / HOURS,
        "_days": count("chegadas").over(trailing_window(4 * WEEK)),
        "_totals": cumulative_totals(WEEK),
        "_older": cumulative_totals(5 * WEEK),
    }
    log_rates = zip_with("_totals", "_older", log_hour_rate)
    return (
        daily_df.withColumns(history_cols)
        .withColumn("log_hour_rates", log_rates)
        .drop("_days", "_totals", "_older")
    )


def _log_rate(rate: Column | str) -> Column:
    return coalesce(log(as_column(rate) + _PRIOR_RATE), lit(0.0))


def _explode_hours(daily_df: DataFrame) -> DataFrame:
    """Explode daily rows into one row per ``hour``, with ``actual``, ``baseline`` and the model features."""
    daily_cols = {
        "weekday": weekday("day"),
        "is_first_week": col("rate_28d").isNull().cast("int"),
        "log_rate_28d": _log_rate("rate_28d"),
        "log_trend": _log_rate("rate_7d") - _log_rate("rate_28d"),
    }
    hour = col("hour")
    return (
        daily_df.withColumns(daily_cols)
        .select("*", posexplode("log_hour_rates").alias("hour", "log_hour_rate"))
        .withColumns(
            {"actual": col("actuals")[hour], "baseline": col("baselines")[hour]}
        )
        .withColumn("log_hour_share", col("log_hour_rate") - col("log_rate_28d"))
    )


@dataclass(frozen=True)
class HourlyForecaster:
    coefficients: tuple[float, ...]

    @classmethod
    def saved_or_fitted(
        cls, daily_df: DataFrame, base_path: str, version: str, cutoffs: Cutoffs
    ) -> "HourlyForecaster":
        """Load a model version. If it does not exist, first fit it on the 'train' ``split`` of the stored daily rows."""
        model_dir = Location(
            daily_df.sparkSession, f"{base_path}/models/{HOURLY_MODEL}/{version}"
        )
        model_config = {
            "features": _REGRESSION.features,
            "hiperparametros": GLM_PARAMS,
            "cutoffs": {name: str(day) for name, day in asdict(cutoffs).items()},
        }
        if not (model_dir / "metadata.json").exists():
            _fit_and_save(
                daily_df,
                model_dir,
                {"nome": HOURLY_MODEL, "versao": version, **model_config},
            )
        metadata = json.loads((model_dir / "metadata.json").read_text())
        if changed_keys := [
            name for name, value in model_config.items() if metadata[name] != value
        ]:
            raise ModelMismatch(
                f"{HOURLY_MODEL} {version} exists with other {', '.join(changed_keys)}; pick a new version"
            )
        model_row = daily_df.sparkSession.read.parquet(
            str(model_dir / metadata["fit"] / "data")
        ).first()
        return cls((model_row.intercept, *model_row.coefficients.toArray().tolist()))

    def predict(self, daily_df: DataFrame) -> DataFrame:
        """Return one row per ``hour``, with ``actual``, ``baseline`` and the expected count as ``forecast``."""
        forecast = _REGRESSION.mean(self.coefficients).alias("forecast")
        return _explode_hours(daily_df).select(
            *daily_df.columns, "hour", "actual", "baseline", forecast
        )


def _fit_and_save(daily_df: DataFrame, model_dir: Location, metadata: dict) -> None:
    """Fit and save the model. The metadata that references it is written last, so a version is published atomically."""
    periods = {}
    for split, first_day, last_day in (
        daily_df.groupBy("split").agg(F.min("day"), F.max("day")).collect()
    ):
        if name := SPLIT_NAMES.get(split):
            periods |= {
                f"periodo_{name}_inicio": str(first_day),
                f"periodo_{name}_fim": str(last_day),
            }
    if "periodo_treino_inicio" not in periods:
        raise NoTrainingRowsError(f"{HOURLY_MODEL} has no training rows")
    train_df = _explode_hours(daily_df.filter(col("split") == "train"))
    intercept, *slopes = _REGRESSION.fit(
        train_df, GLM_PARAMS["regParam"], GLM_PARAMS["maxIter"], GLM_PARAMS["tol"]
    )
    fit_name = f"fit-{uuid4().hex}"
    columns = (
        lit(intercept).alias("intercept"),
        array_to_vector(lit(slopes)).alias("coefficients"),
    )
    daily_df.sparkSession.range(1, numPartitions=1).select(*columns).write.parquet(
        str(model_dir / fit_name / "data")
    )
    (model_dir / "metadata.json").publish_text(
        json.dumps({**metadata, **periods, "fit": fit_name}, indent=2)
    )
