"""Train a model from its specification on daily data and generate forecasts."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    struct,
)

from wardcast.models import boosting
from wardcast.models.specs import ModelSpec
from wardcast.models.trees import compute_split_gains
from wardcast.settings import SITE
from wardcast.sources.workspace import materialize, materialize_parquet

# Lower bound on the level, which avoids division by zero for series with no activity.
MIN_LEVEL = 0.01

# Boosting runs several jobs per tree, so use few tasks for small data and size tasks to fit in memory for large data.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 500_000
# Rows are sampled per task, so the task count must be independent of the cluster for training to be reproducible.
DEFAULT_NUM_TASKS = 8


class NoTrainingRowsError(ValueError):
    """Raised when there are no training rows before the training cutoff."""


class SplitSummary(NamedTuple):
    rows: int
    first_day: date
    last_day: date
    mean_level: float


@dataclass(frozen=True)
class Forecaster:
    """A fitted tree ensemble and its preprocessing state.

    ``fill`` holds the training mean of each input, used to impute nulls. ``usual_level`` is the fallback
    for rows with no level available.
    """

    spec: ModelSpec
    trees: PipelineModel
    fill: Mapping[str, float]
    usual_level: float
    site_levels: DataFrame | None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a non-negative ``forecast`` in the target's units to every row. Features may be null."""
        inputs = [
            coalesce(value, lit(self.fill[name]))
            for name, value in _input_columns(self.spec, rows).items()
        ]
        with_level_df = _with_level(self.spec, rows, self.site_levels, self.usual_level)
        scored_df = boosting.predict(
            self.trees,
            with_level_df.withColumn("features", array_to_vector(array(*inputs))),
        )
        forecast = greatest(_from_label(self.spec, col("prediction")), lit(0.0))
        return scored_df.select(*rows.columns, forecast.alias("forecast"))


@dataclass(frozen=True)
class FitResult:
    """A newly fitted forecaster with its training history and split summaries."""

    model: Forecaster
    boosted: boosting.BoostingResult
    splits: Mapping[str, SplitSummary]

    def rows_in(self, split: str) -> int:
        return self.splits[split].rows if split in self.splits else 0

    def learning_curve(self, split: str) -> list[float]:
        """Return the 'train' or 'validation' MAE per round in the target's units (approximate for log targets)."""
        errors = (
            self.boosted.train_errors
            if split == "train"
            else self.boosted.validation_errors
        )
        return [error * self.splits[split].mean_level for error in errors]

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's importance as a percentage of the final ensemble's training loss reduction."""
        gains = compute_split_gains(self.model.trees.stages)
        total_gain = gains.total() or 1.0
        return {
            name: 100 * gains[index] / total_gain
            for index, name in enumerate(self.model.spec.features)
        }


def fit(spec: ModelSpec, rows: DataFrame) -> FitResult:
    """Train on materialized rows with a ``split`` column and no null features. Test rows are only summarized.

    Rows are weighted by their level. This converts relative errors back to the target's units and prevents small
    sites, which have the highest relative variance, from dominating the tree splits. For log targets, the error
    is already in the (log) target's units, so validation rows are weighted equally.
    """
    is_training = col("split") == "train"
    site_levels = (
        _compute_site_levels(spec, rows.filter(is_training))
        if spec.site_levels
        else None
    )
    with_level_df = _with_level(spec, rows, site_levels, MIN_LEVEL)
    inputs = list(_input_columns(spec, rows).values())
    summary_df = with_level_df.groupBy("split").agg(
        struct(count("*"), F.min("day"), F.max("day"), avg("_level")).alias("summary"),
        array(*map(avg, inputs)).alias("means"),
    )
    stats_by_split = {row["split"]: row for row in summary_df.collect()}
    if "train" not in stats_by_split:
        raise NoTrainingRowsError(f"{spec.name} has no training rows")
    splits = {
        split: SplitSummary(*row["summary"]) for split, row in stats_by_split.items()
    }

    def build_dataset(split: str) -> DataFrame:
        # Row sampling is positional, so deterministic partitioning and sorting make training reproducible.
        key_cols = (*SITE, "day")
        split_df = with_level_df.filter(col("split") == split).repartition(
            _tasks(splits[split].rows), *key_cols
        )
        features = array_to_vector(array(*inputs))
        weight = (
            lit(1.0) if spec.log_target and split == "validation" else col("_level")
        )
        columns = [
            features.alias("features"),
            _to_label(spec).alias("label"),
            weight.alias("weight"),
        ]
        return materialize(split_df.sortWithinPartitions(*key_cols).select(columns))

    val_df = build_dataset("validation") if "validation" in splits else None
    result = boosting.fit_boosted_trees(build_dataset("train"), val_df, spec.learner)
    fill_values = dict(
        zip(spec.features, stats_by_split["train"]["means"], strict=True)
    )
    return FitResult(
        Forecaster(
            spec, result.trees, fill_values, splits["train"].mean_level, site_levels
        ),
        result,
        splits,
    )


def _tasks(num_rows: int) -> int:
    return max(
        min(math.ceil(num_rows / MIN_TASK_ROWS), DEFAULT_NUM_TASKS),
        math.ceil(num_rows / MAX_TASK_ROWS),
    )


def _log_target(spec: ModelSpec) -> Column:
    return log1p(greatest(col(spec.target).cast("double"), lit(0.0)))


def _to_label(spec: ModelSpec) -> Column:
    if spec.log_target:
        return _log_target(spec) - log1p("_level")
    return col(spec.target).cast("double") / col("_level")


def _from_label(spec: ModelSpec, label: Column) -> Column:
    return expm1(label + log1p("_level")) if spec.log_target else label * col("_level")


def _compute_site_levels(spec: ModelSpec, train_df: DataFrame) -> DataFrame:
    mean = (
        expm1(avg(_log_target(spec)))
        if spec.log_target
        else avg(F.abs(spec.target)).cast("double")
    )
    # Round off floating-point noise from summation order, which could flip a tree split and change the whole model.
    levels_df = train_df.groupBy(*SITE).agg(F.round(mean, 4).alias("site_level"))
    # Parquet files give Spark a size estimate, so it can broadcast the levels before shuffling the feature rows.
    return materialize_parquet(levels_df)


def _with_level(
    spec: ModelSpec,
    rows: DataFrame,
    site_levels: DataFrame | None,
    default_level: float,
) -> DataFrame:
    candidates = [*spec.level_features, lit(default_level)]
    if site_levels is not None:
        rows = rows.join(site_levels, list(SITE), "left")
        candidates = ["site_level", *candidates]
    return rows.withColumn("_level", greatest(coalesce(*candidates), lit(MIN_LEVEL)))


def _input_columns(spec: ModelSpec, rows: DataFrame) -> dict[str, Column]:
    """Return the feature expressions in model input order. Raise ``ValueError`` if a feature column is missing."""
    if missing_cols := [name for name in spec.features if name not in rows.columns]:
        raise ValueError(f"{spec.name} needs the features {', '.join(missing_cols)}")
    return {
        name: (
            col(name) / col("_level")
            if name in spec.relative_features
            else col(name).cast("double")
        )
        for name in spec.features
    }
