"""Gradient-boosted regression trees on MLlib, with early stopping on the validation error.

MLlib's built-in early stopping ends at the first round without improvement, which happens almost immediately
on noisy daily data. Instead, trees are trained in stages, each a distributed MLlib fit on the residuals of the
previous stages, until ``patience`` rounds pass without improvement. MLlib gives the first tree of each fit a
weight of 1. That is only appropriate for the first stage, so later stages apply shrinkage to that tree too.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.models.trees import truncate_trees, with_first_tree_weight
from wardcast.sources.workspace import materialize

# Rounds to train past the earliest possible stopping point in each stage, since further improvement is likely.
EXTRA_ROUNDS = 10


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. A tree has at most ``2 ** max_depth`` leaves."""

    learning_rate: float
    max_depth: int
    min_leaf_rows: int
    feature_fraction: float
    row_fraction: float
    max_rounds: int
    patience: int
    seed: int = 42


@dataclass(frozen=True)
class BoostingResult:
    """The ensemble truncated to the best round, and the weighted MAE per round up to the stopping round."""

    trees: PipelineModel
    best_round: int
    rounds: int
    validation_errors: list[float]
    stages: list[tuple[GBTRegressionModel, DataFrame]]

    @cached_property
    def train_errors(self) -> list[float]:
        """Training error per round. Computed lazily, as it needs another pass over each stage's training data."""
        errors = [
            error
            for stage, df in self.stages
            for error in stage.evaluateEachIteration(df, "absolute")
        ]
        return errors[: self.rounds]


def find_early_stopping_point(
    errors: Sequence[float], params: BoostingParams
) -> tuple[int, int]:
    """Return the best round so far (1-based) and the round at which to stop if the error does not improve."""
    best_round = 0
    for round_num, error in enumerate(errors, start=1):
        if round_num > best_round + params.patience:
            break
        if best_round == 0 or error < errors[best_round - 1]:
            best_round = round_num
    return best_round, min(best_round + params.patience, params.max_rounds)


def fit_boosted_trees(
    train_df: DataFrame, val_df: DataFrame | None, params: BoostingParams
) -> BoostingResult:
    """Fit boosted trees with squared loss on materialized ``features``, ``label`` and ``weight`` columns.

    Without a validation set, early stopping is disabled and a single stage is kept with all its trees.
    """
    stages: list[tuple[GBTRegressionModel, DataFrame]] = []
    errors, num_trees = [], 0
    best_round, stop_round = find_early_stopping_point(errors, params)
    while num_trees < stop_round:
        if stages:
            train_df = _compute_residuals(stages[-1][0], train_df)
            val_df = _compute_residuals(stages[-1][0], val_df)
        stage = _build_regressor(
            params,
            num_trees,
            min(stop_round + EXTRA_ROUNDS, params.max_rounds) - num_trees,
        ).fit(train_df)
        if stages:
            # The first tree fits the residual, while later trees fit the gradient, which is twice the residual.
            stage = with_first_tree_weight(stage, 2 * params.learning_rate)
        stages.append((stage, train_df))
        num_trees += stage.getNumTrees
        if val_df is None:
            best_round = stop_round = num_trees
        else:
            errors += stage.evaluateEachIteration(val_df, "absolute")
            best_round, stop_round = find_early_stopping_point(errors, params)
    truncated_stages = _truncate_stages([stage for stage, _ in stages], best_round)
    return BoostingResult(
        PipelineModel(truncated_stages),
        best_round,
        stop_round,
        errors[:stop_round],
        stages,
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score ``features`` with every stage and add the sum as ``prediction``."""
    prediction_cols = [stage.getPredictionCol() for stage in model.stages]
    return (
        model.transform(df)
        .withColumn("prediction", sum(map(col, prediction_cols)))
        .drop(*prediction_cols)
    )


def _build_regressor(
    params: BoostingParams, tree_offset: int, num_rounds: int
) -> GBTRegressor:
    return GBTRegressor(
        maxIter=num_rounds,
        stepSize=params.learning_rate,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_leaf_rows,
        featureSubsetStrategy=str(float(params.feature_fraction)),
        subsamplingRate=params.row_fraction,
        seed=params.seed + tree_offset,
        weightCol="weight",
        predictionCol=f"_from_tree_{tree_offset}",
    )


def _compute_residuals(stage: GBTRegressionModel, df: DataFrame) -> DataFrame:
    residual = col("label") - col(stage.getPredictionCol())
    return materialize(
        stage.transform(df).select("features", residual.alias("label"), "weight")
    )


def _truncate_stages(
    stages: Sequence[GBTRegressionModel], num_rounds: int
) -> list[GBTRegressionModel]:
    truncated_stages = []
    for stage in stages:
        if num_rounds > 0:
            truncated_stages.append(
                stage
                if num_rounds >= stage.getNumTrees
                else truncate_trees(stage, num_rounds)
            )
        num_rounds -= stage.getNumTrees
    return truncated_stages
