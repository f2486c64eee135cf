"""Test gradient-boosted model training on synthetic data with a known weekly pattern."""

import json
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from py4j.java_gateway import JavaMember
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log1p, when

from tests.support import assert_same_rows, day
from wardcast.models.boosting import BoostingParams, find_early_stopping_point
from wardcast.models.forecaster import NoTrainingRowsError, fit
from wardcast.models.specs import ModelSpec
from wardcast.models.trees import compute_split_gains
from wardcast.operators.filters import temporal_split
from wardcast.settings import Cutoffs
from wardcast.sources.workspace import materialize

STUMP_LEARNER = BoostingParams(
    learning_rate=0.1,
    max_depth=1,
    min_leaf_rows=5,
    feature_fraction=1,
    row_fraction=0.8,
    max_rounds=30,
    patience=4,
)
SPEC = ModelSpec(
    name="planted",
    description="A weekly pattern at sites of very different sizes",
    target="y",
    features=("weekday", "constant", "noise", "size"),
    learner=STUMP_LEARNER,
    level_features=("size",),
    relative_features=(),
)
CUTOFFS = Cutoffs(day(139), day(167))


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    weekday_factors = (1.6, 1.3, 1.0, 1.0, 0.9, 0.7, 0.5)
    synthetic_rows = [
        (
            site,
            day(t),
            size * weekday_factors[t % 7] * rng.normal(1, 0.05),
            t % 7,
            1,
            rng.random(),
            float(size),
        )
        for site, size in enumerate((10, 300, 50_000))
        for t in range(196)
    ]
    schema = "site_id bigint, day date, y double, weekday int, constant int, noise double, size double"
    return materialize(
        temporal_split(spark.createDataFrame(synthetic_rows, schema), CUTOFFS)
    )


@pytest.fixture(scope="module")
def fitted(rows):
    return fit(SPEC, rows)


def forecasts(model, rows):
    return model.predict(rows).select("site_id", "day", "forecast").collect()


def relative_test_errors(model, rows) -> list[float]:
    by_site = model.predict(rows.filter("split = 'test'")).groupBy("site_id")
    return [
        row[1]
        for row in by_site.agg(avg(F.abs(col("forecast") / col("y") - 1))).collect()
    ]


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([], (0, 4)),
        ([3, 2, 2, 5], (2, 6)),
        ([1, 2, 2, 2, 0], (5, 9)),
        ([1, 2, 2, 2, 2, 0], (1, 5)),
    ],
)
def test_early_stopping_counts_patience_from_first_best_round(errors, expected):
    assert find_early_stopping_point(errors, STUMP_LEARNER) == expected


def test_early_stopping_point_is_capped_at_max_rounds():
    assert find_early_stopping_point(list(range(29, 0, -1)), STUMP_LEARNER) == (29, 30)


def test_global_model_fits_small_and_large_sites(fitted, rows):
    assert max(relative_test_errors(fitted.model, rows)) < 0.08


def test_log_target_with_site_levels_fits_small_and_large_sites(rows):
    spec = replace(
        SPEC,
        log_target=True,
        site_levels=True,
        learner=replace(STUMP_LEARNER, max_depth=3, max_rounds=5),
    )
    assert (
        max(
            relative_test_errors(
                fit(spec, rows).model, rows.withColumn("size", lit(1.0))
            )
        )
        < 0.08
    )


def test_learning_curve_matches_multi_stage_model_mae(fitted, rows):
    assert len(fitted.model.trees.stages) > 1
    mae_df = (
        fitted.model.predict(rows)
        .groupBy("split")
        .agg(avg(F.abs(col("forecast") - col("y"))))
    )
    mae_by_split = dict(mae_df.collect())
    for split in ("train", "validation"):
        assert fitted.learning_curve(split)[
            fitted.boosted.best_round - 1
        ] == pytest.approx(mae_by_split[split])
    assert min(fitted.learning_curve("validation")) == pytest.approx(
        mae_by_split["validation"]
    )


def test_only_first_stage_starts_with_full_tree_weight(fitted):
    first_stage, *later_stages = fitted.model.trees.stages
    assert first_stage.treeWeights[0] == 1
    assert {stage.treeWeights[0] for stage in later_stages} == {
        2 * STUMP_LEARNER.learning_rate
    }


def test_log_target_early_stopping_uses_unweighted_log_scale_mae(rows):
    log_fit = fit(
        replace(
            SPEC,
            log_target=True,
            site_levels=True,
            learner=replace(STUMP_LEARNER, max_rounds=3),
        ),
        rows,
    )
    validation_df = log_fit.model.predict(rows.filter("split = 'validation'"))
    log_mae = validation_df.agg(avg(F.abs(log1p("forecast") - log1p("y")))).first()[0]
    assert min(log_fit.boosted.validation_errors) == pytest.approx(log_mae)


def test_training_on_noise_stops_early_and_truncates_to_best_round(rows):
    spec = replace(
        SPEC,
        features=("noise", "size"),
        learner=replace(STUMP_LEARNER, max_depth=4, learning_rate=0.3),
    )
    boosted = fit(spec, rows).boosted
    assert (
        len(boosted.validation_errors)
        == boosted.best_round + STUMP_LEARNER.patience
        < STUMP_LEARNER.max_rounds
    )
    assert (
        sum(stage.getNumTrees for stage in boosted.trees.stages) == boosted.best_round
    )


def test_informative_feature_dominates_gain_shares(fitted):
    shares = fitted.gain_shares()
    assert shares["weekday"] > 95 and shares["constant"] == 0
    assert sum(shares.values()) == pytest.approx(100)


def test_split_gains_sum_to_training_loss_reduction(rows):
    unsampled_params = replace(STUMP_LEARNER, max_depth=2, row_fraction=1, max_rounds=8)
    train_df = rows.filter("split = 'train'")
    model = fit(replace(SPEC, learner=unsampled_params), train_df).model
    actual, forecast, size = np.array(
        model.predict(train_df).select("y", "forecast", "size").collect()
    ).T
    loss_before = np.sum((actual - size * actual.sum() / size.sum()) ** 2 / size)
    loss_after = np.sum((actual - forecast) ** 2 / size)
    assert compute_split_gains(model.trees.stages).total() == pytest.approx(
        loss_before - loss_after
    )


def test_split_gains_use_fewer_jvm_calls_than_tree_nodes(rows):
    deep_params = replace(STUMP_LEARNER, max_depth=12, min_leaf_rows=1, max_rounds=4)
    stages = fit(
        replace(SPEC, learner=deep_params), rows.filter("split = 'train'")
    ).model.trees.stages
    with patch.object(
        JavaMember, "__call__", autospec=True, side_effect=JavaMember.__call__
    ) as jvm_spy:
        assert compute_split_gains(stages).total() > 0
    assert jvm_spy.call_count < sum(stage.totalNumNodes for stage in stages)


def test_fit_is_independent_of_test_labels_and_partitioning(fitted, rows):
    perturbed_df = rows.withColumn(
        "y", when(col("split") == "test", 1e9).otherwise(col("y"))
    ).repartition(3)
    assert_same_rows(
        forecasts(fit(SPEC, perturbed_df).model, rows), forecasts(fitted.model, rows)
    )


def test_predict_accepts_null_features_but_rejects_missing_columns(fitted, rows):
    null_features_df = rows.limit(1).withColumns(
        dict.fromkeys(SPEC.features, lit(None).cast("double"))
    )
    assert 0 < fitted.model.predict(null_features_df).first().forecast < 1e6
    with pytest.raises(ValueError, match="needs the features noise"):
        fitted.model.predict(rows.drop("noise"))


def test_fit_requires_training_rows_but_not_validation_rows(rows):
    assert fit(SPEC, rows.filter("split = 'train'")).learning_curve("validation") == []
    with pytest.raises(NoTrainingRowsError):
        fit(SPEC, rows.filter("split = 'test'"))
