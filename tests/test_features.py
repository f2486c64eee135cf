import hashlib
import json

import pytest
from pyspark.sql.functions import col, count, lit

from tests.support import assert_same_rows, day, series
from wardcast.models import specs
from wardcast.models.features import (
    VOLUME_FEATURES,
    VOLUME_HISTORY,
    impute_last_known,
    with_volume_features,
    with_last_known,
)
from wardcast.operators.series import extend_horizon
from wardcast.plans import features

KEYS = ["k"]


def counts(spark, values):
    return series(spark, values, "bigint").withColumnRenamed("value", "chegadas")


def test_model_specs_have_expected_distinct_feature_counts():
    model_specs = (
        specs.VOLUME_V1_SPEC,
        specs.VOLUME_SPEC,
        *specs.REVENUE_SPECS.values(),
    )
    assert [len(set(spec.features)) for spec in model_specs] == [33, 34, 42, 37, 30, 30]


def test_features_do_not_leak_current_or_future_values(spark):
    def collect_features_through_day_35(values):
        return (
            with_volume_features(counts(spark, values), KEYS)
            .filter(col("day") <= day(35))
            .drop("chegadas")
            .collect()
        )

    assert_same_rows(
        collect_features_through_day_35([*range(35), *[999] * 10]),
        collect_features_through_day_35(range(45)),
    )


def test_features_are_independent_of_other_series_and_partitioning(spark):
    single_series_df = counts(spark, range(40))
    multi_series_df = single_series_df.unionByName(
        counts(spark, range(500, 560)).withColumn("k", lit(2))
    ).repartition(5)
    actual = [
        row
        for row in with_volume_features(multi_series_df, KEYS).collect()
        if row.k == 1
    ]
    assert_same_rows(actual, with_volume_features(single_series_df, KEYS).collect())


def test_missing_features_at_later_horizons_are_imputed_with_last_known_values(spark):
    extended_df = with_volume_features(
        extend_horizon(counts(spark, range(40)), KEYS, 7), KEYS
    )
    future_df = with_last_known(extended_df, KEYS, VOLUME_HISTORY).filter(
        col("day") >= day(40)
    )
    assert list(future_df.agg(*map(count, VOLUME_HISTORY)).first()) == [
        1,
        2,
        7,
        7,
        1,
        1,
        1,
    ]
    last_row = impute_last_known(future_df).filter(col("day") == day(46)).first()
    assert (
        last_row.lag_1d,
        last_row.lag_2d,
        last_row.lag_14d,
        last_row.media_movel_7d,
    ) == (39, 39, 32, 36)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_snapshots_round_trip_serving_features(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features_by_key = {
        row[:3]: row for row in features.serving_features(spark, data_dir).collect()
    }
    snapshots = features.serving_feature_snapshots(spark, data_dir).collect()
    assert features_by_key and {row[:3] for row in snapshots} == set(features_by_key)
    for row in snapshots:
        parsed = json.loads(row.features_usadas)
        assert list(parsed) == sorted(VOLUME_FEATURES)
        assert parsed == pytest.approx(
            {name: features_by_key[row[:3]][name] for name in VOLUME_FEATURES}, abs=1e-7
        )
        assert row.null_features == list(parsed.values()).count(None)
        assert (
            row.hash_features == hashlib.md5(row.features_usadas.encode()).hexdigest()
        )
