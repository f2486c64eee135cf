import hashlib
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from tests.support import series
from wardcast.functions import aggregates, dates, documents, errors, labels, numbers
from wardcast.settings import OUTBREAK


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_easter_sunday_matches_dateutil(spark):
    year = col("id").cast("int")
    actual = dict(
        spark.range(1583, 4100).select(year, dates.easter_sunday(year)).collect()
    )
    assert actual == {year: easter(year) for year in range(1583, 4100)}


def test_calendar_parts_use_iso_week_and_monday_based_weekday(spark):
    parts = dates.calendar_parts(lit(date(2024, 12, 30)))
    assert evaluate(spark, *parts.values()) == [2024, 12, 30, 0, 365, 1, 4]


def test_interval_flag_bounds_are_inclusive(spark):
    day = date_add(lit(date(2023, 1, 1)), col("id").cast("int"))
    assert (
        spark.range(1000).agg(F.sum(dates.interval_flag(day, OUTBREAK))).first()[0]
        == 123
    )


def test_date_and_timestamp_parsing_is_strict(spark):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
    ]
    assert evaluate(spark, *[dates.parse_day(lit(text)) for text in date_strings]) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]
    timestamp_strings = ["2026-03-08 02:30", "2026-03-08 25:00", "2026-03-08"]
    parsed = evaluate(
        spark, *[dates.parse_minute(lit(text)) for text in timestamp_strings]
    )
    assert parsed == [datetime(2026, 3, 8, 2, 30), None, None]


@pytest.mark.parametrize(
    ("forecast", "actual", "expected"),
    [
        ("12", 9, None),
        ("12", 10, "20"),
        ("5000", 10, "9999.999"),
        ("16.01", 16, "0.063"),
        (None, 10, None),
    ],
)
def test_percent_error_applies_min_actual_cap_and_half_up_rounding(
    spark, forecast, actual, expected
):
    error = errors.percent_error(lit(actual), lit(forecast).cast(numbers.MONEY))
    assert evaluate(spark, error) == [expected and Decimal(expected)]


def test_max_money_value_round_trips_through_cents(spark):
    max_amount = Decimal("9999999999999999.99")
    assert evaluate(spark, numbers.from_cents(numbers.to_cents(lit(max_amount)))) == [
        max_amount
    ]


def test_invalid_numbers_and_division_by_zero_return_null(spark):
    columns = [numbers.to_number(lit(text)) for text in ("1.5", "x", "NaN")]
    assert evaluate(spark, *columns, numbers.safe_divide(lit(1), lit(0))) == [
        1.5,
        None,
        None,
        None,
    ]


def test_pearson_uses_complete_pairs_and_is_null_for_constant_input(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (3, 7), (50, None)], "x int, y int")
    actual = df.agg(
        aggregates.pearson("x", "y"), aggregates.pearson("x", lit(0.1))
    ).first()
    assert list(actual) == [pytest.approx(0.777714), None]


@pytest.mark.parametrize(
    ("values", "expected"), [([1, 2, 3, 10], 1.763633), ([0.1] * 7, 0), ([1, 2], None)]
)
def test_sample_skewness(spark, values, expected):
    assert series(spark, values).agg(aggregates.sample_skewness("value")).first()[
        0
    ] == pytest.approx(expected)


def test_label_formatting(spark):
    assert evaluate(
        spark,
        labels.measure_label(
            lit("vl_centro_cirurgico"), ["vl_uti", "vl_centro_cirurgico"]
        ),
        labels.period_label(lit(date(2026, 1, 1)), lit(date(2026, 2, 28))),
        labels.money_label(lit(1234.505)),
        labels.percent_label(lit(7.46)),
        labels.percent_label(lit(None)),
        labels.weekday_name(lit(date(2026, 4, 14))),
    ) == [
        "Centro Cirurgico",
        "2026-01-01 a 2026-02-28",
        "R$ 1,234.51",
        "+7.5%",
        None,
        "Tuesday",
    ]


def test_parse_json_strict_returns_null_for_malformed_json(spark):
    # All but the first two inputs are deliberately malformed.
    texts = [
        '{"a": 1}',
        ' {"a": "x"}\n',
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        "",
    ]
    texts += [
        '{"a": 1}]}',
        '{"a": 1}],"x":[1',
        '1],"values":[{}, {"a": 1}',
        '{"a": 1}, {"_seal": ""}]}',
        "{}, {}",
    ]
    parsed = evaluate(
        spark,
        *[documents.parse_json_strict(lit(text), "struct<a: int>") for text in texts]
    )
    assert parsed == [(1,), (None,), *[None] * 11]


def test_equivalent_features_serialize_to_identical_snapshots(spark):
    rows = [
        (0.1 + 0.2, None, -0.0),
        (0.3, float("nan"), 0.0),
        (0.3, float("inf"), 1e-12),
    ]
    snapshot = documents.feature_snapshot(["b", "c", "a"])
    features_df = spark.createDataFrame(rows, "b double, c double, a double")
    [(snapshot_json, snapshot_hash)] = set(
        features_df.select(snapshot, documents.feature_hash(snapshot)).collect()
    )
    assert list(json.loads(snapshot_json).items()) == [
        ("a", 0),
        ("b", 0.3),
        ("c", None),
    ]
    assert snapshot_hash == hashlib.md5(snapshot_json.encode()).hexdigest()
