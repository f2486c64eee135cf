from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat, lit, when

from tests.support import assert_same_rows, collect_column, day, series
from wardcast.operators import (
    categories,
    filters,
    holidays,
    joins,
    profiling,
    ranking,
    windows,
)
from wardcast.operators.series import (
    daily_counts,
    densify,
    densify_panel,
    extend_horizon,
    collapse_events_before,
    gap_days,
)
from wardcast.settings import Cutoffs

KEYS = ["k"]


@pytest.fixture
def events(spark):
    timestamps = [
        datetime(2024, 1, 1, 23),
        datetime(2024, 1, 1, 23, 30),
        datetime(2024, 1, 3, 1),
    ]
    return spark.createDataFrame(
        [(1, timestamp) for timestamp in timestamps], "k int, at timestamp_ntz"
    )


def test_exclude_category_keeps_null_categories(spark):
    df = spark.createDataFrame([("A",), ("B",), ("b",), (None,)], "clinic string")
    assert {
        row[0] for row in filters.exclude_category(df, "clinic", "B").collect()
    } == {"A", "b", None}


def test_missing_days_are_filled_or_listed(events):
    counts_df = daily_counts(events, KEYS, "at", "n")
    assert collect_column(densify(counts_df, KEYS, fill=0), "n") == [2, 0, 1]
    assert collect_column(densify(counts_df, KEYS), "n") == [2, None, 1]
    assert gap_days(counts_df, KEYS).collect() == [(1, day(1), 1, 1)]


def test_coverage_span_counts_elapsed_days_and_range_counts_calendar_days(events):
    coverage = profiling.profile_coverage(events, KEYS, "at", "n").first()
    assert (
        coverage.n,
        coverage.span_days,
        coverage.days_in_range,
        coverage.gap_days,
    ) == (3, 1, 3, 1)


def test_collapse_events_before_keeps_marker_for_earlier_history(events):
    collapsed_df = daily_counts(
        collapse_events_before(events, "at", since=day(2)), KEYS, "at", "n"
    )
    assert collect_column(collapsed_df, "day") == [day(1), day(2)]


def test_panel_date_range_covers_unlisted_segments_and_pre_epoch_dates(spark):
    rows = [
        (1, "b", date(1969, 12, 31), 5),
        (1, None, date(1969, 12, 30), 9),
        (1, "a", date(1970, 1, 1), 7),
    ]
    panel_df = densify_panel(
        spark.createDataFrame(rows, "k int, segment string, day date, v int"),
        KEYS,
        ["a", "b"],
    )
    values = [
        (row.segment, row.day.day, row.v)
        for row in panel_df.orderBy("day", "segment").collect()
    ]
    assert values == [
        ("a", 30, 0),
        ("b", 30, 0),
        ("a", 31, 0),
        ("b", 31, 5),
        ("a", 1, 7),
        ("b", 1, 0),
    ]


def test_lag_and_rolling_statistics(spark):
    window_columns = [
        windows.lagged("value", KEYS, 7),
        windows.trailing_mean("value", KEYS, 7),
        windows.trailing_mean("value", KEYS, 28),
        windows.trailing_std("value", KEYS, 7),
        windows.rolling_mean("value", KEYS, 7),
    ]
    stats_by_value = {
        row[0]: row[1:]
        for row in series(spark, range(1, 31))
        .select("value", *window_columns)
        .collect()
    }
    assert stats_by_value[29] == pytest.approx((22, 25, 14.5, 2.160247, 26))
    assert stats_by_value[28][2] is None


def test_rolling_mean_is_null_when_window_contains_null(spark):
    smoothed_df = series(spark, [1, 2, None, 4, 5]).withColumn(
        "mean", windows.rolling_mean("value", KEYS, 2)
    )
    assert collect_column(smoothed_df, "mean") == [None, 1.5, None, None, 4.5]


def test_lag_by_calendar_days_offsets_by_date_not_row(spark):
    sparse_df = series(spark, [1, None, 3, 4]).dropna()
    assert collect_column(
        sparse_df.withColumn("before", windows.lag_by_calendar_days("value", KEYS, 2)),
        "before",
    ) == [None, 1, None]


def test_forward_fill_takes_precedence_over_backward_fill(spark):
    filled_df = series(spark, [None, 5, None, 7, None]).withColumn(
        "value", windows.forward_backward_fill("value", KEYS)
    )
    assert collect_column(filled_df, "value") == [5, 5, 5, 7, 7]


def test_extend_horizon_appends_null_rows_after_last_day(spark):
    assert collect_column(extend_horizon(series(spark, [1, 2]), KEYS, 3), "value") == [
        1,
        2,
        None,
        None,
        None,
    ]


def test_split_cutoffs_are_inclusive_and_must_be_ordered(spark):
    split_df = filters.temporal_split(series(spark, range(5)), Cutoffs(day(1), day(3)))
    assert collect_column(split_df, "split") == [
        "train",
        "train",
        "validation",
        "validation",
        "test",
    ]
    with pytest.raises(ValueError, match="before training"):
        Cutoffs(day(3), day(1))


def test_limit_days_per_series_and_tail_preview(spark):
    df = series(spark, [5, 6, 7, 8])
    assert collect_column(ranking.limit_days_per_series(df, KEYS, 2), "value") == [5, 6]
    assert [
        row.value for row in ranking.preview(df, ["day"], 3, tail=True).collect()
    ] == [6, 7, 8]


def test_discontinued_requires_min_early_volume_and_no_recent_events(spark):
    counts = [(1, "steady", day(offset), 1) for offset in range(70)]
    counts += [
        (1, "gone", day(0), 51),
        (1, "small", day(0), 50),
        (1, "back", day(0), 51),
        (1, "back", day(40), 1),
    ]
    counts += [(1, "small", day(30), 9), (1, "gone", day(39), 1)]
    daily_df = spark.createDataFrame(counts, "k int, clinic string, day date, n bigint")
    assert categories.find_discontinued_categories(
        daily_df, KEYS, "clinic", "n"
    ).collect() == [(1, "gone", 51, day(39))]


def test_salted_join_above_broadcast_threshold_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr("wardcast.sources.workspace.BROADCAST_ROWS", 4)
    facts_df = spark.range(3000).select(
        "id", when(col("id") < 2000, 0).otherwise(col("id") % 7).alias("k")
    )
    lookup_df = spark.range(5).select(col("id").alias("k"), (col("id") * 10).alias("v"))
    salted_df = joins.join_lookup(facts_df, lookup_df, KEYS, spread_by="id")
    assert_same_rows(salted_df.collect(), facts_df.join(lookup_df, KEYS).collect())
    assert (
        "BroadcastHashJoin"
        not in salted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_holiday_flags_support_custom_calendar_and_can_overlap(spark):
    calendar_df = spark.createDataFrame(
        [(day(1), None), (day(2), "a"), (day(2), "a")], "day date, region_code string"
    )
    days_df = series(spark, range(5))
    for region, expected in (
        ("a", ["010", "110", "101", "001", "000"]),
        ("b", ["010", "100", "001", "000", "000"]),
    ):
        flagged_df = holidays.with_holiday_flags(
            days_df.withColumn("region_code", lit(region)), calendar_df
        )
        assert (
            collect_column(
                flagged_df.withColumn("flags", concat(*holidays.HOLIDAY_FLAGS)), "flags"
            )
            == expected
        )
