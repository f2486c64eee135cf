"""Window functions for daily series: lags, rolling statistics and null filling.

Frames are row-based unless noted otherwise, so densify first where calendar distance matters. A rolling statistic
is null unless its frame is full and has no nulls. All frames share one ordering, so they need only one sort.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    first,
    lag,
    last,
    stddev_samp,
    unix_date,
    when,
)


def day_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day")


def unbounded_window(keys: Sequence[str]) -> WindowSpec:
    return day_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lagged(value: Column | str, keys: Sequence[str], rows: int) -> Column:
    """Return the value ``rows`` rows earlier."""
    return lag(value, rows).over(day_ordered_window(keys))


def lag_by_calendar_days(value: Column | str, keys: Sequence[str], days: int) -> Column:
    """Return the value exactly ``days`` calendar days earlier, or null if the series has no row for that day."""
    return first(value).over(
        Window.partitionBy(*keys).orderBy(unix_date("day")).rangeBetween(-days, -days)
    )


def _over_full_frame(
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    keys: Sequence[str],
    start: int,
    end: int,
) -> Column:
    frame = day_ordered_window(keys).rowsBetween(start, end)
    return when(
        count(value).over(frame) == end - start + 1, agg_func(value).over(frame)
    )


def trailing_mean(value: Column | str, keys: Sequence[str], rows: int) -> Column:
    """Return the mean of the preceding ``rows`` rows, excluding the current row to avoid target leakage."""
    return _over_full_frame(avg, value, keys, -rows, -1)


def trailing_std(value: Column | str, keys: Sequence[str], rows: int) -> Column:
    """Return the sample standard deviation of the preceding ``rows`` rows."""
    return _over_full_frame(stddev_samp, value, keys, -rows, -1)


def rolling_mean(value: Column | str, keys: Sequence[str], rows: int) -> Column:
    """Return the mean of the last ``rows`` rows, including the current row."""
    return _over_full_frame(avg, value, keys, 1 - rows, 0)


def centred_mean(value: Column | str, keys: Sequence[str], half_width: int) -> Column:
    """Return the mean of the current row and ``half_width`` rows on either side."""
    return _over_full_frame(avg, value, keys, -half_width, half_width)


def forward_fill(value: Column | str, keys: Sequence[str]) -> Column:
    """Fill nulls with the previous non-null value."""
    return last(value, ignorenulls=True).over(
        day_ordered_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    )


def forward_backward_fill(value: Column | str, keys: Sequence[str]) -> Column:
    """Fill nulls with the previous non-null value, falling back to the next one."""
    return coalesce(
        forward_fill(value, keys),
        first(value, ignorenulls=True).over(unbounded_window(keys)),
    )
