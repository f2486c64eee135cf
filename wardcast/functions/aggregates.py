"""Aggregate expressions that can be combined in a single pass over a series."""

from collections.abc import Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    hll_sketch_agg,
    hll_sketch_estimate,
    min_by,
    percentile,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    var_pop,
    when,
)

from wardcast.functions.numbers import as_column, to_cents, from_cents, safe_divide

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# 2**14 HyperLogLog registers give a standard error of 0.8 percent on distinct counts.
SKETCH_BITS = 14


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def quartiles(value: Column | str) -> Column:
    """Return the three exact, linearly interpolated quartiles as an array. Intended for groups of bounded size."""
    return percentile(value, list(QUARTILES.values()))


def summary_stats(value: Column | str, suffix: str) -> dict[str, Column]:
    """Return the mean, sample standard deviation, min, quartiles and max, keyed as ``<stat>_<suffix>``."""
    quartile_values = quartiles(value)
    stats = {
        "mean": avg(as_column(value).cast("double")),
        "std": stddev_samp(value),
        "min": F.min(value),
        **{name: quartile_values[index] for index, name in enumerate(QUARTILES)},
        "max": F.max(value),
    }
    return {f"{name}_{suffix}": stat for name, stat in stats.items()}


def distinct_estimate(id_col: Column | str) -> Column:
    """Estimate the distinct count of non-null integers with a fixed-size HyperLogLog sketch."""
    return hll_sketch_estimate(hll_sketch_agg(id_col, SKETCH_BITS))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return from_cents(F.sum(to_cents(amount)))


def money_mean(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Compute the mean of a group or window from its exact sum, so that equal means compare as equal."""
    total_cents = F.sum(to_cents(amount))
    count = F.count(amount)
    if window is not None:
        total_cents = total_cents.over(window)
        count = count.over(window)
    return safe_divide(total_cents, 100 * count)


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant there.

    Spark's ``corr`` raises on a constant column in ANSI mode.
    """
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        safe_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))),
    )


def sample_skewness(value: Column | str) -> Column:
    """Return the bias-corrected sample skewness: null for fewer than three values, 0 for a constant column."""
    n = F.count(value)
    adjusted = skewness(value) * safe_divide(sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(has_multiple_values(value), adjusted).otherwise(0.0))


def label_of_min(label: Column | str, value: Column | str) -> Column:
    """Return the label of the minimum non-null value, breaking ties by the lowest label."""
    value = as_column(value)
    return min_by(label, when(value.isNotNull(), struct(value, label)))


def label_of_max(label: Column | str, value: Column | str) -> Column:
    """Return the label of the maximum non-null value, breaking ties by the lowest label."""
    return label_of_min(label, -as_column(value))
