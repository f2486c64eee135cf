"""Numeric helpers that keep monetary arithmetic exact and return null instead of raising on undefined results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    nanvl,
    transform,
    try_divide,
    when,
)

MONEY = "decimal(18,2)"

# Differences below this threshold are treated as floating-point noise.
FLOAT_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it once. Spark would otherwise recompute it per reference."""
    return transform(array(value), func)[0]


def to_number(value: Column | str) -> Column:
    """Cast to double, returning null for unparseable values and NaN."""
    return nanvl(as_column(value).try_cast("double"), lit(None))


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all of the given columns are non-null in each row."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, which sum exactly and much faster than a wide decimal."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to a decimal amount, treating null as 0."""
    return (coalesce(cents, lit(0)) * expr("0.01")).cast(MONEY)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return 100 * safe_divide(numerator, denominator)


def percent_change(value: Column | str, base: Column | str) -> Column:
    return 100 * (safe_divide(value, base) - 1)


def snap_to_zero(value: Column | str) -> Column:
    """Replace values within ``FLOAT_TOLERANCE`` of zero with exactly 0."""
    return when(F.abs(value) < FLOAT_TOLERANCE, 0.0).otherwise(as_column(value))


def exceeds(value: Column | str, threshold: Column | float) -> Column:
    """Check whether the value exceeds the threshold by more than ``FLOAT_TOLERANCE``; false if either is null."""
    return coalesce(as_column(value) - threshold > FLOAT_TOLERANCE, lit(False))
