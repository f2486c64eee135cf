"""Human-readable labels and display formatting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    weekday,
    when,
)

from wardcast.functions.numbers import as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Abbreviated names for the weekday numbers that the warehouse stores with each arrival.
STORED_WEEKDAY_NAMES = {
    1: "Dom",
    2: "Seg",
    3: "Ter",
    4: "Qua",
    5: "Qui",
    6: "Sex",
    7: "Sáb",
}


def map_to_label(value: Column | str, labels: Mapping) -> Column:
    """Map a value to its label, returning null for unmapped values."""
    value = as_column(value)
    return coalesce(*[when(value == key, label) for key, label in labels.items()])


def weekday_name(day: Column | str) -> Column:
    return map_to_label(weekday(day), dict(enumerate(WEEKDAY_NAMES)))


def measure_label(measure: Column | str, names: Sequence[str]) -> Column:
    """One of the given column or group names as a title: 'vl_centro_cirurgico' gives 'Centro Cirurgico'."""
    return map_to_label(
        measure,
        {name: name.removeprefix("vl_").replace("_", " ").title() for name in names},
    )


def period_label(start: Column | str, end: Column | str) -> Column:
    """'2026-01-01 a 2026-02-28', as model documents write a period."""
    return concat(
        as_column(start).cast("string"), lit(" a "), as_column(end).cast("string")
    )


def money_label(amount: Column | str) -> Column:
    """Format an amount as currency, e.g. 'R$ 1,234.50'."""
    return concat(lit("R$ "), format_number(F.round(amount, 2), 2))


def percent_label(value: Column | str) -> Column:
    """Format a value as a signed percentage, e.g. '+7.5%'."""
    number = as_column(value).cast("double")
    return when(number.isNotNull(), format_string("%+.1f%%", number))
