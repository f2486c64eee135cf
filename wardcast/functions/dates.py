"""Calendar parts, flags and date arithmetic, all independent of the session time zone."""

import math
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    date_add,
    dayofmonth,
    dayofyear,
    floor,
    lit,
    make_date,
    next_day,
    pmod,
    quarter,
    sin,
    trunc,
    try_make_timestamp_ntz,
    weekday,
    weekofyear,
    when,
)

from wardcast.functions.numbers import as_column, snap_to_zero
from wardcast.settings import Period


def local_timestamp(day: date, time_of_day: time = time.min) -> Column:
    """Return a ``timestamp_ntz`` literal for the given time on ``day``, midnight by default."""
    return lit(datetime.combine(day, time_of_day).isoformat()).cast("timestamp_ntz")


def to_day(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_minute(text: Column) -> Column:
    """Parse a local timestamp in strict yyyy-MM-dd HH:mm format, returning null if it is invalid."""
    return when(
        text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null if it is invalid (e.g. 29 February in a non-leap year)."""
    zero = lit(0)
    return to_day(try_make_timestamp_ntz(year, month, day, zero, zero, zero))


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter Sunday using Lichtenberg's form of Gauss's algorithm."""
    century = floor(year / 100)
    dropped_leap_days = floor((3 * century + 3) / 4)
    moon_shift = 15 + dropped_leap_days - floor((8 * century + 13) / 25)
    cycle_year = year % 19
    moon_age = pmod(19 * cycle_year + moon_shift, 30)
    days_to_full_moon = moon_age - floor((moon_age + floor(cycle_year / 11)) / 29)
    equinox = make_date(year, lit(3), lit(21))
    return next_day(date_add(equinox, days_to_full_moon.cast("int")), "Sunday")


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def is_in_period(day: Column | str, period: Period) -> Column:
    return as_column(day).between(period.start, period.end)


def interval_flag(day: Column | str, period: Period) -> Column:
    """Return 1 for dates within the period, otherwise 0."""
    return is_in_period(day, period).cast("int")


def step_flag(day: Column | str, start: date) -> Column:
    """Return 1 for dates on or after ``start``, otherwise 0."""
    return (as_column(day) >= start).cast("int")


def day_type(day: Column | str, is_holiday: Column | str) -> Column:
    """Return 'holiday' if the 0/1 flag is set, otherwise 'weekend' or 'workday'."""
    return (
        when(as_column(is_holiday) == 1, "holiday")
        .when(is_weekend(day), "weekend")
        .otherwise("workday")
    )


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Extract the year, month, day of month, weekday (0 is Monday), day of year, ISO week and quarter."""
    return {
        "ano": F.year(day),
        "mes": F.month(day),
        "dia_mes": dayofmonth(day),
        "dia_semana": weekday(day),
        "dia_ano": dayofyear(day),
        "semana_ano": weekofyear(day),
        "trimestre": quarter(day),
    }


def calendar_flags(day: Column | str) -> dict[str, Column]:
    """Return 0/1 flags for Monday, the weekend and the first half of the month."""
    return {
        "is_segunda": (weekday(day) == 0).cast("int"),
        "is_fim_semana": is_weekend(day).cast("int"),
        "is_primeira_quinzena": (dayofmonth(day) <= 15).cast("int"),
    }


def cyclical_encoding(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine features, so the end of a cycle is adjacent to its start."""
    angle = 2 * math.pi * value / period
    return {
        f"{name}_sin": snap_to_zero(sin(angle)),
        f"{name}_cos": snap_to_zero(cos(angle)),
    }
