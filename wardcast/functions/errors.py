"""Row-level and aggregate forecast error metrics."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, least, lit, sqrt, try_divide, when

from wardcast.functions.numbers import as_column, percent, safe_divide

# Percent error is not meaningful for actuals below the minimum, and the ledger cannot store values above the cap.
PERCENT_ERROR_MIN_ACTUAL = 10
PERCENT_ERROR_CAP = Decimal("9999.999")


def absolute_error(actual: Column | str, forecast: Column | str) -> Column:
    return F.abs(as_column(actual) - as_column(forecast))


def percent_error(actual: Column | str, forecast: Column | str) -> Column:
    """Return the percent error as stored in the ledger: three decimals, capped, and null for small actuals."""
    error = absolute_error(actual, forecast)
    capped_error = least(
        try_divide(100 * error, as_column(actual)), lit(PERCENT_ERROR_CAP)
    )
    is_measurable = error.isNotNull() & (as_column(actual) >= PERCENT_ERROR_MIN_ACTUAL)
    return when(is_measurable, capped_error).cast("decimal(7,3)")


def mae(actual: Column | str, forecast: Column | str) -> Column:
    """Return the mean absolute error."""
    return avg(absolute_error(actual, forecast).cast("double"))


def rmse(actual: Column | str, forecast: Column | str) -> Column:
    """Return the root mean squared error."""
    return sqrt(avg(F.pow(absolute_error(actual, forecast), 2)))


def mape(actual: Column | str, forecast: Column | str) -> Column:
    """Return the mean absolute percentage error, excluding rows where the actual is 0."""
    return avg(percent(absolute_error(actual, forecast), F.abs(actual)))


def gain_over_baseline(model_mae: Column | str, baseline_mae: Column | str) -> Column:
    """Return the percent reduction in MAE relative to the baseline, or null if the baseline MAE is 0."""
    return 100 * (1 - safe_divide(model_mae, baseline_mae))
