"""Seasonal decomposition and autocorrelation, computed for all series at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    avg,
    col,
    count,
    lit,
    posexplode,
    reverse,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
    zip_with,
)

from wardcast.functions.aggregates import has_multiple_values
from wardcast.functions.numbers import evaluate_once, safe_divide
from wardcast.operators.windows import (
    centred_mean,
    day_ordered_window,
    unbounded_window,
)

WEEK = 7
# z-score for a 95% confidence interval.
Z_95 = 1.96


def decompose(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, period: int = WEEK
) -> DataFrame:
    """Decompose each gap-free series of at least two periods into ``trend`` + ``seasonal`` + ``residual``.

    The trend is a centred moving average over one period (which must be odd) and is null at both ends. The
    seasonal component is the mean detrended value at each position in the period, adjusted to sum to 0.
    """
    if period % 2 == 0:
        raise ValueError(f"a centred mean needs an odd period, not {period}")
    detrended = col(value_col) - col("trend")
    first_period_means = when(col("_row") <= period, col("_phase_mean"))
    return (
        daily_df.withColumns(
            {
                "trend": centred_mean(value_col, keys, period // 2),
                "_row": row_number().over(day_ordered_window(keys)),
                "_rows": count("*").over(unbounded_window(keys)),
            }
        )
        .filter(col("_rows") >= 2 * period)
        .withColumn(
            "_phase_mean",
            avg(detrended).over(Window.partitionBy(*keys, col("_row") % period)),
        )
        .withColumn(
            "seasonal",
            col("_phase_mean")
            - avg(first_period_means).over(Window.partitionBy(*keys)),
        )
        .select(
            *keys,
            "day",
            value_col,
            "trend",
            "seasonal",
            (detrended - col("seasonal")).alias("residual"),
        )
    )


def decomposition_strength(
    components_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Compute each series' length, mean, seasonal amplitude, and trend and residual standard deviations."""
    return components_df.groupBy(*keys).agg(
        count("*").alias("days"),
        avg(count_col).alias("mean_count"),
        (F.max("seasonal") - F.min("seasonal")).alias("seasonal_amplitude"),
        stddev_samp("trend").alias("trend_std"),
        stddev_samp("residual").alias("residual_std"),
    )


def _autocorrelations(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, lags: int
) -> DataFrame:
    """Return the length ``_n`` and autocorrelation array ``_r`` (from lag 1) of each non-constant series."""
    value = col(value_col).cast("double")
    deviation = col("_deviation")
    day_window = day_ordered_window(keys)
    lag_products = {
        f"_product_{lag}": deviation * F.lag(deviation, lag).over(day_window)
        for lag in range(1, lags + 1)
    }
    return (
        daily_df.select(
            *keys,
            "day",
            (value - avg(value).over(unbounded_window(keys))).alias("_deviation"),
        )
        .withColumns(lag_products)
        .groupBy(*keys)
        .agg(
            count("*").alias("_n"),
            has_multiple_values(deviation).alias("_varies"),
            F.sum(deviation * deviation).alias("_squares"),
            array(*map(F.sum, lag_products)).alias("_products"),
        )
        .filter("_varies")
        .select(
            *keys,
            "_n",
            transform(
                "_products", lambda product: safe_divide(product, "_squares")
            ).alias("_r"),
        )
    )


def acf(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, lags: int = 30
) -> DataFrame:
    """Compute each series' autocorrelation at row-based lags 1 to ``lags``, with Bartlett's confidence band."""
    lower_lag_acf = F.slice("_r", 1, col("_index"))
    sum_of_squares = aggregate(lower_lag_acf, lit(0.0), lambda acc, r: acc + r * r)
    return (
        _autocorrelations(daily_df, keys, value_col, lags)
        .select("*", posexplode("_r").alias("_index", "acf"))
        .dropna(subset="acf")
        .select(
            *keys,
            (col("_index") + 1).alias("lag"),
            "acf",
            (Z_95 * sqrt((1 + 2 * sum_of_squares) / col("_n"))).alias("band"),
        )
        .withColumn("significant", F.abs("acf") > col("band"))
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _durbin_levinson(r: Column) -> Column:
    """Compute partial autocorrelations (the last Yule-Walker coefficient of each order) from the ACF array ``r``."""

    def make_state(coefficients: Column, partials: Column) -> Column:
        return struct(coefficients.alias("coefficients"), partials.alias("partials"))

    def solve_next_order(state: Column, next_r: Column) -> Column:
        coefficients = state["coefficients"]
        previous_r = F.slice(r, 1, array_size(coefficients))
        partial_corr = safe_divide(
            next_r - _dot(coefficients, reverse(previous_r)),
            1 - _dot(coefficients, previous_r),
        )

        def update_state(last_coef: Column) -> Column:
            updated_coefficients = zip_with(
                coefficients,
                reverse(coefficients),
                lambda coef, reversed_coef: coef - last_coef * reversed_coef,
            )
            return make_state(
                array_append(updated_coefficients, last_coef),
                array_append(state["partials"], last_coef),
            )

        return evaluate_once(partial_corr, update_state)

    empty_array = array().cast("array<double>")
    return aggregate(
        r,
        make_state(empty_array, empty_array),
        solve_next_order,
        lambda state: state["partials"],
    )


def pacf(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, lags: int = 30
) -> DataFrame:
    """Compute the partial autocorrelation at lags 1 to ``lags`` for series with more than ``2 * lags`` rows."""
    return (
        _autocorrelations(daily_df, keys, value_col, lags)
        .filter(col("_n") > 2 * lags)
        .select(
            *keys, "_n", posexplode(_durbin_levinson(col("_r"))).alias("_index", "pacf")
        )
        .select(
            *keys,
            (col("_index") + 1).alias("lag"),
            "pacf",
            (Z_95 / sqrt("_n")).alias("band"),
        )
        .withColumn("significant", F.abs("pacf") > col("band"))
    )
