"""Pearson correlations within each series, computed over the days on which both values are non-null."""

from collections.abc import Sequence
from itertools import chain, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    regr_count,
    sort_array,
    stack,
    struct,
    when,
)

from wardcast.functions.aggregates import pearson
from wardcast.operators.ranking import with_row_number
from wardcast.operators.series import to_long
from wardcast.operators.windows import lagged

# Thresholds on |r| above which a correlation is classified as strong or moderate.
STRONG, MODERATE = 0.3, 0.15


def _abs_correlation() -> Column:
    """Return |r|, rounded so that equal correlations tie regardless of summation order."""
    return F.round(F.abs("r"), 9)


def correlation_matrix(
    daily_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per series and ordered pair of measures, with the observation count (``pairs``) and ``r``."""
    pair_exprs = [
        (lit(a), lit(b), col(a).cast("double"), col(b).cast("double"))
        for a, b in combinations_with_replacement(measures, 2)
    ]
    upper_triangle_df = (
        daily_df.select(
            *keys,
            stack(lit(len(pair_exprs)), *chain(*pair_exprs)).alias(
                "_a", "_b", "_x", "_y"
            ),
        )
        .groupBy(*keys, "_a", "_b")
        .agg(regr_count("_x", "_y").alias("pairs"), pearson("_x", "_y").alias("r"))
    )
    symmetric_df = upper_triangle_df.withColumn(
        "measure_a", explode(array_distinct(array("_a", "_b")))
    )
    measure_b = when(col("measure_a") == col("_a"), col("_b")).otherwise(col("_a"))
    return symmetric_df.select(
        *keys, "measure_a", measure_b.alias("measure_b"), "pairs", "r"
    )


def rank_correlations(
    daily_df: DataFrame,
    keys: Sequence[str],
    target: str,
    candidates: Sequence[str],
    name_col: str,
) -> DataFrame:
    """Rank candidate columns by absolute correlation with the target, dropping undefined correlations.

    The result has the candidate's name in ``name_col``, followed by ``pairs``, ``r`` and ``<name_col>_rank``.
    """
    long_df = to_long(
        daily_df,
        [*keys, col(target).cast("double").alias("_target")],
        candidates,
        name_col,
        "_value",
    )
    correlations_df = (
        long_df.dropna(subset=["_target", "_value"])
        .groupBy(*keys, name_col)
        .agg(count("*").alias("pairs"), pearson("_value", "_target").alias("r"))
        .dropna(subset="r")
    )
    return with_row_number(
        correlations_df, keys, [_abs_correlation().desc(), name_col], f"{name_col}_rank"
    )


def with_correlation_strength(correlations_df: DataFrame) -> DataFrame:
    """Add a ``strength`` column that classifies ``r`` as 'strong', 'moderate' or 'weak'."""
    abs_r = _abs_correlation()
    strength = (
        when(abs_r > STRONG, "strong")
        .when(abs_r > MODERATE, "moderate")
        .otherwise("weak")
    )
    return correlations_df.withColumn("strength", strength)


def screen_features(
    daily_df: DataFrame,
    keys: Sequence[str],
    target: str,
    same_day_cols: Sequence[str],
    cols_to_lag: Sequence[str],
    lags: Sequence[int] = (1, 7, 14),
    top_n: int = 15,
) -> DataFrame:
    """Return the same-day and lagged features most correlated with the target, per gap-free series.

    Only features flagged ``is_lagged`` are available at forecast time.
    """
    lag_cols = {
        f"{name}_lag_{days}": lagged(name, keys, days)
        for name in cols_to_lag
        for days in lags
    }
    ranked_df = rank_correlations(
        daily_df.withColumns(lag_cols),
        keys,
        target,
        [*same_day_cols, *lag_cols],
        "feature",
    )
    return ranked_df.filter(col("feature_rank") <= top_n).select(
        *keys,
        "feature",
        "r",
        "feature_rank",
        col("feature").isin(*lag_cols).alias("is_lagged"),
    )


def summarize_top_features(
    screened_df: DataFrame, keys: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` screened features of each series as a comma-separated ``top_features`` string."""
    sorted_features = sort_array(collect_list(struct("feature_rank", "feature")))[
        "feature"
    ]
    top_features_df = screened_df.filter(col("feature_rank") <= top_n)
    return top_features_df.groupBy(*keys).agg(
        array_join(sorted_features, ",").alias("top_features")
    )
