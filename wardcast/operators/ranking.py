"""Ranking, top-k and deduplication. Callers must end every sort order with a tie-breaker for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from wardcast.functions.aggregates import money_sum

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    rank_col: str,
    top: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per key as ``rank_col``, keeping only the first ``top`` rows if given.

    With ``top``, Spark applies the per-key limit within each task before the shuffle, so hot keys do not
    cause skew.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df if top is None else ranked_df.filter(col(rank_col) <= top)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order with all its columns."""
    return with_row_number(df, keys, order_by, "_rank", top=1).drop("_rank")


def limit_days_per_series(
    daily_df: DataFrame, keys: Sequence[str], num_days: int, tail: bool = False
) -> DataFrame:
    """Return the first ``num_days`` days of each series, or the last if ``tail`` is set."""
    return with_row_number(
        daily_df, keys, [desc("day") if tail else "day"], "_rank", top=num_days
    ).drop("_rank")


def preview(
    df: DataFrame, order_by: Sequence[str], num_rows: int, tail: bool = False
) -> DataFrame:
    """Return the first or last ``num_rows`` rows of a table in ascending order, without a full sort."""
    return df.orderBy(*order_by, ascending=not tail).limit(num_rows).orderBy(*order_by)


def top_groups(
    df: DataFrame, keys: Sequence[str], group_col: str, amount_col: str, top: int
) -> DataFrame:
    """Return the ``top`` non-null groups per key by monetary ``total``, with their ``group_rank``."""
    totals_df = (
        df.filter(col(group_col).isNotNull())
        .groupBy(*keys, group_col)
        .agg(money_sum(amount_col).alias("total"))
    )
    return with_row_number(
        totals_df, keys, [desc("total"), group_col], "group_rank", top
    )


def mark_extremes(
    df: DataFrame, keys: Sequence[str], label_col: str, value_col: str
) -> DataFrame:
    """Add ``is_highest`` and ``is_lowest``, each true for one row per key. Ties are broken by the lowest label."""
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "is_highest": row_number().over(window.orderBy(desc(value_col), label_col))
            == 1,
            "is_lowest": row_number().over(
                window.orderBy(asc_nulls_last(value_col), label_col)
            )
            == 1,
        }
    )
