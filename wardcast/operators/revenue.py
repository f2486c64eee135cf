"""Aggregations of billing items.

Identical items are separate charges and are not deduplicated. Null amounts contribute 0 to sums, and encounter
counts are exact unless named as estimates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    percentile_approx,
    trunc,
    try_divide,
    when,
)

from wardcast.functions.aggregates import (
    QUARTILES,
    distinct_estimate,
    money_sum,
    alias_columns,
)
from wardcast.functions.bitsets import bit_mask, block_index, count_ids
from wardcast.functions.dates import week_start
from wardcast.functions.labels import measure_label
from wardcast.functions.numbers import MONEY, to_cents, from_cents, percent, safe_divide
from wardcast.operators.ranking import with_row_number

AMOUNT = "vl_produzido"
ENCOUNTER = "nr_atendimento"
ENTRY_DAY = "dt_entrada"

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _sum_or_null() -> Column:
    return when(count(AMOUNT) > 0, money_sum(AMOUNT))


def daily_totals(items_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum item amounts into ``vl_total`` per key and day. Days without items have no row."""
    return items_df.groupBy(*keys, col(ENTRY_DAY).alias("day")).agg(
        money_sum(AMOUNT).alias("vl_total")
    )


def daily_revenue(
    items_df: DataFrame,
    keys: Sequence[str],
    groups: Sequence[str] = (),
    sectors: Sequence[str] = (),
) -> DataFrame:
    """Compute revenue, encounter count, item count and revenue per encounter for each key and day with items.

    Adds a ``vl_<name>`` sum per listed revenue group and sector, and a ``qt_atend_<name>`` encounter count per sector.
    """
    group_filters = {group: col("revenue_group") == group for group in groups}
    sector_filters = {sector: col("sector") == sector for sector in sectors}
    revenue_aggs = {
        f"vl_{name}": F.sum(when(condition, col("_cents")))
        for name, condition in (group_filters | sector_filters).items()
    }
    encounter_aggs = {
        f"qt_atend_{name}": bit_or(when(condition, bit_mask(ENCOUNTER)))
        for name, condition in sector_filters.items()
    }
    overall_aggs = {
        "_cents": F.sum("_cents"),
        "_encounters": bit_or(bit_mask(ENCOUNTER)),
        "_items": count("*"),
    }
    blocks_df = (
        items_df.withColumn("_cents", to_cents(AMOUNT))
        .groupBy(*keys, col(ENTRY_DAY).alias("day"), block_index(ENCOUNTER))
        .agg(*alias_columns(overall_aggs | revenue_aggs | encounter_aggs))
    )
    total = from_cents(F.sum("_cents"))
    encounter_count = count_ids("_encounters")
    measures = {
        "vl_total": total,
        "qt_atendimentos": encounter_count,
        "qt_itens": F.sum("_items"),
        "ticket_medio": safe_divide(total, encounter_count),
        **{name: from_cents(F.sum(name)) for name in revenue_aggs},
        **{name: count_ids(name) for name in encounter_aggs},
    }
    return blocks_df.groupBy(*keys, "day").agg(*alias_columns(measures))


def weekly_revenue(
    items_df: DataFrame, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Compute ``vl_total`` per key, week (starting Monday) and ``group_col``; null if all amounts are null."""
    return items_df.groupBy(
        *keys, week_start(ENTRY_DAY).alias("week_start"), group_col
    ).agg(_sum_or_null().alias("vl_total"))


def monthly_revenue_approx(items_df: DataFrame, group_col: str) -> DataFrame:
    """Compute item count, revenue, and estimated encounters and revenue per encounter by month and ``group_col``."""
    measures = {
        "qt_itens": count("*"),
        "vl_total": money_sum(AMOUNT),
        "encounters_estimate": distinct_estimate(ENCOUNTER),
    }
    monthly_df = items_df.groupBy(
        trunc(ENTRY_DAY, "month").alias("month_start"), group_col
    ).agg(*alias_columns(measures))
    return monthly_df.withColumn(
        "ticket_estimate", safe_divide("vl_total", "encounters_estimate")
    )


def amount_quartiles_approx(items_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the count, min, max, mean and approximate quartiles of non-null item amounts per ``group_col``."""
    quartiles = percentile_approx("_cents", list(QUARTILES.values()), QUANTILE_ACCURACY)
    measures = {
        "n": count("*"),
        "min_amount": from_cents(F.min("_cents")),
        **{name: from_cents(quartiles[index]) for index, name in enumerate(QUARTILES)},
        "max_amount": from_cents(F.max("_cents")),
        "mean_amount": safe_divide(F.sum("_cents"), 100 * count("*")),
    }
    priced_df = items_df.filter(col(AMOUNT).isNotNull()).withColumn(
        "_cents", to_cents(AMOUNT)
    )
    return priced_df.groupBy(group_col).agg(*alias_columns(measures))


def revenue_overview(items_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize item, encounter and billing day counts, date range, revenue and daily averages per key."""
    # Aggregate by day and, separately, by encounter bitset block, since an encounter may span multiple days.
    partial_agg_df = (
        items_df.withColumns(
            {"_cents": to_cents(AMOUNT), "_block": block_index(ENCOUNTER)}
        )
        .groupingSets(
            [[*keys, ENTRY_DAY], [*keys, "_block"]], *keys, ENTRY_DAY, "_block"
        )
        .agg(
            count("*").alias("_items"),
            count("_cents").alias("_priced"),
            F.sum("_cents").alias("_cents"),
            bit_or(bit_mask(ENCOUNTER)).alias("_encounters"),
        )
    )
    is_daily_row = col(ENTRY_DAY).isNotNull()
    item_count, priced_count, total_cents = (
        F.sum(when(is_daily_row, col(name))) for name in ("_items", "_priced", "_cents")
    )
    encounter_count = count_ids(when(~is_daily_row, col("_encounters")))
    day_count = count(ENTRY_DAY)
    total = when(priced_count > 0, from_cents(total_cents))
    measures = {
        "item_rows": item_count,
        "encounters": encounter_count,
        "days": day_count,
        "first_day": F.min(ENTRY_DAY),
        "last_day": F.max(ENTRY_DAY),
        "vl_total": total,
        "mean_item": try_divide(total, priced_count).cast(MONEY),
        "encounters_per_day": safe_divide(encounter_count, day_count),
        "revenue_per_day": safe_divide(total, day_count),
    }
    return partial_agg_df.groupBy(*keys).agg(*alias_columns(measures))


def composition(
    items_df: DataFrame, keys: Sequence[str], groups: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Rank the listed revenue groups with positive totals, adding each share and the combined ``top_n`` share."""
    totals_df = (
        items_df.filter(col("revenue_group").isin(*groups))
        .groupBy(*keys, "revenue_group")
        .agg(money_sum(AMOUNT).alias("vl_total"))
        .filter(col("vl_total") > 0)
    )
    key_window = Window.partitionBy(*keys)
    key_total = F.sum("vl_total").over(key_window)
    top_n_total = F.sum(when(col("group_rank") <= top_n, col("vl_total"))).over(
        key_window
    )
    return with_row_number(
        totals_df, keys, [desc("vl_total"), "revenue_group"], "group_rank"
    ).select(
        *keys,
        "revenue_group",
        measure_label("revenue_group", groups).alias("label"),
        "vl_total",
        percent("vl_total", key_total).alias("share_pct"),
        "group_rank",
        percent(top_n_total, key_total).alias(f"top{top_n}_pct"),
    )
