"""Bulk-synchronous best-fit bin packing of pieces into training sequences.

Each superstep range-sorts the pending pieces together with the gaps (free space) of the open sequences, largest first,
and scans the sorted rows: each gap is pushed onto a stack, and each piece pops the top one, which is the smallest gap
that fits it. Pieces competing for a gap are assigned by rank, with the next piece taking the next gap. The stack is
implicit: its depth at each row is a prefix sum, and a piece's gap is the previous row at the same depth, so all
partitions are scanned in parallel. The gap sizes are then updated for the next superstep.

Only counts per size and partition are collected. Sequences are opened only when a lower bound proves them necessary.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from wardcast.llm.workers import releasing_shuffles
from wardcast.sources.workspace import materialize

# A row's position is its partition id followed by this many bits for the row index within the partition.
_ROW_BITS = 33


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, replacing any existing columns of those names.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Every row is placed, including duplicates,
    and ties are broken by input order. Rows with a null or non-positive length use no space and get nulls. A length
    above ``capacity`` raises ``ValueError``. All other columns are passed through and shuffled only once.
    """
    rows = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        rows.select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("id"),
            col("length").cast("long").alias("size"),
        )
    )
    null_long = lit(None).cast("long")
    state = indexed.filter("size > 0").select(
        "id",
        "size",
        lit(True).alias("is_piece"),
        null_long.alias("sequence_id"),
        null_long.alias("offset"),
    )
    placed_dfs, n_sequences = [state.limit(0)], 0
    with releasing_shuffles(pieces.sparkSession):
        while True:
            piece_counts, gap_counts = _size_counts(state, capacity)
            if not piece_counts.any():
                break
            n_new = min_new_sequences(piece_counts, gap_counts)
            gap_counts[capacity] += n_new
            sorted_df = _sort_pieces_and_slots(
                state, range(n_sequences, n_sequences + n_new), piece_counts, gap_counts
            )
            step_result = materialize(_place_pieces(_assign_gaps(sorted_df), capacity))
            placed_dfs.append(step_result.filter(col("offset").isNotNull()))
            state, n_sequences = (
                step_result.filter(col("offset").isNull()),
                n_sequences + n_new,
            )
    placements = reduce(DataFrame.unionByName, placed_dfs).select(
        "id", "sequence_id", "offset"
    )
    return indexed.join(placements, "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed ``tokenize_and_split`` output by sequence into ``ids``, ``n_tokens`` and per-document offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    ).select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given the piece and gap counts by size.

    Pieces of at least a given size fit only in gaps of at least that size, which must provide enough tokens and slots.
    """

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    excess_tokens = suffix_sum((piece_counts - gap_counts) * sizes)
    pieces_at_least = suffix_sum(piece_counts)
    gaps_at_least = suffix_sum(gap_counts)
    lower_bound = 0
    for size in np.flatnonzero(piece_counts):
        excess_pieces = pieces_at_least[size] - gaps_at_least[size::size].sum()
        lower_bound = max(
            lower_bound,
            -(-excess_tokens[size] // capacity),
            -(-excess_pieces // (capacity // size)),
        )
    return int(lower_bound)


def _size_counts(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in (
        state.groupBy("is_piece", least("size", lit(capacity + 1))).count().collect()
    ):
        if size > capacity:
            raise ValueError(f"{count} pieces are longer than {capacity}")
        (piece_counts if is_piece else gap_counts)[size] = count
    return piece_counts, gap_counts


def _sort_pieces_and_slots(
    state: DataFrame, new_ids: range, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Range-sort pieces and usable gap slots and add ``position``. Ids spread skewed sizes across partitions.

    A gap that fits the largest pending piece several times is split into that many slots, so short documents need few
    supersteps. The number of slots never exceeds the number of gaps and pieces combined.
    """
    min_size, max_size = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    max_slots = int(-(-piece_counts.sum() // gap_counts[max_size:].sum()))
    new_gaps = state.sparkSession.range(new_ids.start, new_ids.stop).withColumn(
        "size", lit(len(gap_counts) - 1)
    )
    gaps = (
        state.filter(~col("is_piece") & (col("size") >= min_size))
        .select("id", "size")
        .unionByName(new_gaps)
    )
    extra_slots = greatest(
        least(floor(col("size") / max_size), lit(max_slots)) - 1, lit(0)
    )
    slots = gaps.withColumn("slot", explode(sequence(lit(0), extra_slots))).select(
        "id",
        when(col("slot") == 0, col("size") - extra_slots * max_size)
        .otherwise(max_size)
        .alias("size"),
        lit(False).alias("is_piece"),
        "slot",
        col("size").alias("room"),
    )
    combined = slots.unionByName(
        state.filter("is_piece").select("id", "size", "is_piece"),
        allowMissingColumns=True,
    )
    sort_keys = [desc("size"), "is_piece", desc("room"), "id", "slot"]
    sorted_df = combined.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(sorted_df.withColumn("position", monotonically_increasing_id()))


def _assign_gaps(df: DataFrame) -> DataFrame:
    """Add each row's assigned ``gap`` (id, room), or null for a piece deferred to a later superstep."""
    df = df.withColumn("part", shiftright("position", _ROW_BITS))
    run_keys = ["part", "size", "is_piece"]
    # The rows are range-partitioned, so there are at most two runs per size plus one per partition.
    run_stats = df.groupBy(*run_keys).agg(
        F.min("position").alias("first"), F.count("*").alias("rows")
    )
    runs = run_stats.toArrow().sort_by("first")
    deltas = np.where(runs["is_piece"].to_numpy(), -1, 1) * runs["rows"].to_numpy()
    starts = df.sparkSession.createDataFrame(
        runs.append_column("below", pa.array(np.cumsum(deltas) - deltas))
    )

    rank = col("position") - col("first")
    stack_depth = when(col("is_piece"), col("below") - rank).otherwise(
        col("below") + rank + 1
    )
    gap = struct("id", "room")
    prev_gap = lag(gap).over(Window.partitionBy(stack_depth).orderBy("position"))
    return df.join(broadcast(starts), run_keys).withColumn(
        "gap", when(col("is_piece"), prev_gap).otherwise(gap)
    )


def _place_pieces(assigned: DataFrame, capacity: int) -> DataFrame:
    """Return placed pieces with their ``offset``, plus pending pieces and remaining gaps with a null ``offset``."""
    is_piece = col("is_piece")
    sequence_id = col("gap.id")
    window = Window.partitionBy(
        sequence_id, when(sequence_id.isNull(), col("id"))
    ).orderBy(~is_piece, "position")
    n_used = F.sum(when(is_piece, col("size")).otherwise(0)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = assigned.filter(is_piece | (col("slot") == 0)).withColumn(
        "left", col("gap.room") - n_used
    )
    return rows.select(
        "id",
        when(is_piece, col("size")).otherwise(col("left")).alias("size"),
        "is_piece",
        sequence_id.alias("sequence_id"),
        when(is_piece, capacity - col("left") - col("size")).alias("offset"),
    )
