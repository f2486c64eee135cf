"""Exact clustering of similar nodes, assuming that any two similar nodes share at least one signature.

Enumerating all pairs that share a signature would be quadratic in the size of a near-duplicate cluster. Instead, nodes
are verified in tiles of bounded size, and each tile emits only a spanning forest of its links:

1. Each node is assigned to the pool of the lowest node it shares a signature with, and is verified within two random
   blocks of that pool. The blocks overlap, so this connects a near-duplicate cluster in linear work.
2. Signatures whose nodes are now all in one component are skipped. For the rest, each pair of pools sharing a signature
   is verified block against block. A large component forms its own pool, which is not compared with itself again.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardcast.llm.arrays import Ragged
from wardcast.llm.components import connected_components
from wardcast.llm.lookups import materialize_lookup
from wardcast.sources.workspace import materialize

# Maps the rows of a tile to their symmetric adjacency matrix.
Verifier = Callable[[pa.Table], np.ndarray]

BLOCK_NODES = 256
_BLOCK_WEIGHT = 500_000


def link_components(
    nodes: DataFrame,
    signatures: DataFrame,
    verify: Verifier,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``node`` and ``root`` for every node linked, directly or transitively, to a lower node.

    ``nodes`` has a unique ``node``, a ``weight`` (the number of values in the row) and the columns ``verify`` reads.
    ``signatures`` has ``node`` and ``signature``. A block holds about ``block_nodes`` nodes, fewer if weights are high.
    """
    shared_signatures, candidates = _build_candidate_pools(nodes, signatures)
    tile_ids = array_distinct(
        array(*(xxhash64("pool", _block(seed)) for seed in range(2)))
    )
    tiles = _with_block_count(candidates, block_nodes).withColumn(
        "tile", explode(tile_ids)
    )
    roots = connected_components(_spanning_forests(tiles, "node", verify))

    labelled = shared_signatures.join(roots, "node", "left").select(
        "signature", "node", coalesce("root", "node").alias("root")
    )
    spans_components = (F.min("root") < F.max("root")).alias("is_divided")
    cross_component = materialize_lookup(
        labelled.groupBy("signature").agg(spans_components).filter("is_divided")
    )
    if not cross_component.size:
        return roots
    unresolved = materialize(
        labelled.join(cross_component.rows, "signature", "left_semi")
    )
    tiles = _build_cross_component_tiles(candidates, unresolved, block_nodes)
    return connected_components(roots.union(_spanning_forests(tiles, "root", verify)))


def link_pairs(
    nodes: DataFrame,
    signatures: DataFrame,
    verify: Verifier,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each link once, with ``node`` < ``partner``. Quadratic in cluster size, unlike ``link_components``."""

    def find_links(tile: pa.Table) -> pa.Table:
        node_ids = tile["node"].to_numpy()
        lower, higher = np.nonzero(verify(tile) & (node_ids[:, None] < node_ids))
        return pa.table({"node": node_ids[lower], "partner": node_ids[higher]})

    shared_signatures, candidates = _build_candidate_pools(nodes, signatures)
    tiles = _build_cross_component_tiles(
        candidates, shared_signatures.withColumn("root", col("node")), block_nodes
    )
    return (
        tiles.groupBy("tile")
        .applyInArrow(find_links, "node long, partner long")
        .distinct()
    )


def link_counts(
    nodes: DataFrame,
    signatures: DataFrame,
    verify: Verifier,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each linked ``node`` with ``n_links``, the sum of ``copies`` over its neighbours.

    Each pair is counted in at most one tile, and tiles emit only sums, so pairs are never materialized. All pairs in a
    cluster are still compared, which is quadratic in its size. Each block is shuffled to its tiles as a single row.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        blocks = tile["members"].combine_chunks()
        rows = pa.Table.from_struct_array(blocks.flatten())
        first_block_size = len(blocks[0])
        # Count links within a block only in its own tile, not in the tiles it shares with another block.
        side = (
            np.arange(len(rows))
            if tile["is_own"][0].as_py()
            else np.arange(len(rows)) < first_block_size
        )
        sums = (verify(rows) & (side[:, None] != side)) @ rows["copies"].to_numpy()
        counts = pa.StructArray.from_arrays(
            [rows["node"].to_numpy(), sums], names=["node", "n_links"]
        )
        offsets = np.append(0, np.cumsum(blocks.value_lengths().to_numpy()))
        return pa.table(
            {"home": tile["home"], "counts": Ragged(counts, offsets).to_lists()}
        )

    def sum_counts(block: pa.Table) -> pa.Table:
        counts = pa.Table.from_struct_array(block["counts"].combine_chunks().flatten())
        sums = counts.group_by("node", use_threads=False).aggregate(
            [("n_links", "sum")]
        )
        return pa.table({"node": sums["node"], "n_links": sums["n_links_sum"]})

    shared_signatures, candidates = _build_candidate_pools(nodes, signatures)
    members, tile_blocks = _assign_blocks_and_tiles(
        candidates, shared_signatures.withColumn("root", col("node")), block_nodes
    )
    packed = members.groupBy("pool", "block").agg(
        F.min("node").alias("home"),
        collect_list(struct(*nodes.columns)).alias("members"),
    )
    tiles = (
        packed.join(tile_blocks, ["pool", "block"])
        .select("tile", "is_own", "home", "members")
        .groupBy("tile")
    )
    partial_counts = tiles.applyInArrow(
        count_links, "home long, counts array<struct<node: long, n_links: long>>"
    )
    return (
        partial_counts.groupBy("home")
        .applyInArrow(sum_counts, "node long, n_links long")
        .filter("n_links > 0")
    )


def _build_candidate_pools(
    nodes: DataFrame, signatures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the signatures shared by multiple nodes, and those nodes with their assigned ``pool``."""
    signatures = materialize(signatures)
    buckets = signatures.groupBy("signature").agg(
        F.min("node").alias("hub"), F.max("node").alias("highest")
    )
    hubs = materialize_lookup(
        buckets.filter(col("hub") < col("highest")).drop("highest")
    )
    shared_signatures = materialize(signatures.join(hubs.rows, "signature"))
    return shared_signatures, materialize(
        nodes.join(
            shared_signatures.groupBy("node").agg(F.min("hub").alias("pool")), "node"
        )
    )


def _block(seed: int) -> Column:
    return pmod(xxhash64("node", lit(seed)), col("blocks"))


def _with_block_count(nodes: DataFrame, block_nodes: int) -> DataFrame:
    n_blocks = greatest(count("*") / block_nodes, F.sum("weight") / _BLOCK_WEIGHT)
    return nodes.join(
        materialize_lookup(
            nodes.groupBy("pool").agg(ceil(n_blocks).alias("blocks"))
        ).rows,
        "pool",
    )


def _build_cross_component_tiles(
    candidates: DataFrame, unresolved: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign nodes to tiles so that any two in different components with a common signature share a ``tile``."""
    members, tile_blocks = _assign_blocks_and_tiles(candidates, unresolved, block_nodes)
    return members.join(tile_blocks, ["pool", "block"]).drop(
        "pool", "block", "blocks", "is_own"
    )


def _assign_blocks_and_tiles(
    candidates: DataFrame, unresolved: DataFrame, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each node with its ``pool`` and ``block``, and each ``tile`` with its two blocks (one if ``is_own``)."""
    # Merge pools that share a signature first, to avoid replicating a large component to many small pools.
    min_pools = (
        unresolved.join(candidates, "node")
        .groupBy("signature")
        .agg(F.min("pool").alias("pool"))
    )
    merged = unresolved.join(materialize_lookup(min_pools).rows, "signature").groupBy(
        "node", "root"
    )
    labels = materialize(merged.agg(F.min("pool").alias("pool")))
    size_flags = labels.groupBy("root").agg(
        (count("*") > 1 + block_nodes // 4).alias("connected")
    )
    pool = struct(
        when(col("connected"), col("root")).otherwise(col("pool")).alias("id"),
        "connected",
    )
    pooled = labels.join(materialize_lookup(size_flags).rows, "root").select(
        "node", "root", pool.alias("pool")
    )
    members = materialize(
        _with_block_count(
            materialize(candidates.drop("pool").join(pooled, "node")), block_nodes
        )
    )

    pools = (
        unresolved.join(members, "node")
        .select("signature", struct("pool", "blocks").alias("a"))
        .distinct()
    )
    in_order = (col("a") < col("b")) | (
        (col("a") == col("b")) & ~col("a.pool.connected")
    )
    pairs = (
        pools.join(pools.withColumnRenamed("a", "b"), "signature")
        .filter(in_order)
        .select("a", "b")
        .distinct()
    )
    for side in "ab":
        pairs = pairs.withColumn(
            "block", explode(sequence(lit(0), col(f"{side}.blocks") - 1))
        )
        pairs = pairs.withColumn(side, struct(f"{side}.pool", "block"))
    tile_blocks = pairs.filter(col("a") <= col("b")).select(
        xxhash64("a", "b").alias("tile"),
        (col("a") == col("b")).alias("is_own"),
        inline(array_distinct(array("a", "b"))),
    )
    return members.withColumn("block", _block(0)), tile_blocks


def _spanning_forests(tiles: DataFrame, label_col: str, verify: Verifier) -> DataFrame:
    """Return each tile's spanning forest as edges between ``label_col`` values, omitting links within one label."""

    def build_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(label_col)
        labels = tile[label_col].to_numpy()
        edges = np.stack([labels, labels[_label_components(verify(tile))]])
        return pa.table(
            list(np.unique(edges[:, edges[0] != edges[1]], axis=1)),
            names=["node", "root"],
        )

    return tiles.groupBy("tile").applyInArrow(build_forest, "node long, root long")


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
