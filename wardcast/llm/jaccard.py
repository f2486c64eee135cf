"""Exact Jaccard self-join on word shingles, using k-wise prefix filtering (pkwise; Wang et al., 2016).

Shingles are ordered by their frequency across distinct texts, rarest first, and only a prefix of each set is indexed.
A rare shingle in the prefix is a signature by itself. Frequent ones would generate too many candidates, so they are
indexed in pairs and the most frequent in triples, and the prefix is extended enough to avoid false negatives.

Sets and shingles are identified by 64-bit hashes. Exact duplicates have the same set, so they collapse into one node
in the first step.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, inline, lit, xxhash64
from pyspark.sql.types import StructType

from wardcast.llm.arrays import (
    Ragged,
    combine_hashes,
    from_binary,
    mix64,
    concat_ranges,
    runs,
)
from wardcast.llm.components import assign_component_ids
from wardcast.llm.linking import BLOCK_NODES, link_components, link_counts, link_pairs
from wardcast.llm.lookups import materialize_lookup
from wardcast.llm.words import Words, hash_shingles, count_values_per_row
from wardcast.llm.workers import prepare_workers, releasing_shuffles, split_batches
from wardcast.sources.workspace import materialize

# A token packs a shingle's level (the bit length of its frequency) above its hash bits, so tokens sort rarest first.
LEVEL_SHIFT = 57
# Minimum levels at which tokens are indexed in pairs (frequency of 32 sets) and in triples (1,024 sets).
COMBINATION_LEVELS = (6, 11)

_SHARD_POSTINGS = 1_000_000
_BLOCKS = "shard long, values binary, nodes binary"
# Hot shingles, shared by many sets in a batch, are salted across all shards to avoid skew. Their list is at most 4 MB.
_CROWD = 3
_HOT_HOLDERS = 256
_HOT_SHINGLES = 1 << 18
_MATRIX_CELLS = 1 << 22


def jaccard_components(
    documents_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_nodes: int = BLOCK_NODES,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lower-cased; a text shorter than ``shingle_words`` is one shingle.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component), ``group_key`` (a component key independent of document ids) and ``text_hash``.

    Null or empty text has no shingles, no links and a null ``group_key``. Duplicate rows are treated like any other
    exact duplicate. Rows with a null id can be linked but never supply the component id. Other columns are ignored.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row, including exact duplicates. This
    compares all pairs of distinct sets in a near-duplicate cluster, which finding the components does not require.
    """
    min_similarity = _to_fraction(threshold)
    with releasing_shuffles(documents_df.sparkSession):
        members_df, sets_df, nodes_df, signatures_df = _index(
            documents_df, shingle_words, min_similarity
        )
        roots = link_components(
            nodes_df,
            signatures_df,
            partial(_verify_jaccard_pairs, min_similarity),
            block_nodes,
        )
        components_df = assign_component_ids(sets_df, roots).withColumnRenamed(
            "root", "group_key"
        )
        if count_links:
            nodes_with_copies_df = nodes_df.join(
                sets_df.select("node", "copies"), "node"
            )
            counts_df = materialize_lookup(
                link_counts(
                    nodes_with_copies_df,
                    signatures_df,
                    partial(_verify_jaccard_pairs, min_similarity),
                    block_nodes,
                )
            ).rows
            total_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias(
                "n_links"
            )
            components_df = materialize(
                components_df.join(
                    sets_df.join(counts_df, "node", "left").select("node", total_links),
                    "node",
                )
            )
    columns = [
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
    ]
    extra_columns = (
        [coalesce("n_links", lit(0)).alias("n_links")] if count_links else []
    )
    return members_df.join(components_df, "node", "left").select(
        *columns, "group_key", "text_hash", *extra_columns
    )


def jaccard_links(
    documents_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_nodes: int = BLOCK_NODES,
) -> tuple[DataFrame, DataFrame]:
    """Return the similarity join's links and the document-to-set mapping, matching as in ``jaccard_components``.

    A link is a pair of distinct set ids with ``node`` < ``partner``. The mapping has ``doc_id``, ``node`` and
    ``n_links``, the number of other rows linked to each row, including exact duplicates. Exact duplicates are never
    expanded into pairs, but a cluster of n near-duplicates has up to n * (n - 1) / 2 links; deduplication needs only
    the components.
    """
    min_similarity = _to_fraction(threshold)
    with releasing_shuffles(documents_df.sparkSession):
        members_df, sets_df, nodes_df, signatures_df = _index(
            documents_df, shingle_words, min_similarity
        )
        links_df = materialize(
            link_pairs(
                nodes_df,
                signatures_df,
                partial(_verify_jaccard_pairs, min_similarity),
                block_nodes,
            )
        )
    neighbours_df = links_df.union(links_df.select("partner", "node")).join(
        sets_df.withColumnRenamed("node", "partner"), "partner"
    )
    linked_rows_df = neighbours_df.select("node", "copies").union(
        sets_df.select("node", col("copies") - 1)
    )
    counts_df = linked_rows_df.groupBy("node").agg(F.sum("copies").alias("n_links"))
    membership_df = members_df.join(
        materialize_lookup(counts_df.filter("n_links > 0")).rows, "node", "left"
    )
    return links_df, membership_df.select(
        "doc_id", "node", coalesce("n_links", lit(0)).alias("n_links")
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _index(
    documents_df: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the document-to-set mapping, the distinct sets, the candidate sets and the candidates' signatures."""
    if width < 1:
        raise ValueError("shingle_words must be positive")
    prepare_workers(documents_df.sparkSession)
    members_df = materialize(_assign_shingle_set_nodes(documents_df, width))
    aggregations = (
        F.max("n_shingles").alias("size"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
    )
    sets_df = materialize(
        members_df.filter("n_shingles > 0").groupBy("node").agg(*aggregations)
    )
    shared_tokens_df = _shared_tokens(documents_df, members_df, width).join(
        sets_df, "node"
    )
    nodes_df = shared_tokens_df.select(
        "node", "size", "tokens", F.size("tokens").cast("long").alias("weight")
    )
    # Only shared tokens can be in an intersection, so this filter prunes most sets.
    nodes_df = materialize(
        nodes_df.filter(
            col("weight") * threshold.denominator >= col("size") * threshold.numerator
        )
    )
    return (
        members_df,
        sets_df,
        nodes_df,
        nodes_df.mapInArrow(
            partial(_generate_signature_batches, threshold), "node long, signature long"
        ),
    )


def prefix_signatures(tokens: np.ndarray, size: int, threshold: Fraction) -> np.ndarray:
    """Compute the signatures of a set of ``size`` shingles from the sorted ``tokens`` it shares with any other set.

    Two sets are matched in the size band of the larger one. A band covers sizes from ``2 ** band`` up to twice that.
    """
    bands = range(size.bit_length() - 1, math.floor(size / threshold).bit_length())
    return np.concatenate(
        [_band_signatures(tokens, size, threshold, band) for band in bands]
    ).view(np.int64)


def _band_signatures(
    tokens: np.ndarray, size: int, threshold: Fraction, band: int
) -> np.ndarray:
    """Compute a set's prefix signatures for one size band.

    Tokens are hash-partitioned into small groups and combined only within a group, which keeps the signature count
    linear in the set size. A set that shares none of a group's k-combinations contains at most k - 1 of its tokens.
    The prefix ends once a set that shares no signature would be missing too many tokens to match.
    """
    max_missing = len(tokens) - math.ceil(threshold * max(size, 1 << band))
    if max_missing < 0:
        return np.empty(0, np.uint64)
    # Each pair group can share 1 token, and each triple group 2, without a signature match. The total is less than
    # the required overlap, so the prefix cutoff always exists.
    n_groups = math.floor(threshold * (1 << band) / 4)
    # Cap the arity at low thresholds, where long prefixes would produce too many combinations.
    max_arity = math.ceil(3 * threshold) if n_groups else 1
    arity = np.minimum(
        1 + np.searchsorted(COMBINATION_LEVELS, tokens >> LEVEL_SHIFT, side="right"),
        max_arity,
    )
    group_ids = tokens % max(n_groups, 1) * 4 + arity
    order = np.argsort(group_ids, kind="stable")
    cutoffs = np.sort(
        order[concat_ranges(1, runs(group_ids[order]).lengths) >= arity[order]]
    )
    prefix = order[order <= cutoffs[max_missing]]

    groups = runs(group_ids[prefix])
    hashes = mix64(tokens[prefix].view(np.uint64))
    group_ends = groups.offsets[1:][groups.rows]
    last_index = np.arange(len(prefix))
    sums = hashes + band
    remaining = arity[prefix] - 1
    signatures = [sums[remaining == 0]]
    while remaining.any():
        n_choices = (group_ends[last_index] - last_index - 1) * (remaining > 0)
        last_index = concat_ranges(last_index + 1, n_choices)
        sums = np.repeat(sums, n_choices) + hashes[last_index]
        remaining = np.repeat(remaining, n_choices) - 1
        signatures.append(sums[remaining == 0])
    return np.concatenate(signatures)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[Ragged, np.ndarray]:
    sets, _ = count_values_per_row(hash_shingles(Words.split(texts).hashes(), width))
    return sets, sets.reduce(mix64(sets.values))


def _assign_shingle_set_nodes(documents_df: DataFrame, width: int) -> DataFrame:
    """Assign each row the ``node`` id of its shingle set.

    The first row of each batch also lists the batch's frequent shingles and their counts in ``crowded``.
    """

    def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets, nodes = _shingle_sets(batch["text"], width)
            unique_hashes, counts = np.unique(sets.values, return_counts=True)
            frequent_arrays = [
                unique_hashes[counts >= _CROWD].view(np.int64),
                counts[counts >= _CROWD],
            ]
            frequent_shingles = pa.StructArray.from_arrays(
                frequent_arrays, names=["shingle", "holders"]
            )
            offsets = np.append(0, np.full(len(sets), len(frequent_shingles)))
            columns = [
                nodes.view(np.int64),
                sets.lengths,
                Ragged(frequent_shingles, offsets).to_lists(),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], *columns], names=schema.names
            )

    input_df = documents_df.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    )
    extra_fields = StructType.fromDDL(
        "node long, n_shingles long, crowded array<struct<shingle: long, holders: long>>"
    )
    schema = StructType([*input_df.schema[:2], *extra_fields])
    return input_df.mapInArrow(assign_nodes, schema)


class _FrequentShingles:
    """The most frequent shingles with approximate document frequencies. The selection does not affect the links."""

    def __init__(self, members_df: DataFrame):
        by_shingle = members_df.select(inline("crowded")).groupBy("shingle")
        counts_df = by_shingle.agg(F.sum("holders").alias("holders")).filter(
            col("holders") >= _HOT_HOLDERS
        )
        top_shingles = (
            counts_df.orderBy(desc("holders"), "shingle").limit(_HOT_SHINGLES).toArrow()
        )
        hashes = top_shingles["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._holders = top_shingles["holders"].to_numpy()[order]

    def holders(self, hashes: np.ndarray) -> np.ndarray:
        """Return each shingle's approximate document frequency, or zero if it is not a hot shingle."""
        if not len(self._hashes):
            return np.zeros(len(hashes), np.int64)
        indices = np.searchsorted(self._hashes[:-1], hashes)
        return self._holders[indices] * (self._hashes[indices] == hashes)


def _shared_tokens(
    documents_df: DataFrame, members_df: DataFrame, width: int
) -> DataFrame:
    """Return each ``node`` with the sorted ``tokens`` it shares with other sets, using corpus-wide frequencies."""
    n_shards = (
        members_df.agg(F.sum("n_shingles")).first()[0] or 0
    ) // _SHARD_POSTINGS + 1
    hot_shingles = documents_df.sparkSession.sparkContext.broadcast(
        _FrequentShingles(members_df)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets, nodes = _shingle_sets(batch["text"], width)
            nodes, first_indices = np.unique(nodes, return_index=True)
            hashes = sets.values[
                concat_ranges(sets.offsets[first_indices], sets.lengths[first_indices])
            ]
            posting_nodes = np.repeat(nodes, sets.lengths[first_indices])
            shard_keys = np.where(
                hot_shingles.value.holders(hashes) > 0,
                combine_hashes(hashes, posting_nodes),
                hashes,
            )
            yield _pack_postings(shard_keys % n_shards, hashes, posting_nodes)

    def encode_tokens(postings: pa.Table) -> pa.Table:
        hashes, nodes = (
            from_binary(postings[name], np.uint64) for name in ("values", "nodes")
        )
        # This pre-filter only makes the sort cheaper. Frequencies are recomputed after deduplicating the postings.
        is_shared = _estimate_frequencies(hashes, hot_shingles.value) > 1
        order = np.flatnonzero(is_shared)[
            np.lexsort((hashes[is_shared], nodes[is_shared]))
        ]
        order = order[runs(nodes[order], hashes[order]).offsets[:-1]]
        frequencies = _estimate_frequencies(hashes[order], hot_shingles.value)
        order = order[frequencies > 1]
        levels = np.frexp(frequencies[frequencies > 1])[1].astype(np.uint64)
        tokens = levels << LEVEL_SHIFT | hashes[order] >> 64 - LEVEL_SHIFT
        return pa.table(_pack_postings(nodes[order] % n_shards, tokens, nodes[order]))

    def group_tokens_by_node(postings: pa.Table) -> pa.Table:
        tokens, nodes = (
            from_binary(postings[name], np.int64) for name in ("values", "nodes")
        )
        order = np.lexsort((tokens, nodes))
        offsets = runs(nodes[order]).offsets
        return pa.table(
            {
                "node": nodes[order[offsets[:-1]]],
                "tokens": Ragged(tokens[order], offsets).to_lists(),
            }
        )

    by_shingle = (
        documents_df.select("text").mapInArrow(emit_postings, _BLOCKS).groupBy("shard")
    )
    by_node = by_shingle.applyInArrow(encode_tokens, _BLOCKS).groupBy("shard")
    return by_node.applyInArrow(group_tokens_by_node, "node long, tokens array<long>")


def _pack_postings(
    shard_ids: np.ndarray, values: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    """Pack postings for the shuffle, one row per shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    offsets = runs(shard_ids[order]).offsets
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]].view(np.int64),
            "values": Ragged(values[order], offsets).to_binary(),
            "nodes": Ragged(nodes[order], offsets).to_binary(),
        }
    )


def _estimate_frequencies(
    hashes: np.ndarray, hot_shingles: _FrequentShingles
) -> np.ndarray:
    unique_hashes, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    estimates = hot_shingles.holders(unique_hashes)
    return np.where(estimates > 0, estimates, counts)[inverse]


def _generate_signature_batches(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for batch in pa.Table.from_batches([input_batch]).to_batches(max_chunksize=512):
            tokens, sizes = Ragged.of_lists(batch["tokens"]), batch["size"].to_pylist()
            signatures = [
                prefix_signatures(tokens[row], size, threshold)
                for row, size in enumerate(sizes)
            ]
            nodes = np.repeat(batch["node"].to_numpy(), list(map(len, signatures)))
            yield pa.record_batch(
                {"node": nodes, "signature": np.concatenate(signatures)}
            )


def _verify_jaccard_pairs(threshold: Fraction, tile: pa.Table) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets in a tile that meet the Jaccard threshold.

    Intersection sizes are computed by multiplying the set-by-token incidence matrix by its transpose, in chunks.
    """
    tokens = Ragged.of_lists(tile["tokens"].combine_chunks())
    sizes = tile["size"].to_numpy()
    order = np.argsort(tokens.values)
    counts = runs(tokens.values[order]).lengths
    columns = Ragged.of_lengths(
        tokens.rows[order[np.repeat(counts > 1, counts)]], counts[counts > 1]
    )
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = _MATRIX_CELLS // len(sizes)
    for start in range(0, len(columns), chunk_size):
        end = min(start + chunk_size, len(columns))
        cells = slice(columns.offsets[start], columns.offsets[end])
        matrix = np.zeros((len(sizes), end - start), np.float32)
        matrix[columns.values[cells], columns.rows[cells] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
