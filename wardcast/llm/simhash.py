"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007)."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    explode,
    lit,
    xxhash64,
)

from wardcast.llm.arrays import Ragged
from wardcast.llm.components import assign_component_ids
from wardcast.llm.linking import BLOCK_NODES, link_components, link_pairs
from wardcast.llm.words import Words, hash_shingles, count_values_per_row
from wardcast.llm.workers import prepare_workers, releasing_shuffles, slices
from wardcast.sources.workspace import materialize

BITS = 64

# Lookup table mapping each byte value to +1 for set bits and -1 for unset bits.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
_WEIGHT_SCALE = 256


def simhash(text: Column, shingle_words: int = 5) -> Column:
    """Return the 64-bit SimHash of the full text, or 0 if the text is null or has no words.

    Terms are the distinct word shingles after ASCII lowercasing, weighted by 1 + ln(term frequency). Each term adds its
    weight to the bits set in its hash and subtracts it from the rest; a bit that sums to zero is 0. Weights are scaled
    and rounded to integers, so sums are exact and fingerprints do not depend on batching.
    """
    prepare_workers(SparkSession.active())

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_simhashes(texts[rows], shingle_words)
                    for rows in slices(texts)
                ]
            )
        )

    return fingerprint(text)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical fingerprints and about 0.5 for unrelated texts."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def weighted_vote(terms: Ragged, weights: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a fingerprint per row of term hashes. ``weights`` holds the term weights for each of its eight bytes.

    Weights are first aggregated by the value of each hash byte, then expanded to that byte's eight bits.
    """
    bin_offsets = 256 * terms.rows
    votes = [
        np.bincount(bin_offsets + byte, weight, 256 * len(terms)).reshape(-1, 256)
        @ _SIGNS
        for byte, weight in zip(
            terms.values.astype(">u8").view(np.uint8).reshape(-1, 8).T,
            weights,
            strict=True,
        )
    ]
    return (
        np.packbits(np.hstack(votes) > 0, axis=1).view(">i8").ravel().astype(np.int64)
    )


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return one signed bitmask per LSH table, selecting the bits that its permutation uses as the sort key prefix.

    Fingerprints within Hamming distance ``radius`` differ in at most that many blocks, so they match under some mask.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"blocks must be more than the radius and at most {BITS}")
    block_masks = [
        (1 << BITS * (block + 1) // blocks) - (1 << BITS * block // blocks)
        for block in range(blocks)
    ]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_masks, blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def hamming_components(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster rows (doc_id, fingerprint) linked by a Hamming distance of at most ``radius``, with no false negatives.

    Returns each distinct ``fingerprint`` with ``component_id``, the smallest id in its connected component. Null
    fingerprints are dropped, null ids are never chosen as component ids, and other columns are ignored. Increasing
    ``blocks`` gives more tables with longer keys and fewer chance collisions; the default gives 20 tables with keys of
    about 32 bits.
    """
    with releasing_shuffles(fingerprints.sparkSession):
        nodes, signatures = _build_lsh_tables(fingerprints, radius, blocks)
        roots = link_components(
            nodes, signatures, partial(_within_hamming_radius, radius), block_nodes
        )
        return assign_component_ids(nodes, roots).select(
            col("node").alias("fingerprint"), "component_id"
        )


def hamming_links(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return the edges of ``hamming_components``: distinct pairs with ``fingerprint`` < ``partner`` within ``radius``."""
    nodes, signatures = _build_lsh_tables(fingerprints, radius, blocks)
    return link_pairs(
        nodes, signatures, partial(_within_hamming_radius, radius), block_nodes
    ).withColumnRenamed("node", "fingerprint")


def _build_lsh_tables(
    fingerprints: DataFrame, radius: int, blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fingerprints as nodes, and their signatures in every table. The shuffle sorts the tables."""
    masks = array(*(lit(mask).cast("long") for mask in table_masks(radius, blocks)))
    prepare_workers(fingerprints.sparkSession)
    by_fingerprint = fingerprints.filter(col("fingerprint").isNotNull()).groupBy(
        col("fingerprint").alias("node")
    )
    nodes = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("first_id"), lit(1).alias("weight"))
    )
    signature = xxhash64("mask", col("node").bitwiseAND(col("mask")))
    return nodes, nodes.select("node", explode(masks).alias("mask")).select(
        "node", signature.alias("signature")
    )


def _within_hamming_radius(radius: int, tile: pa.Table) -> np.ndarray:
    fingerprints = tile["node"].to_numpy().view(np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    terms, term_counts = count_values_per_row(
        hash_shingles(Words.split(texts).hashes(), shingle_words)
    )
    return weighted_vote(
        terms, [np.rint(_WEIGHT_SCALE * (1 + np.log(term_counts)))] * 8
    )
