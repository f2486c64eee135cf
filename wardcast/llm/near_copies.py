"""Near-duplicate clustering: SimHash block tables generate candidates, whose shingles are then compared exactly.

With uniform weights, texts with a Jaccard similarity of 0.8 differ in about 10 of 64 bits, spread across the
fingerprint, so they rarely share a table key. Candidate search therefore uses dedicated fingerprints, in which each
shingle's weight is resampled per block from a heavy-tailed distribution. As in MinHash, a few shingles dominate each
block, so two texts match on all of its bits with a probability close to their similarity, regardless of their length
or where they differ.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    first,
    lit,
    posexplode,
    size,
    xxhash64,
)

from wardcast.llm.arrays import Ragged, combine_hashes, mix64
from wardcast.llm.components import assign_component_ids
from wardcast.llm.jaccard import jaccard_components
from wardcast.llm.lookups import materialize_lookup
from wardcast.llm.simhash import table_masks, weighted_vote
from wardcast.llm.words import Words, hash_shingles, count_values_per_row
from wardcast.llm.workers import (
    prepare_workers,
    releasing_shuffles,
    slices,
    with_memory_cleanup,
)
from wardcast.sources.workspace import materialize

SHINGLE_WORDS, THRESHOLD = 5, 0.8
# Each fingerprint has four tables with 48-bit keys, and gives about 80% recall for pairs at the threshold.
FINGERPRINTS, RADIUS, BLOCKS = 8, 1, 4


def find_near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) whose five-word shingles have a Jaccard similarity of at least 0.8.

    Returns each distinct text's ``text_hash`` (its ``xxhash64``) and ``component_id``, the smallest id in its connected
    component. Texts without words are excluded, and null ids are never used as component ids. There are no false
    positives. A link is missed only if one of its texts shares no key with any other text; using ``jaccard_components``
    directly avoids this at the cost of shuffling every shingle.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select("doc_id", xxhash64("text").alias("node"), "text")
    with releasing_shuffles(documents.sparkSession):
        nodes = materialize(_build_fingerprint_nodes(texts))
        candidates = texts.join(
            materialize_lookup(_filter_candidate_nodes(nodes)).rows, "node", "left_semi"
        )
        groups = jaccard_components(
            candidates.select(col("node").alias("doc_id"), "text"),
            SHINGLE_WORDS,
            THRESHOLD,
        )
        roots = (
            groups.select("doc_id", "component_id")
            .toDF("node", "root")
            .filter("root < node")
            .distinct()
        )
        return assign_component_ids(nodes, materialize_lookup(roots).rows).select(
            col("node").alias("text_hash"), "component_id"
        )


def compute_search_fingerprints(terms: Ragged) -> np.ndarray:
    """Compute a row of independent fingerprints for each row of distinct shingle hashes."""
    multipliers = (
        mix64(np.arange(1, FINGERPRINTS * BLOCKS + 1, dtype=np.uint64)).reshape(
            FINGERPRINTS, BLOCKS
        )
        | 1
    )
    fingerprints = []
    for seed, block_multipliers in enumerate(multipliers):
        byte_weights = []
        for multiplier in block_multipliers:
            # Heavy-tailed weights: the inverse eighth power of a uniform random value.
            weights = 1 / ((terms.values * multiplier).view(np.int64) + 0.5)
            for _ in range(3):
                weights *= weights
            byte_weights += [weights] * (8 // BLOCKS)
        fingerprints.append(
            weighted_vote(
                Ragged(combine_hashes(terms.values, np.uint64(seed)), terms.offsets),
                byte_weights,
            )
        )
    return np.column_stack(fingerprints)


def _build_fingerprint_nodes(texts: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text that contains words, with its ``first_id`` and ``fingerprints``."""

    @arrow_udf("array<long>")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in with_memory_cleanup(batches):
            yield pa.concat_arrays(
                [_fingerprint_lists(batch[rows]) for rows in slices(batch)]
            )

    grouped = texts.select(
        "doc_id", "node", compute_fingerprints("text").alias("fingerprints")
    ).groupBy("node")
    nodes = grouped.agg(
        F.min("doc_id").alias("first_id"), first("fingerprints").alias("fingerprints")
    )
    return nodes.filter(size("fingerprints") > 0)


def _fingerprint_lists(texts: pa.Array) -> pa.ListArray:
    terms, _ = count_values_per_row(
        hash_shingles(Words.split(texts).hashes(), SHINGLE_WORDS)
    )
    has_words = terms.lengths > 0
    return Ragged.of_lengths(
        compute_search_fingerprints(terms)[has_words].ravel(), FINGERPRINTS * has_words
    ).to_lists()


def _filter_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a table key with another node. Pairs are not enumerated, so hot keys have linear cost."""
    masks = array(*(lit(mask).cast("long") for mask in table_masks(RADIUS, BLOCKS)))
    exploded = nodes.select(
        "node", posexplode("fingerprints").alias("draw", "fingerprint")
    )
    key = xxhash64("draw", "mask", col("fingerprint").bitwiseAND(col("mask")))
    keys = exploded.withColumn("mask", explode(masks)).select("node", key.alias("key"))
    shared_keys = materialize_lookup(
        keys.groupBy("key").count().filter("count > 1").select("key")
    )
    return keys.join(shared_keys.rows, "key", "left_semi").select("node").distinct()
