import math
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_component_labels,
    random_text,
    create_df_with_conflicting_columns,
)
from wardcast.llm.simhash import (
    hamming_components,
    hamming_links,
    hamming_similarity,
    simhash,
    table_masks,
)
from wardcast.llm.words import Words, hash_shingles


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprints(spark, texts):
    return [
        row[1]
        for row in sorted(
            documents(spark, texts).select("doc_id", simhash(col("text"))).collect()
        )
    ]


def test_simhash_bits_match_weighted_term_votes(spark):
    rng = Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, size, 3) for size in (4, 5, 6, 300, 30_000)),
    ]
    for text, actual in zip(texts, fingerprints(spark, texts), strict=True):
        term_counts = Counter(
            hash_shingles(
                Words.split(pa.array([text], pa.string())).hashes(), 5
            ).values.tolist()
        )
        weights = {
            term: round(256 * (1 + math.log(count)))
            for term, count in term_counts.items()
        }
        votes = [
            sum(
                weight if term >> bit & 1 else -weight
                for term, weight in weights.items()
            )
            for bit in range(64)
        ]
        assert actual == signed(
            sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)
        )


def test_similarity_decreases_as_more_text_changes(spark):
    rng = Random(6)
    first, second, other = (random_text(rng, 2000) for _ in range(3))
    texts = [
        f"{first} {second}",
        f"{first}\n{second}".upper(),
        f"{first} x {second}",
        f"{first} {other}",
        other,
    ]
    original, *variants = fingerprints(spark, texts)
    same, near, half, unrelated = (
        spark.range(1)
        .select(*(hamming_similarity(lit(original), lit(x)) for x in variants))
        .first()
    )
    assert same == 1 and near > 0.9 > half > unrelated


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (6, 7), (0, 1)])
def test_hamming_links_and_components_match_brute_force(spark, radius, blocks):
    rng = Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(0, radius + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(values), 2)
        if (a ^ b).bit_count() <= radius
    ]
    rows = [*enumerate(map(signed, values)), (900, None), (None, 0), (0, 0)]
    rows = create_df_with_conflicting_columns(
        spark, rows, "doc_id long, fingerprint long"
    )
    expected_pairs = {
        tuple(sorted((signed(values[i]), signed(values[j]))))
        for i, j in edges
        if values[i] != values[j]
    }
    assert sorted(
        hamming_links(rows, radius, blocks, block_nodes=8).collect()
    ) == sorted(expected_pairs)
    components_df = hamming_components(rows, radius, blocks, block_nodes=8)
    assert dict(components_df.collect()) == dict(
        zip(
            map(signed, values),
            reference_component_labels(len(values), edges),
            strict=True,
        )
    )


def test_handles_empty_input_and_rejects_too_few_blocks(spark):
    assert (
        hamming_components(
            documents(spark, []).withColumn("fingerprint", simhash(col("text")))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="more than the radius"):
        table_masks(3, 3)
