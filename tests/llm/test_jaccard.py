from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_component_labels,
    random_text,
    create_df_with_conflicting_columns,
    split_words,
)
from wardcast.llm import jaccard, lookups
from wardcast.llm.components import connected_components
from wardcast.llm.jaccard import (
    LEVEL_SHIFT,
    jaccard_components,
    jaccard_links,
    prefix_signatures,
)
from wardcast.llm.linking import link_components


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1), 3
        ).split()
    return " ".join(words)


def brute_force_jaccard(texts, shingle_size, threshold_percent):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(split_words, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return (
        list(
            zip(
                range(len(shingle_sets)),
                map(len, shingle_sets),
                reference_component_labels(len(shingle_sets), edges),
                strict=True,
            )
        ),
        edges,
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_nodes", "broadcast_rows"),
    [(4, 85, 16, 10_000), (5, 80, 256, 0), (1, 50, 4, 10_000)],
)
def test_components_match_brute_force(
    spark, monkeypatch, width, percent, block_nodes, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(jaccard, "_SHARD_POSTINGS", 20_000)
    rng = Random(width)
    base_text = random_text(rng, 90)
    shared_prefix = random_text(rng, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "a b c",
        *[base_text] * 40,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(350)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(1, 30))}" for _ in range(80)
    ]
    for size in (6, 20, 33, 64, 130, 3000):
        texts.append(random_text(rng, size))
        for _ in range(6):
            texts.append(apply_random_edits(rng, texts[-1], 1 + size // 45))
    rng.shuffle(texts)
    components_df = jaccard_components(
        documents(spark, texts), width, percent / 100, block_nodes
    )
    expected, _ = brute_force_jaccard(texts, width, percent)
    assert (
        sorted(components_df.select("doc_id", "n_shingles", "component_id").collect())
        == expected
    )


def test_edges_and_degrees_match_brute_force(spark):
    rng = Random(2)
    base_text = random_text(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(150)),
    ]
    edges_df, membership_df = jaccard_links(documents(spark, texts), block_nodes=32)
    members, (_, expected_edges) = sorted(membership_df.collect()), brute_force_jaccard(
        texts, 5, 80
    )
    node_pairs = {
        tuple(sorted({members[i].node, members[j].node})) for i, j in expected_edges
    }
    assert sorted(edges_df.collect()) == sorted(
        pair for pair in node_pairs if len(pair) == 2
    )
    assert [row.n_links for row in members] == [
        sum(doc_id in edge for edge in expected_edges) for doc_id in range(len(texts))
    ]


def test_tiled_degree_counts_match_brute_force(spark):
    rng = Random(3)
    base_text = random_text(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(60)),
    ]
    components_df = jaccard_components(
        documents(spark, texts), block_nodes=2, count_links=True
    )
    component_rows, edges = brute_force_jaccard(texts, 5, 80)
    expected = [
        (*row, sum(doc_id in edge for edge in edges))
        for doc_id, row in enumerate(component_rows)
    ]
    assert (
        sorted(
            components_df.select(
                "doc_id", "n_shingles", "component_id", "n_links"
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_a_signature_when_rarest_tokens_differ(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 150), 1000, 5000] * 3:
        levels = rng.choice(rng.choice([2, 7, 12], rng.integers(1, 4)), union_size)
        tokens = np.sort(
            levels << LEVEL_SHIFT | rng.integers(0, 1 << LEVEL_SHIFT, union_size)
        )
        num_differing = int(union_size * (1 - threshold))
        left_mask = rng.random(num_differing) < rng.choice([0, 0.5, 1])
        token_sets = [
            np.concatenate([tokens[:num_differing][mask], tokens[num_differing:]])
            for mask in (left_mask, ~left_mask)
        ]
        left, right = (
            prefix_signatures(token_set, len(token_set), threshold)
            for token_set in token_sets
        )
        assert set(left) & set(right)
        assert len(left) <= 12 * union_size + 50


def test_sets_with_one_frequent_token_in_common_share_no_signature():
    tokens = 7 << LEVEL_SHIFT | np.sort(
        np.random.default_rng(1).integers(0, 1 << LEVEL_SHIFT, 201)
    )
    left, right = (np.append(tokens[0], tokens[start::2]) for start in (1, 2))
    assert not set(prefix_signatures(left, 101, Fraction(4, 5))) & set(
        prefix_signatures(right, 101, Fraction(4, 5))
    )


def test_duplicate_rows_null_ids_and_empty_tables(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "a b"),
        (7, "A B"),
        (None, None),
        (9, ""),
        (10, ""),
    ]
    actual = (
        jaccard_components(create_df_with_conflicting_columns(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (10, 10),
        (5, 5),
        (5, 5),
        (7, 5),
        (9, 9),
        (None, 5),
        (None, None),
    ]
    assert jaccard_components(documents(spark, [])).count() == 0


def test_large_component_requires_linear_number_of_comparisons(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all_pairs(tile):
        comparison_count.add(len(tile) ** 2)
        return np.ones((len(tile), len(tile)), bool)

    nodes_df = spark.range(6000).select(col("id").alias("node"), lit(1).alias("weight"))
    roots_df = link_components(
        nodes_df,
        nodes_df.select("node", lit(0).alias("signature")),
        match_all_pairs,
        block_nodes=32,
    )
    assert roots_df.groupBy("root").count().collect() == [(0, 5999)]
    assert 0 < comparison_count.value < 6000 * 32 * 5


def test_connected_components_on_path_and_random_graphs(spark):
    rng = Random(4)
    edges = [(node, node + 1) for node in range(60)] + [(70, 70)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    expected = [
        (node, root)
        for node, root in enumerate(reference_component_labels(400, edges))
        if node != root
    ]
    assert (
        sorted(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )
