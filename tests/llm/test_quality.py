from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    create_df_with_conflicting_columns,
)
from wardcast.llm.arrays import Ragged
from wardcast.llm.factorization import FactorizationMachine, SparseRows
from wardcast.llm.quality import QualityClassifier

LABELS_SCHEMA = "doc_id long, quality int"


def to_sparse_rows(dense):
    return SparseRows(
        Ragged.of_lengths(np.nonzero(dense)[1], np.count_nonzero(dense, axis=1)),
        dense[dense != 0],
    )


def collect_scores(model, docs_df, metadata=()):
    return [
        row[1]
        for row in sorted(
            docs_df.select("doc_id", model.score(col("text"), metadata)).collect()
        )
    ]


@pytest.fixture
def machine():
    rng = np.random.default_rng(0)
    dense = (
        rng.normal(size=(5, 6))
        * (rng.random((5, 6)) < 0.6)
        * (np.arange(5) != 2)[:, None]
    )
    return FactorizationMachine(0.3, rng.normal(0, 0.5, (4, 6))), dense


def test_probabilities_match_explicit_pairwise_interactions(machine):
    model, dense = machine
    linear_weights = model.weights[0]
    factors = model.weights[1:].T
    interactions = [
        sum(
            factors[i] @ factors[j] * row[i] * row[j]
            for i, j in combinations(range(6), 2)
        )
        for row in dense
    ]
    assert np.allclose(
        model.probabilities(to_sparse_rows(dense)),
        1 / (1 + np.exp(-(0.3 + dense @ linear_weights + interactions))),
    )


def test_gradient_matches_finite_difference(machine):
    model, dense = machine
    labels = np.array([0, 1, 1, 0, 1])
    direction = np.random.default_rng(1).normal(size=model.weights.shape)

    def compute_loss(step):
        probabilities = FactorizationMachine(
            model.bias, model.weights + step * direction
        ).probabilities(to_sparse_rows(dense))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    finite_difference = (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6
    assert (
        model.gradient(to_sparse_rows(dense), labels) * direction
    ).sum() == pytest.approx(finite_difference, rel=1e-5)


def test_learns_xor_interaction_between_metadata_and_text(spark):
    rng = Random(9)
    cases = [(doc_id, doc_id % 2, doc_id // 2 % 2) for doc_id in range(240)]
    docs = [
        (doc_id, random_text(rng, 30).replace("w", "W!" if is_upper else "w"), kind)
        for doc_id, is_upper, kind in cases
    ]
    docs = create_df_with_conflicting_columns(
        spark, docs, "doc_id long, text string, kind int"
    )
    metadata = [col("kind")]
    labels_df = create_df_with_conflicting_columns(
        spark,
        [(doc_id, is_upper ^ kind) for doc_id, is_upper, kind in cases[:200]],
        LABELS_SCHEMA,
    )
    scores = collect_scores(
        QualityClassifier.fit(docs, labels_df, metadata), docs, metadata
    )
    assert [round(score) for score in scores[200:]] == [
        is_upper ^ kind for _, is_upper, kind in cases[200:]
    ]


def test_edge_case_texts_and_labels(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(Random(10), 200_000)]
    docs_df = documents(spark, texts)
    labels = [(0, 0), (3, None), (None, 1), (7, 1), (7, 1), (7, 0), (99, 1)]
    scores = collect_scores(
        QualityClassifier.fit(
            docs_df.union(docs_df),
            create_df_with_conflicting_columns(spark, labels, LABELS_SCHEMA),
        ),
        docs_df,
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.5 < scores[7]


def test_empty_tables(spark):
    model = QualityClassifier.fit(
        documents(spark, []),
        create_df_with_conflicting_columns(spark, [], LABELS_SCHEMA),
    )
    assert collect_scores(model, documents(spark, ["any text", None])) == [0.5, 0.5]
    assert collect_scores(model, documents(spark, [])) == []
