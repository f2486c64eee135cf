import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df_with_conflicting_columns,
    split_words,
)
from wardcast.llm.hash_tables import BLOCK_SCHEMA, HashTable
from wardcast.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)


class ReferenceKneserNeyModel:
    def __init__(self, texts, order):
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for _ in range(order):
            counts_of_counts = Counter(counts.values())
            discounts = estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            )
            context_totals = Counter()
            backoff_mass = Counter()
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, context_totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [" start"] * (self.order - 1) + split_words(text) + [" end"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        estimate = 1 / (len(self.levels[0][0]) + 1)
        for length, (counts, discounts, context_totals, backoff_mass) in enumerate(
            self.levels, 1
        ):
            count = counts[ngram[-length:]]
            context = ngram[-length:-1]
            if context_totals[context]:
                estimate = (
                    count - discounts[min(count, 3)] + backoff_mass[context] * estimate
                ) / context_totals[context]
        return estimate


def zipf_texts(num_texts):
    rng = Random(3)
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(0, 60)))
        for _ in range(num_texts)
    ]


@pytest.mark.parametrize(
    ("order", "shard_text_bytes"), [(2, 1 << 20), (3, 20_000), (4, 60_000)]
)
def test_scores_match_reference_model(spark, order, shard_text_bytes):
    texts = zipf_texts(400)
    train_texts = [*texts[:300], *texts[:5], *EDGE_CASE_TEXTS]
    eval_texts = [*texts, *EDGE_CASE_TEXTS, "never seen words", " ".join(texts) * 3]
    model = KneserNeyModel.fit(
        documents(spark, train_texts), order, shard_text_bytes=shard_text_bytes
    )
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert model.levels[-1].discounts == reference.levels[-1][1] != FALLBACK_DISCOUNTS
    train_token_counts = Counter(
        ngram[-1] for text in train_texts for ngram in reference.ngrams(text)
    )
    for row, text in zip(
        sorted(model.score(documents(spark, eval_texts)).collect()),
        eval_texts,
        strict=True,
    ):
        ngrams = reference.ngrams(text)
        assert row.score == pytest.approx(
            sum(math.log10(reference.probability(ngram)) for ngram in ngrams), rel=1e-6
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(ngrams)))
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(ngram[-1] in train_token_counts for ngram in ngrams),
        )
        assert row.train_tokens == train_token_counts.total()


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(zipf_texts(100), 3)
    outcomes = [word for (word,) in model.levels[0][0]] + ["unseen"]
    for context in [("w1", "w1"), (" start", " start"), ("w2", "unseen")]:
        assert sum(
            model.probability((*context, word)) for word in outcomes
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0, 0.5, 1.4, 2))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(10, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_empty_tables_and_null_ids(spark):
    model = KneserNeyModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert (
        model.score(
            create_df_with_conflicting_columns(spark, [(None, "a b")] * 2)
        ).collect()
        == [(None, 3, 0, 0, 0.0, 0.0, 1.0)] * 2
    )


def test_hash_table_lookup_handles_bucket_collisions(spark, tmp_path):
    keys = np.random.default_rng(0).integers(0, 1 << 52, 6000, np.uint64) * 2
    table = HashTable(str(tmp_path), shard_bits=2, width=1)
    block_rows = table.blocks(keys[:3000], np.arange(1.0, 3001)[:, None]).to_pylist()
    totals = table.write(
        spark.createDataFrame(block_rows * 2, BLOCK_SCHEMA),
        lambda sums: (sums, [len(sums)]),
    )
    assert totals.tolist() == [3000]
    assert table.reader()(keys)[:, 0].tolist() == [*range(2, 6001, 2), *[0] * 3000]
    assert not table.reader()(~keys).any()
