import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents, create_df_with_conflicting_columns
from wardcast.llm.arrays import Ragged
from wardcast.llm.language import LanguageIdentifier
from wardcast.llm.lattice import Lattice, PieceTrie
from wardcast.llm.tokens import resolve_tokenizer_path

PIECES = [b"a", b"b", b" ", b"ab", b"ba", b" a", b"abab", b"bbb"]
WORDS = [b" ababab", b"a", b" abbbba", b"bbbbb"]
SCHEMA = "doc_id long, text string, lang string"
# Synthetic test data.
LABELED_DOCUMENTS = [
    (1, "the weather was nice and they went through the woods", "en"),
    (2, "das wetter war schön und sie gingen durch die wälder", "de"),
    (2, "das wetter war schön und sie gingen durch die wälder", "de"),
    (None, "天气很好他们穿过了树林", "zh"),
    (4, None, "fr"),
    (5, "untagged words", None),
]


def segmentations(word):
    if not word:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in segmentations(word[len(piece) :])
    ]


def fit(spark, rows, **options):
    return LanguageIdentifier.fit(
        create_df_with_conflicting_columns(spark, rows, SCHEMA),
        resolve_tokenizer_path("piece_bpe_32k.model"),
        **options,
    )


def collect_predictions(spark, model, texts):
    return [
        tuple(row[1])
        for row in sorted(
            documents(spark, texts).select("doc_id", model.predict("text")).collect()
        )
    ]


def test_lattice_sums_over_all_segmentations():
    rng = np.random.default_rng(0)
    probabilities = rng.random((len(PIECES), 2))
    word_counts = rng.integers(0, 5, (len(WORDS), 2))
    likelihoods = []
    expected_counts = np.zeros(probabilities.shape)
    for word, count in zip(WORDS, word_counts, strict=True):
        weights = [
            probabilities[piece_ids].prod(axis=0) for piece_ids in segmentations(word)
        ]
        likelihoods.append(sum(weights))
        for piece_ids, weight in zip(segmentations(word), weights, strict=True):
            np.add.at(expected_counts, piece_ids, count * weight / likelihoods[-1])
    lattice = Lattice(PieceTrie(PIECES), Ragged.of_bytes(pa.array(WORDS)))
    assert np.allclose(
        lattice.log_likelihoods(np.log(probabilities)), np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_counts(np.log(probabilities), word_counts), expected_counts
    )


def test_edge_case_texts(spark):
    model = fit(spark, LABELED_DOCUMENTS)
    assert model.languages == ("de", "en", "zh")
    lang_by_text = {
        "THEY WENT": "en",
        "SCHÖN, und die?": "de",
        "树林" * 20_000: "zh",
        "the woods " * 300 + "und die wälder " * 30_000: "de",
    }
    predictions = collect_predictions(
        spark, model, [*lang_by_text, None, "", "12 + 3", "🙂 —"]
    )
    assert [lang for lang, _ in predictions[:4]] == list(lang_by_text.values())
    assert all(0.9 < score <= 1 for _, score in predictions[:4])
    assert predictions[4:] == [("und", 0)] * 4
    # Deliberately corrupted: the last byte is not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        model.predict(lit(b"the woods \xff").cast("string"))
    )
    assert invalid_utf8_df.first()[0].lang == "en"


def test_breaks_language_ties_alphabetically(spark):
    model = fit(spark, [(1, "same words", "xx"), (2, "same words", "aa")], iterations=1)
    assert collect_predictions(spark, model, ["same"]) == [("aa", pytest.approx(0.5))]


def test_duplicates_affect_priors_but_not_training_sample(spark):
    # Synthetic test data.
    rows = [(i, f"the w{'o' * i}ds", "en") for i in range(1, 21)] + [
        (0, "die wälder", "de")
    ]
    baseline_model, duplicates_model = (
        fit(
            spark, rows + rows[:1] * num_duplicates, texts_per_language=10, iterations=1
        )
        for num_duplicates in (0, 5000)
    )
    assert duplicates_model.languages == baseline_model.languages == ("de", "en")
    assert np.allclose(duplicates_model.weights, baseline_model.weights)
    assert np.allclose(duplicates_model.log_priors, np.log([1, 5020]))


def test_empty_tables(spark):
    model = fit(spark, [])
    assert collect_predictions(spark, model, ["some text"]) == [("und", 0)]
    assert collect_predictions(spark, model, []) == []
