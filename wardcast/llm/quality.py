"""Document quality classifier: a factorisation machine over hashed words, structural features and metadata.

Low-rank interactions let the effect of one feature depend on another: repeated words are normal in a long text but
indicate low quality in a short one. Scoring is a single pass with no shuffle, and the model has a fixed size under 1 MB.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, avg, broadcast, lit, pmod, xxhash64

from wardcast.llm.arrays import Ragged, mix64, runs
from wardcast.llm.factorization import FactorizationMachine, SparseRows
from wardcast.llm.words import (
    Words,
    build_byte_mask,
    hash_shingles,
    count_values_per_row,
)
from wardcast.llm.workers import prepare_workers, slices, split_batches

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10
NUM_STRUCTURE_FEATURES = 15

_CHARACTER_CLASSES = np.stack(
    [
        build_byte_mask(ascii_lowercase.encode() + bytes(range(128, 256))),
        build_byte_mask(ascii_uppercase.encode()),
        build_byte_mask(digits.encode()),
        build_byte_mask(b".,;:?'\""),
        build_byte_mask(rb"!#$%&()*+-/<=>@[\]^_`{|}~"),
        build_byte_mask(b"\n"),
    ],
    axis=1,
)
# Each standardised feature is interpolated between its two nearest knots, so its effect can be piecewise linear.
_KNOTS = np.linspace(-4, 4, 17)
_KNOT_FEATURE_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
_WORD_PENALTY, _OTHER_PENALTY = 1e-3, 1e-4

_EXAMPLES_SCHEMA = "draw long, label int, buckets array<int>, amounts array<float>, structure array<double>, tags array<long>"


@dataclass(frozen=True)
class QualityClassifier:
    machine: FactorizationMachine
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        max_examples: int = 8000,
    ) -> "QualityClassifier":
        """Train on the full text of ``documents`` (doc_id, text) to predict ``labels`` (doc_id, quality).

        ``metadata`` lists categorical column expressions over the documents. Training uses at most ``max_examples``
        labelled documents, sampled by id hash; only their features are collected to the driver. Multiple labels for a
        document are resolved by majority vote, with ties going to 1. Rows with a null id or label are skipped, and
        duplicate rows count once. With no training examples, every text scores 0.5.
        """
        prepare_workers(documents.sparkSession)
        sample_key = xxhash64("doc_id")
        labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
        sampled_labels = (
            labels_by_doc.agg((avg("quality") >= 0.5).cast("int").alias("label"))
            .orderBy(sample_key)
            .limit(max_examples)
        )
        labelled_docs = documents.select(
            "doc_id", "text", _hash_metadata(metadata).alias("tags")
        ).join(broadcast(sampled_labels), "doc_id")
        examples = labelled_docs.withColumn(
            "draw", xxhash64("doc_id", "text", "tags")
        ).mapInArrow(_featurize_batches, _EXAMPLES_SCHEMA)
        sample = examples.distinct().orderBy("draw").limit(max_examples).toArrow()

        buckets, word_weights, structure, metadata_buckets = (
            Ragged.of_lists(column.combine_chunks()) for column in sample.columns[2:]
        )
        structure = structure.values.reshape(-1, NUM_STRUCTURE_FEATURES)
        scaling_data = (
            structure if len(structure) else np.zeros((1, NUM_STRUCTURE_FEATURES))
        )
        means = scaling_data.mean(axis=0)
        stddevs = np.maximum(scaling_data.std(axis=0), 1e-3)
        features = _rows(
            SparseRows(buckets, word_weights.values),
            (structure - means) / stddevs,
            metadata_buckets,
        )
        penalties = np.full(
            _KNOT_FEATURE_OFFSET + NUM_STRUCTURE_FEATURES * len(_KNOTS), _OTHER_PENALTY
        )
        penalties[:WORD_BUCKETS] = _WORD_PENALTY
        return cls(
            FactorizationMachine.fit(features, sample["label"].to_numpy(), penalties),
            means,
            stddevs,
        )

    def score(self, text: Column, metadata: Sequence[Column] = ()) -> Column:
        """Return the probability of high quality. Null text is scored as empty; null metadata is its own category."""
        spark = SparkSession.active()
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def score_quality(texts: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        broadcast_model.value._score(
                            texts[rows], metadata_buckets[rows]
                        )
                        for rows in slices(texts)
                    ]
                )
            )

        return score_quality(text, _hash_metadata(metadata))

    def _score(self, texts: pa.Array, metadata_buckets: pa.ListArray) -> np.ndarray:
        word_features, structure = extract_text_features(texts)
        return self.machine.probabilities(
            _rows(
                word_features,
                (structure - self.means) / self.spreads,
                Ragged.of_lists(metadata_buckets),
            )
        )


def extract_text_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return each text's L2-normalised hashed bag-of-words vector and its structural features."""
    text_bytes = Ragged.of_bytes(texts)
    words = Words.split(texts)
    hashes = words.hashes()
    n_words = np.maximum(hashes.lengths, 1)
    word_lengths = words.ends - words.starts
    buckets, counts = count_values_per_row(
        Ragged((hashes.values % WORD_BUCKETS).astype(np.int32), hashes.offsets)
    )
    char_class_counts = np.stack(
        [
            np.bincount(text_bytes[row], minlength=256) @ _CHARACTER_CLASSES
            for row in range(len(text_bytes))
        ]
    )
    statistics = [
        *np.sqrt(char_class_counts.T / np.maximum(text_bytes.lengths, 1)),
        np.log1p(hashes.lengths),
        np.log1p(hashes.reduce(word_lengths) / n_words),
        np.log1p(hashes.reduce(word_lengths, np.maximum)),
        hashes.reduce(word_lengths == 1) / n_words,
        hashes.reduce((word_lengths > 1) & (word_lengths < 5)) / n_words,
        buckets.lengths / n_words,
        buckets.reduce(counts, np.maximum) / n_words,
        _duplicate_fraction(hash_shingles(hashes, 3)),
        _duplicate_fraction(_hash_lines(words, hashes)),
    ]
    word_weights = np.sqrt(counts / n_words[buckets.rows]).astype(np.float32)
    return SparseRows(buckets, word_weights), np.stack(statistics, axis=1)


def _hash_lines(words: Words, hashes: Ragged) -> Ragged:
    """Hash the words of each line, skipping lines with no words."""
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    lines = runs(
        np.cumsum(np.bincount(line_breaks, minlength=len(words.starts) + 1))[:-1],
        hashes.rows,
    )
    return Ragged(
        lines.reduce(mix64(hashes.values)),
        np.searchsorted(lines.offsets, hashes.offsets),
    )


def _duplicate_fraction(items: Ragged) -> np.ndarray:
    return (items.lengths - count_values_per_row(items)[0].lengths) / np.maximum(
        items.lengths, 1
    )


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (
        xxhash64(lit(field_index), value.cast("string"))
        for field_index, value in enumerate(metadata)
    )
    return array(*(pmod(value, METADATA_BUCKETS) for value in hashes)).cast(
        "array<long>"
    )


def _rows(
    word_features: SparseRows, scaled_structure: np.ndarray, metadata_buckets: Ragged
) -> SparseRows:
    positions = np.interp(scaled_structure, _KNOTS, np.arange(len(_KNOTS)))
    lower_knots = np.minimum(positions.astype(np.int32), len(_KNOTS) - 2)
    lower_indices = (
        _KNOT_FEATURE_OFFSET
        + np.arange(NUM_STRUCTURE_FEATURES, dtype=np.int32) * len(_KNOTS)
        + lower_knots
    )
    knot_indices = Ragged(
        np.hstack([lower_indices, lower_indices + 1]).ravel(),
        np.arange(len(positions) + 1) * 2 * NUM_STRUCTURE_FEATURES,
    )
    return SparseRows.side_by_side(
        word_features,
        SparseRows(
            knot_indices,
            np.hstack(
                [1 - positions + lower_knots, positions - lower_knots], dtype=np.float32
            ).ravel(),
        ),
        SparseRows(
            Ragged(
                WORD_BUCKETS + metadata_buckets.values.astype(np.int32),
                metadata_buckets.offsets,
            ),
            np.ones_like(metadata_buckets.values, "f4"),
        ),
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        (buckets, word_weights), structure = extract_text_features(batch["text"])
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "buckets": buckets.to_lists(),
                "amounts": Ragged(word_weights, buckets.offsets).to_lists(),
                "structure": Ragged(
                    structure.ravel(),
                    np.arange(len(structure) + 1) * structure.shape[1],
                ).to_lists(),
                "tags": batch["tags"],
            }
        )
