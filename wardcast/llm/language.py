"""Language identification with unigram models marginalised over segmentations.

Each language is modelled as a distribution over the pieces of one fixed, public vocabulary. The forward algorithm sums
a text's likelihood over all segmentations of its words, so no language depends on a particular tokenizer's output.
The probabilities are fitted by expectation maximisation (EM) over the word counts. The vocabulary is not trained.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from wardcast.llm.arrays import Ragged, concat_ranges
from wardcast.llm.lattice import WORD_START, Lattice, PieceTrie, read_pieces
from wardcast.llm.words import WordCache, Words, build_byte_mask
from wardcast.llm.workers import (
    prepare_workers,
    slices,
    split_batches,
    with_memory_cleanup,
)
from wardcast.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Longer words are scored in chunks of this many bytes, which bounds the number of steps in the forward algorithm.
CHUNK_BYTES = 256

_LETTER_BYTES = build_byte_mask(ascii_lowercase.encode() + bytes(range(128, 256)))
_LATTICE_BYTES = 1 << 19
_UNIFORM_SMOOTHING_WEIGHT = 1e-3


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier. ``weights`` holds log probabilities for ``pieces`` (rows) by ``languages`` (columns)."""

    pieces: tuple[bytes, ...]
    languages: tuple[str, ...]
    weights: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary_path: str,
        texts_per_language: int = 2000,
        iterations: int = 3,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns, using the vocabulary of a SentencePiece model file.

        Up to about ``texts_per_language`` whole texts are sampled by hash for each language. Rows with a null language
        are skipped, as are languages whose sample contains no words. Texts are deduplicated for both the sample and
        the sampling rate; only the priors count every row.
        """
        prepare_workers(documents.sparkSession)
        labelled = documents.select("text", "lang").filter(col("lang").isNotNull())
        totals = labelled.groupBy("lang").agg(
            count("*"), count_distinct(xxhash64("text"))
        )
        totals = totals.limit(MAX_LANGUAGES + 1).collect()
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        row_counts = {language: n_rows for language, n_rows, _ in totals}
        sizes = {language: n_distinct for language, _, n_distinct in totals}
        size_map = create_map(
            *(lit(part) for entry in sizes.items() for part in entry)
        ).cast("map<string,long>")
        sample = labelled.filter(
            pmod(xxhash64("text"), size_map[col("lang")]) < texts_per_language
        ).distinct()
        batch_counts = sample.mapInArrow(
            _count_words, "lang string, word binary, occurrences long"
        )
        word_counts = materialize(
            batch_counts.groupBy("lang", "word").agg(
                F.sum("occurrences").alias("occurrences")
            )
        )

        pieces = read_pieces(vocabulary_path)
        languages = tuple(
            sorted(row.lang for row in word_counts.select("lang").distinct().collect())
        )
        uniform_weights = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
        model = cls(
            pieces,
            languages,
            uniform_weights,
            np.log([row_counts[language] for language in languages]),
        )
        for _ in range(iterations if languages else 0):
            model = model._reestimated(word_counts)
        return model

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely ``lang`` and its posterior probability, ``score``, breaking ties by name.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        spark = SparkSession.active()
        prepare_workers(spark)
        model_bc = spark.sparkContext.broadcast(self)

        @arrow_udf("lang string, score double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = WordCache(model_bc.value.word_log_likelihoods)
            for texts in with_memory_cleanup(batches):
                yield pa.concat_arrays(
                    [
                        model_bc.value._identify(texts[rows], cache)
                        for rows in slices(texts)
                    ]
                )

        return identify(text)

    def word_log_likelihoods(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's log probability in every language."""
        parts = [
            lattice.log_likelihoods(self.weights).ravel()
            for _, lattice in self._lattices(words)
        ]
        return Ragged(
            np.concatenate([[], *parts]),
            np.arange(len(words) + 1) * len(self.languages),
        ).to_lists()

    @cached_property
    def _trie(self) -> PieceTrie:
        return PieceTrie(self.pieces)

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        for rows in slices(words, _LATTICE_BYTES // (len(self.languages) + 4)):
            yield rows, Lattice(self._trie, Ragged.of_bytes(words[rows]))

    def _identify(self, texts: pa.Array, cache: WordCache) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            texts = _lower_case(texts)
            words, word_indices = _words(texts)
            word_log_probs = (
                cache(words).flatten().to_numpy().reshape(-1, len(self.languages))
            )
            has_letters = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            log_joint = (
                word_indices.reduce(word_log_probs)[has_letters] + self.log_priors
            )
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], names=["lang", "score"]
        )

    def _reestimated(self, word_counts: DataFrame) -> "LanguageIdentifier":
        """Run one EM step. Uniform smoothing gives unseen pieces the same small probability in every language."""

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.weights.shape)
            for batch in batches:
                lang_indices = pc.index_in(
                    batch["lang"], pa.array(self.languages)
                ).to_numpy()
                occurrences = (
                    np.eye(len(self.languages))[lang_indices]
                    * batch["occurrences"].to_numpy()[:, None]
                )
                for rows, lattice in self._lattices(batch["word"]):
                    counts += lattice.expected_counts(self.weights, occurrences[rows])
            nonzero_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": nonzero_indices, "uses": counts.ravel()[nonzero_indices]}
            )

        totals = (
            word_counts.mapInArrow(run_e_step, "cell long, uses double")
            .groupBy("cell")
            .agg(F.sum("uses"))
            .toArrow()
        )
        counts = np.zeros(self.weights.shape)
        counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        probs = (1 - _UNIFORM_SMOOTHING_WEIGHT) * counts / counts.sum(
            axis=0
        ) + _UNIFORM_SMOOTHING_WEIGHT / len(counts)
        return replace(self, weights=np.log(probs))


def _lower_case(texts: pa.Array) -> pa.Array:
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pc.utf8_lower(pa.array([text.decode(errors="replace") for text in raw]))


def _words(texts: pa.Array) -> tuple[pa.BinaryArray, Ragged]:
    """Return the runs of letters, prefixed with ``WORD_START`` and chunked, and their indices grouped by text."""
    spans = Words.split(texts, _LETTER_BYTES)
    lengths = spans.ends - spans.starts + 1
    words = Ragged.of_lengths(
        spans.data[concat_ranges(spans.starts - 1, lengths)], lengths
    )
    words.values[words.offsets[:-1]] = ord(WORD_START)
    chunk_counts = -(-lengths // CHUNK_BYTES)
    chunks = Ragged.of_lengths(
        concat_ranges(0, chunk_counts) * CHUNK_BYTES, chunk_counts
    )
    offsets = np.append(words.offsets[chunks.rows] + chunks.values, len(words.values))
    return Ragged(words.values, offsets).to_binary(), Ragged(
        np.arange(len(offsets) - 1), chunks.offsets[spans.offsets]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, word_indices = _words(_lower_case(batch["text"]))
        pairs = pa.table({"lang": batch["lang"].take(word_indices.rows), "word": words})
        counts = pairs.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns(["lang", "word", "occurrences"]).to_batches()
