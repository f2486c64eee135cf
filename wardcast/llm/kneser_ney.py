"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each text is tokenized into words, with A-Z lowercased, followed by one end token. Its context is padded with start
tokens. Training n-grams are not pruned.

Orders are counted from highest to lowest, each in one pass that aggregates by n-gram hash. This avoids skew: a word or
context emits one record per batch regardless of its frequency, and no task has to collect all continuations of a
context. Lower orders need counts of *distinct* longer n-grams, so each occurrence of an n-gram with count ``c`` in the
completed table contributes ``1 / c``, and its occurrences sum to one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from wardcast.llm.arrays import Ragged, combine_hashes, mix64
from wardcast.llm.hash_tables import BLOCK_SCHEMA, HashTable
from wardcast.llm.words import Words
from wardcast.llm.workers import prepare_workers, split_batches
from wardcast.sources.files import Location
from wardcast.sources.workspace import new_scratch_path

SCORES_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_START, _END = mix64(~np.arange(2, dtype=np.uint64))
_SLICE_BYTES = 4 << 20

# Table column indices: the n-gram's adjusted count; the total adjusted count and total discount of its continuations
# when it is the context; and the raw count (unigrams only). The highest order stores only the first column.
_COUNT, _FOLLOWERS, _RESERVED, _OCCURRENCES = range(4)


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one order. ``total`` sums their adjusted counts, and ``reserved`` sums their discounts."""

    table: HashTable
    discounts: tuple[float, ...]
    distinct: int
    total: int
    reserved: float

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts, np.minimum(counts, 3).astype(np.int64))


@dataclass(frozen=True)
class KneserNeyModel:
    """A handle to the stored n-gram tables, unigrams first. The object itself holds no n-gram data."""

    levels: tuple[NgramLevel, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 3,
        output_dir: str | None = None,
        shard_text_bytes: int = 6 << 20,
    ) -> "KneserNeyModel":
        """Count the n-grams in ``text`` and write the tables to ``output_dir``, by default a new shared scratch path.

        Each shard corresponds to at most ``shard_text_bytes`` of text, which bounds task memory at any corpus size.
        Null texts are treated as empty, and duplicate rows all count. With no rows, every token has probability 1.
        """
        if order < 2:
            raise ValueError("order must be at least 2")
        spark = documents.sparkSession
        prepare_workers(spark)
        root = Location(spark, output_dir or new_scratch_path(spark))
        texts = documents.select("text")
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        shard_bits = (text_bytes // shard_text_bytes).bit_length()
        levels: tuple[NgramLevel, ...] = ()
        for length in range(order, 0, -1):
            last_column = (
                _COUNT
                if length == order
                else _OCCURRENCES if length == 1 else _RESERVED
            )
            table = HashTable(
                str(root / f"{length}-grams"), shard_bits, last_column + 1
            )
            levels = (_write_ngram_counts(texts, table, length, levels), *levels)
        return cls(levels)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``SCORES_SCHEMA`` columns for each input row. Other columns are dropped.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram baseline with
        add-one-half smoothing. ``n_known`` counts the tokens seen in training. A null or empty text is scored as a
        single end token.
        """
        prepare_workers(documents.sparkSession)
        texts = documents.select("doc_id", "text")
        return texts.mapInArrow(
            self._score_batches,
            StructType([texts.schema[0], *StructType.fromDDL(SCORES_SCHEMA)]),
        )

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        readers = [level.table.reader() for level in self.levels]
        train_tokens = self.levels[-1].total
        vocab_size = self.levels[0].distinct + 1
        for batch in split_batches(batches, _SLICE_BYTES):
            tokens, is_target = _tokenize(batch["text"])
            stats = [
                read(ngrams)
                for read, ngrams in zip(
                    readers, _hash_ngrams(tokens, len(readers)), strict=True
                )
            ]
            occurrences = stats[0][:, _OCCURRENCES]
            base_probs = (occurrences + 0.5) / (train_tokens + 0.5 * vocab_size)
            score = tokens.reduce(np.log10(self._probabilities(stats)) * is_target)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.lengths - 1,
                    "n_known": tokens.reduce(occurrences > 0),
                    "train_tokens": np.full(len(tokens), train_tokens),
                    "base_score": tokens.reduce(np.log10(base_probs) * is_target),
                    "score": score,
                    "perplexity": 10 ** (-score / (tokens.lengths - 1)),
                }
            )

    def _probabilities(self, stats: list[np.ndarray]) -> np.ndarray:
        """Interpolate token probabilities from the uniform distribution up. Unseen contexts back off to lower orders."""
        unigrams = self.levels[0]
        probs = np.full(len(stats[0]), 1 / (unigrams.distinct + 1))
        contexts = [(unigrams.total, unigrams.reserved)]
        contexts += [
            (np.roll(values[:, _FOLLOWERS], 1), np.roll(values[:, _RESERVED], 1))
            for values in stats[:-1]
        ]
        for level, values, (context_total, backoff_mass) in zip(
            self.levels, stats, contexts, strict=True
        ):
            discounted_counts = values[:, _COUNT] - level.discount(values[:, _COUNT])
            np.divide(
                discounted_counts + backoff_mass * probs,
                context_total,
                out=probs,
                where=context_total > 0,
            )
        return probs


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    )
    return (0.0, *discounts) if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _tokenize(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's word hashes wrapped in start and end tokens, and a target mask that excludes start tokens."""
    words = Words.split(texts).hashes()
    tokens = Ragged.of_lengths(
        np.full(len(words.values) + 2 * len(words), _END, np.uint64), words.lengths + 2
    )
    tokens.values[np.arange(len(words.values)) + 2 * words.rows + 1] = words.values
    tokens.values[tokens.offsets[:-1]] = _START
    return tokens, tokens.values != _START


def _hash_ngrams(tokens: Ragged, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for every length up to ``order``."""
    ngrams = [tokens.values]
    for _ in range(1, order):
        hashes = combine_hashes(np.roll(ngrams[-1], 1), tokens.values)
        hashes[tokens.offsets[:-1]] = _START
        ngrams.append(hashes)
    return ngrams


def _write_ngram_counts(
    texts: DataFrame,
    table: HashTable,
    order: int,
    higher_levels: tuple[NgramLevel, ...],
) -> NgramLevel:
    """Write the count table for one n-gram order, using the completed higher-order levels."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [level.table.reader() for level in higher_levels]
        for batch in split_batches(batches, _SLICE_BYTES):
            tokens, is_target = _tokenize(batch["text"])
            ngrams = _hash_ngrams(tokens, order + len(higher_levels))
            weight = is_target.astype(np.float64)
            columns = [weight]
            for level, read in zip(
                reversed(higher_levels), reversed(readers), strict=True
            ):
                counts = np.maximum(read(ngrams.pop())[:, _COUNT], 1)
                fraction = weight / counts
                columns = [
                    fraction,
                    np.roll(weight, -1),
                    np.roll(fraction * level.discount(counts), -1),
                    is_target,
                ]
                weight = fraction
            yield table.blocks(ngrams.pop(), np.stack(columns[: table.width]).T)

    def finalize_counts(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums[:, :_RESERVED] = np.rint(sums[:, :_RESERVED])
        sums[:, _RESERVED:_OCCURRENCES] = sums[:, _RESERVED:_OCCURRENCES].astype(
            np.float32
        )
        counts = sums[:, _COUNT].astype(np.int64)
        return sums, np.append(
            np.bincount(np.minimum(counts, 5), minlength=6), counts.sum()
        )

    statistics = table.write(
        texts.mapInArrow(count_ngrams, BLOCK_SCHEMA), finalize_counts
    )
    _, n1, n2, n3, n4, n5_plus, total = statistics.tolist()
    discounts = estimate_discounts(n1, n2, n3, n4)
    ngrams_per_discount = (0, n1, n2, n3 + n4 + n5_plus)
    return NgramLevel(
        table,
        discounts,
        sum(ngrams_per_discount),
        total,
        float(np.dot(discounts, ngrams_per_discount)),
    )
