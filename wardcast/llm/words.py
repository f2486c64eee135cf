"""Word splitting and shingling for batches of texts. Words are compared by 64-bit hash, ignoring collisions."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import Ragged, combine_hashes, mix64, concat_ranges, runs


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE_MASK = ~build_byte_mask(b" \t\n\v\f\r")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans in a batch: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` starts at word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
    ) -> "Words":
        """Lowercase ASCII letters and split into runs of bytes in ``word_byte_mask``. Null text yields no words."""
        text_bytes = Ragged.of_bytes(texts)
        lowercased = text_bytes.values.tobytes().lower()
        in_word = np.frombuffer(lowercased.translate(word_byte_mask.tobytes()), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bytes.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            np.frombuffer(lowercased, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, text_bytes.offsets),
        )

    def hashes(self) -> Ragged:
        """Return each text's word hashes. Words are hashed in 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) >> 3
        block_offsets = Ragged.of_lengths(
            8 * concat_ranges(1, n_tail_blocks), n_tail_blocks
        )
        word_indices = np.repeat(long_words, n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_indices] + block_offsets.values]
            & _LOW_BYTE_MASKS[
                np.minimum(lengths[word_indices] - block_offsets.values, 8)
            ]
        )
        hashes[long_words] += block_offsets.reduce(
            combine_hashes(mix64(tail_blocks), block_offsets.values.view(np.uint64))
        )
        return Ragged(combine_hashes(hashes, lengths.view(np.uint64)), self.offsets)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash every window of ``width`` consecutive words. Shorter texts yield one shingle, or none if they have no words."""
    shingle_counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    word_counts = np.repeat(words.lengths, shingle_counts)
    hashes = words.values[starts]
    for offset in range(1, width):
        hashes = np.where(
            offset < word_counts,
            combine_hashes(hashes, words.values.take(starts + offset, mode="clip")),
            hashes,
        )
    return Ragged.of_lengths(hashes, shingle_counts)


def count_values_per_row(items: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, and their counts within the row."""
    sorted_items = Ragged(items.values.copy(), items.offsets)
    for row in range(len(sorted_items)):
        sorted_items[row].sort()
    value_runs = runs(sorted_items.values, sorted_items.rows)
    return (
        Ragged(
            sorted_items.values[value_runs.offsets[:-1]],
            np.searchsorted(value_runs.offsets, items.offsets),
        ),
        value_runs.lengths,
    )


class WordCache:
    """Memoizes an expensive per-word function within a task, caching up to about ``max_bytes`` of words and results.

    Entries are never evicted, since the words seen first tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[pa.BinaryArray], pa.Array], max_bytes: int = 16 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[n_cached:])]
        )
        if encoded.dictionary.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = encoded.dictionary, results
        return results.take(encoded.indices[n_cached:])
