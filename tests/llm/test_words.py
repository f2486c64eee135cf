import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from wardcast.llm.words import WordCache, Words, hash_shingles, count_values_per_row
from wardcast.llm.workers import slices

TEXTS = st.lists(
    st.none() | st.text("aAb É\n\x00\u00a0", max_size=60) | st.text("a ", max_size=90),
    max_size=6,
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words.split(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    words = [split_words(text) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS, st.integers(1, 5))
@settings(database=None, deadline=None)
def test_shingle_counts_match_word_ngram_counts(texts, width):
    distinct, counts = count_values_per_row(
        hash_shingles(Words.split(pa.array(texts, pa.string())).hashes(), width)
    )
    for row, words in enumerate(map(split_words, texts)):
        expected = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        assert (distinct.lengths[row], distinct.reduce(counts)[row]) == (
            len(set(expected)),
            len(expected),
        )


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    cache = WordCache(compute_lengths, max_bytes=50)
    for words in ([b"a", b"bb", b"a"], [b"bb", b"c" * 99], [b"c" * 99, b"a"]):
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == [b"a", b"bb", b"c" * 99, b"c" * 99]


def test_slices_cover_all_rows_in_bounded_batches():
    texts = pa.array(["a" * 100] * 50 + ["b" * 5000, None] + [""] * 500)
    batches = slices(texts, 1000)
    assert np.concatenate(
        [np.arange(len(texts))[batch] for batch in batches]
    ).tolist() == list(range(len(texts)))
    assert max(batch.stop - batch.start for batch in batches) < 200
    assert slices(texts[:0]) == []
