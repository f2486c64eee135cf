"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides keep the minimum k-gram hash of each sliding window. Identical passages select the same k-gram, so joining on
these fingerprints finds every shared passage of the guaranteed length using about a fifth of the k-grams. Candidates
are extended to the enclosing benchmark windows and compared word for word, so hash collisions cause no false positives.

Implemented entirely in Spark SQL. If the benchmark is small enough to broadcast, the corpus is scanned once and its
text is never shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wardcast.sources.workspace import materialize

# List separators individually: Java checks them with one bit set, but checks ranges sequentially, which is 8x slower.
WORD_PATTERN = (
    "[^"
    + "".join(
        rf"\x{code:02x}"
        for code in range(128)
        if chr(code) not in ascii_lowercase + digits
    )
    + "]+"
)
BROADCAST_THRESHOLD_BYTES = 64 << 20

# Texts are split into overlapping segments to bound the row size regardless of text length.
_SEGMENT_WORDS = 1024
# A packed hash (the ``mark`` column) is a k-gram hash with its position in the segment stored in the low bits,
# so ties between equal hashes resolve to the leftmost k-gram.
_POSITION_MASK = 2 * _SEGMENT_WORDS - 1
_ROW_OVERHEAD_BYTES = 64


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Match ``documents_df`` (doc_id, text) against ``benchmark_df`` (item_id, text). Other columns are ignored.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Each item is split into sliding
    windows of ``window`` words, or a single window if it is shorter. Every word in a matched window counts as a hit.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit``, ``spans`` (zero-based, half-open ``start``/``end`` ranges of hits), the sorted matching ``item_ids``,
    and ``contaminated``, which is true if there are hits and they cover at least ``min_hit_percent`` of the words.
    Null or empty text has no words in either input. Items with a null id produce hits but are not in ``item_ids``.
    """
    if not 1 <= window <= _SEGMENT_WORDS:
        raise ValueError(f"window must be from 1 to {_SEGMENT_WORDS}")
    windows_df = materialize(_benchmark_windows(benchmark_df, window))
    estimated_bytes, guarantees = windows_df.agg(
        F.sum(octet_length("passage") + _ROW_OVERHEAD_BYTES), collect_set("guarantee")
    ).first()
    fingerprints_df = windows_df.groupBy("fingerprint").agg(
        collect_set(struct("lead", "length")).alias("extents")
    )
    passages_df = windows_df.select("passage", "item_id", lit(True).alias("occurs"))
    if (estimated_bytes or 0) <= broadcast_bytes:
        fingerprints_df = broadcast(fingerprints_df)
        passages_df = broadcast(passages_df)

    document_keys = ["doc_id", "text_hash", "n_words"]
    segments_df = _segments(
        documents_df.select("doc_id", xxhash64("text").alias("text_hash"), "text"),
        window,
    )
    # Keep each document's first row through every step so clean documents reach the output without a second scan.
    candidates_df = (
        _winnow(segments_df, sorted(guarantees) or [window], window)
        .join(fingerprints_df, "fingerprint", "left")
        .filter(col("extents").isNotNull() | col("is_first"))
        .select(
            *document_keys,
            "is_first",
            "base",
            "words",
            "place",
            posexplode_outer("extents").alias("nth", "extent"),
        )
    )
    start = greatest(col("place") - col("extent.lead"), lit(0))
    length = col("extent.length")
    candidate_passages_df = candidates_df.select(
        *document_keys,
        (col("is_first") & (coalesce("nth", lit(0)) == 0)).alias("is_first"),
        when(
            start + length <= size("words"),
            array_join(F.slice("words", start + 1, length), " "),
        ).alias("passage"),
        (col("base") + start).alias("start"),
        (col("base") + start + length - 1).alias("last"),
    )
    # Salt null passages with a join key that never matches, to avoid partition skew.
    salted_key = coalesce("passage", concat(lit("#"), xxhash64(*document_keys)))
    matches_df = (
        candidate_passages_df.withColumn("passage", salted_key)
        .join(passages_df, "passage", "left")
        .groupBy(*document_keys)
        .agg(
            count_if("is_first").alias("copies"),
            collect_set(when(col("occurs"), struct("start", "last"))).alias(
                "occurrences"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    hit_positions = flatten(
        transform(
            "occurrences",
            lambda occurrence: sequence(occurrence.start, occurrence["last"]),
        )
    )
    n_hit = size("hit").cast("long")
    return (
        matches_df.withColumn("hit", sort_array(array_distinct(hit_positions)))
        .select(
            *document_keys,
            n_hit.alias("n_hit"),
            _consecutive_ranges(col("hit")).alias("spans"),
            "item_ids",
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
                "contaminated"
            ),
            explode(sequence(lit(1), "copies")).alias("copy"),
        )
        .drop("copy")
    )


def _kgram_size(guarantee: int) -> int:
    """Return the k-gram size. Longer k-grams give fewer chance matches; shorter ones give fewer fingerprints."""
    return min(guarantee, 5)


def _index_array(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _span(guarantee: int) -> int:
    """Return the number of k-grams in ``guarantee`` consecutive words."""
    return guarantee - _kgram_size(guarantee) + 1


def _elements_at_offsets(
    column: str, position: Column, offsets: Sequence[int]
) -> list[Column]:
    """Return the array elements at ``offsets`` from ``position``. Individual lookups are faster than slicing."""
    return [
        get(column, position + offset if offset else position) for offset in offsets
    ]


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _kgram_hashes(guarantee: int) -> Column:
    """Compute the packed hash of every k-gram from the per-word ``hashes`` column."""
    offsets = range(_kgram_size(guarantee))
    return transform(
        _index_array(size("hashes") - offsets[-1]),
        lambda position: xxhash64(*_elements_at_offsets("hashes", position, offsets))
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(position),
    )


def _sliding_min(column: str, offsets: Sequence[int]) -> Column:
    return transform(
        _index_array(size(column) - offsets[-1]),
        lambda position: least(*_elements_at_offsets(column, position, offsets)),
    )


def _with_window_minima(rows: DataFrame, guarantee: int) -> DataFrame:
    """Add the minimum packed hash of each window of ``guarantee`` words. Each pass up to triples the width covered."""
    column, width = f"minima_{guarantee}", 1
    rows = rows.withColumn(column, _kgram_hashes(guarantee))
    while width < _span(guarantee):
        max_offset = min(2 * width, _span(guarantee) - width)
        rows = rows.withColumn(
            column, _sliding_min(column, [*range(0, max_offset, width), max_offset])
        )
        width += max_offset
    return rows


def _segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Replace ``text`` with ``n_words`` and one or more overlapping segments of ``words`` at word offset ``base``."""
    keys = [name for name in texts_df.columns if name != "text"]
    words = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )
    tokenized_df = texts_df.select(*keys, coalesce(words, array()).alias("words"))
    offsets = sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(_SEGMENT_WORDS))
    segments = transform(
        offsets,
        lambda offset: struct(
            offset.alias("base"),
            F.slice("words", offset + 1, _SEGMENT_WORDS + window - 1).alias("words"),
        ),
    )
    segmented_df = tokenized_df.select(
        *keys, size("words").cast("long").alias("n_words"), segments.alias("segments")
    )
    return segmented_df.select(*keys, "n_words", inline_outer("segments"))


def _winnow(segments_df: DataFrame, guarantees: list[int], window: int) -> DataFrame:
    """Return a row per segment and selected k-gram, with ``fingerprint`` and its index ``place`` in context ``words``."""
    minima_df = reduce(_with_window_minima, guarantees, _with_word_hashes(segments_df))
    selected_hashes = array_distinct(
        concat(*(f"minima_{guarantee}" for guarantee in guarantees))
    )
    selected_df = minima_df.select(
        *segments_df.columns, selected_hashes.alias("chosen")
    )
    # Segments too short for any k-gram get a sentinel fingerprint that cannot match a real one.
    sentinel_fingerprint = xxhash64("doc_id", "text_hash").bitwiseOR(1)
    position = col("mark").bitwiseAND(_POSITION_MASK).cast("int")
    max_leading_words = window - _kgram_size(window)
    context_start = greatest(position - max_leading_words, lit(0))
    return selected_df.select(
        *segments_df.columns, posexplode_outer("chosen").alias("nth", "mark")
    ).withColumns(
        {
            "is_first": (col("base") == 0) & (coalesce("nth", lit(0)) == 0),
            "fingerprint": coalesce(
                col("mark").bitwiseAND(~_POSITION_MASK), sentinel_fingerprint
            ),
            "base": col("base") + context_start,
            "words": F.slice("words", context_start + 1, max_leading_words + window),
            "place": position - context_start,
        }
    )


def _benchmark_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows: ``passage``, ``fingerprint`` and ``lead``, the selected k-gram's offset.

    Winnowing does not guarantee a match for items shorter than the window. These are fingerprinted on their longest
    prefix of 1, 2, 4, ... words, and the corpus is winnowed again for each such ``guarantee`` in use.
    """
    segments_df = _segments(benchmark_df.select("item_id", "text"), window).filter(
        col("n_words") > 0
    )
    length = least("n_words", lit(window)).cast("int")
    sliding_windows = transform(
        _index_array(size("words") - length + 1),
        lambda position: F.slice("words", position + 1, length),
    )
    windows_df = _with_word_hashes(
        segments_df.select("item_id", explode(sliding_windows).alias("words"))
    )

    def select_fingerprint(guarantee: int) -> Column:
        min_hash = array_min(F.slice(_kgram_hashes(guarantee), 1, _span(guarantee)))
        return when(
            size("words") >= guarantee,
            struct(lit(guarantee).alias("guarantee"), min_hash.alias("mark")),
        )

    guarantees = sorted(
        {window, *(1 << power for power in range(window.bit_length()))}, reverse=True
    )
    return (
        windows_df.withColumn("chosen", coalesce(*map(select_fingerprint, guarantees)))
        .select(
            "item_id",
            array_join("words", " ").alias("passage"),
            size("words").alias("length"),
            "chosen.guarantee",
            col("chosen.mark").bitwiseAND(~_POSITION_MASK).alias("fingerprint"),
            col("chosen.mark").bitwiseAND(_POSITION_MASK).cast("int").alias("lead"),
        )
        .distinct()
    )


def _consecutive_ranges(sorted_values: Column) -> Column:
    """Collapse runs of consecutive integers in a sorted array into half-open ``(start, end)`` ranges."""
    starts = F.filter(
        sorted_values, lambda value, i: ~get(sorted_values, i - 1).eqNullSafe(value - 1)
    )
    inclusive_ends = F.filter(
        sorted_values, lambda value, i: ~get(sorted_values, i + 1).eqNullSafe(value + 1)
    )
    return arrays_zip(starts, transform(inclusive_ends, lambda end: end + 1)).cast(
        "array<struct<start: int, end: int>>"
    )
