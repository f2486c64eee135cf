from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    random_text,
    create_df_with_conflicting_columns,
    split_words,
)
from wardcast.llm.decontamination import find_contamination

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, texts):
    return create_df_with_conflicting_columns(
        spark, enumerate(texts), "item_id long, text string"
    )


def brute_force_contamination(text, items, window=13):
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(
        split_words(item, WORD_PATTERN) for item in items
    ):
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_finds_all_shared_ngrams(spark, broadcast_bytes):
    rng = Random(1)
    items = [
        random_text(rng, size, 60) for size in (1, 2, 3, 5, 7, 8, 12, 13, 14, 40, 1100)
    ]
    items += [None, "", "?!", "la " * 20, items[8], "É É, é"]
    texts = [*EDGE_CASE_TEXTS, "la " * 12, "LA-la " * 700, "é é é", "É_É é"]
    for item in items[:11] * 4:
        words = item.split()
        start = rng.randrange(len(words)) if len(words) > 13 else 0
        excerpt = (
            rng.choice([" ", ", ", "\n"])
            .join(words[start : start + rng.randint(11, 30)])
            .upper()
        )
        texts.append(
            f"{random_text(rng, rng.choice([0, 5, 300]), 60)} {excerpt} {random_text(rng, rng.choice([0, 9]))}"
        )
    texts += [f"{random_text(rng, offset)} {items[7]}" for offset in range(1008, 1028)]
    texts.append(" ".join(items[10].split()[1010:1050]))

    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    rows = sorted(result_df.collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(text, items)
        assert row.n_hit == len(hit_positions)


@pytest.mark.parametrize("window", [1, 6, 13, 50])
def test_matches_full_ngrams_at_any_offset_and_ignores_partial_ngrams(spark, window):
    rng = Random(window)
    items = [random_text(rng, window, 10**9) for _ in range(40)]
    offsets = [*range(20), *range(1010, 1030)]
    texts = [
        f"{random_text(rng, offset)} {item}"
        for offset, item in zip(offsets, items, strict=True)
    ]
    texts += [f"{text} {random_text(rng, 9)}" for text in texts] + [
        text.rpartition(" ")[0] for text in texts
    ]

    rows = sorted(
        find_contamination(
            documents(spark, texts), benchmark(spark, items), window
        ).collect()
    )
    assert [row.n_hit for row in rows] == [window] * 80 + [0] * 40
    for row, text in zip(rows, texts, strict=True):
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(text, items, window)


def test_flags_five_percent_overlap_and_preserves_duplicate_rows(spark):
    item = random_text(Random(2), 13)
    rows = [
        (1, item + " z" * 247),
        (2, item + " z" * 248),
        (3, item),
        (3, item),
        (None, "z"),
        (None, "z"),
    ]
    benchmark_df = create_df_with_conflicting_columns(
        spark, [(None, item)], "item_id long, text string"
    )
    actual = (
        find_contamination(
            create_df_with_conflicting_columns(spark, rows), benchmark_df
        )
        .select("doc_id", "contaminated", "item_ids")
        .collect()
    )
    expected = [
        (1, True, []),
        (2, False, []),
        (3, True, []),
        (3, True, []),
        (None, False, []),
        (None, False, []),
    ]
    assert sorted(map(tuple, actual), key=str) == expected


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ["a b"])).count() == 0
    )
    row = find_contamination(documents(spark, ["a b"]), benchmark(spark, [])).first()
    assert (row.n_words, row.n_hit, row.spans, row.contaminated) == (2, 0, [], False)


def test_plan_scans_corpus_once_without_python_udfs(spark, small_data):
    tables = (
        spark.read.parquet(f"{small_data}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = executed_plan(find_contamination(*tables))
    assert plan.count("FileScan") == 1
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "SortMergeJoin", "NestedLoop")
    )
