from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    create_df_with_conflicting_columns,
)
from tests.support import read_rows
from wardcast.llm import stages

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows, lang="en"):
    return create_df_with_conflicting_columns(
        spark,
        [
            (doc_id, text, lang, None, text and len(text) or None)
            for doc_id, text in rows
        ],
        DOCUMENTS_SCHEMA,
    )


def kept(stage, docs_df, sf_dir):
    result_df = stage(docs_df.sparkSession, docs_df, sf_dir)
    assert result_df.dtypes == docs_df.dtypes
    return sorted((row.doc_id for row in result_df.collect()), key=str)


@pytest.fixture(scope="module")
def good_rows(small_data):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(small_data, "labels") if row["quality"] == 1
    }
    return [
        row
        for row in read_rows(small_data, "documents")
        if row["doc_id"] in high_quality_ids
    ]


def test_quality_filter_agrees_with_labels(spark, medium_data):
    rows = [tuple(row.values()) for row in read_rows(medium_data, "documents")]
    edge_case_rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS * 2]
    retained_ids = set(
        kept(
            stages.drop_low_quality,
            create_df_with_conflicting_columns(
                spark, rows + edge_case_rows, DOCUMENTS_SCHEMA
            ),
            medium_data,
        )
    )
    labels = read_rows(medium_data, "labels")
    assert sum(
        (row["doc_id"] in retained_ids) == row["quality"] for row in labels
    ) > 0.97 * len(labels)


def test_language_filter_keeps_all_languages_and_drops_texts_without_letters(
    spark, small_data, good_rows
):
    rows = [tuple(row.values()) for row in good_rows + good_rows[:1]]
    non_alphabetic_rows = [
        (None, text, None, None, None) for text in (None, "", "1 2 3")
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, rows + non_alphabetic_rows, DOCUMENTS_SCHEMA
    )
    assert kept(stages.drop_unidentified_language, docs_df, small_data) == sorted(
        (row[0] for row in rows), key=str
    )
    assert kept(
        stages.drop_unidentified_language,
        table(spark, [(1, "text"), (2, "3")], None),
        small_data,
    ) == [1]


def test_deduplication_keeps_one_row_per_component(spark, small_data):
    medium_text, long_text, short_text = (
        random_text(Random(seed), size) for seed, size in enumerate((200, 30_000, 50))
    )
    rows = [
        (4, medium_text),
        (2, f"{medium_text} more"),
        (None, medium_text),
        (5, long_text),
        (5, long_text),
        (6, long_text),
        (4, short_text),
    ]
    docs_df = table(
        spark, [*rows, (7, None), (8, ""), (None, "alone"), (None, "alone")]
    )
    assert kept(stages.drop_near_duplicates, docs_df, small_data) == [
        2,
        4,
        5,
        7,
        8,
        None,
    ]


def test_decontamination_drops_only_contaminated_rows(spark, small_data):
    benchmark_text = read_rows(small_data, "benchmark")[0]["text"]
    long_text = random_text(Random(12), 30_000)
    rows = [
        (1, benchmark_text),
        (1, "clean"),
        (None, benchmark_text),
        (None, "clean"),
        (2, f"{long_text} {benchmark_text}"),
        (3, None),
        (3, None),
    ]
    assert kept(stages.drop_contaminated, table(spark, rows), small_data) == [
        1,
        2,
        3,
        3,
        None,
    ]


def test_packs_all_edge_case_rows(spark, small_data):
    docs_df = table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    assert stages.pack_sequences(spark, docs_df, small_data).filter(
        "piece = 0"
    ).count() == 2 * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, small_data, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](spark, table(spark, []), small_data).count()
        == 0
    )


def test_end_to_end_pipeline_packs_each_retained_text_once(spark, small_data):
    packed_df = corpus_pipeline.run_pipeline(spark, small_data)
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(small_data, "documents")
    }
    packed_texts = [
        texts_by_id[row.doc_id] for row in packed_df.filter("piece = 0").collect()
    ]
    assert (
        0.6 * len(texts_by_id)
        < len(set(packed_texts))
        == len(packed_texts)
        < len(set(texts_by_id.values()))
    )
    assert packed_df.agg(F.max(col("offset") + col("length"))).first()[0] <= 2048
