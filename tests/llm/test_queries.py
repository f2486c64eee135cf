"""Test queries on the sample tables, using reference SQL where possible and held-out rows otherwise."""

import html
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from tests.support import assert_matches_sql, read_rows
from wardcast.llm import queries, queries_sql
from wardcast.llm.corpus import read_table
from wardcast.llm.tokens import resolve_tokenizer_path

REFERENCE_SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert_matches_sql(query(spark, medium_data), REFERENCE_SQL[query], medium_data)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, medium_data
):
    scores_df = queries.language_model_scores(spark, medium_data)
    assert_matches_sql(
        scores_df.drop("score", "perplexity"),
        queries_sql.WORD_FREQUENCY_SCORES,
        medium_data,
    )
    model_score, baseline_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert baseline_score < model_score < 0


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    predictions_df = queries.document_languages(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_quality_recall_on_held_out_documents(spark, medium_data):
    predictions_df = queries.quality_scores(spark, medium_data).join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    is_correct = (col("quality") == col("predicted")).cast("int")
    recall = dict(
        predictions_df.filter("held_out")
        .groupBy("quality")
        .agg(avg(is_correct))
        .collect()
    )
    assert recall[0] > 0.8 and recall[1] > 0.97


def test_page_texts_match_article_content(spark, medium_data):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, medium_data).collect()
    }
    for page in read_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in article.split("<p>")
        )
        expected_text = "\n".join(" ".join(words) for words in blocks if words)
        assert actual[page["page_id"]] == (expected_text, len(expected_text))


def test_packed_piece_checksums_match_token_ids(spark, small_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(small_data, "documents")
    }
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts_by_id.items()
    }
    pieces = queries.packed_documents(spark, small_data).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )
