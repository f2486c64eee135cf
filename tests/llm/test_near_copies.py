from random import Random

from pyspark.sql.functions import xxhash64

from tests.llm.support import documents, random_text, create_df_with_conflicting_columns
from wardcast.llm.near_copies import find_near_duplicate_components


def collect_components(docs_df):
    hashed_df = docs_df.select("doc_id", xxhash64("text").alias("text_hash"))
    return dict(
        hashed_df.join(find_near_duplicate_components(docs_df), "text_hash")
        .drop("text_hash")
        .collect()
    )


def test_groups_near_duplicates_at_threshold_but_not_below(spark):
    rng = Random(7)
    texts, expected = [], []
    for num_shingles in (5, 10, 50, 400, 3000) * 10:
        for num_shared, is_near_duplicate in (
            (num_shingles * 4 // 5, True),
            (num_shingles * 4 // 5 - 1, False),
        ):
            words = random_text(rng, num_shingles + 4).split()
            expected += [len(texts), len(texts) + (not is_near_duplicate)]
            texts += [" ".join(words), " ".join(words[: num_shared + 4])]
    assert collect_components(documents(spark, texts)) == dict(enumerate(expected))


def test_duplicate_rows_null_ids_and_blank_texts(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "a  b"),
        (7, "A B"),
        (8, None),
        (9, ""),
        (10, " "),
        (11, "c"),
    ]
    assert collect_components(create_df_with_conflicting_columns(spark, rows)) == {
        5: 5,
        None: 5,
        7: 5,
        11: 11,
    }
