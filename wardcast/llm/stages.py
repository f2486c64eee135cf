"""Pipeline stages that turn raw documents into training sequences. Each takes ``(spark, docs, source)``.

Filter stages are fitted on and applied to ``docs`` only, and preserve all input columns regardless of their names.
``source`` provides the auxiliary tables. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from wardcast.llm.corpus import read_table
from wardcast.llm.decontamination import find_contamination
from wardcast.llm.jaccard import jaccard_components
from wardcast.llm.language import LanguageIdentifier
from wardcast.llm.lookups import materialize_lookup
from wardcast.llm.quality import QualityClassifier
from wardcast.llm.queries import (
    LANGUAGE_VOCABULARY,
    MIN_QUALITY,
    packing_plan,
    quality_metadata,
)
from wardcast.llm.tokens import resolve_tokenizer_path
from wardcast.sources.tables import Source
from wardcast.sources.workspace import fits_broadcast, materialize

MIN_LANGUAGE_SCORE = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, source: Source) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` scores as low quality. Keep all if none is labelled."""
    classifier = QualityClassifier.fit(
        docs, read_table(spark, source, "labels"), quality_metadata()
    )
    return docs.filter(classifier.score(col("text"), quality_metadata()) >= MIN_QUALITY)


def drop_unidentified_language(
    spark: SparkSession, docs: DataFrame, source: Source
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for any one language in the corpus.

    Texts with no letters are dropped. If no document has a language label to train on, all other texts are kept.
    """
    identifier = LanguageIdentifier.fit(
        docs, resolve_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(identifier.predict(col("text")).score >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: Source
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to the row with the smallest id. Texts with no words are always kept."""
    members = jaccard_components(docs).filter(col("group_key").isNotNull())
    members = materialize(members.groupBy("group_key", "doc_id", "text_hash").count())
    sort_key = struct(col("doc_id").isNull().alias("anonymous"), "doc_id", "text_hash")
    clusters = members.groupBy("group_key").agg(
        F.min(sort_key).alias("best"), F.sum("count").alias("rows")
    )
    duplicate_members = members.join(
        materialize_lookup(clusters.filter(col("rows") > 1)).rows, "group_key"
    )
    duplicate_keys = materialize(
        duplicate_members.withColumn("stays", sort_key == col("best")).filter(
            "NOT stays OR count > 1"
        )
    )
    unique_docs = _filter_by_doc_keys(docs, duplicate_keys, "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        _filter_by_doc_keys(docs, repeated_canonical_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, source: Source
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages from ``benchmark``."""
    contamination = find_contamination(docs, read_table(spark, source, "benchmark"))
    return _filter_by_doc_keys(
        docs,
        materialize(contamination.filter("contaminated").select("doc_id", "text_hash")),
        "left_anti",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, source: Source) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return packing_plan(docs)


def _filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Filter by materialized (doc_id, text_hash) keys. Texts are shuffled only if the keys are too large to broadcast."""
    keys = doc_keys.select("doc_id", "text_hash").alias("listed")
    join_condition = col("docs.doc_id").eqNullSafe(col("listed.doc_id"))
    join_condition &= xxhash64("docs.text") == col("listed.text_hash")
    return docs.alias("docs").join(
        broadcast(keys) if fits_broadcast(keys) else keys, join_condition, how
    )
