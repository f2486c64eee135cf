"""Queries that run each operator on a full table with production parameters. Each takes ``(spark, source)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    length,
    log2,
    sha2,
    size,
    sort_array,
)

from wardcast.llm.corpus import in_fold, read_table
from wardcast.llm.decontamination import find_contamination
from wardcast.llm.html_examples import generate_example_pages
from wardcast.llm.html_text import TextExtractor
from wardcast.llm.jaccard import jaccard_components
from wardcast.llm.kneser_ney import KneserNeyModel
from wardcast.llm.language import LanguageIdentifier
from wardcast.llm.packing import pack_best_fit
from wardcast.llm.quality import QualityClassifier
from wardcast.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from wardcast.llm.urls import (
    SiteRule,
    build_host_keyword_rules,
    classify_url,
    url_host,
    url_path,
)
from wardcast.sources.tables import Source

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
MIN_QUALITY = 0.5
SITE_RULES = (
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's 13-gram overlap with the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained on 80% of the corpus."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(1, 5)
    scores = KneserNeyModel.fit(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, training on the labelled documents with one of five folds held out."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(0, 5)
    identifier = LanguageIdentifier.fit(
        documents.filter(~held_out), resolve_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    predictions = documents.select(
        "doc_id", identifier.predict(col("text")).alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def quality_metadata() -> list[Column]:
    """Return the quality classifier's metadata features: log2-bucketed ``n_chars``. Origin and language are not used."""
    return [floor(log2("n_chars"))]


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's probability of high quality, training on the labels with one of three folds held out."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(1, 3)
    labels = read_table(spark, source, "labels").filter(~held_out)
    score = QualityClassifier.fit(documents, labels, quality_metadata()).score(
        col("text"), quality_metadata()
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's connected component and link count at Jaccard similarity >= 0.85 on 4-word shingles."""
    documents = read_table(spark, source, "documents")
    components = jaccard_components(
        documents, shingle_words=4, threshold=0.85, count_links=True
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page's URL by the longest matching site rule, falling back to hostname keywords."""
    url = col("url")
    classified = read_table(spark, source, "pages").select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        classify_url(url, SITE_RULES, build_host_keyword_rules()).alias("outcome"),
    )
    return classified.select(
        "page_id", "host", "path", "outcome.rule", "outcome.verdict"
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's main content, removing menus, ads, comments and other boilerplate."""
    text = TextExtractor.fit(generate_example_pages(spark)).extract(col("html"))
    pages = read_table(spark, source, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a training sequence, replacing its token ids with a checksum."""
    chunks = tokenize_and_split(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(read_table(spark, source, "documents"))
