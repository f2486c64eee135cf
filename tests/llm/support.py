"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "id size score node root words tags hit label draw fingerprint count row part offset position signature".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï ÇODE 中文 🙂 a\u00a0b",
    "\x00 a\x00",
    "y" * 70_000,
]


def random_text(rng: Random, num_words: int, vocab_size: int = 2000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0, plus the conflicting columns."""
    return create_df_with_conflicting_columns(spark, enumerate(texts))


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
