"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage writes its output as Parquet to the session's shared directory and the next stage reads it back, so losing
an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm import stages
from wardcast.llm.corpus import read_table
from wardcast.llm.workers import releasing_shuffles
from wardcast.sources.workspace import new_scratch_path

STAGES = [
    ("quality", stages.drop_low_quality),
    ("language", stages.drop_unidentified_language),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``."""
    scratch_dir = new_scratch_path(spark)
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing_shuffles(spark):
            stage(spark, docs_df, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs_df = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs_df
