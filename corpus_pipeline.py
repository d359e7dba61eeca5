"""Clean a text corpus and pack it for language-model training.

Each stage takes the documents that the one before it kept, stored as Parquet, so
a lost executor never sends the pipeline back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.decontamination import remove_benchmark_passages
from reelhouse.llm.line_dedup import rewrite_documents
from reelhouse.llm.near_dups import keep_representatives
from reelhouse.llm.packing import pack
from reelhouse.llm.quality import keep_good_documents, train_line_model
from reelhouse.operators.graph import stored
from reelhouse.session import input_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate."""
    labels = spark.read.parquet(input_path(sf_dir, "labels"))
    return keep_good_documents(docs, train_line_model(docs, labels))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that five or more documents share from all but one of them."""
    return rewrite_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share at least 80% of their shingles."""
    return keep_representatives(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return remove_benchmark_passages(docs, spark.read.parquet(input_path(sf_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all pieces of the remaining texts to padded batches."""
    return pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the packed batches."""
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
