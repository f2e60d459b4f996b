"""From raw documents to packed training sequences.

Five stages run one after the other.  Each reads all that the one before kept,
written as Parquet, so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.llm.decontamination import find_leaks
from hiercast.llm.line_dedup import drop_repeated_lines
from hiercast.llm.near_duplicates import group_near_duplicates
from hiercast.llm.packing import pack_documents
from hiercast.llm.quality_rules import judge_quality
from hiercast.llm.queries import trusted_documents
from hiercast.sources.store import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for the given ids; these grow with the corpus, so they are not broadcast."""
    return docs.join(ids.select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return _without(docs, judge_quality(docs, trusted_documents(spark, data_dir)).where(~F.col("kept")))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each repeated line in one document only; documents left without text go."""
    kept = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    return _without(docs, group_near_duplicates(docs).where("doc_id != class_id"))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a copy of a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
