"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns its result over the whole
table, lazily where the operator allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.llm import (
    boosted_trees, decontamination, fingerprints, language_id, line_dedup, near_duplicates, packing, periodic_runs, personal_data,
    quality_rules, resampling, url_filter,
)
from hiercast.llm.personal_data import KINDS

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that were labelled good."""
    return _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rule, else by its host's path templates.

    The last number in a page's path is the id of the document made from it;
    through it the labels of documents (low quality or toxic) reach the urls.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    document = F.expr("try_cast(regexp_extract(url, '/([0-9]+)[^/?#0-9]*/?([?#].*)?$', 1) as bigint)")
    labels = _table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("document"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    labelled = pages.withColumn("document", document).join(labels, "document", "left")
    return url_filter.judge_urls(labelled, URL_RULES, bad=F.col("bad"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses as repeats, and a digest of what it keeps."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 words."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with boosted trees fitted on the labelled ones."""
    return boosted_trees.classify_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts of the fixed kinds and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*KINDS))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return language_id.identify_language(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, with the item and the place."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs per document: their number, the longest one, and digests of all runs and of the text that is left."""
    found = periodic_runs.find_periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    written = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    top = found.withColumn("best", best).select(
        "*", (-F.col("best.col2")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.col3")).alias("period")
    )
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.floor(1000 * F.col("length") / F.col("period")).cast("long").alias("exponent_milli"),
        digest(written).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-bit fingerprint of each document and the group it is linked with."""
    found = fingerprints.group_by_fingerprint(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance for the benchmark's vocabulary, and the rank of the tenth that is drawn."""
    docs, target = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return resampling.resample(docs, target, longest=1, seed=2024)
