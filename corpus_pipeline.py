"""Preparing a training corpus: from raw documents to packed sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps, with all their columns; the last returns the packing plan.  ``run``
writes every stage to the session's shared folder and rereads it, so a lost
executor repeats no earlier stage.

Rows that share an id are judged together.  A row without an id cannot be
judged and stays until it is packed; its secrets are replaced all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import decontamination, ngram_join, queries, secret_scan
from matchday.llm.tables import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    scores = queries.score_quality(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scores.filter("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word shingles, similarity 0.8), and repeated rows once."""
    groups = ngram_join.near_duplicate_groups(spark, docs, words=5, percent=80)
    repeated = Workspace(spark, "repeated-ids").store(
        docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "ids")
    once = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns))
    return once.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    regions = decontamination.benchmark_regions(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(regions.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    versions = docs.select(F.col("doc_id").alias("version"), F.col("text").alias("content"))
    found = secret_scan.scan_versions(spark, versions, f"{Workspace(spark, 'secrets').root}/ledger")
    spans = found.filter(F.size("spans") > 0).groupBy(F.col("blob").alias("_blob")).agg(F.first("spans").alias("_spans"))
    text = F.when(F.col("_spans").isNotNull(), secret_scan.redacted(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return (docs.withColumn("_blob", secret_scan.content_key(F.col("text"))).join(spans, "_blob", "left")
            .withColumn("text", text).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's token pieces in sequences of 2048 tokens."""
    return queries.pack_documents(spark, docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packing plan."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = space.store(stage(spark, docs, sf_dir), name)
    return docs
