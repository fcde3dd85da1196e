"""The operators of this package applied to the tables of a data folder.

Every function takes a session and the folder and returns one row per
document, piece or match, over whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import (
    decontamination, line_cleaning, ngram_join, packing, quality_classifier, secret_scan, sharding, source_mixing,
    token_counts, toxicity,
)
from matchday.llm.tables import Workspace

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _held_out(parts: int, part: int) -> F.Column:
    """Whether a document's label is kept back to measure a classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from four fifths of the labels."""
    return score_quality(spark, _read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels"))


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    statistics = Workspace(spark, "quality").store(quality_classifier.text_statistics(docs), "statistics")
    known = labels.filter(~_held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train_on_labels(statistics, known)
    return (statistics.select("doc_id", _held_out(5, 0).alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return pack_documents(spark, _read(spark, sf_dir, "documents"))


def pack_documents(spark: SparkSession, docs: DataFrame, capacity: int = 2048) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.assign_sequences(spark, packing.token_pieces(docs, path, capacity), capacity)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where benchmark passages occur in documents, exactly or with a tenth of their characters edited."""
    return decontamination.benchmark_regions(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of texts that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicate_groups(spark, _read(spark, sf_dir, "documents"), words=3, percent=90)


def secret_findings(spark: SparkSession, sf_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document.

    Texts that the ledger in ``ledger_dir`` already holds are not scanned
    again; without one, all are scanned into a new ledger.
    """
    versions = _read(spark, sf_dir, "documents").select(F.col("doc_id").alias("version"), F.col("text").alias("content"))
    found = secret_scan.scan_versions(spark, versions, ledger_dir or f"{Workspace(spark, 'secrets').root}/ledger")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [counted(r.kind) for r in secret_scan.RULES]
    return found.select(F.col("version").alias("doc_id"), *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def line_cleaning_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it survives line cleaning."""
    found = line_cleaning.clean_documents(_read(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("rejected"))
            .withColumn("clean_chars", F.char_length("clean_text").cast("long")).drop("clean_text", "rejected"))


def shard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts side by side."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long") + 8
    dealt = sharding.shard_records(spark, docs, "doc_id", F.xxhash64("text"), size, 24)
    return dealt.select("doc_id", size.alias("size"), F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.section_tokens(_read(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))


def toxicity_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the labels."""
    docs, labels = _read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels")
    known = labels.filter(~_held_out(4, 2)).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.toxicity_scores(docs, toxicity.train_on_labels(docs, known))
    return (scores.select("doc_id", _held_out(4, 2).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 5, 2 and 1 in turn, none taken over three times."""
    return source_mixing.mix_sources(spark, _read(spark, sf_dir, "documents"), weights=(5, 2, 1), most=3)
