"""The corpus stages on a small made-up folder, and operators on rows that repeat or lack their id."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchday.llm import decontamination, line_cleaning, ngram_join, quality_classifier, secret_scan, sharding

RNG = np.random.default_rng(11)
VOCABULARY = ["".join(RNG.choice(list("klmnopqr"), 6)) for _ in range(3000)]
# A made-up credential.
SECRET = "password: hunter2222"
SCHEMA = "doc_id long, text string, n long, spans string"


def prose(n: int = 80) -> str:
    return " ".join(RNG.choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents by what is wrong with them; ids from 100 on are clean, and two columns clash with result names."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    base, passage, keyed = prose(), prose(30), f"{prose()} {SECRET} {prose(5)}"
    rows = [(1, base), (2, base), (3, base + " more"), (4, f"{prose(40)} {passage} {prose(9)}"), (5, keyed), (6, keyed + " end"),
            (7, prose()), (7, None), (8, "twice " + prose()), (None, None), (None, f"{prose()} {SECRET}"), (9, None), (10, "")]
    rows += [rows[8]] * 2 + [(100 + i, prose()) for i in range(30)]
    spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(100 + i, 1) for i in range(9)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df) -> list:
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: -1 if i is None else i)


def test_each_stage_removes_what_it_is_for_and_nothing_else(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean = list(range(100, 130))
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, corpus)
    assert ids(single) == [None, None, 1, 4, 5, 7, 7, 8, 9, 10, *clean] and single.columns == docs.columns
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus)) == [i for i in ids(docs) if i != 4]
    safe = corpus_pipeline.redact_secrets(spark, docs, corpus)
    assert ids(safe) == ids(docs) and safe.columns == docs.columns
    assert safe.filter(F.col("text").contains("hunter")).count() == 0 and safe.filter(F.col("text").contains("<SECRET>")).count() == 3
    assert safe.join(docs, "text", "left_semi").count() == docs.filter("text IS NOT NULL").count() - 3


def test_quality_stage_drops_only_what_resembles_poor_examples(spark, tmp_path):
    texts = [(i, prose() if i % 2 else prose().replace(" ", " %% ")) for i in range(240)]
    spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], SCHEMA)
    assert ids(corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))) == list(range(1, 240, 2))


def test_whole_run_packs_each_kept_document_once(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus).toPandas()
    assert len(corpus_pipeline.STAGES) == 5 and {1, 5, 8, *range(100, 130)} <= set(packed.doc_id.dropna())
    assert not {2, 3, 4, 6} & set(packed.doc_id.dropna()) and (packed.doc_id == 8).sum() == 1


def test_operators_return_a_row_for_every_row_given(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    versions = docs.select(F.col("doc_id").alias("version"), F.col("text").alias("content"))
    found = secret_scan.scan_versions(spark, versions, f"{corpus}/ledger")
    assert found.count() == docs.count() and found.filter(F.size("spans") > 0).count() == 3
    groups = ngram_join.near_duplicate_groups(spark, docs)
    assert groups.count() == docs.count()
    assert {r["doc_id"] for r in groups.filter("component_id = 1").collect()} == {1, 2, 3}
    filled = docs.withColumn("text", F.coalesce("text", F.lit("")))
    dealt = sharding.shard_records(spark, filled, "doc_id", F.xxhash64("text"), F.octet_length("text") + 8, 3).toPandas()
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in dealt.groupby("shard")) and len(dealt) == docs.count()
    assert quality_classifier.text_statistics(docs).count() == line_cleaning.clean_documents(docs).count() == docs.count()
    assert ids(decontamination.benchmark_regions(docs, spark.read.parquet(f"{corpus}/benchmark.parquet"))) == [4]
