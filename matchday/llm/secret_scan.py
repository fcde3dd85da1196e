"""Finding secrets in every version of every file, scanning each distinct content once.

A ledger under a shared folder records which contents (by SHA-256) were
scanned under which version of the rules.  A run scans only what the ledger
lacks, appends the result, and joins findings back to every version with that
content.  Matching uses Spark's own functions throughout.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.tables import Workspace

SPANS = "array<struct<start:int,rule:int,end:int,kind:string>>"
# A private-use character that fences matches while their places are counted, and its stand-in inside texts.
FENCE, STAND_IN = "\ue000", "\ue001"


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches are spans, and what each match must satisfy to be kept."""

    kind: str
    pattern: str
    keep: str


_ASSIGNED = "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9+/_.=-]"
RULES = (
    SecretRule("assign", f"{_ASSIGNED}+", f"^{_ASSIGNED}{{6,}}$"),
    SecretRule("access", "AKIA[A-Z0-9]+", "^.{20,}$"),
    SecretRule("hex", "[0-9a-f]{24,}", "^.{24,}$"),
)


def _matches(text: Column, place: int, rule: SecretRule) -> Column:
    """Leftmost non-overlapping matches of one rule, as code-point spans."""
    fenced = F.split(F.regexp_replace(text, f"({rule.pattern})", f"{FENCE}$1{FENCE}"), FENCE, -1)
    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), F.lit(place).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(state["inside"] & part.rlike(rule.keep), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(fenced, start, step, lambda s: s["found"])).otherwise(none)


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """The spans of all rules, by start and then in the rules' order.  A null or empty text has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), FENCE, STAND_IN)
    return F.array_sort(F.concat(*(_matches(plain, i, r) for i, r in enumerate(rules))))


def redacted(text: Column, spans: Column, mark: str = "<SECRET>") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    def step(state: Column, s: Column) -> Column:
        between = F.when(s["start"] >= state["at"],
                         F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], between).alias("out"))
    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def content_key(content: Column) -> Column:
    """What a content is known by in the ledger; a null one counts as empty."""
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def scan_versions(spark: SparkSession, versions: DataFrame, ledger_dir: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``(version, blob, spans)`` for every row of ``versions(version, content)``.

    ``version`` is an id of one state of one file; rows that repeat or lack
    it are told apart by their content.  A null content counts as empty.
    Contents that the ledger in ``ledger_dir`` holds for these rules are not
    scanned again; it is created when missing.
    """
    edition = hashlib.sha256(repr(rules).encode()).hexdigest()[:16]
    schema = f"blob string, edition string, spans {SPANS}"
    (spark.range(0).selectExpr("'' AS blob", "'' AS edition", f"CAST(array() AS {SPANS}) AS spans")
     .write.mode("append").parquet(ledger_dir))

    def ledger() -> DataFrame:
        return spark.read.schema(schema).parquet(ledger_dir).filter(F.col("edition") == edition).drop("edition")

    space = Workspace(spark, "secret-scan")
    blobs = space.store(versions.select("version", content_key(F.col("content")).alias("blob")), "blobs")
    unseen = blobs.groupBy("blob").agg(F.min("version").alias("first")).join(ledger(), "blob", "left_anti")
    one_of_each = versions.withColumn("blob", content_key(F.col("content"))).join(unseen, "blob").filter(F.col("version").eqNullSafe(F.col("first")))
    (one_of_each.select("blob", secret_spans(F.col("content"), rules).alias("spans"))
     .groupBy("blob").agg(F.lit(edition).alias("edition"), F.first("spans").alias("spans"))
     .write.mode("append").parquet(ledger_dir))
    return blobs.join(ledger(), "blob").select("version", "blob", "spans")
