"""Strict data assertions.

Each law is expressed as a DataFrame of violating rows (see the ``*_violations``
operators).  A strict run asks only whether that frame is empty, which Spark
answers with a limited job that stops at the first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataLawError(AssertionError):
    """A table broke one of its laws; the message shows a few offending rows."""


def fail_on_rows(violations: DataFrame, law: str, show: int = 5) -> None:
    """Raise ``DataLawError`` if ``violations`` has any row."""
    sample = violations.limit(show).collect()
    if sample:
        rows = "; ".join(str(r.asDict()) for r in sample)
        raise DataLawError(f"{law} broken, e.g. {rows}")


def assert_unique(df: DataFrame, keys, law: str | None = None) -> None:
    """Fail if any key (null parts included) occurs on more than one row."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    fail_on_rows(dup, law or f"one row per {', '.join(keys)}")


def assert_rows(df: DataFrame, predicate, law: str) -> None:
    """Fail if any row makes ``predicate`` false (null counts as false)."""
    fail_on_rows(df.filter(~F.coalesce(predicate, F.lit(False))), law)


def assert_same_count(before: DataFrame, after: DataFrame, law: str) -> int:
    """Fail unless both frames have the same number of rows; return it."""
    n_before, n_after = before.count(), after.count()
    if n_before != n_after:
        raise DataLawError(f"{law}: {n_before} rows before, {n_after} after")
    return n_after


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Order-free content fingerprint: row count and the sum of row hashes."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("fp"))
