"""Comparing result tables as multisets of rows, with a tolerance for floats."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.isoformat()
    if isinstance(v, __import__("datetime").date) and not isinstance(v, __import__("datetime").datetime):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None) -> None:
    columns = list(columns or expected.columns)
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
