"""Season labels: a July-to-June football year written like ``2025-26``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_START_MONTH = 7


def _label(start_year: Column) -> Column:
    return F.format_string("%d-%02d", start_year, F.pmod(start_year + 1, F.lit(100)))


def season_label(ts, start_month: int = SEASON_START_MONTH) -> Column:
    """Label a timestamp or date with its season, read in UTC.

    ``2025-07-01`` to ``2026-06-30`` is ``2025-26``.
    """
    d = utc_date(ts)
    start = F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)
    return F.when(d.isNotNull(), _label(start))


def season_from_end_year(end_year) -> Column:
    """``2024`` -> ``2023-24``."""
    c = F.col(end_year) if isinstance(end_year, str) else end_year
    return F.when(c.isNotNull(), _label(c.cast("int") - 1))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))
