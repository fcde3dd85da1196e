"""Aggregate expressions with R-like null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x, y) -> Column:
    """Pairwise-complete Pearson correlation as an aggregate expression.

    Rows where either side is null are skipped.  The result is null when fewer
    than two rows remain or either side is constant, where Spark's ``corr``
    would divide by zero under ANSI mode.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    xd, yd = xc.cast("double"), yc.cast("double")
    sxy = F.regr_sxy(yd, xd)
    sxx = F.regr_sxx(yd, xd)
    syy = F.regr_syy(yd, xd)
    n = F.regr_count(yd, xd)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def round_half_even(x, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on its binary value.

    ``rint`` rounds half-even on the scaled double, so ``4.975`` (stored as
    4.97499...) gives 4.97; Spark's ``bround``
    would round the decimal text instead and give 4.98.
    """
    c = F.col(x) if isinstance(x, str) else x
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
