"""Right-closed rest-day buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rest buckets in display order: upper bound (inclusive) and label.
REST_BUCKETS = (
    (3, "<=3"),
    (4, "4"),
    (5, "5"),
    (7, "6-7"),
    (None, "8+"),
)


def rest_bucket(c) -> Column:
    """Bucket whole rest days: 1-3, 4, 5, 6-7, 8+; 0 or less (and null) is null."""
    x = F.col(c) if isinstance(c, str) else c
    expr = F.when(x.isNull() | (x <= 0), F.lit(None).cast("string"))
    for upper, label in REST_BUCKETS:
        expr = expr.when(x <= upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr
