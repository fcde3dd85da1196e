"""Column expressions built from Spark built-ins only (no Python UDFs)."""

from matchday.functions.text import (
    clean_text,
    is_number_text,
    parse_bool,
    parse_double,
    parse_int,
    parse_utc_timestamp,
)
from matchday.functions.names import clean_name, name_key, slug
from matchday.functions.seasons import season_label, season_from_end_year
from matchday.functions.buckets import rest_bucket, REST_BUCKETS
from matchday.functions.stats import pearson

__all__ = [
    "clean_text", "is_number_text", "parse_bool", "parse_double", "parse_int",
    "parse_utc_timestamp", "clean_name", "name_key", "slug", "season_label",
    "season_from_end_year", "rest_bucket", "REST_BUCKETS", "pearson",
]
