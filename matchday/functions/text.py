"""Text cleaning and strict parsing of text columns.

The archive delivers every value as text.  These helpers decide what counts as
missing and what counts as a number, independently of Spark's own (more
lenient) casts: Spark would also accept ``NaN``, ``Infinity``, ``1d`` or bare
dates, which the archive format never means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" in the delivered files.
MISSING_TOKENS = ("", "NA")

# A decimal number: optional sign, digits with an optional point (or a leading
# point), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_WHITESPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim surrounding white space; empty text and ``NA`` become null."""
    t = F.btrim(_col(c), F.lit(_WHITESPACE))
    return F.when(t.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def is_number_text(c) -> Column:
    """True where cleaned text reads as a decimal number, null where missing."""
    return clean_text(c).rlike(NUMBER_PATTERN)


def _cleaned(c, cleaned: bool) -> Column:
    return _col(c) if cleaned else clean_text(c)


def parse_double(c, cleaned: bool = False) -> Column:
    """Text to double when it reads as a decimal number, else null.

    ``cleaned`` says the text is already trimmed with missing tokens nulled.
    """
    t = _cleaned(c, cleaned)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_int(c, cleaned: bool = False) -> Column:
    """Decimal text truncated toward zero ('3.7' -> 3, '1e3' -> 1000); else null.

    Plain integer text, by far the most common, is cast directly; only text
    that is not a plain integer goes through the number pattern and a double.
    """
    t = _cleaned(c, cleaned)
    return F.coalesce(t.try_cast("int"), parse_double(t, cleaned=True).try_cast("int"))


def parse_bool(c, cleaned: bool = False) -> Column:
    """'true' / 'false' in any letter case; anything else is null."""
    t = F.lower(_cleaned(c, cleaned))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


# Accepted layouts of a kickoff time, both read as UTC.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
SPACED_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_utc_timestamp(c, cleaned: bool = False) -> Column:
    """ISO ``YYYY-MM-DDTHH:MM:SSZ`` or ``YYYY-MM-DD HH:MM:SS`` read as UTC.

    The zone is written into the pattern, so the result does not depend on the
    session time zone.  Only the matched layout is parsed.
    """
    t = _cleaned(c, cleaned)
    iso = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    spaced = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(t.rlike(ISO_UTC_PATTERN), iso).when(t.rlike(SPACED_UTC_PATTERN), spaced)
