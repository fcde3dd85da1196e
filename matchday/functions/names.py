"""Player-name normalisation: clean names, order-free keys and slugs.

Latin letters are folded to ASCII with a translation table derived from
Unicode decomposition (base letter of every accented Latin letter), plus the
letters that do not decompose.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters that have no Unicode decomposition, with their ASCII spelling.
# These follow the usual Latin-to-ASCII transliteration.
MULTI_LETTER_FOLDS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "þ": "th", "Þ": "TH",
    "ĳ": "ij", "Ĳ": "IJ",
}
SINGLE_LETTER_FOLDS = {
    "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L",
    "đ": "d", "Đ": "D",
    "ð": "d", "Ð": "D",
    "ħ": "h", "Ħ": "H",
    "ı": "i",
    "ŧ": "t", "Ŧ": "T",
}

# Unicode blocks searched for decomposable Latin letters:
# Latin-1 Supplement, Latin Extended-A and B, Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x0250), (0x1E00, 0x1F00))


def _decomposed_folds() -> dict[str, str]:
    folds = {}
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = "".join(
                b for b in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(b)
            )
            if len(base) == 1 and base.isascii() and base.isalpha() and base != ch:
                folds[ch] = base
    return folds


def _translate_table() -> tuple[str, str]:
    folds = _decomposed_folds()
    folds.update(SINGLE_LETTER_FOLDS)
    src = "".join(folds)
    dst = "".join(folds[c] for c in src)
    return src, dst


_FOLD_FROM, _FOLD_TO = _translate_table()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_latin(c) -> Column:
    """Fold accented and special Latin letters to ASCII."""
    x = _col(c)
    for src, dst in MULTI_LETTER_FOLDS.items():
        x = F.replace(x, F.lit(src), F.lit(dst))
    return F.translate(x, _FOLD_FROM, _FOLD_TO)


def clean_name(c) -> Column:
    """Normalise a raw player name.

    In order: drop a trailing ``_<digits>`` id suffix, ``_`` to space, fold
    Latin letters to ASCII, every non-letter to space, squeeze and trim spaces,
    lower-case.  A name without Latin letters becomes ``''``.
    """
    x = F.regexp_replace(_col(c), r"_\d+$", "")
    x = F.regexp_replace(x, "_", " ")
    x = fold_latin(x)
    x = F.regexp_replace(x, "[^A-Za-z]", " ")
    x = F.regexp_replace(x, " +", " ")
    return F.lower(F.btrim(x, F.lit(" ")))


def key_of_clean(clean: Column) -> Column:
    """Tokens of a clean name sorted by code point and joined by ``_``."""
    return F.array_join(F.array_sort(F.split(clean, " ")), "_")


def name_key(c) -> Column:
    """Order-free key of a raw name: ``Heung-min Son`` -> ``heung_min_son``."""
    return key_of_clean(clean_name(c))


def slug(c) -> Column:
    """Letters only, lower-cased; null or letter-free text gives ``unk``."""
    s = F.lower(F.regexp_replace(_col(c), "[^A-Za-z]", ""))
    return F.when(s.isNull() | (s == ""), F.lit("unk")).otherwise(s)
