"""Line-first cleaning of web text with Spark expressions only.

Every line is judged by itself: does it end like a sentence, is it navigation,
is it boilerplate?  Lines that fail are removed.  A document that loses too
much of its text this way is rejected as a whole.  Several short lines in a
row that end like no sentence are a menu, whatever their words.  Document-wide counts that
any method needs (words, symbols, repeated lines and word triples) are
computed beside it.

Null, empty and blank texts have no words: every count is 0, nothing is left
after cleaning, and the document is rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "[\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
# The last character other than blanks is a letter or digit.
OPEN_END = rf"[\p{{L}}\p{{N}}]{BLANK}*\z"


@dataclass(frozen=True)
class LineRules:
    """What condemns a line, and how much text a document may lose (percents are of characters)."""

    decoration: str = "[#*$%&<=~^!]"
    separators: str = "[|>»·]"
    most_marks_percent: int = 4
    longest_unpunctuated: int = 200
    menu_run: int = 4
    longest_menu_line: int = 29
    menu_lines: tuple[str, ...] = ("home", "menu", "login", "sign in", "next", "previous", "back to top", "read more", "share")
    boilerplate_starts: tuple[str, ...] = ("licensed under", "copyright", "all rights reserved", "terms of", "privacy policy",
                                           "this site uses cookies", "please enable javascript")
    most_lost_percent: int = 50


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, however often that refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than blanks."""
    trimmed = F.regexp_replace(text, rf"^{BLANK}+|{BLANK}+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{BLANK}+", -1))


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a run of three that the text holds at least twice.

    ``tokens`` must be bound.
    """
    def covered(triples: Column) -> Column:
        # Equal triples become neighbours when sorted by hash.
        keyed = F.sort_array(F.transform(triples, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place"))))

        def repeats(row: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(row, i)["hash"] == F.get(row, j)["hash"], F.lit(False))
            return F.filter(row, lambda _, i: same(i, i + 1) | same(i, i - 1))
        at = F.sort_array(F.transform(bound(keyed, repeats), lambda x: x["place"]))
        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(at, start, lambda s, x: F.struct(
            (x + 3).alias("end"), (s["n"] + x + 3 - F.greatest(x, s["end"])).alias("n")), lambda s: s["n"])

    def count(triples: Column) -> Column:
        return F.when(F.size(F.array_distinct(triples)) < F.size(triples), covered(triples)).otherwise(0)
    hashed = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return F.when(F.size(tokens) < 4, 0).otherwise(bound(hashed, count))


def repeated_lines(lines: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    return bound(F.filter(lines, lambda x: x.rlike(f"[^{BLANK[1:-1]}]")), lambda full: F.size(full) - F.size(F.array_distinct(full)))


def marks(text: Column, pattern: str) -> Column:
    """How many characters match a character class."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, f"{pattern}+", ""))


def line_fails(line: Column, rules: LineRules) -> Column:
    """Whether a line breaks a rule on punctuation, navigation or boilerplate."""
    size, low = F.char_length(line), F.lower(F.trim(line))
    allowed = size * rules.most_marks_percent
    punctuation = (100 * marks(line, rules.decoration) > allowed) | (
        (size > rules.longest_unpunctuated) & ~line.rlike("[.!?,;:。！？]"))
    navigation = (100 * marks(line, rules.separators) > allowed) | ((size <= rules.longest_menu_line) & low.isin(*rules.menu_lines))
    boilerplate = F.lit(False)
    for start in rules.boilerplate_starts:
        boilerplate = boilerplate | low.startswith(start)
    return punctuation | navigation | ((size < rules.longest_unpunctuated) & boilerplate)


def without_menus(lines: Column, rules: LineRules) -> Column:
    """The lines less every run of at least ``menu_run`` short lines without an end mark; a blank line ends a run.

    ``lines`` must be bound.
    """
    def holds(flags: Column, i: Column) -> Column:
        return F.coalesce(F.get(flags, i), F.lit(False))

    def whole_run(flags: Column) -> Column:
        """For every line, whether a full run starts there."""
        return F.transform(flags, lambda open_line, i: reduce(and_, (holds(flags, i + k) for k in range(1, rules.menu_run)), open_line))

    def outside(starts: Column) -> Column:
        return F.filter(lines, lambda _, i: ~reduce(or_, (holds(starts, i - k) for k in range(rules.menu_run))))
    is_open = F.transform(lines, lambda x: (F.char_length(x) <= rules.longest_menu_line) & x.rlike(OPEN_END))
    # Few texts have so many open lines at all.
    return bound(is_open, lambda flags: F.when(F.size(F.filter(flags, lambda x: x)) < rules.menu_run, lines)
                 .otherwise(bound(whole_run(flags), outside)))


def cleaned(text: Column, rules: LineRules = LineRules()) -> Column:
    """The text without its failing lines; null becomes empty."""
    lines = bound(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: without_menus(x, rules))
    return F.array_join(F.filter(lines, lambda x: ~line_fails(x, rules)), "\n")


def loses_too_much(text: Column, clean: Column, rules: LineRules = LineRules()) -> Column:
    """Whether cleaning leaves nothing, or removes more than the allowed share of the characters."""
    before, after = F.char_length(F.coalesce(text, F.lit(""))), F.char_length(clean)
    return (after == 0) | (100 * (before - after) > rules.most_lost_percent * before)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, clean_text, rejected)`` per document."""
    text = F.col("text")

    def measured(tokens: Column) -> Column:
        return F.struct(F.size(tokens).cast("long").alias("n_words"), F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                        repeated_words(tokens).cast("long").alias("n_repeat_words"))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", bound(words(text), measured).alias("m"), marks(text, SYMBOLS).cast("long").alias("n_symbols"),
                    repeated_lines(F.split(text, "\n", -1)).cast("long").alias("n_dup_lines"), "text", cleaned(text, rules).alias("clean_text"))
            .select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words", "clean_text",
                    loses_too_much(text, F.col("clean_text"), rules).alias("rejected")))
