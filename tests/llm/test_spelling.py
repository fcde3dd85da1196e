"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from matchday.llm import spelling_variants as sv

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _expected(texts, min_length=7, min_count=2, times=10) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)) if len(w) >= min_length)
    words = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {w: top for w, vs in near.items() if vs and words[top := min(vs, key=lambda v: (-words[v], v))] >= times * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def _found(spark, texts) -> list[tuple]:
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    return [tuple(r) for r in sv.spelling_variants(spark, docs).select(COLUMNS).collect()]


def test_words_forms_and_roots_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    letters = np.array(list("abcéÿ"))
    words = ["".join(rng.choice(letters, rng.integers(6, 10))) for _ in range(60)]
    for word in list(words):
        i = int(rng.integers(len(word)))
        words += [word[:i] + word[i + 1 :], word[:i] + "z" + word[i:], word[:i] + "É" + word[i + 1 :]]
    # Made up: a chain of forms, a tie between two forms, and a letter doubled.
    texts = [" ".join([w] * int(rng.choice([1, 2, 3, 40]))) for w in words] + [
        "chainaaa " * 2 + "chainaab " * 20 + "chainabb " * 200, "tiedword " * 2 + "tiedwore " * 30 + "tiedworf " * 30,
        "MISSSPELL misssPell, " + "misspell-" * 20, None, "", "short", "x" * 300 + " " + "x" * 300, "one_" * 5]
    found = _found(spark, texts)
    assert len(found) == len(set(found)) and set(found) == _expected(texts)
    roots = {r[0]: r[2] for r in found}
    assert roots["chainaaa"] == "chainabb" and roots["tiedword"] == "tiedwore"


def test_a_vocabulary_in_several_filters_gives_the_same(spark, monkeypatch):
    texts = [f"wordnumber{a}{b} " * (2 if a == b else 30) for a in "abcdefgh" for b in "abcdefgh"]
    monkeypatch.setattr(sv, "FILTER_BLOCKS", 7)
    assert set(_found(spark, texts)) == _expected(texts)


def test_tables_without_words(spark):
    assert _found(spark, []) == [] and _found(spark, [None, "", "tiny words", "singleword"]) == []
