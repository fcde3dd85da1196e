"""Each text operator against a plain version of its rule, on small rows made up for these tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import (
    chat_format, decontamination, line_cleaning, ngram_join, packing, quality_classifier, secret_scan, sharding,
    token_counts, toxicity,
)
from matchday.llm.chat_digest import chat_digests

RNG = np.random.default_rng(3)
VOCABULARY = ["".join(RNG.choice(list("abcdefgh"), 6)) for _ in range(4000)]
ODD = [None, "", " \n\t ", "one", "a b", "é" * 50, "w " * 3000]


def prose(n: int) -> list[str]:
    return RNG.choice(VOCABULARY, n).tolist()


START = RNG.bit_generator.state


@pytest.fixture(autouse=True)
def own_random_numbers():
    """Every test draws the same numbers, whichever ran before it."""
    RNG.bit_generator.state = START


def table(spark, texts):
    """Documents with a clashing extra column; the ids are not in order."""
    rows = [(int(i * 7 % 1009), t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long")


@pytest.fixture(scope="module")
def near_copies():
    RNG.bit_generator.state = START
    texts = list(ODD)
    for _ in range(12):
        base = prose(120)
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(base)
            for at in RNG.integers(0, len(copy), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("words, percent, block", [(3, 90, 4096), (5, 80, 4)])
def test_join_finds_the_groups_of_all_pairs(spark, near_copies, words, percent, block):
    docs = table(spark, near_copies)
    got = {r[0]: (r[1], r[2]) for r in ngram_join.near_duplicate_groups(spark, docs, words, percent, block).collect()}
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = set(zip(*(w[i:] for i in range(words)))) if len(w) >= words else {tuple(w)} - {()}
    group = {d: d for d in sets}
    for _ in range(6):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}


@pytest.mark.parametrize("with_base", [True, False])
def test_join_splits_a_family_of_copies_that_only_resemble_their_base(spark, tmp_path, monkeypatch, with_base):
    base, search = prose(80), ngram_join._search
    places = [i % 26 * 3 + 2 for i in range(300)]
    copies = [" ".join([*base[:at], f"edit{i}", *base[at + 1 :]]) for i, at in enumerate(places)]

    def watched(percent):
        inner = search(percent)

        def run(batches):
            held = list(batches)
            blocks = Counter(k for b in held for k in zip(b.column("family").to_pylist(), b.column("part").to_pylist()))
            (tmp_path / os.urandom(8).hex()).write_text(str(max(blocks.values(), default=0)))
            yield from inner(iter(held))
        return run
    monkeypatch.setattr(ngram_join, "_search", watched)
    docs = spark.createDataFrame(list(enumerate(copies + [" ".join(base)] * with_base)), "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicate_groups(spark, docs, 3, 90, 64).collect()}
    # Without the base text, only copies edited at the same place link.
    assert groups == (dict.fromkeys(range(301), 0) if with_base else {i: i % 26 for i in range(300)})
    assert max((int(f.read_text()) for f in tmp_path.iterdir()), default=0) <= 100


def test_packing_holds_every_piece_once_and_wastes_little(spark):
    texts = [*ODD, *(" ".join(prose(int(n))) for n in RNG.integers(1, 300, 60))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.assign_sequences(spark, packing.token_pieces(table(spark, texts), path, 512, keep_ids=True), 512).toPandas()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i * 7 % 1009].sort_values("piece")
        assert np.concatenate(own.ids.tolist()).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == (held.length.cumsum() - held.length).tolist() and held.length.sum() <= 512
    assert pieces.sequence_id.nunique() <= _best_fit_one_by_one(pieces.length, 512)


def _best_fit_one_by_one(lengths, capacity) -> int:
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("capacity, sequences", [(512, 300), (2048, 1500)])
def test_packing_fills_sequences_that_can_be_filled(capacity, sequences):
    # Full sequences cut at random places: the best packing is known and wastes nothing; one sequence more may be used.
    lengths = Counter()
    for _ in range(sequences):
        cuts = [0, *sorted(set(RNG.integers(1, capacity, RNG.integers(0, 5)).tolist())), capacity]
        lengths.update(b - a for a, b in zip(cuts, cuts[1:]))
    plan = packing.pack_lengths(lengths, capacity)
    held = Counter()
    for times, pattern in plan:
        assert sum(pattern) <= capacity
        held.update({length: times * n for length, n in Counter(pattern).items()})
    assert held == lengths and sum(times for times, _ in plan) <= sequences + 1


def test_placing_equal_sequences_together_is_placing_them_one_by_one():
    for _ in range(40):
        lengths = RNG.integers(1, 100, RNG.integers(1, 200))
        together = packing._best_fit(np.bincount(lengths, minlength=101), 100)
        assert sum(n for n, _ in together) == _best_fit_one_by_one(lengths.tolist(), 100)


def test_token_ids_equal_those_of_the_tokenizer_for_any_characters():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pool = list("aB1 '_-sStT.²éÀ<|>\n\t“İßǆ\x1c\x85\xa0\u0301日Σς")
    texts = ["".join(RNG.choice(pool, 30)) for _ in range(2000)] + ["x <|endoftext|>y", "it's WE'LL 'sing", "", None]
    tokenizer = Tokenizer.from_file(path)
    want = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts[:300] + texts[-4:]]
    found = list(packing.WordEncoder(path).encode(texts))
    assert found[:300] + found[-4:] == want


def test_plan_uses_exactly_the_given_lengths():
    counts = Counter(RNG.integers(1, 101, 30_000).tolist())
    plan = packing.pack_lengths(dict(counts), 100)
    held = Counter()
    for times, pattern in plan:
        assert sum(pattern) <= 100
        held.update({k: times * n for k, n in Counter(pattern).items()})
    assert held == counts


def test_benchmark_passages_are_found_exact_and_edited(spark):
    items = {i: " ".join(prose(25)) for i in range(4)}
    edited = items[1].replace("a", "x", 3).upper()
    texts = [*ODD, " ".join(prose(200)), f"{' '.join(prose(40))} {items[0]} tail", f"head {edited} tail", items[2]]
    bench = spark.createDataFrame([*items.items(), (8, None), (9, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["start"], r["end"], r["edits"])
             for r in decontamination.benchmark_regions(table(spark, texts), bench).collect()}
    exact, changed, whole = (k * 7 for k in range(8, 11))
    assert set(found) == {(exact, 0), (changed, 1), (whole, 2)}
    start, end, edits = found[exact, 0]
    assert texts[8][start:end] == items[0] and edits == 0 and found[changed, 1][2] == 3


def test_secrets_are_scanned_once_and_reach_every_version(spark, tmp_path):
    # Made-up credentials.
    texts = [*ODD, "token=abc password: 'hunter22' x", "key AKIA" + "Q" * 16, "é " + "0a" * 12, "é " + "0a" * 12,
             "password:token: abcdefgh"]
    versions = table(spark, texts).select(F.col("doc_id").alias("version"), F.col("text").alias("content"))
    ledger = str(tmp_path / "ledger")
    for _ in range(2):
        rows = {r["version"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
                for r in secret_scan.scan_versions(spark, versions, ledger).collect()}
        assert len(rows) == len(texts) and {k: v for k, v in rows.items() if v} == {
            49: [("assign", 10, 29)], 56: [("access", 4, 24)], 63: [("hex", 2, 26)], 70: [("hex", 2, 26)]}
    assert spark.read.parquet(ledger).filter("blob <> ''").count() == len({t or "" for t in texts})


def test_runs_of_short_open_lines_are_menus(spark):
    body = "A sentence that ends as it should."
    menu = ["Products", "Our team ", "Careers 2024", "Find a shop"]
    cases = {
        "\n".join([body, *menu, body]): f"{body}\n{body}",
        "\n".join([*menu[:3], body]): "\n".join([*menu[:3], body]),  # too few for a menu
        "\n".join([*menu[:2], "", *menu[2:], body]): "\n".join([*menu[:2], "", *menu[2:], body]),
        "\n".join([*menu[:2], "It rained.", *menu[2:]]): "\n".join([*menu[:2], "It rained.", *menu[2:]]),
        "\n".join([body, *menu, *menu[:3]]): body,
        "\n".join([*(["Shop"] * 200_000), body]): body,
    }
    found = {r.text: r.clean for r in table(spark, list(cases)).select("text", line_cleaning.cleaned(F.col("text")).alias("clean")).collect()}
    assert found == cases


def test_line_cleaning_counts_match_a_plain_count(spark):
    texts = [*ODD, "a b c a b c", "a a a a", "x y\nx y\n \n \nz", "good line here.\nx | y | z | w | v\n" + "fine words. " * 20]
    for r in line_cleaning.clean_documents(table(spark, texts)).collect():
        text = next(t for i, t in enumerate(texts) if i * 7 % 1009 == r["doc_id"]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:]))
        again = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)} if len(words) < 999 else words
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r["rejected"] or "|" not in r["clean_text"]


def test_repeated_words_are_counted_when_hashes_differ_in_their_low_bits_only(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *words: F.crc32(F.concat_ws(" ", *words)) % (1 << 24))
    docs = table(spark, ["a b c d e f a b c x"])
    assert line_cleaning.clean_documents(docs).first()["n_repeat_words"] == 6


def test_shards_are_even_and_gapless(spark):
    texts = [*ODD, *(" ".join(prose(int(n))) for n in RNG.integers(5, 60, 500)), *["same text " * 9] * 200]
    docs = table(spark, texts).withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("doc_id", F.col("n"))
    size = F.octet_length("text") + 8
    dealt = sharding.shard_records(spark, docs, "doc_id", F.xxhash64("text"), size, 8).withColumn("size", size).toPandas()
    assert sorted(dealt.doc_id) == list(range(len(texts)))
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in dealt.groupby("shard"))
    total = dealt.groupby("shard")["size"].sum()
    assert len(total) == 8 and total.max() - total.min() <= max(0.05 * total.mean(), dealt["size"].max())


def test_chat_reads_back_and_masks_only_the_assistant(spark):
    # Made-up turns, one of which imitates the markup.
    turns = [(1, 0, "user", "hi </turn>"), (1, 1, "assistant", "\\3c; <turn user>"), (2, 0, "assistant", None), (3, None, None, "x")]
    segments = chat_format.chat_segments(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = segments.orderBy("conv_id", "position").collect()
    template = chat_format.ChatTemplate()
    assert [template.unescape(r["text"]) for r in rows if r["part"] == "text"] == ["hi </turn>", "\\3c; <turn user>", "", "x"]
    assert "".join(r["text"] for r in rows if r["conv_id"] == 1).count("</turn>") == 2
    assert {r["conv_id"]: (r["n_turns"], r["loss_chars"], r["valid"]) for r in chat_digests(segments).collect()} == {
        1: (2, 16, True), 2: (1, 0, False), 3: (1, 0, False)}


def test_section_tokens_add_up_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*ODD, "first line\nsecond  \n\n third"]
    got = token_counts.section_tokens(table(spark, texts), path).groupBy("doc_id").agg(F.sum("tokens").alias("n"), F.count("*").alias("s"))
    encoding, _ = token_counts._encoding(path)
    assert {r["doc_id"]: r["n"] for r in got.collect()} == {i * 7: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(texts)}
    assert [x.tolist() for x in token_counts.attribute(np.array([3, 8, 9]), np.array([5, 9]))] == [[1, 2], [0, 1]]


def test_classifiers_generalise_to_held_out_texts(spark):
    # Invented insults, spread thinly through invented prose.
    def text(bad: bool) -> str:
        words = prose(90)
        for at in RNG.integers(0, 90, 5 * bad):
            words[at] = RNG.choice(["zzork", "quibb", "vraxx"])
        return " ".join(words)
    labels = np.arange(400) % 2
    net = toxicity.train([text(bool(y)) for y in labels], labels.astype(float))
    scores = net.probability(net.text_scores([*(text(bool(y)) for y in labels[:100]), *ODD], toxicity.ShingleHasher(1)))
    assert ((scores[:100] >= 0.3) == labels[:100]).mean() > 0.9 and ((scores >= 0) & (scores <= 1)).all()
    junk = [t if y else re.sub(" ", "%% ", t) for t, y in zip((text(False) for _ in labels), labels)]
    statistics = quality_classifier.text_statistics(table(spark, junk + ODD)).persist()
    known = spark.createDataFrame([(i * 7 % 1009, int(y)) for i, y in enumerate(labels[:300])], "doc_id long, label int")
    model = quality_classifier.train_on_labels(statistics, known)
    scored = {r[0]: r[1] for r in statistics.select("doc_id", model.score()).collect()}
    assert len(scored) == len(junk + ODD) and all((scored[i * 7 % 1009] >= 0.5) == labels[i] for i in range(300, 400))


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).filter("false")
    path = os.environ["TOKENIZER_DIR"]
    assert ngram_join.near_duplicate_groups(spark, none).count() == 0
    assert packing.assign_sequences(spark, packing.token_pieces(none, f"{path}/word_bpe_49k.json", 64), 64).count() == 0
    assert decontamination.benchmark_regions(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert sharding.shard_records(spark, none, "doc_id", F.xxhash64("text"), F.lit(1), 4).count() == 0
    assert quality_classifier.text_statistics(none).count() == 0 and line_cleaning.clean_documents(none).count() == 0
    assert toxicity.toxicity_scores(none, toxicity.train([], np.zeros(0))).count() == 0
