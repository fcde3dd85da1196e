"""A toxicity classifier: a small bidirectional gated recurrent network, trained and run in numpy.

The network reads windows of words.  Each word enters by an embedding of its
own and by the mean embedding of its runs of four bytes, so unseen spellings
of a known insult still register.  Attention pools the states of a window into
one vector and one logit.  Windows overlap by half and cover every text to its
end; the strongest window decides, by a logistic curve fitted on whole
training documents.

Training takes a bounded sample of labelled documents and a fixed number of
steps.  Scoring reads each text where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.shingles import ShingleHasher
from matchday.llm.tables import slices

WINDOW, STRIDE = 64, 32
STATE, EMBED = 8, 8
TRAINING_BYTES = 64 << 20
SCORED_WINDOWS = 4096
TRAINING_DOCS, STEPS, BATCH, LEAST_DOCS = 6000, 400, 128, 8
DECAY, LEFT_OUT = 2.0, 0.4
SLICE_BYTES = 1 << 18


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class WordTable:
    """The distinct words of a block of texts, and where each occurs."""

    words: np.ndarray
    grams: np.ndarray
    gram_ends: np.ndarray
    order: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(texts: list[str | None], hasher: ShingleHasher) -> WordTable:
        encoded = [(t or "").encode() for t in texts]
        raw = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n\n\n\n", np.uint8)
        bounds = np.concatenate([[1], 1 + np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)])
        hashes, first = hasher.words(raw, bounds)
        solid = ~hasher.blank[raw]
        starts = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
        sizes = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1 - starts
        _, seen, order = np.unique(hashes, return_index=True, return_inverse=True)
        low = np.where(hasher.blank[raw], 32, np.where((raw > 64) & (raw < 91), raw + 32, raw)).astype(np.uint32)
        code = low[:-3] << 24 | low[1:-2] << 16 | low[2:-1] << 8 | low[3:]
        # A word's runs include the blanks around it.
        times = np.maximum(sizes[seen] - 1, 1)
        ends = np.cumsum(times)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[seen] - 1 - (ends - times), times)
        return WordTable(hashes[seen], code[places], ends, order, first)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of every window (-1 beyond its text's end), and the text of each."""
        n = np.diff(self.first)
        each = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1, 0)
        text = np.repeat(np.arange(len(n)), each)
        turn = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        at = (self.first[:-1][text] + turn * STRIDE)[:, None] + np.arange(WINDOW)
        inside = at < self.first[1:][text][:, None]
        return np.where(inside, self.order[np.where(inside, at, 0)] if len(self.order) else -1, -1), text


def _text_counts(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and in how many texts each occurs."""
    order = np.lexsort((text, values))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return np.unique(values[new], return_counts=True)


def _frequent(counts: list[tuple[np.ndarray, np.ndarray]], least: int) -> np.ndarray:
    """Values whose counts over all blocks add up to at least ``least``."""
    found, place = np.unique(np.concatenate([v for v, _ in counts]), return_inverse=True)
    return found[np.bincount(place, np.concatenate([n for _, n in counts]), minlength=len(found)) >= least]


def _training_words(texts: list[str | None], hasher: ShingleHasher, block: int = 100) -> tuple[WordTable, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, windows and their texts, and the words and runs worth an embedding, read block by block."""
    parts, words, runs, windows, owners, at = [], [], [], [], [], 0
    for i in range(0, max(len(texts), 1), block):
        part = WordTable.of(texts[i : i + block], hasher)
        own, owner = part.windows()
        text = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first))
        word, text = np.divmod(np.unique(part.order * (block + 1) + text), block + 1)
        times = np.diff(part.gram_ends, prepend=0)[word]
        run = np.arange(times.sum()) + np.repeat(part.gram_ends[word] - np.cumsum(times), times)
        words.append(_text_counts(part.words[word], text))
        runs.append(_text_counts(part.grams[run], np.repeat(text, times)))
        windows.append(np.where(own >= 0, own + at, -1).astype(np.int32))
        owners.append(owner + i)
        parts.append(part)
        at += len(part.words)
    ends = np.cumsum(np.concatenate([np.diff(p.gram_ends, prepend=0) for p in parts]))
    table = WordTable(np.concatenate([p.words for p in parts]), np.concatenate([p.grams for p in parts]), ends, ends[:0], ends[:0])
    return table, np.concatenate(windows), np.concatenate(owners), _frequent(words, LEAST_DOCS), _frequent(runs, LEAST_DOCS)


def _numbered(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each value's place in ``known``, or the place after its end."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[place] == values, place, len(known))


def _sums(rows: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Sum rows that share a place."""
    order = np.argsort(place, kind="stable")
    places, starts = np.unique(place[order], return_index=True)
    out = np.zeros((size, rows.shape[1]), np.float32)
    if len(places):
        out[places] = np.add.reduceat(rows[order], starts, axis=0)
    return out


@dataclass
class Network:
    """Parameters by name, and the words and runs that have embeddings; others enter as zeros."""

    words: np.ndarray
    runs: np.ndarray
    p: dict[str, np.ndarray] = field(default_factory=dict)
    curve: tuple[float, float, float] = (1.0, 0.0, 0.0)

    @staticmethod
    def new(rng: np.random.Generator, words: np.ndarray, runs: np.ndarray) -> Network:
        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        p = {"word": np.zeros((len(words) + 1, EMBED), np.float32), "gram": np.zeros((len(runs) + 1, EMBED), np.float32),
             "in": normal(2 * EMBED, 6 * STATE), "in_bias": np.zeros(6 * STATE, np.float32),
             "forth": normal(STATE, 3 * STATE), "back": normal(STATE, 3 * STATE),
             "look": normal(2 * STATE), "out": normal(2 * STATE), "out_bias": np.zeros(1, np.float32)}
        return Network(words, runs, p)

    def inputs(self, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings of the distinct words, and what they feed into the gates (a last row of zeros for padding)."""
        starts = np.concatenate([[0], table.gram_ends[:-1]]) if len(table.gram_ends) else table.gram_ends
        grams = np.add.reduceat(self.p["gram"][_numbered(table.grams, self.runs)], starts, axis=0) if len(starts) else np.zeros((0, EMBED), np.float32)
        x = np.concatenate([self.p["word"][_numbered(table.words, self.words)], grams / np.diff(table.gram_ends, prepend=0)[:, None]], axis=1).astype(np.float32)
        return x, np.concatenate([x @ self.p["in"] + self.p["in_bias"], np.zeros((1, 6 * STATE), np.float32)])

    def _scan(self, gates: np.ndarray, inside: np.ndarray, name: str, keep: list | None) -> np.ndarray:
        h, out, s = np.zeros((gates.shape[1], STATE), np.float32), np.empty((*gates.shape[:2], STATE), np.float32), STATE
        for t in (range(WINDOW) if name == "forth" else range(WINDOW - 1, -1, -1)):
            rec = h @ self.p[name]
            both = _sigmoid(gates[t, :, : 2 * s] + rec[:, : 2 * s])
            z, r = both[:, :s], both[:, s:]
            n = np.tanh(gates[t, :, 2 * s :] + r * rec[:, 2 * s :])
            if keep is not None:
                keep.append((t, h, z, r, n, rec[:, 2 * s :]))
            h = np.where(inside[t], n + z * (h - n), h)
            out[t] = h
        return out

    def forward(self, gates: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit for every window."""
        flat, inside = gates[windows.T], (windows.T >= 0)[:, :, None]
        steps = ([], []) if keep is not None else (None, None)
        h = np.concatenate([self._scan(flat[:, :, : 3 * STATE], inside, "forth", steps[0]),
                            self._scan(flat[:, :, 3 * STATE :], inside, "back", steps[1])], axis=2)
        look = np.where(inside[:, :, 0], h @ self.p["look"], -1e9)
        look = np.exp(look - look.max(axis=0))
        look /= look.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", look, h)
        if keep is not None:
            keep.update(h=h, look=look, pooled=pooled, steps=steps, inside=inside)
        return pooled @ self.p["out"] + self.p["out_bias"]

    def gradients(self, table: WordTable, windows: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over a batch of windows."""
        kept: dict = {}
        x, gates = self.inputs(table)
        miss = ((_sigmoid(self.forward(gates, windows, kept)) - y) / len(y)).astype(np.float32)
        h, look, inside = kept["h"], kept["look"], kept["inside"]
        g = {"out": kept["pooled"].T @ miss, "out_bias": miss.sum(keepdims=True)}
        pooled = miss[:, None] * self.p["out"]
        d_look = np.einsum("tbh,bh->tb", h, pooled)
        d_look = look * (d_look - (look * d_look).sum(axis=0))
        g["look"] = np.einsum("tb,tbh->h", d_look, h)
        d_h = look[:, :, None] * pooled + d_look[:, :, None] * self.p["look"]
        d_gates = np.zeros((*windows.T.shape, 6 * STATE), np.float32)
        for k, name in enumerate(("forth", "back")):
            g[name], carry = np.zeros_like(self.p[name]), 0
            for t, before, z, r, n, rec in reversed(kept["steps"][k]):
                whole = d_h[t, :, k * STATE : (k + 1) * STATE] + carry
                own = np.where(inside[t], whole, 0)
                d_n = own * (1 - z) * (1 - n * n)
                d_z, d_r = own * (before - n) * z * (1 - z), d_n * rec * r * (1 - r)
                d_gates[t, :, 3 * k * STATE : 3 * (k + 1) * STATE] = np.concatenate([d_z, d_r, d_n], axis=1)
                d_rec = np.concatenate([d_z, d_r, d_n * r], axis=1)
                g[name] += before.T @ d_rec
                carry = whole - own + own * z + d_rec @ self.p[name].T
        by_word = _sums(d_gates.reshape(-1, 6 * STATE), windows.T.ravel() % (len(x) + 1), len(x) + 1)[:-1]
        g["in"], g["in_bias"], d_x = x.T @ by_word, by_word.sum(axis=0), by_word @ self.p["in"].T
        times = np.diff(table.gram_ends, prepend=0)
        for name, place, d in (("word", _numbered(table.words, self.words), d_x[:, :EMBED]),
                               ("gram", _numbered(table.grams, self.runs), np.repeat(d_x[:, EMBED:] / times[:, None], times, axis=0))):
            g[name] = _sums(d, place, len(self.p[name]))
            g[name][-1] = 0
        return g

    def text_scores(self, texts: list[str | None], hasher: ShingleHasher) -> np.ndarray:
        """The strongest window's logit per text; minus infinity for a text without words."""
        table = WordTable.of(texts, hasher)
        windows, owner = table.windows()
        best = np.full(len(texts), -np.inf)
        if len(windows):
            _, gates = self.inputs(table)
            for at in range(0, len(windows), SCORED_WINDOWS):
                np.maximum.at(best, owner[at : at + SCORED_WINDOWS], self.forward(gates, windows[at : at + SCORED_WINDOWS]))
        return best

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        slope, shift, wordless = self.curve
        return np.where(np.isfinite(strongest), _sigmoid(slope * np.where(np.isfinite(strongest), strongest, 0) + shift), wordless)


def _subset(table: WordTable, windows: np.ndarray) -> tuple[WordTable, np.ndarray]:
    """The words that a few windows use, renumbered."""
    used, place = np.unique(windows, return_inverse=True)
    place = place.reshape(windows.shape)
    if used[0] < 0:
        used, place = used[1:], place - 1
    times = np.diff(table.gram_ends, prepend=0)[used]
    ends = np.cumsum(times)
    grams = np.arange(ends[-1]) + np.repeat(table.gram_ends[used] - times - (ends - times), times)
    return WordTable(table.words[used], table.grams[grams], ends, table.order, table.first), place


def train(texts: list[str | None], labels: np.ndarray, steps: int = STEPS, seed: int = 5) -> Network:
    """Fit the network on texts labelled 0 or 1; without both labels it gives everybody their share."""
    rng = np.random.default_rng(seed)
    hasher = ShingleHasher(1)
    table, windows, owner, words, runs = _training_words(texts, hasher)
    net = Network.new(rng, words, runs)
    share = float((labels.sum() + 1) / (len(labels) + 2))
    net.curve = (0.0, float(np.log(share / (1 - share))), share)
    sides = [np.flatnonzero(labels[owner] == y) for y in (0, 1)] if len(owner) else [[], []]
    if not (len(sides[0]) and len(sides[1])):
        return net
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    for step in range(1, steps + 1):
        # Half of each batch is toxic, whatever the share of toxic texts.
        rows = np.concatenate([rng.choice(side, BATCH // 2) for side in sides])
        # Words left out at random keep the network from learning texts by heart.
        part, own = _subset(table, np.where(rng.random((BATCH, WINDOW)) < LEFT_OUT, -1, windows[rows]))
        rate = 0.02 * min(1, step / 20) * (1 - 0.9 * step / steps)
        for k, g in net.gradients(part, own, labels[owner[rows]]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net.p[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
            if k in ("word", "gram"):
                net.p[k] *= 1 - DECAY * rate
    strongest = np.concatenate([net.text_scores(texts[i : i + 64], hasher) for i in range(0, len(texts), 64)])
    full = np.isfinite(strongest)
    x, y, slope, shift = strongest[full], labels[full], 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(slope * x + shift)
        weight = p * (1 - p) + 1e-6
        hessian = np.array([[(weight * x * x).sum() + 1, (weight * x).sum()], [(weight * x).sum(), weight.sum() + 1e-3]])
        move = np.linalg.solve(hessian, [((y - p) * x).sum() - (slope - 1), (y - p).sum()])
        slope, shift = slope + float(np.clip(move[0], -0.5, 0.5)), shift + float(np.clip(move[1], -2, 2))
    net.curve = (slope, shift, share)
    return net


def train_on_labels(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, max_bytes: int = TRAINING_BYTES) -> Network:
    """Fit on ``labels(doc_id, label)``, picked by a hash of their id: at most ``max_docs`` texts of ``max_bytes`` together."""
    picked = labels.filter("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    so_far = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = rows.withColumn("so_far", so_far).filter(F.col("so_far") <= max_bytes).orderBy("doc_id").select("text", "label").toPandas()
    return train(rows["text"].tolist(), rows["label"].to_numpy(float))


def _score(net: Network) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(1)
        for part in slices(batches, "text", SLICE_BYTES):
            scores = net.probability(net.text_scores(part.column("text").to_pylist(), hasher))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return run


def toxicity_scores(docs: DataFrame, net: Network) -> DataFrame:
    """``(doc_id, score)`` for every whole text; null, empty and blank texts get the share of toxic training rows."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(net), "doc_id long, score double")
