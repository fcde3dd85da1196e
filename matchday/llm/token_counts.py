"""Counting a document's tokens by section without encoding sections apart.

A whole text is encoded once.  The byte span of every token is joined with
the spans of the text's sections: a token inside a section counts there, and
a token across a boundary counts for the section that holds most of its
bytes, the earlier one on a tie.  Section counts therefore add up to the
document's count, which separate encoding would not give.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.tables import slices

SLICE_BYTES = 1 << 20
LONG_BLANKS = re.compile("[\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, section int, start_byte long, end_byte long, tokens long, crossing long"


@lru_cache(1)
def _encoding(path: str) -> tuple:
    """The encoder of a rank file, and how many bytes each token has."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoding, text: str) -> np.ndarray:
    """Token ids of a whole text.

    The pattern takes a run of blanks as one piece, but for the last one if
    something follows.  Very long runs exceed what its matcher can trace back,
    so their piece is cut out here and merged directly.
    """
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()),
                np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32)]
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], disallowed_special=())]).astype(np.int64)


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens allocated to each section, and how many of them cross a boundary.

    Both arguments hold ascending byte ends that tile the same text.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    low = np.searchsorted(section_ends, starts, side="right")
    high = np.searchsorted(section_ends, token_ends, side="left")
    owner, across = low.copy(), np.flatnonzero(high > low)
    for t in across:
        edges = np.concatenate([[starts[t]], section_ends[low[t] : high[t]], [token_ends[t]]])
        owner[t] = low[t] + np.diff(edges).argmax()
    return np.bincount(owner, minlength=len(section_ends)), np.bincount(owner[across], minlength=len(section_ends))


def _count(path: str, separator: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(path)
        for part in slices(batches, "text", SLICE_BYTES):
            columns: list[list] = [[] for _ in range(6)]
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                raw = (text or "").encode()
                cuts = np.cumsum([len(s) + len(separator) for s in raw.split(separator)])
                cuts[-1] = len(raw)
                cuts = np.unique(cuts)
                ids = encode(encoding, text or "")
                tokens, crossing = attribute(np.cumsum(sizes[ids]), cuts) if len(raw) else (np.zeros(1, int), np.zeros(1, int))
                for column, values in zip(columns, (np.full(len(cuts), doc), np.arange(len(cuts)), np.concatenate([[0], cuts[:-1]]), cuts, tokens, crossing)):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                ["doc_id", "section", "start_byte", "end_byte", "tokens", "crossing"])
    return run


def section_tokens(docs: DataFrame, ranks_path: str, separator: str = "\n") -> DataFrame:
    """Tokens per section of ``docs(doc_id, text)``; a section ends with ``separator``.

    A null or empty text has one section without tokens.  ``crossing`` counts
    the section's tokens that reach into another one.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count(ranks_path, separator.encode()), SCHEMA)
