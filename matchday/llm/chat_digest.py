"""Reading formatted conversations back from their text, to compare them with their source by digest."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from matchday.llm.chat_format import ChatTemplate

DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
           "valid boolean")


class TurnReader:
    """Finds the turns in formatted text that arrives in pieces, each with its loss flag.

    Only the markup tells where a turn begins and ends: texts inside are
    escaped and cannot hold any.  At most one turn is held at a time.
    """

    def __init__(self, template: ChatTemplate):
        self.template, self.text, self.trained = template, "", []
        self.before, self.after = template.opening.split("{role}")

    def feed(self, piece: str, loss: bool) -> Iterator[tuple[str, str, str]]:
        """``(role, text, trained text)`` of every turn that the piece completes, unescaped."""
        known = max(len(self.text) - len(self.template.closing), 0)
        if loss:
            self.trained.append((len(self.text), len(self.text) + len(piece)))
        self.text += piece
        while (end := self.text.find(self.template.closing, known)) >= 0:
            if not self.text.startswith(self.before):
                raise ValueError(f"no turn opens at {self.text[:40]!r}")
            begin = self.text.index(self.after, len(self.before))
            role, start = self.text[len(self.before) : begin], begin + len(self.after)
            whole, known = end + len(self.template.closing), 0
            trained = "".join(self.text[max(a, start) : min(b, end)] for a, b in self.trained)
            yield tuple(map(self.template.unescape, (role, self.text[start:end], trained)))
            self.trained = [(max(a - whole, 0), b - whole) for a, b in self.trained if b > whole]
            self.text = self.text[whole:]


class Digest:
    """What is known of one conversation so far."""

    def __init__(self, conv: int | None, template: ChatTemplate):
        self.conv, self.template, self.reader = conv, template, TurnReader(template)
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.state, self.valid = "start", True

    def feed(self, piece: str, loss: bool) -> None:
        self.chars += len(piece)
        for role, text, trained in self.reader.feed(piece, loss):
            self.valid = self.valid and role in dict(self.template.after).get(self.state, ())
            self.state = role
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            self.loss.update(trained.encode())
            self.loss_chars += len(trained)

    def row(self) -> tuple:
        if self.reader.text:
            raise ValueError(f"conversation {self.conv} ends within a turn")
        return (self.conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
                self.valid and "end" in dict(self.template.after).get(self.state, ()))


def _digests(template: ChatTemplate) -> Callable:
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    names = [field.split()[0] for field in DIGESTS.split(", ")]

    def batch_of(done: list[Digest]) -> pa.RecordBatch:
        rows = [d.row() for d in done]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            done = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss"))):
                if held is None or held.conv != conv:
                    done += [held] if held else []
                    held = Digest(conv, template)
                held.feed(text, loss)
            yield batch_of(done)
        if held:
            yield batch_of([held])
    return run


def chat_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``chat_format.chat_segments``, whose row order must be kept.

    Roles and texts come from the joined text alone; of the other columns
    only the loss mask is used.  ``valid`` says whether the roles read back
    follow the template's order to an allowed end.
    """
    return segments.mapInArrow(_digests(template), DIGESTS)
