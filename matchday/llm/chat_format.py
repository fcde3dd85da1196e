"""Writing conversations as training text with a loss mask.

A declarative template says how each role's turn opens and closes, which
roles may follow which, and whose text is trained on.  A finite-state machine
walks the turns, validates their order, and emits one row per text segment
with its loss flag.  Control strings inside a turn are escaped, so the text
reads back exactly.

Turns arrive sorted within a conversation and are handled as a stream: no
conversation is held in memory, however long.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENTS = "conv_id long, position long, turn_at long, part string, text string, loss boolean, valid boolean"


@dataclass(frozen=True)
class ChatTemplate:
    """Markup around turns, the allowed order of roles, and the roles whose text counts in the loss.

    ``after`` maps a role (or "start") to the roles that may follow; "end"
    marks roles that may come last.  A role not listed is written all the
    same, and its conversation is invalid from there on.
    """

    opening: str = "<turn {role}>\n"
    closing: str = "</turn>\n"
    after: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("start", ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user", "end")))
    trained: tuple[str, ...] = ("assistant",)

    def controls(self) -> str:
        """The characters that start markup; none is left in an escaped text."""
        return "".join(sorted({self.opening[0], self.closing[0]}))

    def escape(self, text: str, also: str = "") -> str:
        return re.sub(f"[\\\\{re.escape(self.controls() + also)}]", lambda m: f"\\{ord(m[0]):x};", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\([0-9a-f]+);", lambda m: chr(int(m[1], 16)), text)

    def opening_of(self, role: str) -> str:
        """The opening of a role's turn; nothing in the role's name can end it."""
        return self.opening.format(role=self.escape(role, self.opening.partition("{role}")[2][:1]))


def _segments(template: ChatTemplate) -> Callable:
    allowed = dict(template.after)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position, turn_at, valid = None, "start", 0, 0, True
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != conversation:
                    conversation, state, position, turn_at, valid = conv, "start", 0, 0, True
                role = role or ""
                valid = valid and role in allowed.get(state, ())
                state = role
                for part, piece, loss in (("opening", template.opening_of(role), False),
                                          ("text", template.escape(text or ""), role in template.trained),
                                          ("closing", template.closing, False)):
                    rows.append((conv, position, turn_at, part, piece, loss, valid))
                    position += 1
                turn_at += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.bool_()))],
                ["conv_id", "position", "turn_at", "part", "text", "loss", "valid"])
    return run


def chat_segments(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Text segments of ``conversations(conv_id, turn, role, text)`` in writing order.

    A conversation's segments follow one another in one partition and make up
    its text when joined.  ``valid`` turns false at the first turn out of
    order.  Null texts and roles count as empty.  Turns with equal numbers go
    by role and then text; a null turn number comes first.
    """
    turns = conversations.selectExpr("CAST(conv_id AS long) AS conv_id", "turn", "role", "text")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_segments(template), SEGMENTS))
