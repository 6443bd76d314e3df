"""Chat conversations as training text, with a loss flag on every segment.

A template says how a turn is marked and which roles are learned.  Turns
pass through a finite-state machine over roles that tells whether the
order of turns is one the template allows.  Every turn becomes three
segments: its header, its text and its end.  Joined in order, the segments
of a conversation are its training text; segments under the loss flag are
what a model is trained to produce.

Control strings inside texts are escaped, so the turns can be read back.

Turns are sorted within partitions and handled one after another: memory
holds one turn, however long a conversation is.  Turns of equal number are
ordered by role and text.  NULL texts and roles count as empty, a NULL
turn number comes first, and rows without ``conv_id`` form one
conversation.  Repeated rows are turns of their own.  Conversations in a
disallowed order are formatted too and carry ``valid`` = false from the
first misplaced turn on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import prepare_text


@dataclass(frozen=True)
class Template:
    """Marks around a turn, learned roles, and the allowed orders of roles."""

    opening: str = "### "
    naming: str = ": "
    closing: str = "</turn>"
    learned: frozenset[str] = frozenset({"assistant"})
    # State reached by a role from the role before it ("" at the start).
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: str) -> str:
        """Put a backslash before backslashes and control strings."""
        for mark in ("\\", self.opening, self.naming, self.closing):
            text = text.replace(mark, "\\" + mark)
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def turn_pattern(self) -> re.Pattern[str]:
        """One whole turn: its role and its text, both still escaped."""
        inner = rf"((?:\\.|(?!{re.escape(self.naming)}|{re.escape(self.closing)}).)*+)"
        return re.compile(re.escape(self.opening) + inner + re.escape(self.naming) + inner
                          + re.escape(self.closing), re.DOTALL)


CHAT = Template()
SEGMENT_COLUMNS = "segment long, text string, loss boolean, valid boolean"


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Segments of all conversations: conv_id, segment (from 0), text, loss, valid."""
    prepare_text(turns.sparkSession)
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, n, state, valid = None, 0, "", True
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if n == 0 or row["conv_id"] != conv:
                    conv, n, state, valid = row["conv_id"], 0, "", True
                role = row["role"]
                valid = valid and role in template.order.get(state, ())
                state = role
                for text, loss in (
                        (template.opening + template.escape(role) + template.naming, False),
                        (template.escape(row["text"]), role in template.learned),
                        (template.closing, False)):
                    out.append((conv, n, text, loss, valid))
                    n += 1
            yield _batch(out, batch.schema.field("conv_id").type)

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, {SEGMENT_COLUMNS}")


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = (kind, pa.int64(), pa.string(), pa.bool_(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=["conv_id", "segment", "text", "loss", "valid"])


class _Reading:
    """Running digests of one conversation that is read back from its text."""

    def __init__(self) -> None:
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.rest = ""


def summarise_chats(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """Read formatted conversations back and give counts and digests of each.

    ``turns_sha256`` covers role, newline, text, newline of every turn
    parsed from the joined text; ``loss_sha256`` and ``loss_chars`` cover
    the unescaped text under the loss flag.  ``valid`` tells whether the
    order of roles is allowed throughout.
    """
    prepare_text(segments.sparkSession)
    rows = (segments.select("conv_id", "segment", "text", "loss", "valid")
            .repartition("conv_id").sortWithinPartitions("conv_id", "segment"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = template.turn_pattern()
        now: _Reading | None = None
        conv, kind, valid, out = None, None, True, []

        def finished() -> tuple:
            if now.rest:
                raise ValueError(f"conversation {conv} ends within a turn")
            return (conv, now.n_turns, now.turns.hexdigest(), now.loss_chars,
                    now.learned.hexdigest(), now.chars, valid)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != conv:
                    if now is not None:
                        out.append(finished())
                    now, conv = _Reading(), row["conv_id"]
                text, valid = row["text"], row["valid"]
                now.chars += len(text)
                if row["loss"]:
                    learned = template.unescape(text)
                    now.loss_chars += len(learned)
                    now.learned.update(learned.encode())
                now.rest += text
                if text == template.closing:
                    while match := turn.match(now.rest):
                        role, said = map(template.unescape, match.groups())
                        now.turns.update(f"{role}\n{said}\n".encode())
                        now.n_turns += 1
                        now.rest = now.rest[match.end():]
            yield _summaries(out, kind)
            out = []
        if now is not None:
            yield _summaries([finished()], kind)

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long, valid boolean")


def _summaries(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 7
    types = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
             "valid"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
