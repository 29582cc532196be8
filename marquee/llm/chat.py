"""Conversations as training text: marked turns, and a flag for what the model should learn.

A template states, for each role, how a turn is written, after which roles it
may come and whether its text is learned.  A finite-state machine walks the
roles of a conversation and writes its turns as segments of text.  Nothing but
one turn is held at a time, so a conversation can have any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marquee.plans.physical import fixed_partitions

SEGMENTS_SCHEMA = "conv_id long, segment long, text string, is_learned boolean, in_order boolean"
DIGESTS_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long, in_order boolean")
ROWS_AT_ONCE = 2000


@dataclass(frozen=True)
class Turn:
    """How turns of one role are written: ``{text}`` stands for the text and ``{role}`` for the role's name."""

    pattern: str
    after: frozenset[str] = frozenset()
    is_learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turns by role, and the one for roles that have none.  The role before the first turn is ``""``.

    ``marks`` are the control strings in the patterns.  Inside a text, a
    backslash after a mark's first character keeps it from being read as one.
    """

    turns: dict[str, Turn]
    other: Turn
    marks: tuple[str, ...]
    _written: re.Pattern = field(init=False, repr=False)
    _escaped: re.Pattern = field(init=False, repr=False)
    _shapes: list = field(init=False, repr=False)

    def __post_init__(self):
        firsts = {mark[0] for mark in self.marks}
        if any(len(mark) < 2 or "\\" in mark or firsts & set(mark[1:]) for mark in self.marks):
            raise ValueError("a mark has two or more characters, no backslash, and no mark's first character inside")
        heads = "|".join(rf"{re.escape(mark[0])}(?=\\*{re.escape(mark[1:])})" for mark in self.marks)
        escaped = "|".join(rf"{re.escape(mark[0])}\\(?=\\*{re.escape(mark[1:])})" for mark in self.marks)
        shapes = [(role, re.compile(re.escape(turn.pattern).replace(r"\{text\}", "(?P<text>.*)")
                                    .replace(r"\{role\}", "(?P<role>.*)"), re.DOTALL))
                  for role, turn in [*self.turns.items(), (None, self.other)]]
        for name, value in (("_written", re.compile(heads)), ("_escaped", re.compile(escaped)), ("_shapes", shapes)):
            object.__setattr__(self, name, value)

    def escape(self, text: str) -> str:
        return self._written.sub(lambda found: found[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda found: found[0][0], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as pieces of text, each with whether it is learned."""
        turn = self.turns.get(role, self.other)
        head, tail = turn.pattern.replace("{role}", self.escape(role) if turn is self.other else role).split("{text}")
        if not turn.is_learned:
            return [(head + self.escape(text) + tail, False)]
        return [part for part in ((head, False), (self.escape(text), True), (tail, False)) if part[0]]

    def may_follow(self, role: str, before: str) -> bool:
        return before in self.turns.get(role, self.other).after

    def read_turn(self, written: str) -> tuple[str, str] | None:
        """Role and text of one whole turn, or None while its end is missing."""
        for role, shape in self._shapes:
            found = shape.fullmatch(written)
            if found and not any(mark in found["text"] for mark in self.marks):
                return (self.unescape(found["role"]) if role is None else role), self.unescape(found["text"])
        return None


#: Bracketed requests, answers that end with ``</s>``; an optional system turn comes first.
INSTRUCTIONS = ChatTemplate(
    turns={"system": Turn("[SYS] {text} [/SYS]", frozenset({""})),
           "user": Turn("[INST] {text} [/INST]", frozenset({"", "system", "assistant"})),
           "assistant": Turn(" {text}</s>", frozenset({"user"}), is_learned=True)},
    other=Turn("[TURN] {role} [SAYS] {text} [/TURN]"),
    marks=("[SYS]", "[/SYS]", "[INST]", "[/INST]", "</s>", "<s>", "[TURN]", "[SAYS]", "[/TURN]"))


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Write every turn by the template, as segments that join to the conversation's text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns come in order of ``turn`` (those without one last), then of
    role and text, and repeated rows are turns of their own.  Null roles and
    texts count as empty; rows without a ``conv_id`` form one conversation.  An
    empty table gives no rows.

    Returns ``conv_id``, ``segment`` (from 0), ``text``, ``is_learned`` (under
    the loss mask) and ``in_order``: false from the first turn on that may not
    follow the one before it.  Such turns are written all the same; leave them
    out by that flag.  Segments of a conversation lie together and in order.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before, number, in_order = (), "", 0, True
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part, rows = batch.slice(start, ROWS_AT_ONCE), []
                for conv_id, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                    if now != (conv_id,):
                        now, before, number, in_order = (conv_id,), "", 0, True
                    in_order = in_order and template.may_follow(role, before)
                    before = role
                    for piece, is_learned in template.segments(role, text):
                        rows.append((conv_id, number, piece, is_learned, in_order))
                        number += 1
                yield _batch(rows, (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()), SEGMENTS_SCHEMA)

    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = fixed_partitions(rows, "conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(write, SEGMENTS_SCHEMA)


def conversation_digests(segments: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back and describe each in one row.

    ``segments`` are as :func:`format_conversations` returns them.  Columns:
    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text and line
    end of every turn), ``loss_chars`` and ``loss_sha256`` (all learned text,
    as it was before it was escaped), ``formatted_chars`` and ``in_order``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or now.conv_id != row[0]:
                    done += [now.row()] if now else []
                    now = _Reader(row[0], template)
                now.add(*row[2:])
            yield _batch(done, DIGEST_TYPES, DIGESTS_SCHEMA)
        if now:
            yield _batch([now.row()], DIGEST_TYPES, DIGESTS_SCHEMA)

    return segments.mapInArrow(read, DIGESTS_SCHEMA)


class _Reader:
    """What has been read of one conversation."""

    def __init__(self, conv_id: int | None, template: ChatTemplate):
        self.conv_id, self.template, self.open, self.in_order = conv_id, template, "", True
        self.n_turns = self.loss_chars = self.chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, is_learned: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.in_order = in_order
        self.open += text
        if is_learned:
            learned = self.template.unescape(text)
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())
        turn = self.template.read_turn(self.open)
        if turn:
            self.n_turns += 1
            self.turns.update("{}\n{}\n".format(*turn).encode())
            self.open = ""

    def row(self) -> tuple:
        if self.open:
            raise ValueError(f"conversation {self.conv_id} ends within a turn")
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
                self.in_order)


DIGEST_TYPES = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())


def _batch(rows: list[tuple], types: tuple, schema: str) -> pa.RecordBatch:
    names = [f.split()[0] for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(columns, types)], names)
