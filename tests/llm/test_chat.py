"""Formatted conversations against a plain reading of the same rows."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest

from marquee.llm.chat import INSTRUCTIONS, ChatTemplate, Turn, conversation_digests, format_conversations
from marquee.tables import load_table
from tests.conftest import sf_dir

SCHEMA = "conv_id long, turn long, role string, text string, segment string, is_learned string, in_order string"
# Made-up turns: control strings, escaped ones and parts of them.
PARTS = ["</s>", "[INST]", "[/INST]", "[", "<", "/s>", "\\", "[\\INST]", "<\\\\/s>", "[SAYS]", " ", "\n", "ok", "é", "\U0001f600", "INST]", "[/TURN]"]


def conversations(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)


def plain_digests(rows):
    """One row for each conversation, by sorting and joining in plain Python."""
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode())
    out = {}
    for conv_id, turns in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        out[conv_id] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                        hashlib.sha256(learned.encode()).hexdigest())
    return out


def digests(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in df.collect()}


def test_escaping_is_reversible_and_hides_every_mark():
    rnd = random.Random(1)
    for _ in range(5000):
        text = "".join(rnd.choices(PARTS, k=rnd.randint(0, 9)))
        escaped = INSTRUCTIONS.escape(text)
        assert INSTRUCTIONS.unescape(escaped) == text and not any(m in escaped for m in INSTRUCTIONS.marks)
        for role in ("system", "user", "assistant", "tool [SAYS] ", ""):
            written = "".join(piece for piece, _ in INSTRUCTIONS.segments(role, text))
            assert INSTRUCTIONS.read_turn(written) == (role, text)


def test_made_up_conversations_come_back(spark):
    rnd, rows = random.Random(2), []
    for conv_id in [*range(60), None]:
        for turn in range(rnd.randint(1, 9)):
            role = rnd.choice(["user", "assistant", "system", "tool", None, ""])
            rows.append((conv_id, rnd.choice([turn, 0, None]), role, rnd.choice([None, "", "".join(rnd.choices(PARTS, k=8))])))
    rows += rows[:7]
    segments = format_conversations(conversations(spark, rows))
    assert digests(conversation_digests(segments)) == plain_digests(rows)


def test_all_stored_conversations_come_back(spark):
    table = load_table(spark, sf_dir("sf0.01"), "conversations")
    rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    assert digests(conversation_digests(format_conversations(table))) == plain_digests(rows)


def test_order_and_learned_text(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a</s>"), (1, 3, "user", "v"),
            (2, 0, "assistant", "a"), (3, 0, "user", "u"), (3, 1, "user", "u"), (3, 2, "assistant", "a"), (4, 0, "tool", "t")]
    got = {}
    for r in format_conversations(conversations(spark, rows)).orderBy("conv_id", "segment").collect():
        got.setdefault(r.conv_id, []).append((r.text, r.is_learned, r.in_order))
    assert got[1] == [("[SYS] s [/SYS]", False, True), ("[INST] u [/INST]", False, True), (" ", False, True),
                      ("a<\\/s>", True, True), ("</s>", False, True), ("[INST] v [/INST]", False, True)]
    assert [o for *_, o in got[2]] == [False] * 3
    assert [o for *_, o in got[3]] == [True, False, False, False, False]
    assert got[4] == [("[TURN] tool [SAYS] t [/TURN]", False, False)]


def test_long_texts_and_no_rows(spark):
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", "[INST] long " * 50_000) for k in range(4)]
    assert digests(conversation_digests(format_conversations(conversations(spark, rows)))) == plain_digests(rows)
    assert format_conversations(conversations(spark, [])).count() == 0
    assert conversation_digests(format_conversations(conversations(spark, []))).count() == 0


def test_marks_that_could_overlap_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate({}, Turn("<<a {text}"), ("<<a",))
