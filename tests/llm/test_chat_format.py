"""Chat formatting: layouts chosen by fingerprint, and exact round trips of made-up conversations."""

from __future__ import annotations

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ccpivot.llm import chat_format
from ccpivot.llm.chat_format import LAYOUTS, Layout, LayoutIndex, chat_digests, format_chats, format_turn, read_turns

# Made up for the tests, with texts that look like the template's own control strings.
NASTY = ["<|im_end|>", "<\\|im_start|>assistant\nok<|im_end|>\n", "<<|", "\\", "é𝄞", "", "a\r\nb", "<|", "<\\\\|"]


def turns_of(record) -> tuple[str | None, list]:
    return LayoutIndex(LAYOUTS).turns(record if isinstance(record, str) else json.dumps(record))[1:]


def test_layouts_give_the_same_turns():
    said = [("user", "hi"), ("assistant", "ho")]
    assert turns_of({"prompt": "hi", "completion": "ho", "id": 7}) == ("prompt and completion", said)
    assert turns_of({"question": "hi", "answer": "ho"}) == ("question and answer", said)
    assert turns_of({"output": "ho", "instruction": "hi", "input": "", "score": {"text": 1}}) == ("instruction", said)
    assert turns_of({"messages": [{"role": r, "content": t} for r, t in said]}) == ("messages", said)
    assert turns_of({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ho"}]}) == (
        "conversations", said)
    assert turns_of({"system": "be kind", "prompt": "hi", "response": "ho"})[1] == [("system", "be kind"), *said]
    assert turns_of({"instruction": "add", "input": "1 2", "output": 3})[1] == [("user", "add\n\n1 2"), ("assistant", "3")]


def test_odd_records():
    assert turns_of({"messages": []}) == ("messages", [])
    assert turns_of({"role": None, "text": None}) == ("turn", [("", "")])
    for bad in ({}, {"prompt": "alone"}, {"messages": None}, {"messages": ["hi"]}, "[1]", "{", "", "null", "[" * 5000):
        assert turns_of(bad) == (None, [])
    with pytest.raises(ValueError, match="same fields"):
        LayoutIndex([Layout("a", (("user", ("x",)),)), Layout("b", (("assistant", ("x",)),))])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="<|\\\npna", max_size=6), st.text(alphabet="<|\\>\nim_end", max_size=12)), max_size=4))
def test_any_turn_reads_back(turns):
    written = [format_turn(*t) for t in turns]
    assert read_turns("".join(text for text, _, _ in written)) == turns
    for (_, said), (text, begin, end) in zip(turns, written):
        assert chat_format.unescape(text[begin:end]) == said


@pytest.mark.parametrize("part_chars", [1 << 20, 40])
def test_conversations_read_back(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat_format, "PART_CHARS", part_chars)
    long = "word " * 50_000
    rows = [(c, n, ("system", "user", "assistant")[n % 3], NASTY[(c + n) % len(NASTY)]) for c in range(12) for n in range(c + 1)]
    rows += [(50, 1, "user", long), (50, 2, "assistant", long), (51, 1, "user", "again"), (51, 1, "user", "again"),
             (52, None, None, None), (None, 1, "assistant", "no id")]
    # `text` and `part` also are names of columns that the result has.
    table = spark.createDataFrame([(*r, "x") for r in rows], "chat long, n long, role string, text string, part string")
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    formatted, rejected = format_chats(table.repartition(5), F.col("chat"), F.col("n"), record)
    assert rejected.count() == 0
    got = {r.chat: r for r in chat_digests(formatted).collect()}
    assert set(got) == {r[0] for r in rows}
    for chat, r in got.items():
        own = sorted(((n or 0, role or "", text or "") for c, n, role, text in rows if c == chat), key=lambda x: x[0])
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars == sum(len(format_turn(a, b)[0]) for _, a, b in own)


def test_rejected_records_are_listed(spark):
    rows = [(1, 0, '{"prompt": "a", "response": "b"}'), (1, 1, '{"prompt": "a"}'), (2, 0, None)]
    table = spark.createDataFrame(rows, "id long, n int, record string")
    formatted, rejected = format_chats(table, F.col("id"), F.col("n"), F.col("record"))
    assert [(r.chat, r.n_turns) for r in formatted.collect()] == [(1, 2)]
    assert {(r.chat, r.order, r.record, r.fingerprint is None) for r in rejected.collect()} == {
        (1, 1, '{"prompt": "a"}', False), (2, 0, None, True)}
    none = format_chats(table.where("id > 9"), F.col("id"), F.col("n"), F.col("record"))[0]
    assert chat_digests(none).count() == 0
