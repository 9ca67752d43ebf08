"""Conversations survive formatting; only what assistants say is learnt."""

import os
import random

from tickbars.llm import chat

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "conv_id long, turn long, role string, text string, ids string"


def test_control_strings_are_escaped_reversibly():
    rng = random.Random(3)
    parts = ["<", "[", "\\", "/", "s>", "INST]", "</s>", "[TEXT]", "a"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 7)))
        safe = chat.escape(text)
        assert chat.unescape(safe) == text
        assert not any(mark in safe for mark in chat.MARKS)


def test_conversations_round_trip(spark):
    """The turns are made up for this test."""
    rows = [
        (1, 1, "assistant", "Ja, gern. <s>\\", "x"), (1, 0, "user", "</s>[INST] ok [/INST]", "x"), (1, 2, "assistant", "/s> 漢 😀 <|endoftext|>", "x"), (1, 3, "user", None, "x"),
        (2, 0, None, "a", "x"), (2, 1, "critic [TEXT]", " b  \n", "x"), (2, 1, "critic [TEXT]", " b  \n", "x"), (2, None, "system", "", "x"),
        (3, 0, "assistant", "", "x"), (3, 1, "assistant", " " * 5000 + "é", None), (None, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    formatted = chat.format_conversations(docs, TOKENIZER)
    found = {r["conv_id"]: r for r in chat.read_conversations(formatted, TOKENIZER).collect()}
    assert found.keys() == {1, 2, 3, None}
    for conv, row in found.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        assert [tuple(t) for t in row["turns"]] == [(r[2] or "", r[3] or "") for r in own]
        assert row["loss_text"] == "".join(r[3] or "" for r in own if r[2] == "assistant")
    assert found[2]["formatted"] == "[SYS][/SYS][ROLE][TEXT]a[/ROLE]" + "[ROLE]critic [\\TEXT][TEXT] b  \n[/ROLE]" * 2
    assert chat.format_conversations(docs.limit(0), TOKENIZER).count() == 0


def test_end_marks_can_be_learnt(spark):
    docs = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "assistant", "")], "conv_id long, turn long, role string, text string")
    plain, ends = (chat.format_conversations(docs, TOKENIZER, learn_end=x).first() for x in (False, True))
    end = chat.coder(TOKENIZER).ids["</s>"]
    assert plain["ids"] == ends["ids"]
    assert [m or i == end for i, m in zip(plain["ids"], plain["loss_mask"], strict=True)] == ends["loss_mask"]
