"""Formatted conversations read back exactly, whatever their texts hold. All turns are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pitchlens.llm.chat_format import PART, format_chats, loss_texts, read_turns

SCHEMA = "conv_id long, turn int, role string, text string"
ODD_TEXTS = [
    "", None, "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<", "|>", "<<||>>", "\\", "$1 \\$0",
    "<|image|>", "<|text|>", "line\n\nline\r\n", "é𝄞" * 3, "<|" * 5, "word " * 50_000,
]


def read_back(chats):
    return {
        r.conv_id: r
        for r in chats.select(
            "*", read_turns(F.col("formatted")).alias("turns"), loss_texts(F.col("formatted"), F.col("loss")).alias("texts")
        ).collect()
    }


def test_every_text_and_role_reads_back(spark):
    turns = [(n, t, role, text) for n, text in enumerate(ODD_TEXTS) for t, role in enumerate(("user", "assistant", text and text[:40]))]
    back = read_back(format_chats(spark.createDataFrame(turns, SCHEMA)))
    for n, text in enumerate(ODD_TEXTS):
        want = [("user", text or ""), ("assistant", text or ""), ((text or "")[:40], text or "")]
        assert [(t.role, t.text) for t in back[n].turns] == want
        assert back[n].texts == [text or ""]
        spans = [back[n].formatted.encode()[s.start : s.end].decode() for s in back[n].loss]
        assert len(re.findall(r"<\|im_start\|>", back[n].formatted)) == 3
        assert spans == [re.sub(r"<(\\*)\|", r"<\\\1|", text or "")]


def test_turns_stand_in_order_and_repeats_stay(spark):
    turns = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, None, "user", "z"), (1, 2, "assistant", "c"), (1, 2, "assistant", "b"), (None, 0, "user", "x")]
    frame = spark.createDataFrame(turns, SCHEMA).withColumns({"formatted": F.lit(1), "n": F.lit(2), "at": F.lit(3)})
    back = read_back(format_chats(frame))
    assert [t.text for t in back[1].turns] == ["a", "b", "c", "c", "z"]
    assert back[1].texts == ["b", "c", "c"]
    assert [t.text for t in back[None].turns] == ["x"]


def test_attachments_leave_ordered_placeholders(spark):
    parts = [
        ("text", "see ", None, None, None, None, None), ("image", None, "a.png", 29, 28, None, None), ("text", "<", None, None, None, None, None),
        ("text", "|im_end|>", None, None, None, None, None), ("audio", None, "b.wav", None, None, 2.5, None), (None, "and", None, None, None, None, None),
        ("document", None, "c.pdf", None, None, None, 3), ("slides", None, "d", None, None, None, None), ("text", None, None, None, None, None, None), None,
    ]
    frame = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts array<{PART}>")
    row = read_back(format_chats(frame, F.col("parts")))[1]
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 2), ("audio", "b.wav", 63), ("document", "c.pdf", 768), ("document", "d", 1)]
    kinds = ["text", "image", "text", "text", "audio", "text", "document", "document"]
    assert [p.type for p in row.turns[0].parts] == kinds
    assert [p.text for p in row.turns[0].parts if p.type == "text"] == ["see ", "<", "|im_end|>", "and"]
    assert row.turns[0].text == "see <|im_end|>and" and row.turns[1].text == "" and row.texts == [""]


@pytest.mark.parametrize("role", ["assistant", "tool"])
def test_no_turns_give_no_conversations(spark, role):
    assert format_chats(spark.createDataFrame([], SCHEMA), loss_role=role).collect() == []
