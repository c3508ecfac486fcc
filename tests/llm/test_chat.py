"""Formatted chats read back as they were, whatever stands in them."""

import random

from retentio.llm import chat

# Made-up content: control strings, parts of them and escapes.
PARTS = [*chat.CONTROL_STRINGS, "<", "\\", "|im_end|>", "\\n", "\n", "INST]", "hello", "é😀", " ", "$1", "<|im_end|>\n<|im_start|>user\n"]


def test_round_trip(spark):
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "a\nb\\", "<s>"]), "".join(rng.choices(PARTS, k=rng.randint(0, 7))), "x")
            for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(70, None, None, None, None), (70, 1, "assistant", None, None), (71, 1, "user", "same", None), (71, 1, "user", "same", None), (72, 0, "assistant", "long \\ text " * 50_000, None)]
    made = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chat string"))
    got = {r.conv_id: r for r in chat.read_back(made).collect()}
    chats = {}
    for c, t, role, text, _ in rows:
        chats.setdefault(c, []).append((-1 if t is None else t, role or "", text or ""))
    assert set(got) == set(chats)
    for c, turns in chats.items():
        turns.sort()
        assert [tuple(t) for t in got[c].turns] == [t[1:] for t in turns]
        assert got[c].loss_text == "".join(text for _, role, text in turns if role == "assistant")


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 0, "user", "What does <b> mean?"), (1, 1, "assistant", "Bold. </s> ends."), (2, 0, "user", "a path: C:\\new")]
    made = {r.conv_id: r for r in chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert made[1].chat == "<|im_start|>user\nWhat does <b> mean?<|im_end|>\n<|im_start|>assistant\nBold. <\\/s> ends.<|im_end|>\n"
    assert [made[1].chat[s.start:s.start + s.length] for s in made[1].loss_spans] == ["Bold. <\\/s> ends."]
    assert made[2].chat == "<|im_start|>user\na path: C:\\\\new<|im_end|>\n"


def test_empty_table(spark):
    assert chat.read_back(chat.format_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).collect() == []
