"""Chats read back exactly; turn order and loss flags. All turns are made up for the tests."""

import hashlib
import random

from tablelearn.llm.chat_digest import formatted_chat_digests
from tablelearn.llm.chat_format import Template, escape, format_chats, read_turn, segments, unescape


def test_control_strings_in_texts_come_back():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "|", "\\", "<|", "<|end|>", "<|turn|>", "a", "\n", ">"], k=rng.randint(0, 9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)
        parts = segments("assistant", text, Template())
        assert read_turn(parts, Template()) == ("assistant", text)
        assert [unescape(t) for t, loss in parts if loss] == [text]


def test_order_of_roles(spark):
    turns = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a"), (2, 0, "assistant", "a"), (2, 1, "assistant", "b"), (3, 0, None, None)]
    got = format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id, r.turn, r.order_ok) for r in got) == [
        (1, 0, True), (1, 1, True), (1, 2, True), (2, 0, False), (2, 1, False), (3, 0, False)
    ]


def test_digests_match_the_turns(spark):
    rng = random.Random(2)
    chats = {
        at: [(rng.choice(["user", "assistant", "tool|>"]), rng.choice(["hi", None, "", "<|end|>", "é 混\n"])) for _ in range(rng.randint(1, 30))]
        for at in range(60)
    }
    rows = [(at, n, role, text, "x") for at, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segments string")
    got = {r.conv_id: r for r in formatted_chat_digests(table).collect()}
    assert len(got) == len(chats)
    for at, turns in chats.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        r = got[at]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_null_conversations_and_empty_table(spark):
    table = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "user", "b")], "conv_id long, turn int, role string, text string")
    assert [r.n_turns for r in formatted_chat_digests(table).collect()] == [2]
    assert formatted_chat_digests(table.limit(0)).count() == 0
