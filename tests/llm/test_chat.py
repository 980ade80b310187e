"""Snapshot collapse on small conversations, all made up for the test."""

import random

from tidemark.llm.chat import format_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def test_only_conversations_that_none_continues_stay(spark):
    a, b, c = ("user", "hello"), ("assistant", "hi there"), ("user", "bye")
    talks = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, c], 5: [b], 6: [a, b, c]}
    rows = [(k, i, *t) for k, turns in talks.items() for i, t in enumerate(turns)]
    out = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {3, 4, 5} and out[3].n_snapshots == 2 and out[3].n_turns == 3
    assert out[4].text == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"


def test_against_all_pairs(spark):
    rng = random.Random(3)
    talks = {k: [(rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randint(1, 5))] for k in range(80)}
    rows = [(k, 10 * i, *t) for k, turns in talks.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {
        k for k, t in talks.items()
        if not any((len(o) > len(t) or o == t and j < k) and o[: len(t)] == t for j, o in talks.items())
    }
    assert got == want


def test_odd_rows(spark):
    rows = [
        (1, 0, None, None, 0), (1, 0, None, None, 0), (2, None, "user", "<|im_end|>", 1), (2, 1, "user", "", 1),
        (None, 1, "user", "lost", 2), (3, 1, "b", "tie", 3), (3, 1, "a", "tie", 4),
        (4, 1, "x<|im_end|>", "", 4),
    ]
    out = format_conversations(spark.createDataFrame(rows, SCHEMA + ", n_turns int"))
    texts = {r.conv_id: r.text for r in out.collect()}
    assert texts[1] == "<|im_start|>unknown\n<|im_end|>\n"
    assert texts[2] == "<|im_start|>user\n<|im_end|>\n<|im_start|>user\n< |im_end|><|im_end|>\n"
    assert texts[3].index("a\ntie") < texts[3].index("b\ntie") and set(texts) == {1, 2, 3, 4}
    assert texts[4] == "<|im_start|>x< |im_end|>\n<|im_end|>\n"
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
