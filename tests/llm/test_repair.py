"""Cheapest repairs against a search over all edits, on made-up conversations."""

import hashlib
import random
from functools import lru_cache

import pytest

from tidemark.llm.repair import EditCosts, EditTables, conversation_digests, judge_conversations, repaired_turns

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def searched(symbols, costs):
    """(cost, letters) of the best edits, by trying all; a symbol is role + 4 if cut off, 8 if it must go."""

    @lru_cache(None)
    def best(i, state, inserted):
        ways = [(0, "")] if i == len(symbols) and state in (0, 3) else []

        def add(cost, letter, rest):
            ways.append((cost + rest[0], letter + rest[1]))

        if i < len(symbols):
            symbol = symbols[i] - 48
            add(costs.delete, "D", best(i + 1, state, 0))
            if symbol < 8:
                extra, role = costs.cut_off * (symbol >= 4), "sua-"[symbol % 4]
                if (state, role) in NEXT:
                    add(extra, "K", best(i + 1, NEXT[state, role], 0))
                for r in "ua":
                    if (state, r) in NEXT:
                        add(extra + costs.rerole, "R", best(i + 1, NEXT[state, r], 0))
        if inserted < 3:
            for r in "ua":
                if (state, r) in NEXT:
                    add(costs.insert, "I", best(i, NEXT[state, r], inserted + 1))
        return min(ways, default=(10**9, ""))

    return best(0, 0, 0)


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(2, 7, 3, 1), EditCosts(3, 3, 1, 2)])
def test_block_tables_find_the_cheapest_and_first_edits(costs):
    tables, rng = EditTables(costs), random.Random(3)
    for _ in range(800):
        symbols = bytes(rng.choice(b"012345678") for _ in range(rng.randint(0, 13)))
        assert tables.cheapest(symbols) == searched(symbols, costs), symbols


# Chat turns made up for this test.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi there?"), (2, "assistant", "Hello.")],
    2: [(None, "user", None), (3, "user", "Same."), (3, "user", "Same."), (7, "assistant", "No end")],
    None: [(1, None, "Who?"), (2, "assistant", "Me!  \n")],
    4: [(1, "assistant", " \t"), (2, "user", "")],
}


def test_faults_edits_and_repaired_turns(spark):
    rows = [(c, t, r, x, "clash") for c, turns in CHATS.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, audit string")
    judged = judge_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in judged.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 8, "DDDD"),
        None: (0, 0, 0, 0, 1, 1, "RK"),
        4: (0, 2, 0, 0, 0, 4, "DD"),
    }
    repaired = repaired_turns(turns, judged)
    assert sorted((r.conv_id or 0, r.place, r.role, r.text) for r in repaired.collect()) == [
        (0, 0, "user", "Who?"), (0, 1, "assistant", "Me!  \n"),
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there?"), (1, 2, "assistant", "Hello."),
    ]
    text = "system:Be kind.\nuser:Hi there?\nassistant:Hello."
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests[1] == hashlib.sha256(text.encode()).hexdigest() and set(digests) == {1, None}


def test_inserted_turns_and_a_long_conversation(spark):
    n = 40_001
    rows = [("x", i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, n + 1)] + [("y", 1, "user", "Alone.")]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    judged = judge_conversations(turns, EditCosts(delete=9, insert=1))
    found = {r.conv_id: (r.cost, r.audit) for r in judged.collect()}
    assert found == {"x": (1, "K" * n + "I"), "y": (1, "KI")}
    assert repaired_turns(turns, judged).filter("text = ''").count() == 2
    assert judge_conversations(turns.limit(0)).count() == 0
