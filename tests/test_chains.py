"""Pointer-jumping chain walks equal a step-by-step walk on random pointer graphs."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.chains import walk_chains


def walk(nodes: dict, start):
    seen = [start]
    cur = start
    while True:
        nxt = nodes[cur]
        if nxt is None:
            return len(seen) - 1, cur, "top"
        if nxt not in nodes:
            return len(seen) - 1, cur, "missing"
        if nxt in seen:
            return len(seen) - 1, cur, "loop"
        seen.append(nxt)
        cur = nxt


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_walk_chains_matches_step_by_step(spark, seed):
    rng = random.Random(seed)
    names = [f"p{i:03d}" for i in range(120)]
    nodes = {}
    for i, n in enumerate(names):
        roll = rng.random()
        if roll < 0.08:
            nodes[n] = None
        elif roll < 0.12:
            nodes[n] = "gone" + n
        elif roll < 0.9 and i > 0:
            nodes[n] = names[rng.randrange(0, i)]
        else:
            nodes[n] = rng.choice(names)
    nodes[names[5]] = names[5]
    df = spark.createDataFrame(sorted(nodes.items()), "node string, next string")
    got = {r.origin: (r.depth, r.last, r.ends) for r in walk_chains(spark, df).collect()}
    assert got == {n: walk(nodes, n) for n in names}
