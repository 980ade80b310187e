"""The distributed closure equals a plain breadth-first search on random graphs."""

from __future__ import annotations

import random
from collections import deque

import pytest

from tidemark.operators.graph import closure


def brute_force(seeds, edges):
    out = {}
    adj = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    for origin, node, level in seeds:
        best = {}
        queue = deque([(node, level)])
        while queue:
            n, lv = queue.popleft()
            if n in best and best[n] <= lv:
                continue
            best[n] = lv
            for d in adj.get(n, []):
                queue.append((d, lv + 1))
        for n, lv in best.items():
            key = (origin, n)
            out[key] = min(lv, out.get(key, lv))
    return {(o, n, lv) for (o, n), lv in out.items()}


@pytest.mark.parametrize("seed", [4, 5])
def test_closure_matches_breadth_first_search(spark, seed):
    rng = random.Random(seed)
    nodes = [f"g{i}" for i in range(30)]
    edges = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)}
    got = closure(spark, spark.createDataFrame(sorted(edges), "src string, dst string"))
    seeds = [(s, d, 1) for s, d in edges]
    assert {(r.origin, r.node, r.level) for r in got.collect()} == brute_force(seeds, edges)
