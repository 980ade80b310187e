"""Depth of nesting and memberships that cannot be done without, against plain searches."""

from __future__ import annotations

import random

from tests.tables import write
from tidemark.plans.groups import decisive_memberships, group_layers, user_server_access

BASE = "DC=ad,DC=northvale,DC=test"


def reach(edges, start):
    found, todo = {start}, [start]
    while todo:
        at = todo.pop()
        new = {b for a, b in edges if a == at} - found
        found |= new
        todo += new
    return found


def layers(nodes, edges):
    """Most blocks ahead of each node, by recursion over the condensed graph."""
    ahead = {n: reach(edges, n) for n in nodes}
    block = {n: min(m for m in ahead[n] if n in ahead[m]) for n in nodes}
    onward = {b: {block[y] for x, y in edges if block[x] == b} - {b} for b in block.values()}
    depth = lambda b: max((1 + depth(c) for c in onward[b]), default=0)
    return {n: depth(block[n]) for n in nodes}


def test_layers_of_random_groups(spark, tmp_path):
    rng = random.Random(2)
    names = [f"g{i:02}" for i in range(40)]
    # Made-up nesting: mostly upwards, with some cycles, a self-loop and two lone groups.
    edges = {(a, b) for a, b in ((rng.randrange(38), rng.randrange(38)) for _ in range(45)) if a < b or rng.random() < 0.3} | {(5, 5)}
    dn = lambda i: f"CN={names[i]},OU=Groups,{BASE}"
    rows = [
        {"distinguishedName": dn(i), "cn": names[i], "objectClass": ["top", "Group"], "member": [dn(a).upper() for a, b in edges if b == i] or None}
        for i in range(40)
    ]
    write(spark, str(tmp_path), "dir_entries", rows + rows[:3])
    got = {r.cn: (r.levels_above, r.levels_below) for r in group_layers(spark, str(tmp_path)).collect()}
    above, below = layers(range(40), edges), layers(range(40), {(b, a) for a, b in edges})
    assert got == {names[i]: (above[i], below[i]) for i in range(40)}
    assert max(above.values()) > 2


def test_decisive_memberships_equal_taking_each_out(spark, tmp_path):
    person = lambda n, account: {"distinguishedName": f"CN={n},{BASE}", "cn": n, "sAMAccountName": account, "objectClass": ["user"], "objectCategory": "Person"}
    users = [person("Ann", "ann"), person("Bob", "Bob "), person("Bob2", "bob"), person("Cy", "cy")]
    # A cycle between b and c, two ways from d to a, and a login of Cy's own on s1.
    members = {"a": ["b", "d", "Cy"], "b": ["c", "Bob"], "c": ["b", "Ann", "d"], "d": ["Bob2"]}

    def groups(without=None):
        return [
            {"distinguishedName": f"CN={g},{BASE}", "cn": g, "sAMAccountName": g, "objectClass": ["group"],
             "member": [f"CN={m},{BASE}" for m in own if (g, m) != without]}
            for g, own in members.items()
        ]

    logins = [("s1", "NV\\a", "G"), ("s2", "nv\\C", "G"), ("s1", "NV\\CY", "U")]
    rows = [{"server": s, "name": n, "type": t, "sid": b"1"} for s, n, t in logins]

    def access(without=None):
        root = str(tmp_path / "-".join(without or ("all",)))
        write(spark, root, "dir_entries", users + groups(without))
        write(spark, root, "server_logins", rows)
        return root, {(r.account, r.server) for r in user_server_access(spark, root).collect()}

    root, all_access = access()
    want = set()
    for g, own in members.items():
        for m in own:
            want |= {(*lost, f"cn={g},{BASE}".lower(), f"cn={m},{BASE}".lower()) for lost in all_access - access((g, m))[1]}
    assert {tuple(r) for r in decisive_memberships(spark, root).collect()} == want and want
