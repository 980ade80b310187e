"""Access to servers that share group logins, against plain searches, and what its plans shuffle."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.tables import write
from tests.test_plans import plan_text
from tidemark.plans import groups as G

BASE = "DC=ad,DC=northvale,DC=test"


def dn(name):
    return f"cn={name},{BASE}".lower()


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """A made-up directory: two accounts of two entries each, cycles of groups, and groups known to many servers."""
    rng = random.Random(4)
    accounts = {f"p{i}": f"a{i // 2 if i < 4 else i}" for i in range(16)}
    people, names = list(accounts), [f"g{i}" for i in range(9)]
    members = {(g, m) for g in names for m in rng.sample(people, 3) + rng.sample(names, 1) if g != m}
    logins = {(g, f"s{s}") for g, n in zip(names, [6, 5, 1, 2, 1, 0, 0, 1, 0]) for s in rng.sample(range(8), n)}
    own = {("a0", "s1"), ("a5", "s2"), ("a6", "s7"), ("nobody", "s1")}
    rows = [{"distinguishedName": dn(p), "cn": p, "sAMAccountName": a.upper() if p == "p1" else a, "objectClass": ["user"], "objectCategory": "Person"} for p, a in accounts.items()]
    rows += [{"distinguishedName": dn(g), "cn": g, "sAMAccountName": g, "objectClass": ["group"], "member": [dn(m) for h, m in members if h == g]} for g in names]
    root = str(tmp_path_factory.mktemp("many"))
    write(spark, root, "dir_entries", rows)
    write(spark, root, "server_logins", [{"server": s, "name": f"NV\\{n}", "type": t, "sid": b"1"} for t, pairs in (("G", logins), ("U", own)) for n, s in pairs])

    def by_group(without=None):
        above, found = defaultdict(set), set()
        for g, m in members - {without}:
            above[m].add(g)
        for person, account in accounts.items():
            seen, todo = set(), [person]
            while todo:
                new = above[todo.pop()] - seen
                seen |= new
                todo += new
            found |= {(account, s) for g, s in logins if g in seen}
        return found

    return root, own & {(a, s) for a in accounts.values() for _, s in own}, members, by_group


@pytest.mark.parametrize("few", [0, 2, 32])
def test_access_and_decisive_memberships_equal_plain_searches(spark, made_up, monkeypatch, few):
    monkeypatch.setattr(G, "_FEW_SERVERS", few)
    root, own, members, by_group = made_up
    spelt = lambda pairs: {(a, *rest) for k, *rest in pairs for a in ([k, k.upper()] if k == "a0" else [k])}
    granted = by_group()
    via = {(a, s, "both" if (a, s) in own & granted else "direct" if (a, s) in own else "group") for a, s in own | granted}
    got = [tuple(r) for r in G.user_server_access(spark, root).collect()]
    assert sorted(got) == sorted(spelt(via))
    ended = {(a, s, dn(g), dn(m)) for g, m in members for a, s in granted - by_group((g, m)) - own}
    got = [tuple(r) for r in G.decisive_memberships(spark, root).collect()]
    assert sorted(got) == sorted(spelt(ended)) and ended


@pytest.mark.parametrize(
    "query, together",
    [
        (G.user_server_access, ("account#", "server#")),
        (G.disabled_users_with_access, ("account#", "server#")),
        (G.server_access_via_groups, ("account#", "login_name#")),
        (G.roster_group_access, ("ads_path#",)),
        (G.similar_groups, ("member_dn#",)),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_large_pairs_are_not_shuffled(spark, data_dir, query, together):
    text = plan_text(query(spark, f"{data_dir}/sf0.001"))
    keys = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert keys and not [k for k in keys if all(column in k for column in together)]
