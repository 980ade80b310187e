"""Groups that reach nearly the same users, against comparing every pair."""

from __future__ import annotations

import random

from tests.tables import write
from tidemark.plans.groups import similar_groups

BASE = "DC=ad,DC=northvale,DC=test"


def test_overlaps_equal_comparing_all_pairs(spark, tmp_path):
    rng = random.Random(7)
    person = lambda i: f"CN=p{i},{BASE}"
    users = [{"distinguishedName": person(i), "cn": f"p{i}", "objectClass": ["user"], "objectCategory": "Person"} for i in range(80)]
    sets = {f"g{i:02}": set(rng.sample(range(80), rng.choice([1, 2, 20, 40]))) for i in range(15)}
    for i in range(15):
        # Copies of made-up groups, some with a few members changed; the last ones are equal.
        own = set(sets[f"g{i:02}"])
        sets[f"h{i:02}"] = own ^ set(rng.sample(range(80), i % 4))
    sets["none"] = set()
    groups = [{"distinguishedName": f"CN={g},{BASE}", "cn": g, "objectClass": ["group"], "member": [person(i).upper() for i in own]} for g, own in sets.items()]
    # A group that holds only another one reaches the same users.
    groups.append({"distinguishedName": f"CN=outer,{BASE}", "cn": "outer", "objectClass": ["group"], "member": [f"CN=g03,{BASE}"]})
    sets["outer"] = sets["g03"]
    write(spark, str(tmp_path), "dir_entries", users + groups + groups[:4])
    got = {(r.group_dn, r.other_dn): (r.shared_users, round(r.overlap, 9)) for r in similar_groups(spark, str(tmp_path)).collect()}
    dn = lambda g: f"cn={g},{BASE}".lower()
    want, equal = {}, set()
    for a in sets:
        for b in sets:
            either, both = sets[a] | sets[b], sets[a] & sets[b]
            if dn(a) < dn(b) and either and len(both) / len(either) >= 0.8:
                want[dn(a), dn(b)] = (len(both), round(len(both) / len(either), 9))
                equal |= {(dn(a), dn(b))} if sets[a] == sets[b] else set()
    assert got.items() <= want.items() and equal <= got.keys() and len(got) >= 0.9 * len(want)
