"""Unusual amounts and totals of organisational units on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from tests.tables import write
from tidemark.plans.directory import org_tree_totals
from tidemark.plans.ledger import unusual_amounts

BASE = "DC=ad,DC=northvale,DC=test"


def test_unusual_amounts_lie_outside_a_range_of_the_right_rank(spark, tmp_path):
    rng, day = random.Random(1), dt.datetime(2024, 1, 1)
    amounts = {1: [rng.randint(-500, 900) for _ in range(4000)] + [99_999, 99_999, -80_000], 2: [5] * 78 + [10_000], 3: [7] * 200 + [8], None: [1, 99_999]}
    rows = [{"account": a, "doc_id": i, "line_seq": 1, "amount": Decimal(v), "doc_date": day} for a, own in amounts.items() for i, v in enumerate(own)]
    write(spark, str(tmp_path), "project_dists", rows + [{"account": 1, "amount": None, "doc_date": day, "line_seq": 1}])
    out = unusual_amounts(spark, str(tmp_path)).collect()
    ((low, high),) = {(r.low, r.high) for r in out if r.account == 1}
    own, n = amounts[1], len(amounts[1])
    assert sum(v < low for v in own) <= 0.0125 * n and sum(v <= low for v in own) >= 0.0075 * n and low in own
    assert sum(v < high for v in own) <= 0.9925 * n and sum(v <= high for v in own) >= 0.9875 * n and high in own
    want = Counter((1, v) for v in own if v < low - (high - low) or v > high + (high - low))
    assert Counter((r.account, int(r.amount)) for r in out) == want + Counter({(3, 8): 1}) and sum(want.values()) == 3


def test_unit_totals_add_up_all_units_below(spark, tmp_path):
    # Made-up staff: unit, account and how often the row is there.
    staff = [("OU=Roads,OU=Staff", "ann"), ("OU=roads,OU=Staff", "Bob "), ("OU=North\\, East,OU=Roads,OU=Staff", "cy"), ("OU=Staff", None)]
    entries = [
        {"distinguishedName": f"CN=p{i},{unit},{BASE}", "cn": f"p{i}", "sAMAccountName": account, "title": "Clerk", "mail": f"p{i}@northvale.test",
         "objectClass": ["top", "person", "user"], "objectCategory": "Person", "givenName": "A", "sn": "B", "telephoneNumber": "1"}
        for i, (unit, account) in enumerate(staff)
    ]
    write(spark, str(tmp_path), "dir_entries", entries)
    logins = [("s1", "NV\\ann", "U"), ("s1", "NV\\ann", "U"), ("s2", "nv\\ANN", "U"), ("s1", "NV\\bob", "U"), ("s1", "NV\\cy", "U"), ("s1", "cy", "S")]
    write(spark, str(tmp_path), "server_logins", [{"server": s, "name": n, "type": t, "sid": b"1"} for s, n, t in logins])
    got = {r.unit.removesuffix("," + BASE.lower()): tuple(r)[2:] for r in org_tree_totals(spark, str(tmp_path)).collect()}
    assert got["ou=north\\, east,ou=roads,ou=staff"] == (1, 1, 1, 1)
    assert got["ou=roads,ou=staff"] == (2, 3, 3, 4)
    assert got["ou=staff"] == (1, 0, 4, 4)
    assert got["dc=test"] == (0, 0, 4, 4) and len(got) == 6
    parents = {r.unit: r.parent for r in org_tree_totals(spark, str(tmp_path)).collect()}
    assert parents["dc=test"] is None and parents["dc=northvale,dc=test"] == "dc=test"
