"""Hand-written rows for directory chains, the server summary and the ledger summary."""

from __future__ import annotations

from tests.tables import write
from tidemark.plans.directory import manager_chain
from tidemark.plans.jobs import audit_server_security, correct_ledger
from tidemark.sources.catalog import SCHEMAS

BASE = "DC=ad,DC=northvale,DC=test"


def test_each_row_of_a_dn_follows_its_own_manager(spark, scratch):
    dn = lambda name: f"CN={name},{BASE}"
    people = [("a", None), ("a", "b"), ("a", "c"), ("b", None), ("c", "d"), ("d", "a"), ("e", "gone"), ("e", "b")]
    write(spark, scratch, "dir_entries", [
        {"distinguishedName": dn(n), "sAMAccountName": n, "manager": m and dn(m), "objectClass": ["user"]} for n, m in people
    ])
    out = [(r.account, r.depth, r.top_manager_dn, r.ends) for r in manager_chain(spark, scratch).collect()]
    assert sorted(out, key=str) == sorted([
        ("a", 0, None, "top"), ("a", 1, dn("b"), "top"), ("a", 2, dn("d"), "loop"), ("b", 0, None, "top"),
        ("c", 3, dn("b"), "top"), ("d", 2, dn("b"), "top"), ("e", 0, None, "dangling"), ("e", 1, dn("b"), "top"),
    ], key=str)


def test_server_names_made_of_digits_stay_apart(spark, scratch):
    write(spark, scratch, "server_logins", [
        {"server": s, "name": n, "sid": n.encode(), "type": "S", "is_disabled": 0} for s, n in (("001", "x"), ("1", "x"), ("1", "y"))
    ])
    write(spark, scratch, "db_users", [])
    out = audit_server_security(spark, scratch, f"{scratch}/out")
    assert {r.server: r.logins for r in out.collect()} == {"001": 1, "1": 2}


def test_empty_tables_keep_their_summary_row(spark, scratch):
    for name in ("project_docs", "project_dists", "asset_dists", "account_xwalk"):
        assert name in SCHEMAS
        write(spark, scratch, name, [])
    out = {r.table_name: (r.rows_in, r.rows_out) for r in correct_ledger(spark, scratch, out_dir=f"{scratch}/out").collect()}
    assert out == {"project_docs": (0, 0), "project_dists": (0, 0), "asset_dists": (0, 0)}
