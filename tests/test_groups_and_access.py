"""Nested groups, login decoding and user reconciliation on hand-built rows."""

from __future__ import annotations

import datetime as dt

from tests.tables import make, write
from tidemark.operators import access as A
from tidemark.plans import groups as G

TS = dt.datetime(2020, 1, 1)
BASE = "DC=x"


def entry(dn, classes, **kw):
    row = {"distinguishedName": dn, "cn": dn.split(",")[0][3:], "objectClass": classes,
           "objectCategory": "Group" if "group" in classes else "Person",
           "createTimeStamp": TS, "whenCreated": TS, "whenChanged": TS}
    row.update(kw)
    return row


def test_cycles_and_diamonds_give_each_group_once(spark, scratch):
    rows = [
        entry("CN=u,DC=x", ["user"], sAMAccountName="u"),
        entry("CN=A,DC=x", ["group"], member=["cn=U,dc=x", "CN=C,DC=x"]),
        entry("CN=B,DC=x", ["group"], member=["CN=u,DC=x"]),
        entry("CN=C,DC=x", ["group"], member=["CN=A,DC=x", "CN=B,DC=x"]),
        # A second page of group B, written in another case.
        entry("cn=b,DC=x", ["group"], member=["CN=missing,DC=x"]),
    ]
    write(spark, scratch, "dir_entries", rows)
    got = sorted((r.account, r.ads_path) for r in G.effective_groups_all(spark, scratch, base_dn=BASE).collect())
    assert got == [("u", "LDAP://CN=A,DC=x"), ("u", "LDAP://CN=B,DC=x"), ("u", "LDAP://CN=C,DC=x")]
    levels = {r.group_dn: r.level for r in G.user_group_distance(spark, scratch, base_dn=BASE).collect()}
    assert levels == {"cn=a,dc=x": 1, "cn=b,dc=x": 1, "cn=c,dc=x": 2}
    one = G.effective_groups_one(spark, scratch, "U ", base_dn=BASE).collect()
    assert sorted(r.cn for r in one) == ["A", "B", "C"] and {r.account for r in one} == {"U "}
    assert G.effective_groups_one(spark, scratch, "nobody", base_dn=BASE).count() == 0
    cycles = {r.group_dn: r.cycle_size for r in G.group_cycles(spark, scratch, base_dn=BASE).collect()}
    assert cycles == {"cn=a,dc=x": 2, "cn=c,dc=x": 2}
    members = {r.account: r.level for r in G.group_members_one(spark, scratch, "cn=c,dc=x", base_dn=BASE).collect()}
    assert members == {"u": 2}


def login(name, type_, **kw):
    # Logins, SIDs and servers here are made up for the tests.
    row = {"server": "s1", "name": name, "sid": bytearray(name.encode()), "type": type_, "is_disabled": 0,
           "create_date": TS, "modify_date": TS}
    row.update(kw)
    return row


def test_login_decoding(spark):
    rows = [
        login("a", "S", denylogin=1, hasaccess=0, is_disabled=1, is_policy_checked=1, is_expiration_checked=0),
        login("b", "S"),
        login("c", "U", hasaccess=0, is_policy_checked=1),
        login("sa", "S"),
        login("r", "R"),
    ]
    out = {r.name: r for r in A.login_audit(make(spark, "server_logins", rows)).collect()}
    assert sorted(out) == ["a", "b", "c"]
    assert (out["a"].access, out["a"].is_disabled, out["a"].check_policy, out["a"].check_expiration) == ("denied", True, "ON", "OFF")
    assert (out["b"].access, out["b"].check_policy) == ("granted", None)
    assert (out["c"].auth_kind, out["c"].access, out["c"].check_policy) == ("windows", "revoked", None)
    only_sa = A.login_audit(make(spark, "server_logins", rows), "SA ").collect()
    assert [r.name for r in only_sa] == ["sa"]


def test_legacy_decoding(spark):
    rows = [
        {"server": "s", "name": n, "sid": bytearray(b"\x01"), "xstatus": x, "srvid": None, "has_password": p}
        for n, x, p in [("w1", 5, None), ("w2", 4, None), ("q1", 1, True), ("q2", 2048 + 8, False)]
    ] + [{"server": "s", "name": "remote", "sid": bytearray(b"\x02"), "xstatus": 1, "srvid": 3}]
    out = {r.name: (r.auth_kind, r.access, r.has_password, r.old_hash_format)
           for r in A.legacy_login_audit(make(spark, "legacy_logins", rows)).collect()}
    assert out == {
        "w1": ("windows", "denied", None, None),
        "w2": ("windows", "granted", None, None),
        "q1": ("sql", "granted", True, False),
        "q2": ("sql", "granted", False, True),
    }


def test_user_reconciliation(spark):
    logins = make(spark, "server_logins", [login("app", "S", sid=bytearray(b"\x01")), login("Old", "S", sid=bytearray(b"\x09"))])
    users = make(
        spark,
        "db_users",
        [
            {"server": "s1", "database": "d", "user_name": "x", "sid": bytearray(b"\x01")},
            {"server": "s1", "database": "d", "user_name": "old ", "sid": bytearray(b"\x05")},
            {"server": "s1", "database": "d", "user_name": "gone", "sid": bytearray(b"\x06")},
            {"server": "s1", "database": "TempDB", "user_name": "t", "sid": bytearray(b"\x07")},
            {"server": "s2", "database": "d", "user_name": "app", "sid": bytearray(b"\x01")},
        ],
    )
    got = sorted((r.server, r.user_name, r.status, r.new_sid_hex) for r in A.reconcile_users(users, logins).collect())
    assert got == [
        ("s1", "gone", "no_login", None),
        ("s1", "old ", "relink", "0x09"),
        ("s1", "x", "linked", None),
        ("s2", "app", "no_login", None),
    ]


def test_effective_groups_for_named_accounts(spark, scratch):
    from tidemark.operators.graph import effective_groups
    from tidemark.sources.catalog import read_table

    rows = [
        entry("CN=u,DC=x", ["user"], sAMAccountName="u"),
        entry("CN=v,DC=x", ["user"], sAMAccountName="v"),
        entry("CN=A,DC=x", ["group"], member=["CN=u,DC=x", "CN=v,DC=x"]),
        entry("CN=B,DC=x", ["group"], member=["CN=A,DC=x"]),
    ]
    write(spark, scratch, "dir_entries", rows)
    names = spark.createDataFrame([("U ",)], "name string")
    got = effective_groups(spark, read_table(spark, scratch, "dir_entries"), BASE, names).collect()
    assert sorted((r.account, r.cn, r.level) for r in got) == [("u", "A", 1), ("u", "B", 2)]
