"""Changes between directory exports, the parcel register, relinking and views on hand-written rows."""

from __future__ import annotations

import datetime as dt

from tests.tables import write
from tidemark.plans import access, changes, directory, linkage

TS = dt.datetime(2020, 1, 1)
BASE = "DC=x"


def entry(dn, classes, **kw):
    return {"distinguishedName": dn, "cn": dn.split(",")[0][3:], "objectClass": classes,
            "objectCategory": "Group" if "group" in classes else "Person",
            "createTimeStamp": TS, "whenCreated": TS, "whenChanged": TS} | kw


def person(name, **kw):
    # Made-up staff.
    return entry(f"CN={name},OU=o,DC=x", ["user"], **({
        "sAMAccountName": name, "mail": f"{name}@x.test", "title": "Clerk", "telephoneNumber": "1", "givenName": name, "sn": name,
        "displayName": name, "department": "D", "userPrincipalName": name, "manager": "CN=m,DC=x"} | kw))


def test_membership_changes_ignore_order_paging_and_case(spark, scratch):
    write(spark, scratch, "dir_entries_prior", [
        entry("CN=g,DC=x", ["group"], member=["CN=a,DC=x", "CN=b,DC=x"]), entry("CN=gone,DC=x", ["group"], member=["CN=a,DC=x"])])
    write(spark, scratch, "dir_entries", [
        entry("CN=G,DC=x", ["group"], member=["CN=c,DC=x"]), entry("CN=g,DC=x", ["group"], member=["cn=A,DC=x", "CN=a,DC=x"])])
    got = sorted(tuple(r) for r in changes.group_membership_changes(spark, scratch, base_dn=BASE).collect())
    assert got == [
        ("cn=g,dc=x", "cn=b,dc=x", "removed", "missing"), ("cn=g,dc=x", "cn=c,dc=x", "added", "missing"),
        ("cn=gone,dc=x", "cn=a,dc=x", "removed", "missing")]


def test_staff_changes_tell_joiners_leavers_and_movers(spark, scratch):
    write(spark, scratch, "dir_entries_prior", [person("ann"), person("ann"), person("bo"), person("same")])
    write(spark, scratch, "dir_entries", [person("ann", title="Chief"), person("Cy"), person("same")])
    rows = changes.staff_changes(spark, scratch, base_dn=BASE, mail_domain="x.test").collect()
    got = {(r.account, r.attribute): (r.change, r.old_values, r.new_values) for r in rows}
    assert len(got) == len(rows) and got["ann", "Title"] == ("changed", ["Clerk"], ["Chief"])
    assert got["bo", "EMail"] == ("left", ["bo@x.test"], []) and got["cy", "EMail"] == ("joined", [], ["Cy@x.test"])
    assert {a for a, _ in got} == {"ann", "bo", "cy"} and [k for k in got if k[0] == "ann"] == [("ann", "Title")]
    # The location is unknown before and after, so it is no change.
    assert ("bo", "Location") not in got or got["bo", "Location"][1]


def test_views_can_be_joined(spark, scratch):
    write(spark, scratch, "dir_entries", [person("ann"), person("bo")])
    write(spark, scratch, "position_logins", [{"LoginName": "ANN ", "PositionCode": "p"}, {"LoginName": "zed", "PositionCode": "q"}])
    got = {r.view_name: r.n_rows for r in directory.directory_views(spark, scratch, BASE, "x.test").collect()}
    assert got == {"directory_users": 2, "position_roster": 1}
    joined = spark.sql(
        "SELECT r.PositionCode, u.Title FROM position_roster r JOIN directory_users u ON lower(trim(r.LoginName)) = lower(u.Account)"
    )
    assert [tuple(r) for r in joined.collect()] == [("p", "Clerk")]


def test_parcel_register_keeps_every_parcel(spark, scratch):
    write(spark, scratch, "road_names", [{"row_id": 7, "road": "Elm St", "municipality": "N"}])
    write(spark, scratch, "civic_addresses", [
        {"object_id": 1, "road": "ELM ST", "address": "1 Elm St", "postal_code": "A"},
        {"object_id": 2, "road": "Oak", "address": "2 Oak", "road_id": 99}])
    write(spark, scratch, "parcel_addresses", [
        {"row_id": 10, "addr1": "1", "addr2": "Elm", "addr3": "St", "roll_number": "r"},
        {"row_id": 11, "addr1": "2", "addr2": "O", "addr3": "ak", "roll_number": "r"},
        {"row_id": 12, "addr1": "x", "roll_number": "r"}, {"row_id": 13, "addr1": "x", "roll_number": "r", "addr_index": 1},
        {"row_id": 14, "addr1": "x", "roll_number": "r", "addr_index": 5}])
    got = {r.row_id: (r.object_id, r.road_id, r.road, r.status) for r in linkage.parcel_address_register(spark, scratch).collect()}
    assert got == {10: (1, 7, "Elm St", "linked"), 11: (2, 99, None, "no_road"), 12: (None, None, None, "no_civic"),
                   13: (1, 7, "Elm St", "linked"), 14: (None, None, None, "no_civic")}


def test_only_sql_users_with_a_sql_login_are_relinked(spark, scratch):
    # Made-up logins and SIDs.
    login = {"server": "s", "is_disabled": 0, "create_date": TS, "modify_date": TS}
    write(spark, scratch, "server_logins", [
        login | {"name": "O'Neil", "sid": bytearray(b"1"), "type": "S"}, login | {"name": "win", "sid": bytearray(b"2"), "type": "U"}])
    user = {"server": "s", "database": "a]b", "sid": bytearray(b"9"), "type": "S", "create_date": TS}
    write(spark, scratch, "db_users", [
        user | {"user_name": "o'neil"}, user | {"user_name": "win"}, user | {"user_name": "O'NEIL", "type": "U"}])
    got = access.relink_user_statements(spark, scratch).collect()
    assert [r.statement for r in got] == ["USE [a]]b]; EXEC sp_change_users_login 'Auto_Fix', 'o''neil'"]
