"""Review jobs on hand-written rows: effective group changes, managers' lists, login scripts."""

from __future__ import annotations

from tests.tables import write
from tests.test_changes import BASE, TS, entry, person
from tidemark.plans import changes


def exports(spark, root):
    # Group "in" moves from "old" to "new", so its members' access changes without any change to them.
    inner = entry("CN=in,DC=x", ["group"], member=["CN=ann,OU=o,DC=x"])
    write(spark, root, "dir_entries_prior", [
        person("ann"), person("bo"), inner, entry("CN=old,DC=x", ["group"], member=["CN=in,DC=x"])])
    write(spark, root, "dir_entries", [
        person("ann", sAMAccountName="ANN "), person("cy"), inner, entry("CN=old,DC=x", ["group"], member=[]),
        entry("CN=new,DC=x", ["group"], member=["CN=in,DC=x", "CN=cy,OU=o,DC=x"])])


def test_a_moved_nested_group_changes_its_members_access(spark, scratch):
    exports(spark, scratch)
    got = sorted(tuple(r) for r in changes.effective_group_changes(spark, scratch, BASE).collect())
    assert got == [("ann", "cn=new,dc=x", "gained", 2), ("ann", "cn=old,dc=x", "lost", 2), ("cy", "cn=new,dc=x", "gained", 1)]


def login(name, type_, **kw):
    # Made-up logins and SIDs.
    return {"server": "s", "name": name, "sid": bytearray(name.encode()), "type": type_, "is_disabled": 0, "hasaccess": 1,
            "default_database_name": "d", "create_date": TS, "modify_date": TS} | kw
