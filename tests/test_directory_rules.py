"""Directory parsing rules and staff filters on hand-built entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.tables import make
from tidemark.functions.codec import sid_hex, ticks_to_timestamp
from tidemark.functions.dn import dn_first_value, dn_parent
from tidemark.operators.directory import directory_users

BASE = "DC=x"
DOMAIN = "x.test"
TS = dt.datetime(2020, 1, 1)


def person(account, **kw):
    row = {
        "distinguishedName": f"CN={account},OU=IT,DC=x",
        "cn": account,
        "sAMAccountName": account,
        "givenName": "G",
        "sn": "S",
        "title": "Cook",
        "mail": f"{account}@x.test",
        "telephoneNumber": "555",
        "objectClass": ["top", "person", "User"],
        "objectCategory": "Person",
        "createTimeStamp": TS,
        "whenCreated": TS,
        "whenChanged": TS,
    }
    row.update(kw)
    return row


def test_dn_parent_and_first_value(spark):
    df = spark.createDataFrame([("CN=Doe\\, Jo,OU=IT,DC=x",), ("CN=Al,CN=Users,DC=x",), ("DC=x",), (None,)], "dn string")
    got = [(r.p, r.n) for r in df.select(dn_parent(F.col("dn")).alias("p"), dn_first_value(F.col("dn")).alias("n")).collect()]
    assert got == [("OU=IT,DC=x", "Doe\\, Jo"), ("CN=Users,DC=x", "Al"), ("DC=x", "x"), (None, None)]


def test_ticks_to_timestamp(spark):
    values = ["132223104000000000", " 132223104000000009 ", "0", "n/a", "-1", "1.3e17", "", "9223372036854775807", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.d for r in df.select(ticks_to_timestamp(F.col("t")).alias("d")).collect()]
    assert got[0] == dt.datetime(2020, 1, 1) and got[1] == dt.datetime(2020, 1, 1)
    assert got[2:] == [None] * 7


def test_sid_hex(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\xff\x1a"),), (bytearray(b""),), (None,)], "b binary")
    assert [r.h for r in df.select(sid_hex(F.col("b")).alias("h")).collect()] == ["0x00FF1A", "0x", None]


def test_staff_filters(spark):
    rows = [
        person("a", title="CEO "),
        person("b", title=None),
        person("c"),
        person("d", telephoneNumber=None, lastLogon="0"),
        person("e", telephoneNumber=None, lastLogon=None),
        person("f", mail="f@other.test"),
        person("g", mail="G@X.TEST", department=None),
        person("h", givenName=None, sn=None),
        person("i", objectCategory="Computer"),
        person("j", distinguishedName="CN=j,OU=IT,DC=y"),
        person("c"),
    ]
    out = directory_users(make(spark, "dir_entries", rows), BASE, DOMAIN)
    got = {r.Account: r for r in out.collect()}
    assert sorted(got) == ["c", "d", "g"]
    assert got["g"].Department == "'"
    assert got["d"].LastLogOnDate is None
    assert got["c"].OrgUnit == "OU=IT,DC=x"


def test_row_cap_applies_before_final_filter(spark):
    rows = [person("a", title="CEO"), person("b"), person("c")]
    out = directory_users(make(spark, "dir_entries", rows), BASE, DOMAIN, limit=2)
    assert [r.Account for r in out.collect()] == ["b"]


def test_disabled_accounts_stay_in_the_staff_table(spark):
    rows = [person("z", userAccountControl=514)]
    out = directory_users(make(spark, "dir_entries", rows), BASE, DOMAIN)
    assert [r.Account for r in out.collect()] == ["z"]
