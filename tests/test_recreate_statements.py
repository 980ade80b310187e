"""Generated login statements carry each login's state."""

from __future__ import annotations

import datetime as dt

from tests.tables import write
from tidemark.plans import access

TS = dt.datetime(2020, 1, 1)


def test_current_catalog_statements(spark, scratch):
    # Made-up logins, SIDs and password hashes.
    rows = [
        {"server": "s", "name": "DOM\\ann", "sid": bytearray(b"\x01\x02"), "type": "U", "is_disabled": 0,
         "default_database_name": "Finance", "hasaccess": 1, "denylogin": 0},
        {"server": "s", "name": "app]x", "sid": bytearray(b"\xab"), "type": "S", "is_disabled": 1,
         "default_database_name": "master", "hasaccess": 0, "denylogin": 0, "is_policy_checked": 1,
         "is_expiration_checked": 0},
        {"server": "s", "name": "ops", "sid": bytearray(b"\x0f"), "type": "G", "is_disabled": 0,
         "default_database_name": "master", "hasaccess": 1, "denylogin": 1},
    ]
    rows.append(dict(rows[1], name="nohash", default_database_name=None))
    rows.append(dict(rows[0], name="DOM\\cy", default_database_name=None))
    write(spark, scratch, "server_logins", [dict(r, create_date=TS, modify_date=TS) for r in rows])
    hashes = [("s", "app]x", b"\x02\xfe"), ("s", "app]x", b"\x02\xfe"), ("t", "nohash", b"\x01")]
    write(spark, scratch, "login_passwords", [{"server": s, "name": n, "password_hash": bytearray(h)} for s, n, h in hashes])
    got = {r.name: r.statement for r in access.login_recreate_statements(spark, scratch).collect()}
    assert got["nohash"] is None and got["DOM\\cy"] == "CREATE LOGIN [DOM\\cy] FROM WINDOWS"
    assert got["DOM\\ann"] == "CREATE LOGIN [DOM\\ann] FROM WINDOWS WITH DEFAULT_DATABASE = [Finance]"
    assert got["app]x"] == (
        "CREATE LOGIN [app]]x] WITH PASSWORD = 0x02FE HASHED, SID = 0xAB, DEFAULT_DATABASE = [master], "
        "CHECK_POLICY = ON, CHECK_EXPIRATION = OFF; REVOKE CONNECT SQL TO [app]]x]; ALTER LOGIN [app]]x] DISABLE"
    )
    assert got["ops"].endswith("; DENY CONNECT SQL TO [ops]")


def test_legacy_catalog_statements(spark, scratch):
    # Made-up legacy logins, SIDs and password hashes.
    rows = [
        {"server": "old", "name": "DOM\\bo", "sid": bytearray(b"\x01"), "xstatus": 5},
        {"server": "old", "name": "o'neil", "sid": bytearray(b"\x02"), "xstatus": 2048, "has_password": True},
        {"server": "old", "name": "svc", "sid": bytearray(b"\x03"), "xstatus": 0, "has_password": False},
    ]
    write(spark, scratch, "legacy_logins", rows)
    write(spark, scratch, "login_passwords", [{"server": "old", "name": "o'neil", "password_hash": bytearray(b"\x01\x0a")}])
    got = {r.name: r.statement for r in access.legacy_login_recreate_statements(spark, scratch).collect()}
    assert got["DOM\\bo"] == "EXEC master..sp_denylogin 'DOM\\bo'"
    assert got["o'neil"] == (
        "DECLARE @pwd sysname; SET @pwd = CONVERT(varchar(256), 0x010A); "
        "EXEC master..sp_addlogin 'o''neil', @pwd, @sid = 0x02, @encryptopt = 'skip_encryption_old'"
    )
    assert got["svc"] == "EXEC master..sp_addlogin 'svc', NULL, @sid = 0x03, @encryptopt = 'skip_encryption'"
