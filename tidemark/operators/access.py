"""Security catalogs of many servers: login audit, legacy logins, orphaned users.

Catalog snapshots carry a ``server`` column, so one job audits every server
at once.  Decoding is column expressions only; the reconciliation is two
equi-joins on (server, sid) and (server, name key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.codec import sid_hex
from tidemark.functions.text import name_key

# Databases every server has, left out of user reconciliation.
SYSTEM_DATABASES = ["master", "model", "msdb", "tempdb"]
# Login types that are logins proper: SQL login, Windows login, Windows group.
LOGIN_TYPES = ["S", "U", "G"]
# The built-in administrator login, reported only when asked for by name.
BUILTIN_ADMIN = "sa"
# Legacy status bits.
BIT_DENIED = 1
BIT_WINDOWS = 4
BIT_OLD_HASH = 2048

LOGIN_INPUT_COLUMNS = [
    "server", "name", "sid", "type", "default_database_name", "is_disabled", "hasaccess", "denylogin",
    "is_policy_checked", "is_expiration_checked",
]
LOGIN_AUDIT_COLUMNS = [
    "server", "name", "auth_kind", "sid_hex", "default_database", "access", "is_disabled",
    "check_policy", "check_expiration",
]
LEGACY_AUDIT_COLUMNS = ["server", "name", "auth_kind", "sid_hex", "access", "has_password", "old_hash_format"]
RECONCILE_COLUMNS = ["server", "database", "user_name", "status", "new_sid_hex"]


def _name_filter(name: F.Column, login_name: str | None) -> F.Column:
    if login_name is None:
        return name_key(name) != F.lit(BUILTIN_ADMIN)
    return name_key(name) == F.lit(login_name.rstrip(" ").lower())


def _on_off(c: F.Column) -> F.Column:
    return F.when(c == 1, "ON").when(c == 0, "OFF")


def decode_logins(logins: DataFrame) -> DataFrame:
    """Audit columns of current-catalog login rows (one row in, one row out)."""
    is_sql = F.col("type") == "S"
    access = (
        F.when(F.col("denylogin") == 1, "denied").when(F.col("hasaccess") == 0, "revoked").otherwise("granted")
    )
    return logins.select(
        "server",
        "name",
        F.when(is_sql, "sql").otherwise("windows").alias("auth_kind"),
        sid_hex(F.col("sid")).alias("sid_hex"),
        F.col("default_database_name").alias("default_database"),
        access.alias("access"),
        (F.col("is_disabled") == 1).alias("is_disabled"),
        F.when(is_sql, _on_off(F.col("is_policy_checked"))).alias("check_policy"),
        F.when(is_sql, _on_off(F.col("is_expiration_checked"))).alias("check_expiration"),
    )


def login_audit(logins: DataFrame, login_name: str | None = None) -> DataFrame:
    """One row per (server, name) of S, U and G logins.

    Without ``login_name`` the built-in administrator is left out; with it,
    only that login (case and trailing spaces ignored) is reported.
    Catalog rows of one (server, name) are copies, so distinct rows are
    distinct logins; the removal of repeats is a hash aggregation.
    """
    rows = logins.where(F.col("type").isin(LOGIN_TYPES) & _name_filter(F.col("name"), login_name))
    return decode_logins(rows.select(*LOGIN_INPUT_COLUMNS).distinct())


def decode_legacy(logins: DataFrame) -> DataFrame:
    """Audit columns of legacy-catalog rows, whose state is packed in ``xstatus``."""
    x = F.col("xstatus")
    windows = x.bitwiseAND(BIT_WINDOWS) == BIT_WINDOWS
    denied = x.bitwiseAND(BIT_DENIED) == BIT_DENIED
    old_hash = x.bitwiseAND(BIT_OLD_HASH) == BIT_OLD_HASH
    return logins.select(
        "server",
        "name",
        F.when(windows, "windows").otherwise("sql").alias("auth_kind"),
        sid_hex(F.col("sid")).alias("sid_hex"),
        F.when(windows & denied, "denied").otherwise("granted").alias("access"),
        F.when(~windows, F.col("has_password")).alias("has_password"),
        F.when(~windows, old_hash).alias("old_hash_format"),
    )


def legacy_login_audit(logins: DataFrame, login_name: str | None = None) -> DataFrame:
    """One row per (server, name) of local legacy logins (NULL srvid).

    Rows of one (server, name) are copies, so distinct rows are distinct logins.
    """
    rows = logins.where(F.col("srvid").isNull() & _name_filter(F.col("name"), login_name))
    return decode_legacy(rows.select("server", "name", "sid", "xstatus", "has_password").distinct())


def user_databases(db_users: DataFrame, exclude_dbs: list[str] = SYSTEM_DATABASES) -> DataFrame:
    """Database users outside the excluded (system) databases, one row per
    (server, database, user); database names compare ignoring case.

    Rows of one (server, database, user) are copies, so distinct rows suffice.
    """
    system = F.lower(F.col("database")).isin([d.lower() for d in exclude_dbs])
    return db_users.where(~system).select("server", "database", "user_name", "sid").distinct()


def reconcile_users(db_users: DataFrame, logins: DataFrame, exclude_dbs: list[str] = SYSTEM_DATABASES) -> DataFrame:
    """Status of every non-system database user against its server's logins.

    'linked' when a login of that server has the user's SID; else 'relink'
    when a login's name matches the user name (case and trailing spaces
    ignored), with the smallest such login SID as new_sid_hex; else
    'no_login'.
    """
    users = user_databases(db_users, exclude_dbs)
    by_sid = logins.select("server", F.col("sid").alias("_sid"), F.lit(True).alias("_linked")).distinct()
    by_name = logins.groupBy("server", name_key(F.col("name")).alias("_k")).agg(
        F.min(sid_hex(F.col("sid"))).alias("_relink_sid")
    )
    joined = (
        users.withColumn("_k", name_key(F.col("user_name")))
        .join(by_sid, (users["server"] == by_sid["server"]) & (users["sid"] == by_sid["_sid"]), "left")
        .drop(by_sid["server"])
        .join(by_name, ["server", "_k"], "left")
    )
    status = F.when(F.col("_linked").isNotNull(), "linked").when(F.col("_relink_sid").isNotNull(), "relink").otherwise(
        "no_login"
    )
    return joined.select(
        "server",
        "database",
        "user_name",
        status.alias("status"),
        F.when(status == "relink", F.col("_relink_sid")).alias("new_sid_hex"),
    )
