"""Login and database-user audit queries over the catalogs of many servers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codec import sid_hex
from tidemark.functions.dn import has_value_ci
from tidemark.functions.text import after_first_backslash, name_key
from tidemark.operators import access as A
from tidemark.sources.catalog import read_table


def login_audit(spark: SparkSession, root: str) -> DataFrame:
    """Decoded logins of every server, the built-in administrator left out."""
    return A.login_audit(read_table(spark, root, "server_logins"))


def login_audit_one(spark: SparkSession, root: str, login_name: str = A.BUILTIN_ADMIN) -> DataFrame:
    """The login audit for one named login on every server ('sa' by default)."""
    return A.login_audit(read_table(spark, root, "server_logins"), login_name)


def legacy_login_audit(spark: SparkSession, root: str) -> DataFrame:
    """Decoded legacy logins of every older server, the built-in administrator left out."""
    return A.legacy_login_audit(read_table(spark, root, "legacy_logins"))


def legacy_login_audit_one(spark: SparkSession, root: str, login_name: str = A.BUILTIN_ADMIN) -> DataFrame:
    """The legacy login audit for one named login ('sa' by default)."""
    return A.legacy_login_audit(read_table(spark, root, "legacy_logins"), login_name)


def reconcile_users(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned and healthy database users of every server."""
    return A.reconcile_users(read_table(spark, root, "db_users"), read_table(spark, root, "server_logins"))


def orphan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of linked, relink and no_login users per server and database."""
    r = reconcile_users(spark, root)
    return r.groupBy("server", "database").agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ["linked", "relink", "no_login"]]
    )


def logins_without_users(spark: SparkSession, root: str) -> DataFrame:
    """S, U and G logins whose SID no non-system database user of their server carries."""
    logins = read_table(spark, root, "server_logins").where(F.col("type").isin(A.LOGIN_TYPES))
    users = read_table(spark, root, "db_users")
    used = users.where(~F.lower(F.col("database")).isin(A.SYSTEM_DATABASES)).select("server", "sid").distinct()
    return logins.join(used, ["server", "sid"], "left_anti").select("server", "name", "type").distinct()


def sid_mismatch_logins(spark: SparkSession, root: str) -> DataFrame:
    """SQL login names present on several servers under different SIDs."""
    logins = read_table(spark, root, "server_logins").where(F.col("type") == "S")
    per_name = logins.groupBy(name_key(F.col("name")).alias("login_name")).agg(
        F.countDistinct("server").alias("servers"),
        F.countDistinct("sid").alias("sids"),
        F.array_sort(F.collect_set("server")).alias("server_list"),
    )
    return per_name.where((F.col("servers") >= 2) & (F.col("sids") >= 2))


def windows_logins_without_account(spark: SparkSession, root: str) -> DataFrame:
    """Windows user logins whose directory account no longer exists."""
    logins = (
        read_table(spark, root, "server_logins")
        .where((F.col("type") == "U") & (F.instr(F.col("name"), "\\") > 0))
        .select("server", "name", name_key(after_first_backslash(F.col("name"))).alias("account"))
        .distinct()
    )
    accounts = (
        read_table(spark, root, "dir_entries")
        .where(has_value_ci(F.col("objectClass"), "user"))
        .select(name_key(F.col("sAMAccountName")).alias("account"))
        .where(F.col("account").isNotNull())
        .distinct()
    )
    return logins.join(accounts, "account", "left_anti").select("server", "name", "account")


def unmigrated_legacy_logins(spark: SparkSession, root: str) -> DataFrame:
    """Legacy logins whose name exists on no current server yet."""
    legacy = legacy_login_audit(spark, root).withColumn("_k", name_key(F.col("name")))
    current = read_table(spark, root, "server_logins").select(name_key(F.col("name")).alias("_k")).distinct()
    return legacy.join(current, "_k", "left_anti").select("server", "name", "auth_kind")


def migrated_sid_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """SQL logins moved from older servers whose SID on a current server differs."""
    legacy = (
        legacy_login_audit(spark, root)
        .where(F.col("auth_kind") == "sql")
        .select(F.col("server").alias("legacy_server"), "name", "sid_hex", name_key(F.col("name")).alias("_k"))
    )
    current = (
        read_table(spark, root, "server_logins")
        .where(F.col("type") == "S")
        .select(F.col("server").alias("current_server"), name_key(F.col("name")).alias("_k"), sid_hex(F.col("sid")).alias("_cur"))
    )
    pairs = legacy.join(current, "_k", "inner").where(F.col("sid_hex") != F.col("_cur"))
    return pairs.groupBy("legacy_server", "name", "current_server").agg(
        F.min("sid_hex").alias("legacy_sid_hex"), F.min("_cur").alias("current_sid_hex")
    )


def _bracketed(name: Column) -> Column:
    """An object name in square brackets."""
    return F.concat(F.lit("["), F.regexp_replace(name, r"\]", "]]"), F.lit("]"))


def _text(value: Column) -> Column:
    """The inside of a string literal in single quotes."""
    return F.regexp_replace(value, "'", "''")


def _with_hash(spark: SparkSession, root: str, audit: DataFrame) -> DataFrame:
    """``audit`` with ``hash``, the login's stored password hash in hexadecimal, or NULL."""
    stored = read_table(spark, root, "login_passwords").groupBy("server", "name").agg(F.max("password_hash").alias("_h"))
    return audit.join(stored, ["server", "name"], "left").withColumn("hash", sid_hex(F.col("_h"))).drop("_h")


def _optional(prefix: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(prefix), value), F.lit(""))


def login_recreate_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per login of every server, the statement text that recreates it elsewhere.

    Windows logins and groups are created from Windows with their default
    database; SQL logins with their password hash, SID, default database and
    password-policy flags.  Denied, revoked and disabled states are appended.
    A SQL login without a stored hash cannot be recreated and has no statement.
    """
    audit = _with_hash(spark, root, A.login_audit(read_table(spark, root, "server_logins")))
    name, db = _bracketed(F.col("name")), _bracketed(F.col("default_database"))
    windows = F.concat(F.lit("CREATE LOGIN "), name, F.lit(" FROM WINDOWS"), _optional(" WITH DEFAULT_DATABASE = ", db))
    sql = F.concat(
        F.lit("CREATE LOGIN "), name, F.lit(" WITH PASSWORD = "), F.col("hash"), F.lit(" HASHED, SID = "), F.col("sid_hex"),
        _optional(", DEFAULT_DATABASE = ", db),
        _optional(", CHECK_POLICY = ", F.col("check_policy")),
        _optional(", CHECK_EXPIRATION = ", F.col("check_expiration")),
    )
    state = F.when(F.col("access") == "denied", F.concat(F.lit("; DENY CONNECT SQL TO "), name)).when(
        F.col("access") == "revoked", F.concat(F.lit("; REVOKE CONNECT SQL TO "), name)
    ).otherwise(F.lit(""))
    disabled = F.when(F.col("is_disabled"), F.concat(F.lit("; ALTER LOGIN "), name, F.lit(" DISABLE"))).otherwise(F.lit(""))
    base = F.when(F.col("auth_kind") == "windows", windows).otherwise(sql)
    return audit.select("server", "name", F.concat(base, state, disabled).alias("statement"))


def legacy_login_recreate_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per local login of every older server, the statement text that recreates it.

    Windows logins are granted or denied; SQL logins are added with their
    password hash, SID and the encryption option their hash format needs.  Each
    statement declares what it uses and is run as a batch of its own.  A login
    that has a password but no stored hash cannot be recreated and has no
    statement; one without a password gets none.
    """
    audit = _with_hash(spark, root, A.legacy_login_audit(read_table(spark, root, "legacy_logins")))
    name = _text(F.col("name"))
    windows = F.concat(
        F.when(F.col("access") == "denied", "EXEC master..sp_denylogin '").otherwise("EXEC master..sp_grantlogin '"), name, F.lit("'")
    )
    old = F.coalesce(F.col("old_hash_format"), F.lit(False))
    declared = F.concat(
        F.lit("DECLARE @pwd sysname; SET @pwd = CONVERT("), F.when(old, "varchar").otherwise("varbinary"), F.lit("(256), "),
        F.col("hash"), F.lit("); "),
    )
    has_password = F.coalesce(F.col("has_password"), F.lit(False))
    sql = F.concat(
        F.when(has_password, declared).otherwise(""), F.lit("EXEC master..sp_addlogin '"), name, F.lit("', "),
        F.when(has_password, "@pwd").otherwise("NULL"), F.lit(", @sid = "), F.col("sid_hex"),
        F.lit(", @encryptopt = "), F.when(old, "'skip_encryption_old'").otherwise("'skip_encryption'"),
    )
    statement = F.when(F.col("auth_kind") == "windows", windows).otherwise(sql)
    return audit.select("server", "name", "auth_kind", statement.alias("statement"))


def relink_user_statements(spark: SparkSession, root: str) -> DataFrame:
    """The repair statement of every orphaned SQL user whose SQL login still exists by name on its server."""
    logins = read_table(spark, root, "server_logins")
    sql_users = read_table(spark, root, "db_users").where(F.col("type") == "S")
    sql_names = logins.where(F.col("type") == "S").select("server", name_key(F.col("name")).alias("_k")).distinct()
    orphans = A.reconcile_users(sql_users, logins).where(F.col("status") == "relink").withColumn("_k", name_key(F.col("user_name")))
    statement = F.concat(
        F.lit("USE "), _bracketed(F.col("database")), F.lit("; EXEC sp_change_users_login 'Auto_Fix', '"), _text(F.col("user_name")), F.lit("'")
    )
    return orphans.join(sql_names, ["server", "_k"], "left_semi").select("server", "database", "user_name", statement.alias("statement"))
