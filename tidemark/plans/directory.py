"""Directory and HR queries: staff table, roster, reconciliation, reporting chains.

``BASE_DN`` and ``MAIL_DOMAIN`` are the organisation's directory settings;
every query takes them as keyword arguments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dn import has_value_ci
from tidemark.functions.text import after_first_backslash, name_key
from tidemark.operators import directory as D
from tidemark.operators.chains import walk_chains
from tidemark.sources.sinks import checkpoint_root
from tidemark.sources.catalog import read_table
from tidemark.sources.sinks import Publisher, output_root, run_id_for

# The organisation's directory: search base and staff mail domain.
BASE_DN = "DC=ad,DC=northvale,DC=test"
MAIL_DOMAIN = "northvale.test"
# Row cap of the capped staff table, applied before the final filter.
DIRECTORY_ROW_CAP = 901


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dir_entries")


def staff(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    return D.directory_users(_entries(spark, root), base_dn, mail_domain)


def directory_users(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Staff table: person accounts with mail in the domain and cleaned columns."""
    return staff(spark, root, base_dn, mail_domain)


def directory_users_capped(
    spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN, cap: int = DIRECTORY_ROW_CAP
) -> DataFrame:
    """Staff table with the row cap applied before the final title and activity filter."""
    return D.directory_users(_entries(spark, root), base_dn, mail_domain, limit=cap)


# Days without a logon after which a staff account counts as stale.
STALE_AFTER_DAYS = 90


def stale_logons(
    spark: SparkSession, root: str, days: int = STALE_AFTER_DAYS, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN
) -> DataFrame:
    """Staff whose last logon is more than ``days`` before the export was taken, or never.

    The export's time is the latest whenChanged of any entry, so the report is
    the same whenever it is run.  days_since_logon is NULL for accounts with no
    usable logon time.  Access reviews start from this list.
    """
    entries = _entries(spark, root)
    # One scalar: the export's own time.
    taken = entries.agg(F.max("whenChanged").alias("t")).first()["t"]
    users = D.directory_users(entries, base_dn, mail_domain)
    since = F.floor((F.unix_micros(F.lit(taken)) - F.unix_micros(F.col("LastLogOnDate"))) / F.lit(86_400_000_000))
    return users.select(
        "Account", "DistinguishedName", "OrgUnit", "LastLogOnDate", since.cast("int").alias("days_since_logon")
    ).where(F.col("days_since_logon").isNull() | (F.col("days_since_logon") > days))


def org_tree_totals(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Staff and server logins of each organisational unit, and of it with all units below.

    People are counted per unit first; only these few rows are then handed up to each unit above.
    """
    logins = read_table(spark, root, "server_logins").where(F.col("type") == "U")
    logins = logins.groupBy(name_key(after_first_backslash(F.col("name"))).alias("_k")).agg(F.countDistinct("server", "name").alias("_logins"))
    people = staff(spark, root, base_dn, mail_domain).where(F.col("OrgUnit").isNotNull())
    people = people.groupBy(F.lower("OrgUnit").alias("_unit"), name_key(F.col("Account")).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    own = people.join(logins, "_k", "left").groupBy("_unit").agg(
        F.sum("_n").alias("_staff"), F.sum(F.col("_n") * F.coalesce("_logins", F.lit(0))).alias("_logins")
    )
    # A DN's parts end at commas without a backslash before them.
    parts = own.withColumn("_parts", F.split("_unit", r"(?<!\\),"))
    levels = parts.select("_parts", "_staff", "_logins", F.explode(F.sequence(F.lit(1), F.size("_parts"))).alias("_level"))
    above = lambda level: F.array_join(F.slice("_parts", level, F.size("_parts")), ",")
    parent = F.when(F.col("_level") < F.size("_parts"), above(F.col("_level") + 1))
    mine = lambda c: F.sum(F.when(F.col("_level") == 1, F.col(c)).otherwise(0))
    return levels.groupBy(above(F.col("_level")).alias("unit"), parent.alias("parent")).agg(
        mine("_staff").alias("staff"), mine("_logins").alias("logins"), F.sum("_staff").alias("staff_total"), F.sum("_logins").alias("logins_total")
    )


def position_roster(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """HR positions joined to the staff table by login name."""
    return D.position_roster(read_table(spark, root, "position_logins"), staff(spark, root, base_dn, mail_domain))


def directory_views(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Defines the views ``directory_users`` and, on top of it, ``position_roster`` for SQL; returns their row counts."""
    staff(spark, root, base_dn, mail_domain).createOrReplaceTempView("directory_users")
    roster = D.position_roster(read_table(spark, root, "position_logins"), spark.table("directory_users"))
    roster.createOrReplaceTempView("position_roster")
    return spark.sql(
        "SELECT 'directory_users' AS view_name, count(*) AS n_rows FROM directory_users "
        "UNION ALL SELECT 'position_roster', count(*) FROM position_roster"
    )


def resolve_accounts(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Directory DN of every login named in the HR position list, without staff filters."""
    return D.resolve_accounts(_entries(spark, root), read_table(spark, root, "position_logins"), base_dn)


def dangling_managers(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Users whose manager names no directory entry."""
    entries = _entries(spark, root)
    users = D.user_entries(entries, base_dn).where(F.col("manager").isNotNull())
    dns = entries.select(F.lower("distinguishedName").alias("_mgr")).distinct()
    return (
        users.withColumn("_mgr", F.lower("manager"))
        .join(dns, "_mgr", "left_anti")
        .select(F.col("sAMAccountName").alias("account"), "distinguishedName", "manager")
    )


def org_unit_headcount(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Staff per org unit, and how many of them hold an HR position."""
    users = staff(spark, root, base_dn, mail_domain)
    logins = (
        read_table(spark, root, "position_logins")
        .select(name_key(F.col("LoginName")).alias("_k"))
        .where(F.col("_k").isNotNull())
        .distinct()
        .withColumn("_held", F.lit(1))
    )
    joined = users.withColumn("_k", name_key(F.col("Account"))).join(logins, "_k", "left")
    return joined.groupBy(F.col("OrgUnit").alias("org_unit")).agg(
        F.count(F.lit(1)).alias("users"), F.count("_held").alias("with_position")
    )


def users_without_position(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Staff entries whose account holds no HR position."""
    users = staff(spark, root, base_dn, mail_domain)
    logins = (
        read_table(spark, root, "position_logins")
        .select(name_key(F.col("LoginName")).alias("_k"))
        .where(F.col("_k").isNotNull())
        .distinct()
    )
    return (
        users.withColumn("_k", name_key(F.col("Account")))
        .join(logins, "_k", "left_anti")
        .select("Account", "DistinguishedName", "OrgUnit", "Title")
    )


def positions_without_user(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Position rows whose login finds no staff entry, with the reason."""
    entries = _entries(spark, root)
    positions = read_table(spark, root, "position_logins").withColumn("_k", name_key(F.col("LoginName")))
    staff_keys = (
        staff(spark, root, base_dn, mail_domain).select(name_key(F.col("Account")).alias("_k")).distinct()
    )
    account_keys = (
        entries.where(has_value_ci(F.col("objectClass"), "user"))
        .select(name_key(F.col("sAMAccountName")).alias("_k"))
        .where(F.col("_k").isNotNull())
        .distinct()
        .withColumn("_in_directory", F.lit(True))
    )
    unmatched = positions.join(staff_keys, "_k", "left_anti").join(account_keys, "_k", "left")
    reason = (
        F.when(F.col("_k").isNull() | (F.col("_k") == ""), "no_login")
        .when(F.col("_in_directory").isNull(), "not_in_directory")
        .otherwise("filtered")
    )
    return unmatched.select(*D.POSITION_COLUMNS, reason.alias("reason"))


def manager_mismatch(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Per position holder, whether the directory manager holds the HR reports-to position."""
    users = staff(spark, root, base_dn, mail_domain)
    pairs = D.roster_pairs(read_table(spark, root, "position_logins"), users)
    base = pairs.groupBy("PositionCode", "Account").agg(
        F.min("Manager").alias("directory_manager"), F.min("ReportsToPosition").alias("_rtp")
    )
    holders = pairs.select(F.col("PositionCode").alias("_rtp"), F.col("Account").alias("_hr")).distinct()
    hr_dns = users.select(F.col("Account").alias("_hr"), F.lower("DistinguishedName").alias("_hr_dn")).distinct()
    joined = base.join(holders, "_rtp", "left").join(hr_dns, "_hr", "left")
    agg = joined.groupBy("PositionCode", "Account", "directory_manager").agg(
        F.array_sort(F.collect_set("_hr")).alias("hr_manager_accounts"),
        F.max(F.lower(F.col("directory_manager")) == F.col("_hr_dn")).alias("_match"),
    )
    status = (
        F.when(F.size("hr_manager_accounts") == 0, "no_hr_manager")
        .when(F.col("directory_manager").isNull(), "no_directory_manager")
        .when(F.coalesce(F.col("_match"), F.lit(False)), "match")
        .otherwise("mismatch")
    )
    return agg.select("PositionCode", "Account", "directory_manager", "hr_manager_accounts", status.alias("status"))


def position_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each position's reports-to chain: depth, top position and why it ends."""
    positions = read_table(spark, root, "position_logins")
    nodes = positions.groupBy(F.col("PositionCode").alias("node")).agg(F.min("ReportsToPosition").alias("next"))
    ends = walk_chains(spark, nodes)
    return ends.select(
        F.col("origin").alias("PositionCode"), "depth", F.col("last").alias("top_position"), "ends"
    )


def manager_chain(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Each user's manager chain: depth, top manager and why the chain ends.

    The first step follows the manager of the user's own row, later ones the
    smallest manager among the rows of the DN reached.  Rows whose manager is not
    the smallest of their DN are rare and walked step by step.
    """
    entries = _entries(spark, root)
    nodes = entries.groupBy(F.lower("distinguishedName").alias("node")).agg(
        F.min(F.lower("manager")).alias("next"), F.min("distinguishedName").alias("_written")
    )
    # Stored, so that the many users below one top manager can be split in the joins below.
    checkpoint_root(spark)
    nodes = nodes.checkpoint()
    users = D.user_entries(entries, base_dn).select(
        F.col("sAMAccountName").alias("account"), "distinguishedName", F.lower("distinguishedName").alias("origin"),
        F.lower("manager").alias("first"),
    )
    ends = walk_chains(spark, nodes.select("node", "next"), users.select(F.col("origin").alias("node")).distinct())
    own_way = users.join(nodes, users["origin"] == nodes["node"]).filter(~F.col("first").eqNullSafe(F.col("next")))
    ends = ends.select("origin", "depth", "last", "ends").join(
        nodes.select(F.col("node").alias("origin"), F.col("next").alias("first")), "origin"
    )
    ends = ends.unionByName(_walk_own_managers(spark, own_way.select("origin", "first").distinct(), nodes.select("node", "next")))
    ends = ends.replace("missing", "dangling", subset=["ends"]).withColumnRenamed("origin", "_from").withColumnRenamed("first", "_first")
    written = nodes.select(F.col("node").alias("last"), "_written")
    ends = ends.join(written, "last", "left")
    out = users.join(ends, (F.col("origin") == F.col("_from")) & F.col("first").eqNullSafe(F.col("_first")), "left")
    return out.select(
        "account",
        "distinguishedName",
        "depth",
        F.when(F.col("depth") > 0, F.col("_written")).alias("top_manager_dn"),
        "ends",
    )


def validate_dir_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """DNs on several rows: whether the rows are identical, or differ outside the member list.

    DNs whose rows differ outside member are written to a quarantine table.
    """
    entries = _entries(spark, root)
    others = [c for c in entries.columns if c != "member"]
    # All rows of a DN are equal exactly when the smallest equals the largest,
    # so one partially aggregated pass answers both questions.
    whole = F.struct(*entries.columns)
    outside = F.struct(*others)
    per_dn = entries.groupBy(F.lower("distinguishedName").alias("dn")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(whole).alias("_lo"),
        F.max(whole).alias("_hi"),
        F.min(outside).alias("_lo_out"),
        F.max(outside).alias("_hi_out"),
    )
    out = per_dn.where(F.col("n_rows") >= 2).select(
        "dn",
        "n_rows",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        (~F.col("_lo_out").eqNullSafe(F.col("_hi_out"))).alias("differs_outside_member"),
    )
    pub = Publisher(spark, output_root(spark, "validate_dir_snapshot", out_dir), run_id_for("validate_dir_snapshot", entries))
    pub.write("dir_quarantine", out.where("differs_outside_member"))
    pub.publish()
    return out


def _walk_own_managers(spark: SparkSession, starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(origin, first, depth, last, ends) of chains whose first step is ``first``, one join per step."""
    checkpoint_root(spark)
    known = nodes.select(F.col("node").alias("to"), F.col("next").alias("after"))
    going = starts.select("origin", "first", F.col("first").alias("to"), F.array("origin").alias("path")).checkpoint()
    done = []
    while True:
        step = going.join(known.withColumn("found", F.lit(True)), "to", "left")
        ended = (
            F.when(F.col("to").isNull(), "top").when(F.col("found").isNull(), "missing").when(F.array_contains("path", F.col("to")), "loop")
        )
        step = step.withColumn("ends", ended).checkpoint()
        done.append(
            step.filter("ends IS NOT NULL").select(
                "origin", "first", (F.size("path") - 1).alias("depth"), F.element_at("path", -1).alias("last"), "ends"
            )
        )
        going = step.filter("ends IS NULL").select(
            "origin", "first", F.col("after").alias("to"), F.concat("path", F.array("to")).alias("path")
        )
        if going.isEmpty():
            return reduce(DataFrame.unionByName, done)
