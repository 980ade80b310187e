"""Directory snapshots: the staff table, the position roster, account lookup.

Entries are rows of a directory export under the directory's own attribute
names.  Every filter is a per-row column test, so the staff table needs no
shuffle beyond the removal of identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.codec import ticks_to_timestamp
from tidemark.functions.dn import dn_first_value, dn_parent, has_value_ci, in_subtree
from tidemark.functions.text import name_key

STAFF_COLUMNS = [
    "Account", "FirstName", "LastName", "DisplayName", "Title", "Department", "EMail", "Telephone",
    "userPrincipalName", "createTimeStamp", "whenCreated", "whenChanged", "Location", "DistinguishedName",
    "LastLogOn", "LastLogOnDate", "HomeDir", "HomeDirectory", "OrgUnit", "ScriptPath", "Manager", "ReportsToCN",
]
POSITION_COLUMNS = [
    "LoginName", "EmpNo", "PositionCode", "PositionDesc", "JobCode", "Locn", "LocnDesc",
    "ReportsToPosition", "ReportsToPositionDesc",
]
ROSTER_COLUMNS = [
    "LoginName", "EmpNo", "HomeDir", "createTimeStamp", "OrgUnit", "ReportsToOU", "PositionCode", "PositionDesc",
    "JobCode", "Locn", "LocnDesc", "ReportsToPosition", "ReportsToPositionDesc",
]


def is_user(entries_class: str = "objectClass") -> F.Column:
    return has_value_ci(F.col(entries_class), "user")


def user_entries(entries: DataFrame, base_dn: str) -> DataFrame:
    """Entries below the base DN of class 'user' with an account name, identical rows once."""
    cond = in_subtree(F.col("distinguishedName"), base_dn) & is_user() & F.col("sAMAccountName").isNotNull()
    return entries.where(cond).dropDuplicates()


def staff_entries(entries: DataFrame, base_dn: str, mail_domain: str) -> DataFrame:
    """Person accounts below the base DN with mail in the domain and a name, identical rows once."""
    cond = (
        in_subtree(F.col("distinguishedName"), base_dn)
        & is_user()
        & (F.lower(F.col("objectCategory")) == "person")
        & F.lower(F.col("mail")).endswith("@" + mail_domain.lower())
        & (F.col("givenName").isNotNull() | F.col("sn").isNotNull())
    )
    return entries.where(cond).dropDuplicates()


def staff_columns(staff: DataFrame, fill: str = "'") -> DataFrame:
    """The 22 staff-table columns derived from directory attributes."""

    def filled(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(fill))

    return staff.select(
        F.col("sAMAccountName").alias("Account"),
        filled("givenName").alias("FirstName"),
        filled("sn").alias("LastName"),
        filled("displayName").alias("DisplayName"),
        filled("title").alias("Title"),
        filled("department").alias("Department"),
        filled("mail").alias("EMail"),
        F.col("telephoneNumber").alias("Telephone"),
        "userPrincipalName",
        "createTimeStamp",
        "whenCreated",
        "whenChanged",
        F.col("physicalDeliveryOfficeName").alias("Location"),
        F.col("distinguishedName").alias("DistinguishedName"),
        F.col("lastLogon").alias("LastLogOn"),
        ticks_to_timestamp(F.col("lastLogon")).alias("LastLogOnDate"),
        F.col("homeDrive").alias("HomeDir"),
        F.col("homeDirectory").alias("HomeDirectory"),
        dn_parent(F.col("distinguishedName")).alias("OrgUnit"),
        F.col("scriptPath").alias("ScriptPath"),
        F.col("manager").alias("Manager"),
        dn_first_value(F.col("manager")).alias("ReportsToCN"),
    )


def directory_users(
    entries: DataFrame, base_dn: str, mail_domain: str, fill: str = "'", limit: int | None = None
) -> DataFrame:
    """The staff table: active-looking person accounts with cleaned columns.

    With ``limit``, only the ``limit`` rows with the smallest Account
    (NULLs last, ties by DistinguishedName) are kept before the final title
    and activity filter; that top-k is computed per partition and merged.
    """
    rows = staff_columns(staff_entries(entries, base_dn, mail_domain), fill)
    if limit is not None:
        rows = rows.orderBy(F.col("Account").asc_nulls_last(), F.col("DistinguishedName").asc()).limit(limit)
    keep = (F.length(F.rtrim(F.col("Title"))) > 3) & (F.col("LastLogOn").isNotNull() | F.col("Telephone").isNotNull())
    return rows.where(keep)


def roster_pairs(positions: DataFrame, users: DataFrame) -> DataFrame:
    """Every (position row, staff row) pair whose login and account agree.

    Login and account compare lower-cased without trailing spaces.  Repeated
    position rows give repeated pairs.
    """
    p = positions.withColumn("_login_key", name_key(F.col("LoginName")))
    u = users.select(
        name_key(F.col("Account")).alias("_login_key"),
        "Account", "DistinguishedName", "HomeDir", "createTimeStamp", "OrgUnit", "Manager",
    )
    return p.join(u, "_login_key", "inner").drop("_login_key")


def position_roster(positions: DataFrame, users: DataFrame) -> DataFrame:
    """Positions joined to the staff table, with the manager's org unit."""
    return roster_pairs(positions, users).select(
        *[dn_parent(F.col("Manager")).alias(c) if c == "ReportsToOU" else F.col(c) for c in ROSTER_COLUMNS]
    )


def resolve_accounts(entries: DataFrame, positions: DataFrame, base_dn: str) -> DataFrame:
    """DN of every user entry whose account is a requested login name."""
    names = (
        positions.select(name_key(F.col("LoginName")).alias("account"))
        .where(F.col("account").isNotNull() & (F.col("account") != ""))
        .distinct()
    )
    cond = in_subtree(F.col("distinguishedName"), base_dn) & is_user()
    found = entries.where(cond).select(name_key(F.col("sAMAccountName")).alias("account"), "distinguishedName")
    return found.join(names, "account", "inner").distinct()
