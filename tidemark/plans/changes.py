"""What changed between two directory exports, for access reviews.

The earlier export is the snapshot ``dir_entries_prior``, the later one ``dir_entries``.
Both are reduced to what is compared, put under each other and grouped once, so
rows that are in both exports meet in one shuffle without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import name_key
from tidemark.operators import directory as D
from tidemark.operators.graph import Directory
from tidemark.operators.people import chance_agreement, match_people
from tidemark.plans.directory import BASE_DN, MAIL_DOMAIN
from tidemark.plans.groups import membership_edges
from tidemark.sources.catalog import read_table
from tidemark.sources.sinks import checkpoint_root

STAFF_ATTRIBUTES = ["Title", "Department", "EMail", "Telephone", "Location", "OrgUnit", "Manager"]


def _exports(spark: SparkSession, root: str) -> list[tuple[bool, DataFrame]]:
    """(whether it is the later export, its entries), the earlier one first."""
    return [(False, read_table(spark, root, "dir_entries_prior")), (True, read_table(spark, root, "dir_entries"))]


def group_membership_changes(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Direct members added to and removed from each group.

    A pair of group and member counts by its lower-cased DNs, whatever the order,
    paging or repeats of the member lists.
    """
    earlier, later = (
        membership_edges(Directory(spark, entries, base_dn)).withColumn("_later", F.lit(is_later))
        for is_later, entries in _exports(spark, root)
    )
    pairs = earlier.unionByName(later).groupBy("group_dn", "member_dn").agg(
        F.min("_later").alias("_first"), F.max("_later").alias("_last"), F.max("member_kind").alias("member_kind")
    )
    change = F.when(F.col("_last"), "added").otherwise("removed")
    return pairs.where(F.col("_first") == F.col("_last")).select("group_dn", "member_dn", change.alias("change"), "member_kind")


def staff_changes(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Joiners, leavers and movers: per account and attribute, the values before and after.

    An account may have several staff rows, so each side is the sorted list of its
    distinct values.  Attributes whose lists agree give no row.
    """

    def values(is_later: bool, entries: DataFrame) -> DataFrame:
        users = D.directory_users(entries, base_dn, mail_domain).where(F.col("Account").isNotNull())
        pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in STAFF_ATTRIBUTES])
        return users.select(name_key(F.col("Account")).alias("account"), F.inline(pairs)).withColumn("_later", F.lit(is_later))

    earlier, later = (values(*export) for export in _exports(spark, root))

    def distinct_values(is_later: bool):
        return F.array_sort(F.collect_set(F.when(F.col("_later") == is_later, F.col("value"))))

    both = earlier.unionByName(later).groupBy("account", "attribute").agg(
        F.min("_later").alias("_first"),
        F.max("_later").alias("_last"),
        distinct_values(False).alias("old_values"),
        distinct_values(True).alias("new_values"),
    )
    change = F.when(F.col("_first"), "joined").when(~F.col("_last"), "left").otherwise("changed")
    return both.where(F.col("old_values") != F.col("new_values")).select(
        "account", "attribute", change.alias("change"), "old_values", "new_values"
    )


# What a person keeps when the account is renamed; any of the keys' combinations makes a pair worth comparing.
PERSONAL_ATTRIBUTES = [
    "employeeID", "whenCreated", "givenName", "telephoneNumber", "title", "department", "physicalDeliveryOfficeName",
    "manager", "homeDirectory", "lastLogon",
]
PERSONAL_KEYS = [["employeeID"], ["whenCreated"], ["givenName", "telephoneNumber"], ["givenName", "homeDirectory"], ["givenName", "manager", "department"]]


def renamed_staff(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Pairs of a staff account that left and one that joined which are the same person, with how certain that is.

    An account counts as gone or new only if the other export has no entry of that name at all.  Accounts
    with different employee numbers never pair.
    """
    checkpoint_root(spark)
    changes = staff_changes(spark, root, base_dn, mail_domain).where("change IN ('left', 'joined')").select("account", "change").distinct().checkpoint()

    def people(entries: DataFrame) -> DataFrame:
        values = [F.min(F.lower(F.col(a).cast("string"))).alias(a) for a in PERSONAL_ATTRIBUTES]
        return entries.groupBy(name_key(F.col("sAMAccountName")).alias("id")).agg(*values).where("id IS NOT NULL")

    earlier, later = (people(entries).checkpoint() for _, entries in _exports(spark, root))
    of = lambda change: changes.where(F.col("change") == change).select(F.col("account").alias("id"))
    gone = earlier.join(of("left"), "id", "left_semi").join(later, "id", "left_anti")
    new = later.join(of("joined"), "id", "left_semi").join(earlier, "id", "left_anti")
    chance = chance_agreement(earlier, PERSONAL_ATTRIBUTES)
    return match_people(gone, new, chance, PERSONAL_KEYS, never_differ="employeeID").select(
        F.col("old").alias("old_account"), F.col("new").alias("new_account"), "score"
    )


def effective_group_changes(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Accounts that gained or lost a group by any path, with the fewest steps to it.

    One nested group that moved can change the access of hundreds, which the direct
    member lists don't show.  Accounts compare without case and trailing spaces.
    """

    def reached(is_later: bool, entries: DataFrame) -> DataFrame:
        levels = Directory(spark, entries, base_dn).user_group_levels()
        return levels.select(name_key(F.col("account")).alias("account"), "group_dn", "level", F.lit(is_later).alias("_later"))

    earlier, later = (reached(*export) for export in _exports(spark, root))
    pairs = earlier.unionByName(later).groupBy("account", "group_dn").agg(
        F.min("_later").alias("_first"), F.max("_later").alias("_last"), F.min("level").alias("level")
    )
    change = F.when(F.col("_last"), "gained").otherwise("lost")
    return pairs.where(F.col("_first") == F.col("_last")).select("account", "group_dn", change.alias("change"), "level")
