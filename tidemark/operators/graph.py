"""Directory groups as a graph, and its transitive closure.

``closure`` computes every (origin, node, fewest steps) pair by semi-naive
squaring: each round doubles the path lengths covered, joins only pairs that
are new or shorter with the known pairs, and checkpoints the result to the
cluster's checkpoint folder, so lineage stays short and a lost executor
recomputes at most one round.  Only an emptiness test per round returns to
the driver.  Cycles end the search because a pair is kept only when it is new
or shorter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dn import has_value_ci, in_subtree
from tidemark.functions.text import name_key
from tidemark.operators.sizing import is_small, side
from tidemark.sources.sinks import checkpoint_root


def reachable(spark: SparkSession, starts: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, level): every node of ``starts`` (node) at level 0 and all that ``edges``
    (src, dst) lead to from there, with the fewest steps.

    Searches outward one step per round, so the work follows what is reached and
    not the whole graph.  A node counts once, which ends the search in cycles.
    """
    checkpoint_root(spark)
    edges = edges.checkpoint()
    frontier = starts.select("node").distinct().withColumn("level", F.lit(0)).checkpoint()
    found = frontier
    while not frontier.isEmpty():
        step = frontier.join(edges, F.col("node") == F.col("src")).select(F.col("dst").alias("node"), F.col("level") + 1)
        frontier = step.toDF("node", "level").distinct().join(found.select("node"), "node", "left_anti").checkpoint()
        found = found.unionByName(frontier)
    return found


def closure(spark: SparkSession, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """All (origin, node, level) with ``node`` reachable from ``origin`` in
    ``level`` >= 1 steps along ``edges`` (src, dst), the fewest such.

    Paths are doubled per round (semi-naive squaring): each round joins the
    pairs that are new or shorter than before with all pairs, on both sides,
    so a closure whose longest shortest path has length L takes about
    log2(L) + 1 rounds.  Meant for graphs whose closure is small next to the
    data around it, such as groups nested in groups.
    """
    checkpoint_root(spark)
    pairs = (
        edges.select(F.col("src").alias("origin"), F.col("dst").alias("node"))
        .distinct()
        .withColumn("level", F.lit(1))
        .checkpoint()
    )
    stats = _stats(pairs)
    delta = pairs
    for _ in range(max_rounds):
        left = delta.alias("d").join(pairs.alias("p"), F.col("d.node") == F.col("p.origin")).select(
            F.col("d.origin").alias("origin"), F.col("p.node").alias("node"), (F.col("d.level") + F.col("p.level")).alias("level")
        )
        right = pairs.alias("p").join(delta.alias("d"), F.col("p.node") == F.col("d.origin")).select(
            F.col("p.origin").alias("origin"), F.col("d.node").alias("node"), (F.col("p.level") + F.col("d.level")).alias("level")
        )
        grown = (
            pairs.unionByName(left)
            .unionByName(right)
            .groupBy("origin", "node")
            .agg(F.min("level").alias("level"))
            .checkpoint()
        )
        # Pairs are only added or shortened, so equal (count, level sum) means no change.
        grown_stats = _stats(grown)
        if grown_stats == stats:
            return grown
        delta = grown.join(pairs, ["origin", "node", "level"], "left_anti")
        pairs, stats = grown, grown_stats
    raise RuntimeError(f"closure did not finish within {max_rounds} rounds")


def _stats(pairs: DataFrame) -> tuple[int, int]:
    row = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum("level").alias("total")).first()
    return int(row["n"]), int(row["total"] or 0)


class Directory:
    """Groups, members and users of one directory subtree.

    All DN and class comparisons ignore case; DNs are keyed lower-cased.
    All rows of one group DN form one group, their member lists united.
    """

    def __init__(self, spark: SparkSession, entries: DataFrame, base_dn: str):
        self.spark = spark
        self.entries = entries
        self.base_dn = base_dn
        dn = F.col("distinguishedName")
        self._group_rows = entries.where(in_subtree(dn, base_dn) & has_value_ci(F.col("objectClass"), "group"))
        self._user_rows = entries.where(
            in_subtree(dn, base_dn) & has_value_ci(F.col("objectClass"), "user") & F.col("sAMAccountName").isNotNull()
        )

    def groups(self) -> DataFrame:
        """group_dn (lower-cased), dn (smallest spelling), cn (smallest)."""
        return self._group_rows.groupBy(F.lower("distinguishedName").alias("group_dn")).agg(
            F.min("distinguishedName").alias("dn"), F.min("cn").alias("cn")
        )

    def group_accounts(self) -> DataFrame:
        """(group_dn, account) for every account name written on a group's rows."""
        return (
            self._group_rows.select(F.lower("distinguishedName").alias("group_dn"), F.col("sAMAccountName").alias("account"))
            .where(F.col("account").isNotNull())
            .distinct()
        )

    def member_edges(self) -> DataFrame:
        """Distinct (group_dn, member_dn), both lower-cased, over every member page."""
        exploded = self._group_rows.select(
            F.lower("distinguishedName").alias("group_dn"), F.explode("member").alias("_m")
        )
        return exploded.select("group_dn", F.lower("_m").alias("member_dn")).where(
            F.col("member_dn").isNotNull()
        ).distinct()

    def entry_kinds(self) -> DataFrame:
        """Per lower-cased DN of any entry: whether it is a group, a person user, a computer."""
        dn = F.col("distinguishedName")
        cls = F.col("objectClass")
        cat = F.lower(F.col("objectCategory"))
        return self.entries.groupBy(F.lower(dn).alias("member_dn")).agg(
            F.max(in_subtree(dn, self.base_dn) & has_value_ci(cls, "group")).alias("is_group"),
            F.max(has_value_ci(cls, "user") & (cat == "person")).alias("is_person"),
            F.max(cat == "computer").alias("is_computer"),
        )

    def group_edges(self) -> DataFrame:
        """Group-to-group member steps: src (member group) -> dst (containing group)."""
        g = self.groups().select(F.col("group_dn").alias("member_dn"))
        return self.member_edges().join(g, "member_dn", "left_semi").select(
            F.col("member_dn").alias("src"), F.col("group_dn").alias("dst")
        )

    def user_rows(self) -> DataFrame:
        """Entry rows of users below the base DN that have an account name."""
        return self._user_rows

    def users(self) -> DataFrame:
        """User entries below the base DN with an account: user_dn (lower-cased), account."""
        return self._user_rows.select(
            F.lower("distinguishedName").alias("user_dn"), F.col("sAMAccountName").alias("account")
        ).distinct()

    def keyed_users(self) -> DataFrame:
        """``users`` with each account written as it compares, so that all spellings of one are the same account."""
        return self.users().select("user_dn", name_key(F.col("account")).alias("account")).distinct()

    def group_closure(self) -> DataFrame:
        """(origin, node, level): group ``node`` is reachable from group ``origin`` in
        ``level`` >= 1 member steps, the fewest such."""
        return closure(self.spark, self.group_edges())

    def user_direct_groups(self, users: DataFrame | None = None) -> DataFrame:
        """(account, group_dn) where the user's DN is listed among the group's members."""
        users = users if users is not None else self.users()
        return self.member_edges().join(
            users.select(F.col("user_dn").alias("member_dn"), "account"), "member_dn", "inner"
        ).select("account", "group_dn").distinct()

    def user_group_levels(self, users: DataFrame | None = None, closure_pairs: DataFrame | None = None) -> DataFrame:
        """(account, group_dn, level): fewest member steps from the account's user DN to the group.

        The direct memberships are joined once to the group closure extended by
        a zero-step pair per group; that side holds groups only and is small.
        """
        above = self.groups_above(closure_pairs)
        reached = self.user_direct_groups(users).join(above, "group_dn").select("account", F.col("_to").alias("group_dn"), "level")
        return reached.groupBy("account", "group_dn").agg((F.min("level") + 1).cast("int").alias("level"))

    def user_groups(self, users: DataFrame | None = None) -> DataFrame:
        """``user_group_levels`` with each group's ``cn`` and ``ads_path`` ('LDAP://' and its DN)."""
        return self.with_names(self.user_group_levels(users)).select("account", "group_dn", "cn", "ads_path", "level")

    def with_names(self, reached: DataFrame) -> DataFrame:
        """``reached`` (group_dn, ...) with each group's ``cn`` and ``ads_path``.

        These long texts join last, so that the large tables of who is in which group are
        shuffled without them.  As long as the groups are few they are sent to every task,
        and rows are not dealt by group, where one group may hold most users.
        """
        info = self.groups().select("group_dn", "cn", F.concat(F.lit("LDAP://"), F.col("dn")).alias("ads_path"))
        return reached.join(side(info, is_small(info)), "group_dn")

    def groups_above(self, closure_pairs: DataFrame | None = None) -> DataFrame:
        """(group_dn, _to, level): each group itself at level 0 and every group it is nested in."""
        pairs = closure_pairs if closure_pairs is not None else self.group_closure()
        return pairs.select(F.col("origin").alias("group_dn"), F.col("node").alias("_to"), "level").unionByName(
            self.groups().select("group_dn", F.col("group_dn").alias("_to"), F.lit(0).alias("level"))
        )


def effective_groups(
    spark: SparkSession, entries: DataFrame, base_dn: str, accounts: DataFrame | None = None
) -> DataFrame:
    """(account, cn, ads_path, level) for every user's groups, direct and nested.

    ``accounts``, when given, is a one-column DataFrame of account names; only
    users whose name matches one of them (case and trailing spaces ignored)
    are resolved.  ads_path is 'LDAP://' followed by the group's DN.
    """
    d = Directory(spark, entries, base_dn)
    users = d.users()
    if accounts is not None:
        wanted = accounts.select(name_key(F.col(accounts.columns[0])).alias("_k")).distinct()
        users = users.withColumn("_k", name_key(F.col("account"))).join(wanted, "_k", "left_semi").drop("_k")
    return d.user_groups(users).select("account", "cn", "ads_path", "level")
