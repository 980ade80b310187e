"""Group membership queries: edges, nested closure, distances, cycles, access.

Nesting is resolved once at the level of groups (group-to-group closure),
which is far smaller than the user-to-group table; users are joined on at
the end.  The cheap size estimate never builds user-to-group pairs at all:
it unites per-group HyperLogLog sketches along the group closure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import after_first_backslash, name_key
from tidemark.operators import directory as D
from tidemark.operators.graph import Directory, effective_groups, reachable
from tidemark.operators.nesting import cycle_blocks, in_all, longest_ways, reversed_edges, steps_needed
from tidemark.operators.sizing import is_small, side
from tidemark.plans.directory import BASE_DN, MAIL_DOMAIN
from tidemark.sources.catalog import read_table
from tidemark.sources.sinks import checkpoint_root

# Sketch size for the closure estimate: 2^14 buckets (about 8 KB dense), about 0.8%
# relative error; each group's sketch is copied once per group above it.
HLL_LG_K = 14
_BANDS, _BAND_HASHES = 12, 4
# A group login on more servers than this is kept as a name while users are matched; and how many
# copies of each list of servers there are then, to spread the users over tasks.
_FEW_SERVERS, _COPIES = 32, 64


def directory(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> Directory:
    return Directory(spark, read_table(spark, root, "dir_entries"), base_dn)


def group_membership_edges(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Every (group, member) pair over all member pages, with the member's kind."""
    return membership_edges(directory(spark, root, base_dn))


def membership_edges(d: Directory) -> DataFrame:
    """(group_dn, member_dn, member_kind) of one directory export."""
    kinds = d.entry_kinds()
    kind = (
        F.when(F.col("is_group"), "group")
        .when(F.col("is_person"), "user")
        .when(F.col("is_computer"), "computer")
        .when(F.col("is_group").isNotNull(), "other")
        .otherwise("missing")
    )
    return d.member_edges().join(kinds, "member_dn", "left").select("group_dn", "member_dn", kind.alias("member_kind"))


def user_group_distance(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Per account and reachable group, the fewest member steps between them."""
    return directory(spark, root, base_dn).user_group_levels()


def effective_groups_all(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Every user's groups, direct and nested, for the whole directory."""
    return effective_groups(spark, read_table(spark, root, "dir_entries"), base_dn).select("account", "cn", "ads_path")


# userAccountControl bit set on disabled directory accounts.
ACCOUNT_DISABLED = 2
# Group reported by group_members_one when none is named: every staff member.
ALL_STAFF_DN = "CN=All Staff,OU=Groups,DC=ad,DC=northvale,DC=test"


def effective_groups_one(spark: SparkSession, root: str, account: str | None = None, base_dn: str = BASE_DN) -> DataFrame:
    """All groups of one account, direct and nested, each once.

    The account's user entries are found ignoring case and trailing spaces;
    the search goes outward from their direct groups.  Without ``account``, the
    smallest account that is a direct member of some group is looked up.
    """
    d = directory(spark, root, base_dn)
    if account is None:
        first = d.user_direct_groups().agg(F.min("account").alias("a")).first()
        account = first["a"] if first is not None and first["a"] is not None else ""
    users = d.users().where(name_key(F.col("account")) == F.lit(account.rstrip(" ").lower()))
    direct = d.user_direct_groups(users).select(F.col("group_dn").alias("node"))
    reached = reachable(spark, direct, d.group_edges()).select(F.col("node").alias("group_dn"))
    return d.groups().join(reached, "group_dn").select(
        F.lit(account).alias("account"), "cn", F.concat(F.lit("LDAP://"), F.col("dn")).alias("ads_path")
    )


def group_members_one(spark: SparkSession, root: str, group_dn: str = ALL_STAFF_DN, base_dn: str = BASE_DN) -> DataFrame:
    """Every account in one group, counting nested groups, with the fewest steps.

    The search goes from the group down to those nested in it; their direct user
    members are joined on.  A DN that is no group gives no rows.
    """
    d = directory(spark, root, base_dn)
    start = d.groups().where(F.col("group_dn") == group_dn.lower()).select(F.col("group_dn").alias("node"))
    downward = d.group_edges().select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    below = reachable(spark, start, downward).withColumnRenamed("node", "group_dn")
    members = d.member_edges().join(below, "group_dn").groupBy("member_dn").agg(F.min("level").alias("level"))
    hits = d.users().join(members, F.col("user_dn") == F.col("member_dn"))
    return hits.groupBy("account").agg((F.min("level") + 1).cast("int").alias("level"))


def group_closure_sizes(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Per group: direct members, groups nested below it, distinct person users reached."""
    d = directory(spark, root, base_dn)
    groups = d.groups()
    edges = d.member_edges()
    closure = d.group_closure()
    direct = edges.groupBy("group_dn").agg(F.count(F.lit(1)).alias("direct_members"))
    nested = (
        closure.where(F.col("origin") != F.col("node"))
        .groupBy(F.col("node").alias("group_dn"))
        .agg(F.count(F.lit(1)).alias("nested_groups"))
    )
    users = _people_reached(_person_edges(d, edges), closure).groupBy("group_dn").agg(F.countDistinct("member_dn").alias("all_users"))
    zero = F.lit(0).cast("bigint")
    out = groups.join(direct, "group_dn", "left").join(nested, "group_dn", "left").join(users, "group_dn", "left")
    return out.select(
        "group_dn",
        "cn",
        F.coalesce("direct_members", zero).alias("direct_members"),
        F.coalesce("nested_groups", zero).alias("nested_groups"),
        F.coalesce("all_users", zero).alias("all_users"),
    )


def _person_edges(d: Directory, edges: DataFrame) -> DataFrame:
    people = d.entry_kinds().where("is_person").select("member_dn")
    return edges.join(people, "member_dn", "left_semi").select("group_dn", "member_dn")


def _people_reached(person_edges: DataFrame, closure: DataFrame) -> DataFrame:
    """(group_dn, ...) of ``person_edges`` for every group itself and again for each group above it; rows may repeat."""
    above = closure.select(F.col("origin").alias("group_dn"), F.col("node").alias("_above"))
    nested = person_edges.join(above, "group_dn").withColumn("group_dn", F.col("_above")).drop("_above")
    return person_edges.unionByName(nested)


def similar_groups(spark: SparkSession, root: str, overlap: float = 0.8, base_dn: str = BASE_DN) -> DataFrame:
    """Pairs of groups whose reached users overlap by ``overlap`` or more, counted exactly.

    Groups are compared only if they agree in one of 12 bands of 4 minimum hashes each, which equal
    sets always do and sets that overlap by 0.8 do in all but 2 of 1,000 cases.
    """
    checkpoint_root(spark)
    d = directory(spark, root, base_dn)
    edges, closure = _person_edges(d, d.member_edges()).checkpoint(), d.group_closure().select("origin", "node")
    least = [F.min(F.xxhash64("member_dn", F.lit(i))).alias(f"_h{i}") for i in range(_BANDS * _BAND_HASHES)]
    # The least hash of a group is the least one of the groups in it, so users are hashed for their direct groups only.
    hashes = _people_reached(edges.groupBy("group_dn").agg(*least), closure).groupBy("group_dn").agg(*[F.min(f"_h{i}").alias(f"_h{i}") for i in range(_BANDS * _BAND_HASHES)])

    # Pairs of users and groups are many, so both are numbered.
    people = edges.select("member_dn").distinct().withColumn("member", F.monotonically_increasing_id()).checkpoint()
    numbers = d.groups().select("group_dn").withColumn("number", F.monotonically_increasing_id()).checkpoint()
    end = lambda column: numbers.select(F.col("group_dn").alias(column), F.col("number").alias(f"_{column}"))
    steps = closure.join(end("origin"), "origin").join(end("node"), "node").select(F.col("_origin").alias("origin"), F.col("_node").alias("node"))
    direct = edges.join(people, "member_dn").join(numbers, "group_dn").select(F.col("number").alias("group_dn"), "member")
    reached = _people_reached(direct, steps).distinct().withColumnRenamed("group_dn", "number").checkpoint()

    sets = reached.groupBy("number").agg(F.count("member").alias("n")).join(numbers, "number").join(hashes, "group_dn")
    bands = [F.struct(F.lit(b).alias("band"), F.xxhash64(*[f"_h{b * _BAND_HASHES + i}" for i in range(_BAND_HASHES)]).alias("hash")) for b in range(_BANDS)]
    banded = sets.select("group_dn", "number", "n", F.inline(F.array(*bands))).checkpoint()
    others = banded.select(F.col("group_dn").alias("other_dn"), F.col("number").alias("other"), F.col("n").alias("other_n"), "band", "hash")
    pairs = banded.join(others, ["band", "hash"]).where(
        (F.col("group_dn") < F.col("other_dn")) & (F.least("n", "other_n") >= overlap * F.greatest("n", "other_n"))
    )
    pairs = pairs.select("group_dn", "other_dn", "number", "other", "n", "other_n").distinct().checkpoint()
    both = pairs.select("number", "other").join(reached, "number").join(reached.select(F.col("number").alias("other"), "member"), ["other", "member"], "left_semi")
    shared = both.groupBy("number", "other").agg(F.count("member").alias("shared_users")).join(pairs, ["number", "other"])
    share = F.col("shared_users") / (F.col("n") + F.col("other_n") - F.col("shared_users"))
    return shared.select("group_dn", "other_dn", "shared_users", share.alias("overlap")).where(F.col("overlap") >= overlap)


def approx_group_closure_sizes(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Estimated distinct person users per group through nesting.

    Each group's direct person members go into one HyperLogLog sketch; a
    group's estimate unites its own sketch with those of every group nested
    below it.  Work grows with groups and group nesting, not with users times
    groups.
    """
    d = directory(spark, root, base_dn)
    people = d.entry_kinds().where("is_person").select("member_dn")
    sketches = (
        d.member_edges()
        .join(people, "member_dn", "left_semi")
        .groupBy("group_dn")
        .agg(F.hll_sketch_agg("member_dn", HLL_LG_K).alias("_sketch"))
    )
    closure = d.group_closure().select(F.col("origin").alias("group_dn"), F.col("node").alias("_above"))
    contributions = sketches.select(F.col("group_dn").alias("_above"), "_sketch").unionByName(
        sketches.join(closure, "group_dn", "inner").select("_above", "_sketch")
    )
    united = contributions.groupBy(F.col("_above").alias("group_dn")).agg(
        F.hll_union_agg("_sketch", True).alias("_sketch")
    )
    estimate = F.coalesce(F.hll_sketch_estimate("_sketch").cast("double"), F.lit(0.0))
    return d.groups().join(united, "group_dn", "left").select("group_dn", estimate.alias("all_users_estimate"))


def group_cycles(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Groups that contain themselves through nesting, with the size of their cycle."""
    d = directory(spark, root, base_dn)
    closure = d.group_closure().select("origin", "node")
    back = closure.select(F.col("node").alias("origin"), F.col("origin").alias("node"))
    mutual = closure.join(back, ["origin", "node"], "inner")
    sizes = mutual.groupBy(F.col("origin").alias("group_dn")).agg(F.count(F.lit(1)).alias("cycle_size"))
    cyclic = closure.where(F.col("origin") == F.col("node")).select(F.col("origin").alias("group_dn"))
    return cyclic.join(sizes, "group_dn").join(d.groups().select("group_dn", "cn"), "group_dn").select(
        "group_dn", "cn", "cycle_size"
    )


def roster_group_access(spark: SparkSession, root: str, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN) -> DataFrame:
    """Groups each HR position's holder reaches, directly or through nesting."""
    d = directory(spark, root, base_dn)
    users = D.directory_users(d.entries, base_dn, mail_domain)
    # Rows of one PositionCode are copies (one LoginName), so distinct pairs are distinct (PositionCode, Account).
    pairs = D.roster_pairs(read_table(spark, root, "position_logins"), users).select(
        "PositionCode", "LoginName", "Account", name_key(F.col("Account")).alias("_k")
    ).distinct()
    groups = d.user_group_levels(d.keyed_users()).select(F.col("account").alias("_k"), "group_dn")
    return d.with_names(pairs.join(groups, "_k")).select("PositionCode", "LoginName", "Account", "cn", "ads_path")


def _group_logins(spark: SparkSession, root: str) -> DataFrame:
    """Windows group logins (type G), each once: server, login_name and the compared name of the group, login_key."""
    logins = read_table(spark, root, "server_logins").where(F.col("type") == "G")
    key = name_key(after_first_backslash(F.col("name"))).alias("login_key")
    return logins.select("server", F.col("name").alias("login_name"), key).where(F.col("login_key").isNotNull()).distinct()


def _login_keys_above(d: Directory, logins: DataFrame) -> DataFrame:
    """(group_dn, login_key): the names in ``logins`` (login_key, ...) that each group has itself or is nested below."""
    named = d.group_accounts().select(F.col("group_dn").alias("_to"), name_key(F.col("account")).alias("login_key"))
    granting = named.join(logins, "login_key", "left_semi")
    return d.groups_above().join(granting, "_to").select("group_dn", "login_key").distinct()


def server_access_via_groups(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Who reaches each server through a Windows group login, nesting expanded.

    Users are matched with the names of groups that have logins, each once; every server's
    login of that name comes last, since a group known to all servers gives each of its users a row for each.
    """
    d = directory(spark, root, base_dn)
    logins = _group_logins(spark, root)
    reached = d.user_direct_groups().join(_login_keys_above(d, logins), "group_dn").select("account", "login_key").distinct()
    return reached.join(side(logins, is_small(logins)), "login_key").select("server", "login_name", "account")


def _merged(lists: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(lists)))


def servers_reached(spark: SparkSession, root: str, d: Directory, users: DataFrame) -> DataFrame:
    """(account, own, granted): the servers on which each account of ``users`` has a login, and those it enters by a group's.

    ``users`` is like ``Directory.keyed_users``.  Both lists are null or empty if there are none.  Users and
    servers are only paired inside these lists, since their pairs outnumber both tables by far.  Names with logins on
    many servers are kept as names until the end; their servers are listed once per set of such names.
    """
    checkpoint_root(spark)
    logins = _group_logins(spark, root)
    offers = logins.groupBy("login_key").agg(F.collect_set("server").alias("servers"))
    many = F.size("servers") > _FEW_SERVERS
    ways = _login_keys_above(d, logins).join(
        offers.select("login_key", F.when(~many, F.col("servers")).alias("few"), F.when(many, F.array("login_key")).alias("wide")), "login_key"
    )
    ways = ways.groupBy("group_dn").agg(_merged("few").alias("few"), _merged("wide").alias("wide")).checkpoint()
    direct = d.user_direct_groups(users)
    wide = F.array_sort(_merged("wide")).alias("wide")
    through = direct.join(ways, "group_dn").groupBy("account").agg(_merged("few").alias("few"), wide)

    sets = direct.join(ways.where(F.size("wide") > 0), "group_dn").groupBy("account").agg(wide).select("wide").distinct()
    listed = sets.select("wide", F.explode("wide").alias("login_key")).join(offers, "login_key").groupBy("wide").agg(_merged("servers").alias("servers"))
    # Each list comes in several copies, so that users with the same set are spread over as many tasks.
    copies = listed.select("wide", "servers", F.explode(F.sequence(F.lit(0), F.lit(_COPIES - 1))).alias("copy"))
    through = through.withColumn("copy", F.pmod(F.hash("account"), F.lit(_COPIES))).join(copies, ["wide", "copy"], "left")
    granted = F.when(F.col("servers").isNull(), F.col("few")).otherwise(F.array_union("servers", "few"))

    user_logins = read_table(spark, root, "server_logins").where(F.col("type") == "U")
    own = user_logins.select("server", name_key(after_first_backslash(F.col("name"))).alias("account")).groupBy("account").agg(F.collect_set("server").alias("own"))
    known = own.join(users, "account", "left_semi")
    return through.select("account", granted.alias("granted")).join(known, "account", "full").select("account", "own", "granted")


def _server_access(spark: SparkSession, root: str, d: Directory, users: DataFrame) -> DataFrame:
    """(account, server, via) of ``users`` (user_dn, account), a row for every spelling of an account."""
    spellings = users.select("account", name_key(F.col("account")).alias("_k")).distinct()
    keyed = users.select("user_dn", name_key(F.col("account")).alias("account")).distinct()
    reached = servers_reached(spark, root, d, keyed).withColumnRenamed("account", "_k").join(spellings, "_k")
    none = F.array().cast("array<string>")
    own, granted = F.coalesce("own", none), F.coalesce("granted", none)
    kinds = {"direct": F.array_except(own, granted), "both": F.array_intersect(own, granted), "group": F.when(F.size(own) == 0, granted).otherwise(F.array_except(granted, own))}
    lists = F.inline(F.array(*[F.struct(F.lit(via).alias("via"), servers.alias("servers")) for via, servers in kinds.items()]))
    return reached.select("account", lists).select("account", F.explode("servers").alias("server"), "via")


def user_server_access(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Per user account and server, whether access is direct, through a group, or both."""
    d = directory(spark, root, base_dn)
    return _server_access(spark, root, d, d.users())


def disabled_users_with_access(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Directory user accounts marked disabled that can still log into servers.

    Disabling a departed user's account does not remove the Windows logins
    and group logins that grant them server access; this lists, per disabled
    account and server, how the access is granted, as user_server_access does.
    """
    d = directory(spark, root, base_dn)
    disabled_flag = F.col("userAccountControl").bitwiseAND(ACCOUNT_DISABLED) == ACCOUNT_DISABLED
    disabled = d.user_rows().where(disabled_flag).select(name_key(F.col("sAMAccountName")).alias("_k")).distinct()
    users = d.users().withColumn("_k", name_key(F.col("account"))).join(disabled, "_k", "left_semi")
    return _server_access(spark, root, d, users.select("user_dn", "account"))


def group_layers(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """How many levels of groups are above and below each group at most.

    Groups that contain each other count as one.
    """
    checkpoint_root(spark)
    d = directory(spark, root, base_dn)
    groups, edges = d.groups(), d.group_edges().checkpoint()
    blocks = cycle_blocks(spark, edges).checkpoint()
    block = lambda end: blocks.select(F.col("node").alias(end), F.col("block").alias(f"{end}_block"))
    between = edges.join(block("src"), "src", "left").join(block("dst"), "dst", "left").select(
        F.coalesce("src_block", "src").alias("src"), F.coalesce("dst_block", "dst").alias("dst")
    )
    between = between.where("src != dst").distinct().checkpoint()
    above = longest_ways(spark, between).select(F.col("node").alias("_block"), F.col("steps").alias("_above"))
    below = longest_ways(spark, reversed_edges(between)).select(F.col("node").alias("_block"), F.col("steps").alias("_below"))
    named = groups.join(block("group_dn"), "group_dn", "left").withColumn("_block", F.coalesce("group_dn_block", "group_dn"))
    levels = [F.coalesce(f"_{side}", F.lit(0)).alias(f"levels_{side}") for side in ("above", "below")]
    return named.join(above, "_block", "left").join(below, "_block", "left").select("group_dn", "cn", *levels)


def decisive_memberships(spark: SparkSession, root: str, base_dn: str = BASE_DN) -> DataFrame:
    """Per account and server, each single group membership whose removal would end the access.

    Accounts with a login of their own on a server keep it whatever group they leave.
    """
    checkpoint_root(spark)
    d = directory(spark, root, base_dn)
    steps = d.member_edges().withColumn("step", F.monotonically_increasing_id()).checkpoint()
    group_steps = steps.join(d.groups().select(F.col("group_dn").alias("member_dn")), "member_dn", "left_semi")

    # A group with logins on many servers is one goal, whose servers are listed at the end; elsewhere each server is a goal.
    named = d.group_accounts().select("group_dn", name_key(F.col("account")).alias("login_key"))
    offers = _group_logins(spark, root).join(named, "login_key").groupBy("group_dn").agg(F.collect_set("server").alias("servers")).checkpoint()
    many = F.size("servers") > _FEW_SERVERS
    wide_offers = offers.where(many).select(F.col("group_dn").alias("wide"), "servers")
    wide_offers = side(wide_offers, is_small(wide_offers.select(F.explode("servers"))))
    no = F.lit(None).cast("string")
    goals = offers.where(~many).select("group_dn", F.explode("servers").alias("server"), no.alias("wide")).unionByName(
        offers.where(many).select("group_dn", no.alias("server"), F.col("group_dn").alias("wide"))
    )
    needed = steps_needed(
        spark,
        group_steps.select(F.col("member_dn").alias("src"), F.col("group_dn").alias("dst"), "step"),
        goals.select(F.col("group_dn").alias("node"), F.struct("server", "wide").alias("goal")),
    )
    direct = steps.join(d.keyed_users().withColumnRenamed("user_dn", "member_dn"), "member_dn").select("account", "group_dn", "step")
    ways = direct.join(needed, F.col("group_dn") == F.col("node")).select("account", "goal", F.array_union(F.array("step"), "needed").alias("needed"))
    shared = lambda found, *keys: found.groupBy(*keys).agg(F.collect_list("needed").alias("needed")).withColumn("needed", in_all(F.col("needed")))
    reached = shared(ways, "account", "goal").select("account", "goal.server", "goal.wide", "needed").checkpoint()

    # Only for accounts with one such group can its servers stay a list; those reached in other ways too are compared one by one.
    single = reached.where("server is not null").select("account", "server", "needed")
    wide = reached.where("wide is not null").select("account", "wide", "needed")
    lone = wide.groupBy("account").agg(F.count("wide").alias("n"), F.first("wide").alias("wide"), F.first("needed").alias("needed"))
    several = wide.join(lone.where("n > 1").select("account"), "account", "left_semi").join(wide_offers, "wide").select("account", F.explode("servers").alias("server"), "needed")
    lone = lone.where("n = 1").drop("n")
    again = single.select("account", "server").join(lone, "account").join(wide_offers, "wide").where(F.array_contains("servers", F.col("server")))
    each = shared(single.unionByName(several).unionByName(again.select("account", "server", "needed")), "account", "server")

    own = read_table(spark, root, "server_logins").where(F.col("type") == "U").select("server", name_key(after_first_backslash(F.col("name"))).alias("account")).distinct()
    each = each.join(own, ["account", "server"], "left_anti").select("account", F.array("server").alias("only"), no.alias("wide"), "needed")
    other = single.select("account", "server").unionByName(own).groupBy("account").agg(F.collect_set("server").alias("other"))
    rest = lone.join(other, "account", "left").select("account", "wide", "needed", "other")

    accounts = d.users().select(F.col("account").alias("_spelt"), name_key(F.col("account")).alias("account")).distinct()
    found = each.withColumn("other", F.lit(None).cast("array<string>")).unionByName(rest, allowMissingColumns=True)
    found = found.select("account", "only", "wide", "other", F.explode("needed").alias("step")).join(steps, "step").join(accounts, "account")
    found = found.join(wide_offers, "wide", "left")
    servers = F.when(F.col("wide").isNull(), F.col("only")).when(F.col("other").isNull(), F.col("servers")).otherwise(F.array_except("servers", "other"))
    return found.select(F.col("_spelt").alias("account"), F.explode(servers).alias("server"), "group_dn", "member_dn")


__all__ = [
    "decisive_memberships",
    "disabled_users_with_access",
    "approx_group_closure_sizes",
    "effective_groups_all",
    "effective_groups_one",
    "group_closure_sizes",
    "group_cycles",
    "group_layers",
    "group_members_one",
    "group_membership_edges",
    "roster_group_access",
    "server_access_via_groups",
    "servers_reached",
    "similar_groups",
    "user_group_distance",
    "user_server_access",
]
