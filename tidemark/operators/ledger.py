"""Ledger re-keying: replace account keys through a crosswalk and merge lines.

When two old accounts become one, a document may carry several lines that
would land on the same new account.  Those lines are merged into one line
carrying their summed amount (NULL if any amount is NULL), keeping every
other column of a survivor line: the lowest account, then the lowest
line_seq, earliest loaded_at, earliest doc_date, then dist_type and memo
ascending with NULLs first.

The merge is one grouped aggregation over the candidate lines only, with
map-side partial aggregation, so a document or account holding a large share
of all lines never lands whole in one task.  Lines that cannot merge are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.linkage import spread_key
from tidemark.operators.sizing import is_small, side
from tidemark.sources.sinks import checkpoint_root

LINE_COLUMNS = ["doc_id", "line_seq", "account", "amount", "dist_type", "doc_date", "loaded_at", "memo"]
# Survivor order inside a merge group; amount only breaks ties among lines
# that agree on everything else, and so never changes the merged line.
SURVIVOR_ORDER = ["account", "line_seq", "loaded_at", "doc_date", "dist_type", "memo", "amount"]
_UID = "_line_uid"


def remap_columns(df: DataFrame, mappings: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each listed key column, independently, through ``mappings``.

    ``mappings`` has unique ``old_key`` values; a value equal to an old key
    becomes its ``new_key``, one hop only.  NULL and unmapped values stay, and
    the row count never changes.  With a broadcast ``mappings`` the joins add
    no shuffle.
    """
    out = df
    for c in columns:
        m = mappings.select(F.col("old_key").alias(f"_old_{c}"), F.col("new_key").alias(f"_new_{c}"))
        out = out.join(m, out[c] == m[f"_old_{c}"], "left").withColumn(
            c, F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(df.schema[c].dataType)
        )
    return out.select(*df.columns)


def tag_candidates(lines: DataFrame, merge_sources: DataFrame) -> DataFrame:
    """Lines with ``_target``: the merge target their account feeds, if they can merge."""
    m = merge_sources.select(F.col("old_key").alias("_src_key"), F.col("target").alias("_target"))
    tagged = lines.join(m, lines["account"] == m["_src_key"], "left").drop("_src_key")
    can_merge = F.col("doc_id").isNotNull() & F.col("_target").isNotNull() & (F.col("account") != F.col("_target"))
    return tagged.withColumn("_target", F.when(can_merge, F.col("_target")))


def _merge_groups(candidates: DataFrame, with_uid: bool = False) -> DataFrame:
    """One row per (doc_id, target) of candidate lines with count, sum and survivor."""
    order = SURVIVOR_ORDER + ([_UID] if with_uid else [])
    return candidates.groupBy("doc_id", "_target").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("amount").alias("_n_amounts"),
        F.sum("amount").alias("_sum"),
        F.min(F.struct(*order)).alias("_survivor"),
    )


def find_collisions(lines: DataFrame, merge_sources: DataFrame) -> DataFrame:
    """Documents where two or more lines would land on one merge target.

    Returns doc_id, new_key (the target) and n_lines, counting repeats.
    """
    cand = tag_candidates(lines.select("doc_id", "account"), merge_sources).filter(F.col("_target").isNotNull())
    return (
        cand.groupBy("doc_id", "_target")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .filter(F.col("n_lines") >= 2)
        .select("doc_id", F.col("_target").alias("new_key"), "n_lines")
    )


def merge_lines(lines: DataFrame, merge_sources: DataFrame) -> DataFrame:
    """Merge each document's colliding lines into one line; keys are not rewritten.

    Lines outside a merge group pass unchanged, repeats kept.  A group of one
    line gives back that line, so every candidate can go through the same
    aggregation.
    """
    tagged = tag_candidates(lines, merge_sources)
    passthrough = tagged.filter(F.col("_target").isNull()).select(*LINE_COLUMNS)
    groups = _merge_groups(tagged.filter(F.col("_target").isNotNull()))
    amount = F.when(F.col("_n_amounts") == F.col("n_lines"), F.col("_sum")).cast(lines.schema["amount"].dataType)
    s = F.col("_survivor")
    merged = groups.select(
        "doc_id",
        s["line_seq"].alias("line_seq"),
        s["account"].alias("account"),
        amount.alias("amount"),
        s["dist_type"].alias("dist_type"),
        s["doc_date"].alias("doc_date"),
        s["loaded_at"].alias("loaded_at"),
        s["memo"].alias("memo"),
    )
    return passthrough.unionByName(merged)


def absorbed_lines(lines: DataFrame, merge_sources: DataFrame) -> DataFrame:
    """Every line a merge removes, with its target and its survivor's line_seq.

    Lines get a row id so exact repeats stay distinguishable; the lines that can
    merge are stored with it, so a recomputed task sees the same ids.  The
    groups are stored before lines join them on (doc_id, target): adaptive
    execution splits a very large group only where the join's other side is not
    itself an aggregation on that key.
    """
    with_uid = lines.withColumn(_UID, F.monotonically_increasing_id())
    checkpoint_root(lines.sparkSession)
    cand = tag_candidates(with_uid, merge_sources).filter(F.col("_target").isNotNull()).checkpoint()
    groups = _merge_groups(cand, with_uid=True).filter(F.col("n_lines") >= 2).select(
        F.col("doc_id").alias("_g_doc"),
        F.col("_target").alias("_g_target"),
        F.col("_survivor")[_UID].alias("_survivor_uid"),
        F.col("_survivor")["line_seq"].alias("survivor_line_seq"),
    ).checkpoint()
    joined = cand.join(
        groups, (cand["doc_id"] == groups["_g_doc"]) & (cand["_target"] == groups["_g_target"]), "inner"
    )
    return joined.filter(F.col(_UID) != F.col("_survivor_uid")).select(
        "doc_id",
        "line_seq",
        "account",
        "amount",
        "loaded_at",
        F.col("_target").alias("target_account"),
        "survivor_line_seq",
    )


def corrected_totals(lines: DataFrame, crosswalk_mappings: DataFrame, merge_sources: DataFrame, per_document: bool = False) -> DataFrame:
    """Counts and sums of the corrected lines per account, from one scan.

    A merged line always ends on its target account, so no survivor has to be
    found: a merge group counts as one line, whose amount is NULL when any of its
    amounts is.  Returns partial sums (doc_id, account, amount, n_lines) to add up;
    doc_id is NULL outside merge groups unless ``per_document``.
    """
    tagged = tag_candidates(lines.select("doc_id", "account", "amount"), merge_sources)
    tagged = tagged.withColumn("_merges", F.col("_target").isNotNull()).drop("_target")
    if not per_document:
        tagged = tagged.withColumn("doc_id", F.when(F.col("_merges"), F.col("doc_id")))
    sums = remap_columns(tagged, crosswalk_mappings, ["account"]).groupBy("doc_id", "account", "_merges").agg(
        F.count(F.lit(1)).alias("_n"), F.count("amount").alias("_n_amounts"), F.sum("amount").alias("_sum")
    )
    return sums.select(
        "doc_id",
        "account",
        F.when(~F.col("_merges") | (F.col("_n_amounts") == F.col("_n")), F.col("_sum")).alias("amount"),
        F.when(F.col("_merges"), F.lit(1)).otherwise(F.col("_n")).alias("n_lines"),
    )


def remap_lines(lines: DataFrame, crosswalk_mappings: DataFrame) -> DataFrame:
    """Re-key every line's account, one hop, through the valid mappings."""
    return remap_columns(lines, crosswalk_mappings, ["account"])


def remap_lines_skip(lines: DataFrame, crosswalk_mappings: DataFrame, merge_sources: DataFrame) -> DataFrame:
    """Re-key lines, leaving every line of a document with a collision untouched.

    The held documents are stored first.  While few they are broadcast and no line
    is shuffled; beyond that a document with very many lines can still be split,
    and lines without a document are spread over all tasks.
    """
    checkpoint_root(lines.sparkSession)
    held = find_collisions(lines, merge_sources).select(F.col("doc_id").alias("_held_doc")).distinct()
    held = held.withColumn("_held", F.lit(True)).checkpoint()
    value, real = spread_key(F.col("doc_id"), "bigint", lines.columns)
    keyed = lines.withColumns({"_doc": value, "_real": real})
    flagged = keyed.join(
        side(held, is_small(held)), (F.col("_doc") == F.col("_held_doc")) & (F.col("_real") == F.col("_held")), "left"
    )
    m = crosswalk_mappings.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
    out = flagged.join(m, flagged["account"] == m["_old"], "left")
    account = F.when(F.col("_held_doc").isNull() & F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("account"))
    return out.withColumn("account", account).select(*lines.columns)


HEADER_ACCOUNTS = ["debit_account", "credit_account", "overhead_account"]


class LedgerCorrection:
    """The corrected tables of one ledger correction, as lazy DataFrames.

    ``headers``, ``lines`` and ``assets`` are the corrected tables; ``absorbed``
    lists the lines merges removed (empty in skip mode); ``quarantine`` holds
    the crosswalk rows that were not applied.
    """

    def __init__(self, headers: DataFrame, lines: DataFrame, assets: DataFrame, absorbed: DataFrame, quarantine: DataFrame):
        self.headers = headers
        self.lines = lines
        self.assets = assets
        self.absorbed = absorbed
        self.quarantine = quarantine


def remap_ledger(
    headers: DataFrame,
    lines: DataFrame,
    assets: DataFrame,
    crosswalk,
    on_collision: str = "merge",
    keep_input_accounts: bool = False,
) -> LedgerCorrection:
    """The whole correction: re-key headers, merge (or hold back) colliding
    lines and re-key the rest, re-key assets.

    ``crosswalk`` is a validated ``Crosswalk``.  With ``on_collision='skip'``
    every line of a document with a collision is left as it was.  With
    ``keep_input_accounts`` each corrected table carries ``_in_<column>``
    copies of its account columns as they were before re-keying (a merged
    line carries its survivor's), so callers can count what changed.
    """
    if on_collision not in ("merge", "skip"):
        raise ValueError("on_collision must be 'merge' or 'skip'")
    maps = crosswalk.mappings()
    sources = crosswalk.merge_sources()

    def keep(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.select("*", *[F.col(c).alias(f"_in_{c}") for c in columns]) if keep_input_accounts else df

    new_headers = remap_columns(keep(headers, HEADER_ACCOUNTS), maps, HEADER_ACCOUNTS)
    new_assets = remap_columns(keep(assets, ["account"]), maps, ["account"])
    if on_collision == "merge":
        new_lines = remap_columns(keep(merge_lines(lines, sources), ["account"]), maps, ["account"])
        absorbed = absorbed_lines(lines, sources)
    else:
        new_lines = remap_lines_skip(keep(lines, ["account"]), maps, sources)
        absorbed = absorbed_lines(lines.limit(0), sources)
    return LedgerCorrection(new_headers, new_lines, new_assets, absorbed, crosswalk.quarantine())
