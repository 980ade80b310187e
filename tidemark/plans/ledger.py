"""Ledger correction queries: crosswalk checks, re-keying, merges and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codec import row_hashes, utc_month
from tidemark.operators.crosswalk import Crosswalk
from tidemark.operators.ledger import (
    HEADER_ACCOUNTS,
    absorbed_lines,
    corrected_totals,
    tag_candidates,
    find_collisions,
    merge_lines,
    remap_columns,
    remap_lines,
    remap_lines_skip,
)
from tidemark.operators.settlement import settle
from tidemark.operators.sizing import is_small, side
from tidemark.sources.catalog import read_table
from tidemark.sources.sinks import Publisher, checkpoint_root, output_root, run_id_for

_TOTAL = "decimal(28,2)"


def crosswalk(spark: SparkSession, root: str) -> Crosswalk:
    return Crosswalk.from_table(read_table(spark, root, "account_xwalk"))


def validate_crosswalk(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Verdict per old key of the crosswalk; the rows that are not 'ok' are
    written as the crosswalk quarantine table."""
    raw = read_table(spark, root, "account_xwalk")
    cw = Crosswalk.from_table(raw)
    pub = Publisher(spark, output_root(spark, "validate_crosswalk", out_dir), run_id_for("validate_crosswalk", raw))
    pub.write("crosswalk_quarantine", cw.quarantine())
    pub.publish()
    return cw.verdicts


def remap_doc_headers(spark: SparkSession, root: str) -> DataFrame:
    """Document headers with debit, credit and overhead accounts re-keyed."""
    cw = crosswalk(spark, root)
    return remap_columns(read_table(spark, root, "project_docs"), cw.mappings(), HEADER_ACCOUNTS)


def remap_asset_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Asset distributions with the account re-keyed; assets never merge."""
    cw = crosswalk(spark, root)
    return remap_columns(read_table(spark, root, "asset_dists"), cw.mappings(), ["account"])


def find_merge_collisions(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, new_key, n_lines) where two or more lines land on one merge target."""
    cw = crosswalk(spark, root)
    return find_collisions(read_table(spark, root, "project_dists"), cw.merge_sources())


def merge_dist_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distribution lines with each collision merged into one line, not yet re-keyed."""
    cw = crosswalk(spark, root)
    return merge_lines(read_table(spark, root, "project_dists"), cw.merge_sources())


def corrected_lines(spark: SparkSession, root: str) -> DataFrame:
    cw = crosswalk(spark, root)
    return remap_lines(merge_lines(read_table(spark, root, "project_dists"), cw.merge_sources()), cw.mappings())


def remap_dist_lines(spark: SparkSession, root: str) -> DataFrame:
    """Corrected distribution lines: merged, then every account re-keyed one hop."""
    return corrected_lines(spark, root)


def remap_dist_lines_skip(spark: SparkSession, root: str) -> DataFrame:
    """Re-keyed lines, leaving documents with a collision untouched for review."""
    cw = crosswalk(spark, root)
    return remap_lines_skip(read_table(spark, root, "project_dists"), cw.mappings(), cw.merge_sources())


def absorbed_dist_lines(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail: every line absorbed by a merge, with its target and survivor."""
    cw = crosswalk(spark, root)
    return absorbed_lines(read_table(spark, root, "project_dists"), cw.merge_sources())


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Total amount and line count per account of the corrected lines."""
    cw = crosswalk(spark, root)
    sums = corrected_totals(read_table(spark, root, "project_dists"), cw.mappings(), cw.merge_sources())
    return sums.groupBy("account").agg(F.sum("amount").cast(_TOTAL).alias("amount"), F.sum("n_lines").alias("n_lines"))


def settle_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which credit lines pay which debit lines of each account after the correction, and what is open."""
    return settle(corrected_lines(spark, root))


# An account's usual amounts lie between its 1% and 99% quantiles; with fewer lines these are its extremes.
USUAL, LEAST_LINES, _RANK_ACCURACY = (0.01, 0.99), 80, 2000


def unusual_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose amount is further from their account's usual range than that range is wide.

    The quantiles come from mergeable sketches, so each task sends one per account; their ranks are
    right to 1 in 2,000.
    """
    checkpoint_root(spark)
    lines = read_table(spark, root, "project_dists").select("doc_id", "line_seq", "account", "amount", "doc_date")
    lines = lines.where(F.col("account").isNotNull() & F.col("amount").isNotNull())
    ends = F.percentile_approx("amount", list(USUAL), _RANK_ACCURACY)
    usual = lines.groupBy("account").agg(ends.alias("ends"), F.count("amount").alias("n")).where(F.col("n") >= LEAST_LINES)
    usual = usual.select("account", *[F.get("ends", F.lit(i)).cast("decimal(18,2)").alias(end) for i, end in enumerate(("low", "high"))]).checkpoint()
    width = F.col("high") - F.col("low")
    far = (F.col("amount") < F.col("low") - width) | (F.col("amount") > F.col("high") + width)
    return lines.join(side(usual, is_small(usual)), "account").where(far).select("doc_id", "line_seq", "account", "amount", "doc_date", "low", "high")


def monthly_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Amount and line count per account and UTC month of doc_date, after correction."""
    return corrected_lines(spark, root).groupBy("account", utc_month(F.col("doc_date")).alias("month")).agg(
        F.sum("amount").cast(_TOTAL).alias("amount"), F.count(F.lit(1)).alias("n_lines")
    )


def project_cost_totals(spark: SparkSession, root: str) -> DataFrame:
    """Corrected totals per (project_code, account).

    Lines are summed per document and account before they meet their headers.
    """
    cw = crosswalk(spark, root)
    sums = corrected_totals(read_table(spark, root, "project_dists"), cw.mappings(), cw.merge_sources(), per_document=True)
    # Header rows of one doc_id are copies, so distinct pairs give one row per document.
    headers = read_table(spark, root, "project_docs").select("doc_id", "project_code").distinct()
    joined = sums.join(headers, "doc_id", "left")
    return joined.groupBy("project_code", "account").agg(
        F.sum("amount").cast(_TOTAL).alias("amount"), F.sum("n_lines").alias("n_lines")
    )


def balance_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Per document, lines and totals before and after the correction.

    Re-keying never changes a line's document or amount, so only the merge
    matters.  One scan feeds two aggregations: first per (doc_id, merge
    target), where lines that cannot merge share a NULL target, then per
    document.  A merge group turns into one line whose amount is NULL when any
    of its amounts is.
    """
    cw = crosswalk(spark, root)
    tagged = tag_candidates(read_table(spark, root, "project_dists").select("doc_id", "account", "amount"), cw.merge_sources())
    groups = tagged.groupBy("doc_id", "_target").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("n_amounts"), F.sum("amount").alias("s")
    )
    merged = F.col("_target").isNotNull()
    after_amount = F.when(~merged | (F.col("n_amounts") == F.col("n")), F.col("s"))
    agg = groups.groupBy("doc_id").agg(
        F.sum("n").alias("lines_before"),
        F.sum(F.when(merged, F.lit(1)).otherwise(F.col("n"))).alias("lines_after"),
        F.sum("s").cast(_TOTAL).alias("amount_before"),
        F.sum(after_amount).cast(_TOTAL).alias("amount_after"),
    )
    return agg.select(
        "doc_id",
        F.col("lines_before").cast("bigint").alias("lines_before"),
        F.col("lines_after").cast("bigint").alias("lines_after"),
        "amount_before",
        "amount_after",
        F.col("amount_before").eqNullSafe(F.col("amount_after")).alias("balanced"),
    )


def remap_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: per valid old key, the lines, header columns and asset rows it would change."""
    cw = crosswalk(spark, root)
    maps = cw.mappings().select("old_key", "new_key")
    keys = maps.select(F.col("old_key").alias("_k"))
    lines = read_table(spark, root, "project_dists")
    dist = (
        lines.join(keys, lines["account"] == keys["_k"], "left_semi")
        .groupBy(F.col("account").alias("_k"))
        .agg(F.count(F.lit(1)).alias("dist_lines"), F.sum("amount").alias("dist_amount"))
    )
    docs = read_table(spark, root, "project_docs")
    header_values = docs.select(F.explode(F.array(*HEADER_ACCOUNTS)).alias("_k"))
    hdr = header_values.join(keys, "_k", "left_semi").groupBy("_k").agg(F.count(F.lit(1)).alias("header_columns"))
    assets = read_table(spark, root, "asset_dists")
    ast = (
        assets.join(keys, assets["account"] == keys["_k"], "left_semi")
        .groupBy(F.col("account").alias("_k"))
        .agg(F.count(F.lit(1)).alias("asset_rows"))
    )
    out = maps.join(dist, maps["old_key"] == dist["_k"], "left").drop("_k")
    out = out.join(hdr, out["old_key"] == hdr["_k"], "left").drop("_k")
    out = out.join(ast, out["old_key"] == ast["_k"], "left").drop("_k")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "old_key",
        "new_key",
        F.coalesce("dist_lines", zero).alias("dist_lines"),
        F.coalesce(F.col("dist_amount"), F.lit(0)).cast(_TOTAL).alias("dist_amount"),
        F.coalesce("header_columns", zero).alias("header_columns"),
        F.coalesce("asset_rows", zero).alias("asset_rows"),
    )


def _repeated_rows(df: DataFrame) -> DataFrame:
    """How many rows of ``df`` repeat an earlier one; only hashes of the rows are shuffled."""
    first, second = row_hashes(df.columns)
    counts = df.select(first.alias("a"), second.alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.sum(F.col("n") - 1).alias("repeated_row"))


def _missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """``null_<column>``: how many rows have no value there."""
    return df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in columns])


def _checks_rows(table: str, stats: DataFrame, checks: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', {c}" for c in checks)
    return stats.selectExpr(f"'{table}' AS table_name", f"stack({len(checks)}, {stack}) AS (check_name, n_rows)")


def ledger_input_checks(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the ledger inputs: missing keys and amounts, repeats, lines without headers."""
    dists = read_table(spark, root, "project_dists")
    docs = read_table(spark, root, "project_docs")
    assets = read_table(spark, root, "asset_dists")

    # Lines are counted per document before they meet the headers.
    per_doc = dists.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    headless = per_doc.join(docs.select("doc_id"), "doc_id", "left_anti").agg(F.sum("n").alias("missing_header"))
    parts = [_checks_rows("project_dists", headless, ["missing_header"])]
    for table, df, columns in (
        ("project_dists", dists, ["doc_id", "account", "amount"]),
        ("project_docs", docs, ["debit_account"]),
        ("asset_dists", assets, ["account"]),
    ):
        parts.append(_checks_rows(table, _repeated_rows(df), ["repeated_row"]))
        parts.append(_checks_rows(table, _missing(df, columns), [f"null_{c}" for c in columns]))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.select("table_name", "check_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
