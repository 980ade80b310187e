"""Settling debits with credits, oldest first, for accounts of any size.

Lines are sorted over all tasks, not gathered by account: a task sums its own stretch of an
account, and one short row per stretch tells the next ones where they start.  A line then
covers a range of its account's cents.  The ends of all ranges, debits and
credits in one order, cut the account into pieces that belong to one line of each side, the
next to end.  So no two lines are ever compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.sinks import checkpoint_root

_LINE = ("doc_id", "line_seq", "doc_date")


def _spread(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` in ``order`` over all tasks, with the ``_task`` that holds each and its ``_place`` in the whole."""
    checkpoint_root(rows.sparkSession)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    # The number's high bits are the task's.
    return placed.withColumn("_task", F.shiftright("_place", 33)).checkpoint()


def _range_ends(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_upto``: the sum of an account's debits or credits up to and including each line."""
    order = [F.col("account"), F.col("_debit"), F.col("doc_date"), F.col("doc_id").asc_nulls_first(), F.col("line_seq"), F.col("amount")]
    placed = _spread(lines.withColumn("_debit", F.col("amount") > 0), order)
    stretch = ["account", "_debit", "_task"]
    size = F.abs("amount")
    earlier = Window.partitionBy("account", "_debit").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*stretch).agg(F.sum(size).alias("_sum")).select(*stretch, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    own = F.sum(size).over(Window.partitionBy(*stretch).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("_own", own).join(before, stretch).withColumn("_upto", (F.col("_own") + F.col("_before")).cast("decimal(38,2)"))


def settle(lines: DataFrame) -> DataFrame:
    """Which credit pays which debit of each account, cent by cent in order of their dates.

    ``lines`` has ``account``, ``doc_id``, ``line_seq``, ``doc_date`` and ``amount``, debits above 0 and credits below;
    rows without account or amount take no part.  Returns a row per debit and credit that share cents, with
    their ``amount``; what stays open of a line gives one with the other side NULL.
    """
    used = lines.select("account", *_LINE, "amount").where(F.col("account").isNotNull() & (F.col("amount") != 0))
    line = F.struct(*_LINE)
    ends = _range_ends(used).select("account", "_upto", F.when(F.col("_debit"), line).alias("debit"), F.when(~F.col("_debit"), line).alias("credit"))
    placed = _spread(ends, [F.col("account"), F.col("_upto")])
    stretch = ["account", "_task"]
    # From the last row to the first, so that the latest value seen is the next line to end.
    back = Window.partitionBy(*stretch).orderBy(F.col("_place").desc())
    first = lambda side: F.min(F.when(F.col(side).isNotNull(), F.struct("_place", side)))[side]
    stretches = placed.groupBy(*stretch).agg(first("debit").alias("_d"), first("credit").alias("_c"), F.max("_upto").alias("_last"))
    later = Window.partitionBy("account").orderBy(F.col("_task").desc())
    after = later.rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        *stretch, F.last("_d", True).over(after).alias("_next_debit"), F.last("_c", True).over(after).alias("_next_credit"), F.lead("_last").over(later).alias("_start")
    )
    upto_here = back.rowsBetween(Window.unboundedPreceding, 0)
    pieces = placed.select(
        *stretch, "_upto", F.last("debit", True).over(upto_here).alias("_debit"), F.last("credit", True).over(upto_here).alias("_credit"), F.lead("_upto").over(back).alias("_from")
    ).join(stretches, stretch)
    amount = F.col("_upto") - F.coalesce("_from", "_start", F.lit(0))
    out = pieces.select("account", F.coalesce("_debit", "_next_debit").alias("d"), F.coalesce("_credit", "_next_credit").alias("c"), amount.cast("decimal(18,2)").alias("amount"))
    names = {"doc_id": "doc_id", "line_seq": "line_seq", "doc_date": "date"}
    sides = [F.col(f"{s[0]}.{c}").alias(f"{s}_{n}") for s in ("debit", "credit") for c, n in names.items()]
    return out.where("amount > 0").select("account", *sides, "amount")
