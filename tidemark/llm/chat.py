"""Training texts from logged conversations, with cumulative snapshots collapsed.

Chat logs often store a conversation again after every turn, so that most
stored conversations are the beginning of a longer one.  Only conversations
that no other one continues are kept and rendered.

Every turn gets a hash of its position, role and text; the running exclusive-or
of these identifies the conversation up to that turn.  A conversation whose last
running hash occurs before the end of another one is a snapshot of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _plain(column: str, missing: str = ""):
    """A role or text with the template's own markers broken up, so that no turn can pose as another."""
    text = F.coalesce(column, F.lit(missing))
    for marker in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    return text


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Numbers each conversation's turns and adds the running hash up to each.

    Adds ``pos`` (from 1), ``h1`` and ``h2`` (two independent 64-bit hashes) and
    ``last`` (whether the conversation ends there).
    """
    order = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last()
    )
    # A NULL adds nothing to a hash, so its presence is hashed as well.
    content = ["pos", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return (
        turns.withColumn("pos", F.row_number().over(order))
        .withColumn("h1", F.bit_xor(F.xxhash64(F.lit(1), *content)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("h2", F.bit_xor(F.xxhash64(F.lit(2), *content)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("last", F.lead("pos").over(order).isNull())
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per conversation that no other conversation continues.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Returns ``conv_id``, ``n_turns``, ``n_snapshots`` (equal
    conversations folded into this one, itself included) and ``text``.

    Of equal conversations the smallest conv_id stays.  Rows repeated exactly
    count once; turns that share a number follow each other by role and text.
    A NULL turn number comes last, a NULL role is written as ``unknown``, and a
    NULL text is an empty turn.  Rows without a conv_id belong to no conversation
    and are left out.  An empty table gives an empty result.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL").distinct()
    marked = turn_prefixes(turns)
    marks = stored(marked.select("conv_id", "pos", "h1", "h2", "last"), "turn-prefixes")
    whole = (
        marks.filter("last")
        .groupBy("h1", "h2")
        .agg(F.min("conv_id").alias("conv_id"), F.max("pos").alias("n_turns"), F.count(F.lit(1)).alias("n_snapshots"))
    )
    continued = marks.filter("NOT last").select("h1", "h2").distinct()
    kept = stored(whole.join(continued, ["h1", "h2"], "left_anti").drop("h1", "h2"), "maximal-conversations")
    rendered = F.concat(
        F.lit(TURN_START), _plain("role", "unknown"), F.lit("\n"), _plain("text"), F.lit(f"{TURN_END}\n")
    )
    ordered = F.array_sort(
        F.collect_list(
            F.struct(
                F.col("turn").isNull().alias("open"), "turn", F.col("role").isNull().alias("unnamed"), "role",
                F.col("text").isNull().alias("blank"), F.col("text").alias("said"), rendered.alias("shown"),
            )
        )
    )
    return (
        turns.join(kept, "conv_id")
        .groupBy("conv_id", "n_turns", "n_snapshots")
        .agg(F.array_join(F.transform(ordered, lambda t: t["shown"]), "").alias("text"))
    )
