"""Record linkage: copy an id between systems on a normalised text key.

The source side is first reduced to one row per key (smallest id and match
count), so the join to the target can never multiply target rows, and a
target's row count never changes.  Review lists collect the sorted candidate
ids of ambiguous keys only.  Keys
whose text is NULL or empty match nothing.  The reduced source has one row
per distinct key; it is broadcast when its raw table is proven small, and
otherwise stored and joined with a shuffle.  Stored, because adaptive execution
splits a frequent key only where the other side is not itself an aggregation on
it.  Target rows without a key are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sizing import side
from tidemark.sources.sinks import checkpoint_root


def key_index(source: DataFrame, key: Column, source_id: str) -> DataFrame:
    """One row per non-null key: ``_key``, ``_min_id`` and ``match_count``."""
    keyed = source.select(key.alias("_key"), F.col(source_id).alias("_id")).where(F.col("_key").isNotNull())
    return keyed.groupBy("_key").agg(F.min("_id").alias("_min_id"), F.count(F.lit(1)).cast("int").alias("match_count"))


def candidate_lists(source: DataFrame, key: Column, source_id: str, index: DataFrame) -> DataFrame:
    """Sorted source ids (``candidate_ids``) of the keys ``index`` counts two or more times.

    Only ambiguous keys get a list, so the work and the lists stay proportional
    to what a review needs, not to the whole source.
    """
    ambiguous = index.where(F.col("match_count") >= 2).select("_key")
    keyed = source.select(key.alias("_key"), F.col(source_id).alias("_id")).join(ambiguous, "_key", "left_semi")
    return keyed.groupBy("_key").agg(F.array_sort(F.collect_list("_id")).alias("candidate_ids"))


def spread_key(key: Column, key_type: str, row: list[str]) -> tuple[Column, Column]:
    """A left join's key in two parts, for rows that often have none: a value and whether it is real.

    Where ``key`` is NULL the value is a hash of the ``row`` columns, so these rows
    don't meet in one task; the other side joins with its key and true.
    """
    return F.coalesce(key, F.xxhash64(*row).cast(key_type)), key.isNotNull()


def backfill_id(
    target: DataFrame,
    target_key: Column,
    index: DataFrame,
    into: str,
    index_small: bool = False,
) -> DataFrame:
    """Target rows with ``into`` set to the smallest matching source id, plus match_count.

    Rows with no match keep their value and get match_count 0.
    """
    value, real = spread_key(target_key, "string", target.columns)
    keyed = target.withColumns({"_tkey": value, "_real": real})
    found = index.withColumn("_found", F.lit(True))
    if not index_small:
        checkpoint_root(target.sparkSession)
        found = found.checkpoint()
    joined = keyed.join(side(found, index_small), (F.col("_tkey") == F.col("_key")) & (F.col("_real") == F.col("_found")), "left")
    new_value = F.when(F.col("match_count") >= 1, F.col("_min_id")).otherwise(F.col(into))
    cols = [new_value.cast(target.schema[into].dataType).alias(c) if c == into else F.col(c) for c in target.columns]
    cols.append(F.coalesce(F.col("match_count"), F.lit(0)).alias("match_count"))
    return joined.select(*cols)


def shortened(texts: DataFrame, most: int) -> DataFrame:
    """(text, short) for each text of the one-column ``texts`` with up to ``most`` characters left out."""
    level = texts.toDF("text").withColumn("short", F.col("text"))
    found = level
    # transform counts characters from 0, substr from 1.
    less = "transform(split(short, ''), (c, i) -> concat(substr(short, 1, i), substr(short, i + 2)))"
    for _ in range(most):
        level = level.where("short != ''").select("text", F.explode(F.expr(f"array_distinct({less})")).alias("short")).distinct()
        found = found.unionByName(level)
    return found


def nearest_texts(texts: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """(text, distance, nearest) for each text with one of ``known`` within ``most`` edits; both have one column of distinct texts.

    Texts that close have a common form once up to ``most`` characters are left out of each.  An index of
    these forms gives the candidates, and only they are compared.
    """
    a = shortened(texts, most)
    b = shortened(known, most).select(F.col("text").alias("near"), "short")
    pairs = a.join(b, "short").select("text", "near").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("text", "near")).where(F.col("distance") <= most)
    at = pairs.groupBy("text", "distance").agg(F.array_sort(F.collect_list("near")).alias("nearest"))
    best = at.groupBy("text").agg(F.min(F.struct("distance", "nearest")).alias("best"))
    return best.select("text", "best.distance", "best.nearest")
