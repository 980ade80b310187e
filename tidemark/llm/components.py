"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, where root is the smallest node it can reach.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; direction
    and repeats do not matter.  Rows with a NULL end or with both ends equal
    link nothing.  An empty table gives an empty result.

    Large-star and small-star steps alternate until no link changes: each moves
    links to the smallest neighbour seen, so every component ends as a star
    around its smallest node after about log2(size) rounds.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .distinct(),
        "links",
    )
    before = _digest(edges)
    for _ in range(MAX_ROUNDS):
        edges = _small_star(_large_star(edges))
        after = _digest(edges)
        if after == before:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                roots.withColumn("root", F.col("node"))
            )
        before = after
    raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "lowest")
    # Links point from the larger end (u) to the smaller (v): v's larger neighbours are its u.
    moved = edges.join(lowest.withColumnRenamed("u", "v"), "v").select("u", F.col("m").alias("v"))
    return stored(moved.distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of these."""
    lowest = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "lowest")
    moved = (
        edges.join(lowest, "u")
        .filter(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(lowest.withColumnRenamed("m", "v"))
    )
    return stored(moved.distinct(), "links")
