"""A Merkle tree over a dataset's rows: one digest for all, and a proof for each row.

Rows are leaves, grouped into parts and ranked by key within each.  While a part has
several nodes, every two neighbours become one, whose digest is that of the two
digests strung together; a last node without a neighbour is hashed alone.  The parts'
own roots are joined in the same way into one root.  A row's proof holds the digests
beside its path, so whoever has the root can check a row without the other rows.

The bits of a leaf's rank are columns.  Blocks of 64 leaves are rolled up by grouping
these columns away one by one, each group nesting its two children, all within the tasks
that hold the blocks.  Blocks are then the leaves of the next tree.  Proofs
come down the same way: a block's nested tree is grouped with the proof of its root and
unfolded into its leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.operators.sizing import is_small, side

BLOCK_BITS = 6


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as ``-`` if NULL, else its UTF-8 byte count, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf with this digest leads to by ``proof``."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from leaf to root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``rank`` (from 0) and ``total`` to rows ordered within their ``part``; NULLs come first.

    Rows are sorted over all tasks, so a part of any size is spread; counts per task
    and part say how many rows come before.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("part", *order)]
    # The number's high bits are the task's, the low ones count its rows.
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "ranked")
    task = F.shiftright("place", 33)
    runs = placed.groupBy("part", task.alias("task")).agg(F.min("place").alias("first"), F.count("place").alias("n"))
    by_task = Window.partitionBy("part")
    before = F.sum("n").over(by_task.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        F.col("part").alias("run_part"), F.col("task").alias("run_task"), (F.col("first") - F.coalesce(before, F.lit(0))).alias("shift"),
        F.sum("n").over(by_task).alias("total"),
    )
    same = F.col("part").eqNullSafe(F.col("run_part")) & (task == F.col("run_task"))
    return placed.join(runs, same).withColumn("rank", F.col("place") - F.col("shift")).drop("place", "shift", "run_part", "run_task")


def _rolled_up(nodes: DataFrame, bits: int) -> DataFrame:
    """One row per block of nodes: ``part``, ``rank`` and ``total`` of blocks, ``digest`` and the nested ``tree``."""
    digits = [f"bit{i}" for i in range(bits)]
    split = [f"shiftright(rank, {i}) & 1 AS {d}" for i, d in enumerate(digits)]
    level = nodes.selectExpr("part", "total", f"shiftright(rank, {bits}) AS block", *split, "struct(digest, item) AS node").repartition("part", "block")
    for i, digit in enumerate(digits):
        left = ["part", "total", "block", *digits[i + 1 :]]
        pairs = level.groupBy(*left).agg(F.expr(f"array_sort(collect_list(struct({digit}, node))).node AS nodes"))
        # A part whose nodes have become one at this height is finished.
        many = f"total > {1 << i}"
        digest = f"if({many}, sha2(array_join(nodes.digest, ''), 256), nodes[0].digest)"
        level = pairs.selectExpr(*left, f"struct({digest} AS digest, {many} AS many, nodes) AS node")
    blocks = f"(total + {(1 << bits) - 1}) div {1 << bits} AS total"
    return level.selectExpr("part", "block AS rank", blocks, "node.digest AS digest", "node AS tree")


def _leaves(tree: str, proof: str, bits: int) -> str:
    """An expression for all leaves of a nested tree as (item, proof); ``proof`` is that of the tree's root."""
    if not bits:
        return f"array(struct({tree}.item AS item, {proof} AS proof))"
    node, i = f"node{bits}", f"i{bits}"
    left, right = f"if({i} = 1, {tree}.nodes[0].digest, '')", f"if({i} = 0, coalesce(get({tree}.nodes, 1).digest, ''), '')"
    step = f"filter(array(struct({left} AS left, {right} AS right)), step -> {tree}.many)"
    return f"flatten(transform({tree}.nodes, ({node}, {i}) -> {_leaves(node, f'concat({step}, {proof})', bits - 1)}))"


def _proved(nodes: DataFrame, most: int, bits: int) -> DataFrame:
    """``part``, ``item``, ``proof`` and ``top`` (the part's root) of nodes (part, rank, total, digest, item).

    ``most`` is the number of nodes in the largest part.
    """
    blocks = stored(_rolled_up(nodes, bits), "digest-blocks")
    none = F.array().cast("array<struct<left:string,right:string>>")
    if most <= 1 << bits:
        above = blocks.select("part", "tree", none.alias("proof"), F.col("digest").alias("top"))
    else:
        roots = blocks.select("part", "rank", "total", "digest", F.col("rank").alias("item"))
        upper = _proved(roots, -(-most >> bits), bits).select("part", F.col("item").alias("rank"), "proof", "top")
        # Each block and its root's proof share a part and rank; NULL parts group like others.
        both = blocks.select("part", "rank", "tree").unionByName(upper, allowMissingColumns=True)
        above = both.groupBy("part", "rank").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("tree", "proof", "top")])
    return above.selectExpr("part", "top", f"inline({_leaves('tree', 'proof', bits)})")


def _most(nodes: DataFrame) -> int:
    return nodes.agg(F.max("total")).first()[0] or 1


def prove_rows(rows: DataFrame, part: str, key: str, digest: str, keep: tuple[str, ...] = (), bits: int = BLOCK_BITS) -> DataFrame:
    """The tree's digests and the proof of every row.

    ``part`` and ``key`` name the columns that group and order the rows, ``digest`` the one with
    their digests, as ``row_digest`` makes them.  Returns ``key`` and the columns named in ``keep``, under their own names, with ``leaf``,
    ``subroot`` (of the part), ``root`` and ``proof``, an array of (``left``, ``right``): the digests beside the path,
    from the leaf up.  NULL parts and keys count as values and come first; rows that share a key are ordered by
    digest, and each repeated row has a leaf of its own.  A part with one row has its leaf as root.  An empty table gives an empty one.
    """
    item = F.struct(F.col(key).alias("key"), F.col(digest).alias("leaf"), *[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)])
    leaves = ranked(rows.select(F.col(part).alias("part"), F.col(key).alias("key"), F.col(digest).alias("digest"), item.alias("item")), ["key", "digest"])
    leaves = stored(leaves.drop("key"), "digest-leaves")
    proved = stored(_proved(leaves, _most(leaves), bits), "part-proofs")
    subroots = proved.groupBy("part").agg(F.first("top").alias("digest"))
    tops = ranked(subroots.select(F.lit(0).alias("part"), F.col("part").alias("item"), "digest"), ["item"])
    tops = stored(_proved(tops, _most(tops), bits).select(F.col("item").alias("of"), F.col("proof").alias("upper"), F.col("top").alias("root")), "part-roots")
    return proved.join(side(tops, is_small(tops)), F.col("part").eqNullSafe(F.col("of"))).select(
        F.col("item.key").alias(key), *[F.col(f"item.kept{i}").alias(c) for i, c in enumerate(keep)], F.col("item.leaf").alias("leaf"),
        F.col("top").alias("subroot"), "root", F.concat("proof", "upper").alias("proof"),
    )
