"""Walking pointer chains (each node names at most one next node) by pointer jumping.

A chain walk from a node follows ``next`` links until a link is NULL (the
chain ends at the 'top'), names no node ('missing'), or would revisit a node
already walked ('loop').  Walking one link per step costs as many distributed
joins as the longest chain; pointer jumping doubles the distance covered per
round instead, so every phase below takes about log2(length) rounds:

1. List ranking: each node keeps a jump target and the steps it stands for;
   a round replaces the jump by the jump target's own jump.  Chains that end
   at a top or a missing node are resolved once no node finishes in a round.
2. The rest lead into cycles.  Repeated squaring of their jumps (continuing
   from the jumps the ranking left) shrinks the set of jump targets to
   exactly the cycle nodes: once a squaring round keeps the number of
   distinct targets, the jump permutes that set.
3. Doubling a running minimum around each cycle labels it by its smallest
   node; the number of nodes per label is the cycle length.
4. List ranking again, with cycle nodes as roots, gives each node's distance
   to the cycle it enters.  A walk from such a node visits its tail and the
   whole cycle, and stops at the cycle node just before its entry.

Every round is one equi-join of a node-sized table with itself, then a
checkpoint to the cluster's checkpoint folder; only counts reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.sinks import checkpoint_root

MAX_ROUNDS = 128


def _rank(spark: SparkSession, succ: DataFrame) -> DataFrame:
    """List ranking over (node, succ): succ NULL marks a root.

    Returns (node, jump, dist, done): for nodes that reach a root, ``jump`` is
    that root and ``dist`` the number of links to it, with done true.  Nodes
    that never reach a root keep done false.
    """
    is_root = succ.select(F.col("node").alias("_t"), F.col("succ").isNull().alias("_t_root"))
    state = (
        succ.join(is_root, F.coalesce(succ["succ"], succ["node"]) == is_root["_t"], "left")
        .select(
            "node",
            F.coalesce("succ", "node").alias("jump"),
            F.when(F.col("succ").isNull(), 0).otherwise(1).alias("dist"),
            F.coalesce(F.col("_t_root"), F.lit(False)).alias("done"),
        )
        .checkpoint()
    )
    pending = state.where(~F.col("done")).count()
    for _ in range(MAX_ROUNDS):
        if pending == 0:
            return state
        # Finished nodes all point at a few roots; only pending ones jump, so
        # no join key collects the whole table.
        done = state.where(F.col("done"))
        todo = state.where(~F.col("done"))
        b = state.select(
            F.col("node").alias("_b"), F.col("jump").alias("_bj"), F.col("dist").alias("_bd"), F.col("done").alias("_bdone")
        )
        jumped = todo.join(b, todo["jump"] == b["_b"], "inner").select(
            "node",
            F.col("_bj").alias("jump"),
            (F.col("dist") + F.col("_bd")).alias("dist"),
            F.col("_bdone").alias("done"),
        )
        state = done.unionByName(jumped).checkpoint()
        still = state.where(~F.col("done")).count()
        if still == pending:
            return state
        pending = still
    raise RuntimeError("chain ranking did not settle")


def _square_until_cycles(spark: SparkSession, jumps: DataFrame) -> DataFrame:
    """Nodes on cycles, from (node, jump) where every jump stays inside the set.

    ``jumps`` may already be a power of the successor map (the ranking leaves
    2^rounds-step jumps behind), which saves rounds.
    """
    jump = jumps.select("node", "jump").checkpoint()
    targets = jump.select("jump").distinct().count()
    for _ in range(MAX_ROUNDS):
        b = jump.select(F.col("node").alias("_b"), F.col("jump").alias("_bj"))
        jump = jump.join(b, jump["jump"] == b["_b"]).select("node", F.col("_bj").alias("jump")).checkpoint()
        now = jump.select("jump").distinct().count()
        if now == targets:
            return jump.select(F.col("jump").alias("node")).distinct()
        targets = now
    raise RuntimeError("cycle search did not settle")


def _cycle_labels(spark: SparkSession, cycle_succ: DataFrame) -> DataFrame:
    """(node, label, length) for cycle nodes: label is the cycle's smallest node."""
    state = cycle_succ.select("node", F.col("succ").alias("jump"), F.least("node", "succ").alias("label")).checkpoint()
    for _ in range(MAX_ROUNDS):
        b = state.select(F.col("node").alias("_b"), F.col("jump").alias("_bj"), F.col("label").alias("_bl"))
        nxt = (
            state.join(b, state["jump"] == b["_b"])
            .select("node", F.col("_bj").alias("jump"), F.least("label", "_bl").alias("label"))
            .checkpoint()
        )
        changed = nxt.join(state.select("node", F.col("label").alias("_old")), "node").where(
            F.col("label") != F.col("_old")
        )
        state = nxt
        if changed.isEmpty():
            lengths = state.groupBy("label").agg(F.count(F.lit(1)).alias("length"))
            return state.select("node", "label").join(lengths, "label")
    raise RuntimeError("cycle labelling did not settle")


def walk_chains(spark: SparkSession, nodes: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Walk ``nodes`` (node, next) from each origin (every node by default).

    Returns (origin, depth, last, ends): the links walked, the last node
    reached, and 'top', 'missing' or 'loop'.
    """
    checkpoint_root(spark)
    known = nodes.select(F.col("node").alias("_k"))
    flagged = nodes.join(known, nodes["next"] == known["_k"], "left").select(
        "node", "next", F.col("_k").isNotNull().alias("_next_known")
    ).checkpoint()
    succ = flagged.select("node", F.when(F.col("_next_known"), F.col("next")).alias("succ"))

    ranked = _rank(spark, succ)
    ends_of = flagged.select(
        F.col("node").alias("last"),
        F.when(F.col("next").isNull(), "top").otherwise("missing").alias("ends"),
    )
    finished = (
        ranked.where("done")
        .join(ends_of, ranked["jump"] == ends_of["last"])
        .select(F.col("node").alias("origin"), F.col("dist").alias("depth"), "last", "ends")
    )

    loop_nodes = ranked.where(~F.col("done")).select("node")
    loop_succ = succ.join(loop_nodes, "node", "left_semi").checkpoint()
    if loop_succ.isEmpty():
        result = finished
    else:
        on_cycle = _square_until_cycles(spark, ranked.where(~F.col("done")).select("node", "jump"))
        cycle_succ = loop_succ.join(on_cycle, "node", "left_semi")
        pred = cycle_succ.select(F.col("succ").alias("entry"), F.col("node").alias("last"))
        rooted = loop_succ.join(on_cycle.withColumn("_c", F.lit(True)), "node", "left").select(
            "node", F.when(F.col("_c"), F.lit(None)).otherwise(F.col("succ")).alias("succ")
        )
        # Cycle labels and tail ranks depend only on the cycle nodes, so their
        # rounds run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=2) as pool:
            labels_job = pool.submit(_cycle_labels, spark, cycle_succ)
            tails_job = pool.submit(_rank, spark, rooted)
        labels, tails = labels_job.result(), tails_job.result()
        looped = (
            tails.select(F.col("node").alias("origin"), F.col("jump").alias("entry"), F.col("dist").alias("tail"))
            .join(labels.select(F.col("node").alias("entry"), "length"), "entry")
            .join(pred, "entry")
            .select("origin", (F.col("tail") + F.col("length") - 1).alias("depth"), "last", F.lit("loop").alias("ends"))
        )
        result = finished.unionByName(looped)
    result = result.select("origin", F.col("depth").cast("int").alias("depth"), "last", "ends")
    if origins is not None:
        result = result.join(origins.select(F.col("node").alias("origin")), "origin", "left_semi")
    return result
