"""Comparing a set of query vectors with all vectors, tile by tile.

Rows and queries are dealt into cells; only vectors of one cell meet.  A cell is
cut into blocks of bounded size on both sides, and every pair of blocks is a
task's tile, so no cell, however full, ends in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 32_768
ROW_BLOCK = 16_384


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector array<double>, length) of the rows that can be compared.

    Rows whose id or vector is NULL, or whose vector is empty or holds a NULL or
    non-finite component, are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
        .withColumn("length", F.size("vector"))
    )


def top_matches(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    compare: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    score_type: str,
    query_block: int = QUERY_BLOCK,
    row_block: int = ROW_BLOCK,
) -> DataFrame:
    """The ``k`` best matches of each query as (query_id, rank, vec_id, score).

    Both tables have ``cell`` (int), ``vec_id`` and ``vector``.  ``compare`` gets
    the ids and vectors of a tile's queries and rows, and returns query ids, row
    ids and scores that include each query's ``k`` best of the tile.
    """
    spark = rows.sparkSession
    sizes = (
        rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).join(
            queries.groupBy("cell").agg(F.count(F.lit(1)).alias("q")), "cell"
        )
    )
    blocks = [(r.cell, -(-r.q // query_block), -(-r.n // row_block)) for r in sizes.collect()]
    counts = F.broadcast(spark.createDataFrame(blocks, "cell int, query_blocks int, row_blocks int"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (
            side.join(counts, "cell")
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .select("cell", "query_block", "row_block", "vec_id", "vector")
            .toDF("cell", "query_block", "row_block", "vec_id", "vector")
            .groupBy("cell", "query_block", "row_block")
        )

    kind = {"long": pa.int64(), "double": pa.float64()}[score_type]

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        if len(left) and len(right):
            found = compare(*_one_per_id(left), *_one_per_id(right))
        return pa.table([pa.array(found[0]), pa.array(found[1]), pa.array(found[2]).cast(kind)], ["query_id", "vec_id", "score"])

    pairs = dealt(queries, "query_block", "row_block").cogroup(dealt(rows, "row_block", "query_block"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        pairs.applyInArrow(tile, f"query_id long, vec_id long, score {score_type}")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _one_per_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in id order; of rows that share an id, the one whose vector sorts first."""
    ids = table.column("vec_id").to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) > 0]]
    return ids[order], vectors[order]
