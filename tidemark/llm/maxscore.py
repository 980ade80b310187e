"""Exact top-k search by inner product, skipping rows that cannot enter the result.

Vector components are turned into whole numbers, so that scores are exact.  Each
dimension is a term with a posting per row.  A query's terms are ordered by the
most they can add to a score in this shard; as long as the smallest of these
bounds together stay below what rows must exceed, their terms are non-essential.
Essential postings are traversed for all rows, then the other terms are probed
for the rows that can still compete.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tiles import top_matches, usable_vectors

SCALE = 64
TOP = 20
_QUERIES = 256
_FIRST_ROWS = 1024
_PROBES = 8
# The greatest double below 2**63.
_MOST = float(2**63 - 1024)


def best_products(k: int = TOP):
    """A tile comparison that returns every row among the ``k`` highest inner products of a query, ties included."""

    def compare(query_ids, queries, row_ids, rows):
        postings = np.ascontiguousarray(rows.T)
        top, low = postings.max(axis=1), postings.min(axis=1)
        found = []
        for lo in range(0, len(queries), _QUERIES):
            q = queries[lo : lo + _QUERIES]
            bounds = np.maximum(q * top, q * low)
            start = q @ postings[:, :_FIRST_ROWS]
            start[row_ids[None, :_FIRST_ROWS] == query_ids[lo : lo + _QUERIES, None]] = -np.inf
            bar = np.full(len(q), -np.inf)
            if start.shape[1] > k:
                bar = np.partition(start, -k, axis=1)[:, -k]
            # Bounds may be negative for one-sided dimensions; measured from their floor they only add.
            floor = np.minimum(q * top, q * low)
            order = np.argsort(bounds - floor, axis=1)
            spread = np.take_along_axis(bounds - floor, order, 1).cumsum(axis=1)
            need = bar - floor.sum(axis=1)
            optional = np.zeros(q.shape, bool)
            np.put_along_axis(optional, order, spread < need[:, None], 1)
            essential = np.where(optional, 0.0, q) @ postings
            for i in range(len(q)):
                terms = order[i][optional[i][order[i]]][::-1]
                left = bounds[i, terms].sum()
                rest = np.flatnonzero(essential[i] + left >= bar[i])
                score = essential[i, rest]
                for at in range(0, len(terms), _PROBES):
                    some = terms[at : at + _PROBES]
                    score = score + q[i, some] @ postings[np.ix_(some, rest)]
                    left -= bounds[i, some].sum()
                    able = score + left >= bar[i]
                    rest, score = rest[able], score[able]
                own = row_ids[rest] != query_ids[lo + i]
                rest, score = rest[own], score[own]
                if len(rest) > k:
                    best = np.lexsort((row_ids[rest], -score))[:k]
                    rest, score = rest[best], score[best]
                found.append((np.full(len(rest), query_ids[lo + i]), row_ids[rest], score.clip(-_MOST, _MOST)))
        return tuple(np.concatenate(part) for part in zip(*found))

    return compare


def search_products(embeddings: DataFrame, is_query, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` rows with the highest inner product for every query row.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Each component x becomes floor(``scale`` * x).  A query's own row
    is no match; ties go to the smaller vec_id; fewer rows than ``k`` all appear.
    Rows without an id, or whose vector is NULL, empty or holds a NULL or
    non-finite component, take no part.  Vectors meet only others of their length,
    and of rows that share a vec_id one counts.  Other columns are ignored.  Scores
    are exact up to 2**53, rounded beyond, and end at the limits of a long.
    """
    whole = usable_vectors(embeddings).select(
        F.col("length").alias("cell"), "vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")
    )
    return top_matches(whole.filter(is_query), whole, k, best_products(k), "long")
