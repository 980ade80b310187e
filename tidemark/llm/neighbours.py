"""Approximate nearest neighbours by learned partitions.

On a bounded sample, every vector is linked with its nearest neighbours, and the
graph of these links is cut into parts of equal size that keep neighbours
together.  A small classifier learns to tell a vector's part.  It places every row
of the table in its likeliest part and sends each query to several likely parts,
where all rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tiles import top_matches, usable_vectors

SAMPLE_ROWS = 8192
PARTS = 64
REACHED = 0.95
TOP = 5
_LINKS = 10
_SLACK = 1.1


def neighbour_graph(x: np.ndarray, links: int = _LINKS) -> np.ndarray:
    """Row numbers of the nearest other rows of each unit vector."""
    near = np.empty((len(x), min(links, len(x) - 1)), np.int64)
    for lo in range(0, len(x), 1024):
        cosines = x[lo : lo + 1024] @ x.T
        cosines[np.arange(len(cosines)), np.arange(lo, lo + len(cosines))] = -2
        near[lo : lo + 1024] = np.argpartition(-cosines, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
    return near


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """A part for every row, of about equal sizes, that few links of the graph cross.

    Halving along the widest direction gives a start; then rows move to the part
    most of their neighbours are in, those that gain most first, while it has room.
    """
    part = np.zeros(len(x), np.int64)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        rows = groups.pop(0)
        own = x[rows] - x[rows].mean(axis=0)
        order = rows[np.argsort(own @ np.linalg.eigh(own.T @ own)[1][:, -1], kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for p, rows in enumerate(groups):
        part[rows] = p
    room = int(np.ceil(_SLACK * len(x) / parts))
    ends = np.repeat(np.arange(len(x)), near.shape[1])
    for _ in range(rounds):
        links = np.zeros((len(x), parts))
        np.add.at(links, (ends, part[near.ravel()]), 1)
        np.add.at(links, (near.ravel(), part[ends]), 1)
        wish = links.argmax(axis=1)
        gain = links[np.arange(len(x)), wish] - links[np.arange(len(x)), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[wish[i]] < room:
                size[part[i]] -= 1
                size[wish[i]] += 1
                part[i] = wish[i]
                moved += 1
        if not moved:
            break
    return part


def fit_router(x: np.ndarray, near: np.ndarray, part: np.ndarray, parts: int, steps: int = 150) -> np.ndarray:
    """Weights of a softmax classifier for the parts that a vector's neighbours are in."""
    goal = np.zeros((len(x), parts))
    np.add.at(goal, (np.arange(len(x)), part), 1.0)
    np.add.at(goal, (np.repeat(np.arange(len(x)), near.shape[1]), part[near.ravel()]), 1.0)
    goal /= goal.sum(axis=1, keepdims=True)
    w, m, s = (np.zeros((x.shape[1] + 1, parts)) for _ in range(3))
    x1 = np.hstack([x, np.ones((len(x), 1))])
    for step in range(1, steps + 1):
        z = x1 @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        slope = x1.T @ (p / p.sum(axis=1, keepdims=True) - goal) / len(x)
        m, s = 0.9 * m + 0.1 * slope, 0.99 * s + 0.01 * slope**2
        w -= 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return w


def probes_for(x: np.ndarray, near: np.ndarray, weights: np.ndarray, reached: float) -> int:
    """The fewest parts to search so that the sample's vectors reach this share of their neighbours."""
    likely = np.argsort(-(x @ weights[:-1] + weights[-1]), axis=1, kind="stable")
    place = np.argsort(likely, axis=1)
    needed = np.sort(np.take_along_axis(place, likely[:, 0][near], 1), axis=None)
    return int(needed[min(len(needed) - 1, int(reached * len(needed)))]) + 1


def best_cosines(k: int = TOP):
    """A tile comparison that returns a query's ``k`` largest cosines, ties by smaller id."""

    def compare(query_ids, queries, row_ids, rows):
        unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        found = []
        for lo in range(0, len(queries), 256):
            q = queries[lo : lo + 256]
            near = (q / np.linalg.norm(q, axis=1, keepdims=True)) @ unit.T
            near[row_ids[None, :] == query_ids[lo : lo + 256, None]] = -2
            # Products of a block may round differently for equal rows: final scores are summed row by row.
            bar = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(q), -1.5)
            for i in range(len(q)):
                rest = np.flatnonzero(near[i] >= max(bar[i] - 1e-9, -1.5))
                dots = (rows[rest] * q[i]).sum(axis=1)
                score = dots / (np.sqrt((rows[rest] ** 2).sum(axis=1)) * np.sqrt((q[i] ** 2).sum()))
                best = np.lexsort((row_ids[rest], -score))[:k]
                found.append((np.full(len(best), query_ids[lo + i]), row_ids[rest[best]], score[best]))
        return tuple(np.concatenate(part) for part in zip(*found))

    return compare


def nearest_vectors(
    embeddings: DataFrame, is_query, k: int = TOP, parts: int = PARTS, reached: float = REACHED, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """(query_id, rank, vec_id, score) of about the ``k`` rows with the largest cosine for every query row.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  The partitions are learned from ``sample_rows`` vectors; every row is
    indexed, and each query searches as many of the ``parts`` as let the sample's vectors
    reach the share ``reached`` of their neighbours: few where vectors form clusters, about
    half where they have no structure.  A query's own row is no match and ties go to the smaller vec_id.  Rows without an id, or whose
    vector is NULL, empty, zero or holds a NULL or non-finite component, take no
    part.  Vectors whose length is not the sample's commonest meet all others of
    their length.  Of rows that share a vec_id one counts.  Other columns are ignored.
    """
    vectors = usable_vectors(embeddings).filter(F.exists("vector", lambda x: x != 0))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()
    lengths = [len(r.vector) for r in sample]
    length = max(set(lengths), key=lengths.count, default=0)
    x = np.unique(np.array([r.vector for r in sample if len(r.vector) == length], float).reshape(-1, max(length, 1)), axis=0)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    parts = max(1, min(parts, len(x) // (2 * _LINKS)))
    weights, probes = np.zeros((length + 1, 1)), 1
    if parts > 1:
        near = neighbour_graph(x)
        weights = fit_router(x, near, balanced_parts(x, near, parts), parts)
        probes = probes_for(x, near, weights, reached)

    def routed(side: DataFrame, count: int) -> DataFrame:
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                v = batch.column(1).flatten().to_numpy().reshape(len(batch), length)
                z = (v / np.linalg.norm(v, axis=1, keepdims=True)) @ weights[:-1] + weights[-1]
                cells = np.argsort(-z, axis=1, kind="stable")[:, :count].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(list(cells)), batch.column(0), batch.column(1)], ["cells", "vec_id", "vector"])

        usual = side.filter(F.col("length") == length).select("vec_id", "vector")
        placed = usual.mapInArrow(route, "cells array<int>, vec_id long, vector array<double>")
        other = side.filter(F.col("length") != length).select((-F.col("length")).alias("cell"), "vec_id", "vector")
        return placed.select(F.explode("cells").alias("cell"), "vec_id", "vector").unionByName(other)

    return top_matches(routed(vectors.filter(is_query), probes), routed(vectors, 1), k, best_cosines(k), "double")
