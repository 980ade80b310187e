"""Text quality by the votes of the nearest labelled documents.

A text becomes counts of terms, hashed into about a thousand columns: its words, runs of
three characters by kind (lower case, capital, digit, each punctuation mark, ...),
and words repeated at once or throughout.  A truncated singular value
decomposition of a labelled sample turns the counts into short latent vectors.
The sample's vectors are broadcast, every document is compared with all of them
by blocked matrix products, and the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.training import fold, kept_rows, labelled_sample

SAMPLE_ROWS = 8192
LATENT = 48
NEIGHBOURS = 15
SHARPNESS = 8
KEEP_FROM = 0.3

_KINDS = 14
_SHAPES = 500
_WORDS = 500
_REPEATS = 24
_TERMS = _SHAPES + _WORDS + _REPEATS
_BLOCK_BYTES = 1 << 20
_BLOCK_TEXTS = 256


def _kind_table() -> np.ndarray:
    """The kind of each byte: white space, line end, lower case, capital, digit, other letters, punctuation."""
    kinds = np.full(256, 5, np.int32)
    kinds[:128] = [6 + c % 8 for c in range(128)]
    for chars, kind in ((b" \t\r\x0b\x0c", 0), (b"\n", 1), (bytes(range(97, 123)), 2), (bytes(range(65, 91)), 3), (b"0123456789", 4)):
        kinds[list(chars)] = kind
    return kinds


_KIND = _kind_table()
# The column of each run of three kinds.
_SHAPE = (np.arange(_KINDS**3, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % _SHAPES


def term_counts(texts: list[bytes]) -> np.ndarray:
    """One row of damped term counts per text, scaled to unit length; a text without words gives zeros."""
    out = np.zeros((len(texts), _TERMS), np.float32)
    for row, text in zip(out, texts):
        for lo in range(0, len(text), _BLOCK_BYTES):
            k = _KIND[np.frombuffer(text, np.uint8, min(len(text) - lo, _BLOCK_BYTES + 2), lo)]
            if len(k) > 2:
                row[:_SHAPES] += np.bincount(_SHAPE[(k[:-2] * _KINDS + k[1:-1]) * _KINDS + k[2:]], minlength=_SHAPES)
        words = text.split()
        if words:
            # Ten steps each for the share of words that repeat the one before, and of distinct words.
            again = sum(map(eq, words, words[1:])) / len(words)
            new = min(1.0, len(set(words)) / len(words) ** 0.8)
            row[:_SHAPES] *= 1000 / len(text)
            columns = np.fromiter(map(crc32, words), np.int64, len(words)) % _WORDS
            row[_SHAPES : _SHAPES + _WORDS] = np.bincount(columns, minlength=_WORDS) * (100 / len(words))
            row[_SHAPES + _WORDS + int(11 * again)] += 30 * (again > 0)
            row[_SHAPES + _WORDS + 12 + int(11 * new)] += 10
    np.log1p(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Labelled latent vectors and the projection that made them."""

    projection: np.ndarray
    centre: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def latent(self, counts: np.ndarray) -> np.ndarray:
        z = (counts - self.centre) @ self.projection
        return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The weighted share of label 1 among the nearest labelled texts, with one vote for the overall share."""
        if not len(self.vectors):
            return np.full(len(texts), self.prior)
        near = self.latent(term_counts(texts)) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, 1), 0.0).astype(np.float64) ** SHARPNESS
        return ((votes * self.labels[best]).sum(1) + 0.1 * self.prior) / (votes.sum(1) + 0.1)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Neighbours:
    """Latent vectors of at most ``rows`` labelled documents outside the held-out fold.

    Without any labelled document every text scores 0.5.
    """
    empty = np.empty((0, LATENT), np.float32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()]
            for lo in range(0, len(texts), _BLOCK_TEXTS):
                part = term_counts(texts[lo : lo + _BLOCK_TEXTS]).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in part], pa.binary()), batch.column(1).slice(lo, _BLOCK_TEXTS)], ["v", "y"]
                )

    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(count, "v binary, y int").toArrow()
    y = sample.column("y").to_numpy().astype(np.float64)
    if not len(y):
        return Neighbours(np.empty((_TERMS, 0)), np.zeros(_TERMS), empty, y, 0.5)
    x = np.frombuffer(b"".join(sample.column("v").to_pylist()), np.float16).reshape(len(y), _TERMS).astype(np.float32)
    del sample
    centre = x.mean(axis=0)
    _, axes = np.linalg.eigh((x.T @ x) / len(x) - np.outer(centre, centre))
    model = Neighbours(np.ascontiguousarray(axes[:, -LATENT:]), centre, empty, y, float(y.mean()))
    model.vectors = model.latent(x)
    return model


def score_quality(docs: DataFrame, model: Neighbours, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs`` (doc_id, text).

    ``score`` runs from 0 to 1, higher for better text; ``predicted`` is 1 from
    ``keep_from`` on.  A NULL text is scored as an empty one, and each repeated
    row gets its own.  A row without doc_id is not held out.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Neighbours(**shared.value)
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lo in range(0, len(texts), _BLOCK_TEXTS):
                scores = voters.score([t or b"" for t in texts.slice(lo, _BLOCK_TEXTS).to_pylist()])
                rows = batch.slice(lo, _BLOCK_TEXTS)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(fold() == 0, F.lit(False)).alias("held_out")
    return (
        docs.select("doc_id", held_out, "text")
        .mapInArrow(run, f"doc_id {id_type}, held_out boolean, score double")
        .withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
    )


def keep_good(docs: DataFrame, model: Neighbours, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``keep_from``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def judge():
        voters = Neighbours(**shared.value)
        return lambda texts: (voters.score(texts) >= keep_from).tolist()

    return kept_rows(docs, judge)
