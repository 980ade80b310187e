"""Toxic text by a factorization machine over hashed terms.

A text's terms are its distinct words and the first letters of longer words, so
that inflected forms share a term.  Terms are known by their hash alone.  Those
whose presence says most about the label in a labelled sample become features.
The machine weighs single features and, through a short vector per feature, all
pairs of them: a word may be harmless alone and toxic beside another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.training import fold, kept_rows, labelled_sample

SAMPLE_ROWS = 12_000
FEATURES = 2048
MIN_TEXTS = 5
FACTORS = 8
TOXIC_FROM = 0.5

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6)
_CACHED_WORDS = 200_000


def word_terms(word: str) -> list[int]:
    """Hashes of a lower-case word and of its stems."""
    hashes = [xxhash.xxh64_intdigest(word.encode())]
    return hashes + [xxhash.xxh64_intdigest(word[:n].encode(), n) for n in _STEMS if len(word) > n]


def text_words(text: str | None) -> set[str]:
    """The distinct words of a text, lower-cased."""
    return set(_WORD.findall((text or "").lower()))


@dataclass
class FactorizationMachine:
    """Weights of single features and vectors whose products weigh pairs."""

    features: dict[int, int]
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    factors: np.ndarray = field(default_factory=lambda: np.zeros((0, FACTORS)))
    _seen: dict[str, tuple] = field(default_factory=dict, repr=False)

    def active(self, text: str | None) -> list[int]:
        """Numbers of the features present in a text."""
        found: set[int] = set()
        for word in text_words(text):
            known = self._seen.get(word)
            if known is None:
                if len(self._seen) >= _CACHED_WORDS:
                    self._seen.clear()
                known = self._seen[word] = tuple(self.features[h] for h in word_terms(word) if h in self.features)
            found.update(known)
        return sorted(found)

    def score(self, active: list[int]) -> float:
        """Probability of a text with these features being toxic."""
        v = self.factors[active]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[active].sum() + pairs, -30, 30))))

    def fit(self, rows: list[list[int]], y: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.03) -> None:
        """Logistic loss by Adam on small batches; both kinds of weight are drawn towards zero."""
        n, rng = len(self.features), np.random.default_rng(5)
        share = np.clip(y.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        w = np.hstack([np.zeros((n, 1)), rng.normal(0, 0.02, (n, FACTORS))])
        m, s, step = np.zeros_like(w), np.zeros_like(w), 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for lo in range(0, len(rows), batch):
                own = order[lo : lo + batch]
                x = np.zeros((len(own), n))
                for i, r in enumerate(own):
                    x[i, rows[r]] = 1
                v = w[:, 1:]
                sums = x @ v
                z = self.bias + x @ w[:, 0] + 0.5 * ((sums**2).sum(1) - x @ (v**2).sum(1))
                error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[own]) / len(own)
                seen = x.T @ error
                slope = np.hstack([seen[:, None], x.T @ (error[:, None] * sums) - v * seen[:, None]]) + 1e-5 * w
                step += 1
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
                self.bias -= rate * float(error.sum())
        self.weights, self.factors = w[:, 0].copy(), w[:, 1:].copy()


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, features: int = FEATURES) -> FactorizationMachine:
    """A machine fitted on at most ``rows`` labelled documents outside the held-out fold.

    Without any labelled document, or with one label only, every text scores the
    share of toxic labels (0 when there are none).
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                sorted({h for w in text_words(t) for h in word_terms(w)}) for t in batch.column(0).to_pylist()
            ]
            bits = [np.array(s, np.uint64).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.list_(pa.int64())), batch.column(1)], ["terms", "y"])

    sample = stored(labelled_sample(docs, labels, "toxic", rows).mapInArrow(terms, "terms array<long>, y int"), "toxic-terms")
    total, toxic = (v or 0 for v in sample.agg(F.count("y"), F.sum("y")).first())
    if not 0 < toxic < total:
        share = toxic / total if total else 0.0
        return FactorizationMachine({}, bias=30.0 if share else -30.0)
    # Likelihood ratio of the label with and without the term.
    log_part = lambda k, n: F.when(k > 0, k * F.log(k / n)).otherwise(0.0)
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    said = sum(log_part(a, b) for a, b in ((k, n), (n - k, n), (toxic - k, total - n), (total - toxic - n + k, total - n)))
    chosen = (
        sample.select(F.explode("terms").alias("term"), "y")
        .groupBy("term")
        .agg(F.count("y").alias("n"), F.sum("y").alias("k"))
        .filter(n.between(MIN_TEXTS, total - 1))
        .orderBy(said.desc(), "term")
        .limit(features)
        .select("term")
    )
    known = [r.term for r in chosen.collect()]
    model = FactorizationMachine({t % (1 << 64): i for i, t in enumerate(known)})
    wanted = F.array_intersect("terms", F.array(*map(F.lit, known))) if known else F.array().cast("array<long>")
    sets = sample.select(wanted.alias("terms"), "y").collect()
    model.fit([[model.features[t % (1 << 64)] for t in r.terms] for r in sets], np.array([r.y for r in sets], float))
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs`` (doc_id, text).

    ``score`` runs from 0 to 1, higher for likelier toxic text; ``predicted`` is 1
    from ``toxic_from`` on.  A NULL text is scored as an empty one, and each
    repeated row gets its own.  A row without doc_id is not held out.  Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(**shared.value)
        for batch in batches:
            scores = [machine.score(machine.active(t.as_py())) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(fold() == 0, F.lit(False)).alias("held_out")
    return (
        docs.select("doc_id", held_out, "text")
        .mapInArrow(run, f"doc_id {id_type}, held_out boolean, score double")
        .withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))
    )


def drop_toxic(docs: DataFrame, model: FactorizationMachine, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``toxic_from``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def judge():
        machine = FactorizationMachine(**shared.value)
        return lambda texts: [machine.score(machine.active(t.decode())) < toxic_from for t in texts]

    return kept_rows(docs, judge)
