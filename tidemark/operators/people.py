"""Finding the same people in two lists that share no reliable key.

Pairs that agree in some telling combination of attributes are compared attribute by attribute.  How
much an agreement says is learned from the data: how often two different people agree by chance is counted,
how often one person's attributes agree is fitted by expectation maximisation over the patterns of
agreement, of which there are few however many pairs there are.  The best pairs are then taken
first, each person once.
"""

from __future__ import annotations

from functools import reduce
from math import prod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.sinks import checkpoint_root

_ROUNDS = 30
# Before any evidence, one person's attribute agrees nine times out of ten, weighed like 20 pairs.
_USUAL, _WEIGHT = 0.9, 20


def chance_agreement(people: DataFrame, fields: list[str]) -> dict[str, float]:
    """Per field, how often two different rows of ``people`` with a value have the same one."""
    values = people.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))).where("value IS NOT NULL")
    counts = values.groupBy("field", "value").agg(F.count("value").cast("double").alias("n"))
    sums = {r.field: (r.same, r.n) for r in counts.groupBy("field").agg(F.sum(F.expr("n * (n - 1)")).alias("same"), F.sum("n").alias("n")).collect()}
    return {f: (same + 0.5) / (n * (n - 1) + 1) for f in fields for same, n in [sums.get(f, (0.0, 0.0))]}


def _fitted(patterns: list[tuple[tuple[int, ...], int]], chance: list[float], prior: float) -> list[float]:
    """How often each field of one person agrees; a pattern says 1 for agreement, 0 for none, -1 for no value."""
    same = [_USUAL] * len(chance)
    for _ in range(_ROUNDS):
        agree, seen = [_USUAL * _WEIGHT] * len(chance), [float(_WEIGHT)] * len(chance)
        for pattern, n in patterns:
            share = n * certainty(pattern, same, chance, prior)
            for i, a in enumerate(pattern):
                if a >= 0:
                    agree[i] += share * a
                    seen[i] += share
        same = [min(0.999, a / s) for a, s in zip(agree, seen)]
    return same


def certainty(pattern: tuple[int, ...], same: list[float], chance: list[float], prior: float) -> float:
    """The probability that a pair with this pattern is one person."""
    one = prior * prod(s if a else 1 - s for a, s in zip(pattern, same) if a >= 0)
    two = (1 - prior) * prod(c if a else 1 - c for a, c in zip(pattern, chance) if a >= 0)
    return one / (one + two)


def match_people(old: DataFrame, new: DataFrame, chance: dict[str, float], keys: list[list[str]], never_differ: str, least: float = 0.9) -> DataFrame:
    """(old, new, score) of rows judged to be one person, each in one pair at most.

    Both sides have ``id`` and the fields that ``chance`` names.  Pairs that agree in all fields of one of ``keys`` are
    compared, except those whose ``never_differ`` field differs.  ``score`` is the probability, ``least`` or more; ties go to the smaller ids.
    """
    checkpoint_root(old.sparkSession)
    fields = list(chance)
    old, new = old.select("id", *fields).checkpoint(), new.select("id", *fields).checkpoint()
    a, b = old.alias("a"), new.alias("b")
    flag = lambda f: F.coalesce((F.col(f"a.{f}") == F.col(f"b.{f}")).cast("int"), F.lit(-1)).alias(f)
    found = [a.join(b, [F.col(f"a.{f}") == F.col(f"b.{f}") for f in key]).select(F.col("a.id").alias("old"), F.col("b.id").alias("new"), *map(flag, fields)) for key in keys]
    pairs = reduce(DataFrame.unionByName, found).where(F.col(never_differ) != 0).distinct().checkpoint()
    patterns = [(tuple(r)[:-1], r.n) for r in pairs.groupBy(*fields).agg(F.count("old").alias("n")).collect()]
    prior, odds = 1 / (max(old.count(), new.count()) + 1), list(chance.values())
    same = _fitted(patterns, odds, prior)
    scores = [(*p, score) for p, _ in patterns if (score := certainty(p, same, odds, prior)) >= least]
    scored = old.sparkSession.createDataFrame(scores, ", ".join(f"{f} int" for f in fields) + ", score double")
    return one_to_one(pairs.join(F.broadcast(scored), fields).select("old", "new", "score"))


def one_to_one(pairs: DataFrame) -> DataFrame:
    """The best pairs (old, new, score) such that nobody is in two: pairs that are both sides' best go first."""
    left, taken = pairs.checkpoint(), pairs.limit(0)
    while not left.isEmpty():
        first = lambda side: F.row_number().over(Window.partitionBy(side).orderBy(F.col("score").desc(), "old", "new"))
        best = left.withColumns({"_o": first("old"), "_n": first("new")}).where("_o = 1 AND _n = 1").select("old", "new", "score").checkpoint()
        taken = taken.unionByName(best)
        left = left.join(best.select("old"), "old", "left_anti").join(best.select("new"), "new", "left_anti").select("old", "new", "score").checkpoint()
    return taken
