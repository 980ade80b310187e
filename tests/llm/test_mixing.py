"""Source targets against step-by-step resharing; what the mix takes, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm.mixing import draw_range, mix_sources, source_targets


def reshared(sizes: list[int], weights=(5, 2, 1), most=3) -> list[float]:
    targets, total, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_ and total > 1e-9:
        share = {i: total * weights[i % 3] / sum(weights[j % 3] for j in open_) for i in open_}
        full = {i for i in open_ if share[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else share[i]
        if not full:
            break
        total, open_ = total - sum(targets[i] for i in full), open_ - full
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 50], [10, 3, 2000, 5, 0, 900], [7], [0, 0]])
def test_targets_match_resharing_step_by_step(spark, sizes):
    df = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(reshared(sizes))


def test_each_source_gives_its_target_and_reruns_agree(spark):
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"),
        F.array_join(F.array_repeat(F.lit("word"), (F.col("id") % 17 + 1).cast("int")), " ").alias("text"),
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 7 == 0, None).otherwise("other").alias("source"),
        F.lit("clash").alias("taken"),
    )
    mix = mix_sources(docs).cache()
    for r in mix.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 1
    assert mix.filter("taken > 3 * size").isEmpty()
    again = mix_sources(docs.repartition(5))
    assert mix.exceptAll(again).isEmpty() and again.exceptAll(mix).isEmpty()


def test_whole_epochs_come_before_a_part(spark):
    rows = [(i, "a b c d", "small") for i in range(10)] + [(100, " ".join("x" * 60), "tail")]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    small = [r.taken for r in out if r.doc_id < 10]
    assert min(small) >= 4 and max(small) <= 8 and sum(small) == round(100 * 5 / 7)


@pytest.mark.parametrize("weight", [0.1, 0.3, 1.0])
def test_no_range_of_keys_is_crowded(spark, weight):
    n = 400_000
    keys = spark.range(n).select((-F.log((F.col("id") + 0.5) / n) / weight).alias("draw"))
    ranges = keys.groupBy(draw_range(F.col("draw")).alias("range")).agg(F.count("draw").alias("n"), F.min("draw").alias("low"), F.max("draw").alias("high"))
    found = ranges.orderBy("range").collect()
    assert max(r.n for r in found) <= 7 * n / 65536 + 1
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_odd_rows(spark):
    rows = [(None, "a b", None), (1, None, "s"), (1, None, "s"), (2, "", "s"), (3, "  \x0b x", "s")]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.size for r in out) == [0, 0, 0, 2, 2]
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
