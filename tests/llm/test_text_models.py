"""Text scores on small made-up corpora: held-out accuracy, exact counts and odd rows."""

import math
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm.language_model import score_texts, tokens
from tidemark.llm.quality import fit_quality, score_quality
from tidemark.llm.storage import Workspace, stored
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.sources.sinks import checkpoint_root

ODD = [(9001, None), (9002, ""), (9002, ""), (9003, "x " * 50_000), (None, "a word")]


def corpus(spark):
    """Made-up documents: every third is shouted and repeats itself, every fifth holds an insult."""
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice(list("aeiouklmnrst"), rng.integers(2, 8))) for _ in range(40)]
        bad, toxic = i % 3 == 0, i % 5 == 0
        if toxic:
            words.insert(int(rng.integers(40)), "blockhead")
        rows.append((i, " ".join(w.upper() + "!!" for w in words[:8] * 5) if bad and not toxic else " ".join(words)))
        labels.append((i, int(not bad or toxic), int(toxic)))
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string").withColumn("score", F.lit("clash"))
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def check(scored, labels, label):
    out = scored.select("doc_id", "held_out", "predicted").join(labels, "doc_id").filter("held_out").collect()
    assert len(out) > 40 and sum(r.predicted == r[label] for r in out) >= 0.95 * len(out)
    assert scored.filter("score BETWEEN 0 AND 1").count() == 400 + len(ODD)


def test_quality_of_held_out_texts(spark):
    docs, labels = corpus(spark)
    check(score_quality(docs, fit_quality(docs, labels)), labels, "quality")
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_quality_hears_wording_alone(spark):
    """Made-up texts of one shape, half of them with other words."""
    rng = np.random.default_rng(4)
    words = [["".join(w) for w in rng.choice(list("aeklmnrst"), (60, 5))] for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[i % 2], 50))) for i in range(300)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = score_quality(docs, fit_quality(docs, labels)).filter("held_out").collect()
    assert len(scored) > 30 and all(r.predicted == r.doc_id % 2 for r in scored)


def test_toxicity_of_held_out_texts(spark):
    docs, labels = corpus(spark)
    check(score_toxicity(docs, fit_toxicity(docs, labels)), labels, "toxic")
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).agg(F.max("score")).first()[0] < 1e-6


def test_word_model_counts_exactly_whatever_is_broadcast(spark):
    docs = spark.createDataFrame([(i, "the cat and the dog " * (i % 4) + f"w{i % 30} É") for i in range(200)] + ODD, "doc_id long, text string")
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    rows = docs.collect()
    known = Counter(w for r in rows if r.doc_id is None or crc32(str(r.doc_id).encode()) % 5 != 1 for w in tokens(r.text))
    total, half = sum(known.values()), 0.5 * (len(known) + 1)
    want = sorted(
        (len(tokens(r.text)), sum(w in known for w in tokens(r.text)),
         round(sum(math.log10((known[w] + 0.5) / (total + half)) for w in tokens(r.text)), 4)) for r in rows
    )
    for shared in (1 << 16, 5):
        out = score_texts(docs, shared_words=shared).collect()
        assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in out) == want
        assert {r.train_tokens for r in out} == {total} and all(r.score < 0 for r in out)
    held = [r for r in out if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_each_previous_word_has_its_own_followers(spark):
    # Made-up texts; both previous words end in the same letters.
    rows = [(i, ("king north", "ring south")[i % 2]) for i in range(300)] + [(1000, "king south"), (1001, "ring north")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for shared in (1 << 16, 0):
        scores = {r.doc_id: r.score for r in score_texts(docs, shared_pairs=shared).collect()}
        assert min(scores[0], scores[1]) > max(scores[1000], scores[1001]) + 1


def test_word_model_leaves_only_its_scores_on_disk(spark):
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.iterdir()) if folder.exists() else set()
    docs = spark.createDataFrame([(i, f"the cat saw w{i % 30} and w{i}") for i in range(100)], "doc_id long, text string")
    assert score_texts(docs, shared_words=5, shared_pairs=5).count() == 100
    assert [f.name.rsplit("-", 1)[0] for f in set(folder.iterdir()) - before] == ["text-scores"]


def test_workspace_removes_shuffle_files_and_only_its_own_tables(spark):
    held = lambda: set(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n"))
    shuffles = lambda: {f for f in held() if "shuffle_" in f}
    space, before = Workspace(spark), shuffles()
    counts = lambda i: spark.range(1000).groupBy((F.col("id") % (10 + i)).alias("k")).count()
    other = stored(counts(0), "other")
    plain = shuffles()
    parts = space.stored_parts(map(counts, range(3)), "counts")
    assert len(plain) > len(before) and not shuffles() - plain
    assert {r.part: r["count"] for r in parts.groupBy("part").count().collect()} == {0: 10, 1: 11, 2: 12}
    files = [Path(f.removeprefix("file:")) for f in parts.inputFiles()]
    space.drop(parts, other)
    assert files and not any(f.exists() for f in files) and other.count() == 10


def test_tokens_are_words_between_blanks():
    texts = ["", None, " ", "\t A\x0b\x0ca  c\r\n", "É é\xa0x É", "a\x1cb a\x00 a"]
    text, word, before = tokens(pa.array(texts), 128)
    want = [(i, w) for i, t in enumerate(texts) for w in [*(t or "").encode().lower().split(), b""]]
    assert text.tolist() == [i for i, _ in want] and before.tolist() == [word[-1], *word[:-1]]
    assert len(set(zip(word.tolist(), (w for _, w in want)))) == len(set(word.tolist())) == len({w for _, w in want})
