"""Every pipeline stage on made-up documents, odd rows included."""

import os

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm.storage import corpus_table, stored

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs public tokenizer files")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_what_they_should_and_pass_the_rest_on(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice(list("aeiouklmnrst"), rng.integers(2, 8))) for _ in range(40)]
        bad, toxic = i % 4 == 1, i % 4 == 2
        if toxic:
            words.insert(int(rng.integers(40)), "blockhead")
        text = " ".join(w.upper() + "!!" for w in words[:8] * 5) if bad else " ".join(words)
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
        labels.append((i, int(not bad), int(toxic)))
    copies = [(1000 + i, *rows[i][1:]) for i in range(0, 40, 4)]
    odd = [(2000, None, None, None, None), (2001, "", "en", "s0", 0), (None, rows[3][1], None, "s1", 5)]
    spark.createDataFrame(rows + copies + odd, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = corpus_table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), f"test-{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "encoding" or docs.columns == before
    good, bad = set(range(0, 400, 4)) | set(range(3, 400, 4)), set(range(1, 400, 4))
    assert len(bad & kept["quality"]) <= 5 and len(good - kept["quality"]) <= 5
    assert len(set(range(2, 400, 4)) & kept["toxicity"]) <= 5 and len(good - kept["toxicity"]) <= 10
    assert not kept["near_duplicates"] & set(range(1000, 1010 + 40)) and kept["near_duplicates"] <= kept["toxicity"]
    assert kept["encoding"] == kept["mixing"] <= kept["near_duplicates"]
    empty = docs.sparkSession.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0, name
