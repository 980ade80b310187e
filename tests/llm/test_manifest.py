"""Row proofs of a small made-up table: every row leads to the root, an altered one does not."""

import hashlib

from pyspark.sql import functions as F

from tidemark.llm.manifest import folded, prove_rows, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_row_leads_to_one_root(spark):
    rows = [(i, None if i % 4 == 0 else f"p{i % 3}", "clash") for i in range(150)] + [(5, "p2", "clash")] * 2 + [(None, "alone", None)]
    table = spark.createDataFrame(rows, "id int, part string, root string").withColumn("digest", row_digest(F.col("id"), F.col("part")))
    out = prove_rows(table, "part", "id", "digest", keep=("part",), bits=3).withColumn("up", folded(F.col("leaf"), F.col("proof")))
    out = out.withColumn("other", folded(F.sha2(F.lit("altered"), 256), F.col("proof"))).collect()
    assert len(out) == len(rows) and len({r.root for r in out}) == 1
    assert all(r.up == r.root != r.other for r in out)
    alone = next(r for r in out if r.part == "alone")
    assert alone.leaf == alone.subroot == sha("-5:alone")
    assert {len({r.subroot for r in out if r.part == p}) for p in (None, "p0", "p1", "p2")} == {1}
    assert prove_rows(table.limit(0), "part", "id", "digest").count() == 0
