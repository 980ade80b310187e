"""Crosswalk validation, re-keying and line merges on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.tables import make
from tidemark.operators.crosswalk import Crosswalk
from tidemark.operators.ledger import (
    absorbed_lines,
    find_collisions,
    merge_lines,
    remap_columns,
    remap_lines,
    remap_lines_skip,
)

D = Decimal


@pytest.fixture()
def crosswalk(spark):
    # 1 and 2 merge into 100; 3 moves to 300 on its own.
    rows = [{"old_key": 1, "new_key": 100}, {"old_key": 2, "new_key": 100}, {"old_key": 3, "new_key": 300}]
    return Crosswalk.from_table(make(spark, "account_xwalk", rows))


def lines(spark, pairs, doc_id=7):
    rows = [
        {"doc_id": doc_id, "line_seq": i + 1, "account": a, "amount": None if m is None else D(m), "dist_type": "D"}
        for i, (a, m) in enumerate(pairs)
    ]
    return make(spark, "project_dists", rows)


def corrected(spark, crosswalk, pairs, doc_id=7):
    out = remap_lines(merge_lines(lines(spark, pairs, doc_id), crosswalk.merge_sources()), crosswalk.mappings())
    return sorted((r.account, r.amount) for r in out.collect())


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, 10), (2, 5), (3, 7)], [(100, D(15)), (300, D(7))]),
        ([(2, 5)], [(100, D(5))]),
        ([(1, 10), (1, 20)], [(100, D(30))]),
        ([(1, 10), (1, 20), (2, 5)], [(100, D(35))]),
        ([(2, 5), (2, 6)], [(100, D(11))]),
        ([(1, 10), (2, 5), (2, 6)], [(100, D(21))]),
        ([(1, 10), (100, 4)], [(100, D(4)), (100, D(10))]),
        ([(3, 1), (3, 2)], [(300, D(1)), (300, D(2))]),
    ],
)
def test_merge_then_rekey(spark, crosswalk, pairs, expected):
    assert corrected(spark, crosswalk, pairs) == expected


def test_null_amount_makes_merged_amount_null(spark, crosswalk):
    assert corrected(spark, crosswalk, [(1, 10), (2, None)]) == [(100, None)]


def test_null_document_never_merges(spark, crosswalk):
    assert corrected(spark, crosswalk, [(1, 10), (2, 5)], doc_id=None) == [(100, D(5)), (100, D(10))]


def test_survivor_keeps_lowest_account_and_line(spark, crosswalk):
    rows = [
        {"doc_id": 1, "line_seq": 5, "account": 2, "amount": D(1), "memo": "b"},
        {"doc_id": 1, "line_seq": 9, "account": 1, "amount": D(2), "memo": "a"},
        {"doc_id": 1, "line_seq": 3, "account": 1, "amount": D(3), "memo": None},
    ]
    merged = merge_lines(make(spark, "project_dists", rows), crosswalk.merge_sources()).collect()
    assert [(r.line_seq, r.account, r.amount, r.memo) for r in merged] == [(3, 1, D(6), None)]


def test_skip_leaves_colliding_documents_untouched(spark, crosswalk):
    colliding = lines(spark, [(1, 10), (2, 5), (3, 7)], doc_id=1)
    clean = lines(spark, [(1, 4), (3, 2)], doc_id=2)
    out = remap_lines_skip(colliding.unionByName(clean), crosswalk.mappings(), crosswalk.merge_sources())
    got = sorted((r.doc_id, r.account, r.amount) for r in out.collect())
    assert got == [(1, 1, D(10)), (1, 2, D(5)), (1, 3, D(7)), (2, 100, D(4)), (2, 300, D(2))]


def test_collisions_and_absorbed_lines(spark, crosswalk):
    df = lines(spark, [(1, 10), (1, 10), (2, 5), (3, 1)], doc_id=4)
    coll = find_collisions(df, crosswalk.merge_sources()).collect()
    assert [(r.doc_id, r.new_key, r.n_lines) for r in coll] == [(4, 100, 3)]
    absorbed = absorbed_lines(df, crosswalk.merge_sources()).collect()
    assert sorted((r.line_seq, r.target_account, r.survivor_line_seq) for r in absorbed) == [(2, 100, 1), (3, 100, 1)]


def test_exact_repeats_are_absorbed_one_by_one(spark, crosswalk):
    rows = [{"doc_id": 1, "line_seq": 1, "account": 1, "amount": D(2)}] * 4
    df = make(spark, "project_dists", rows)
    merged = merge_lines(df, crosswalk.merge_sources()).collect()
    assert [(r.account, r.amount) for r in merged] == [(1, D(8))]
    assert absorbed_lines(df, crosswalk.merge_sources()).count() == 3


def test_rekey_is_one_hop_and_keeps_null_and_unmapped(spark):
    xwalk = make(spark, "account_xwalk", [{"old_key": 1, "new_key": 2}, {"old_key": 2, "new_key": 3}])
    cw = Crosswalk.from_table(xwalk)
    docs = make(spark, "project_docs", [{"doc_id": 1, "debit_account": 1, "credit_account": 9, "overhead_account": None}])
    out = remap_columns(docs, cw.mappings(), ["debit_account", "credit_account", "overhead_account"]).first()
    assert (out.debit_account, out.credit_account, out.overhead_account) == (2, 9, None)
    chained = cw.verdicts.where(F.col("old_key") == 1).first()
    assert chained.verdict == "ok" and chained.chained


def test_crosswalk_verdicts(spark):
    rows = [
        {"old_key": 1, "new_key": 10},
        {"old_key": 1, "new_key": 10},
        {"old_key": 2, "new_key": 10},
        {"old_key": 3, "new_key": 30},
        {"old_key": 3, "new_key": 31},
        {"old_key": 4, "new_key": None},
    ]
    cw = Crosswalk.from_table(make(spark, "account_xwalk", rows))
    got = {r.old_key: (r.new_key, r.verdict, r.n_rows, r.merge_target) for r in cw.verdicts.collect()}
    assert got == {
        1: (10, "ok", 2, True),
        2: (10, "ok", 1, True),
        3: (None, "conflict", 2, False),
        4: (None, "no_target", 1, False),
    }
    assert sorted(r.old_key for r in cw.quarantine().collect()) == [3, 4]


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_laws_on_random_lines(spark, crosswalk, seed):
    import random

    rng = random.Random(seed)
    rows = [
        {"doc_id": rng.choice([1, 2, 3, None]), "line_seq": rng.randrange(1, 4), "account": rng.choice([1, 2, 3, 4, 100]),
         "amount": D(rng.randrange(-50, 50)), "dist_type": rng.choice(["D", "C"])}
        for _ in range(60)
    ]
    df = make(spark, "project_dists", rows)
    out = remap_lines(merge_lines(df, crosswalk.merge_sources()), crosswalk.mappings())
    collisions = find_collisions(df, crosswalk.merge_sources()).collect()
    assert out.count() == df.count() - sum(r.n_lines - 1 for r in collisions)

    def totals(frame):
        return {r.doc_id: r.t for r in frame.groupBy("doc_id").agg(F.sum("amount").alias("t")).collect()}

    assert totals(out) == totals(df)
    assert out.where(F.col("account").isin(1, 2, 3)).count() == 0


def test_skip_mode_job_keeps_every_line(spark, data_dir, tmp_path):
    from tidemark.plans import jobs

    got = {r.table_name: r for r in jobs.correct_ledger(spark, f"{data_dir}/odd", out_dir=str(tmp_path), on_collision="skip").collect()}
    assert got["project_dists"].rows_in == got["project_dists"].rows_out
    assert got["project_dists"].amount_in == got["project_dists"].amount_out


def test_correction_is_idempotent_without_chains(spark, crosswalk):
    df = lines(spark, [(1, 10), (2, 5), (3, 7), (3, 1), (9, 2)], doc_id=3)
    once = remap_lines(merge_lines(df, crosswalk.merge_sources()), crosswalk.mappings())
    twice = remap_lines(merge_lines(once, crosswalk.merge_sources()), crosswalk.mappings())
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
