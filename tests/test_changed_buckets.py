"""A refresh of the corrected lines rewrites the buckets in which something changed, and no others."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.tables import write
from tidemark.plans import ledger
from tidemark.plans.jobs import publish_corrected_lines, refresh_changed_buckets
from tidemark.sources.buckets import read_buckets
from tidemark.sources.catalog import SCHEMAS
from tidemark.sources.sinks import Publisher, read_published

DAY = datetime(2024, 5, 1)
XWALK = [{"old_key": 1, "new_key": 9}, {"old_key": 2, "new_key": 9}, {"old_key": 3, "new_key": 7}]


def line(doc, account, amount="1.00", days=0, seq=1):
    return {"doc_id": doc, "line_seq": seq, "account": account, "amount": amount and Decimal(amount), "loaded_at": DAY + timedelta(days=days)}


def tables(spark, root, lines):
    write(spark, root, "account_xwalk", XWALK)
    write(spark, root, "project_dists", lines)


def outcome(df):
    return {r.bucket: (r.lines_before, r.lines_after, r.rewritten) for r in df.collect()}


def published(spark, out):
    return Counter(read_buckets(spark, out, "corrected_lines", SCHEMAS["project_dists"]).collect())


def places(spark, out):
    return {r.bucket: r.path for r in read_published(spark, out, "corrected_lines").collect()}


OLD = [line(4, 1), line(5, 3), line(5, 3), line(-1, 8), line(None, 3), line(6, None, None)]


def test_one_late_line_rewrites_one_bucket(spark, scratch):
    out = f"{scratch}/out"
    tables(spark, scratch, OLD)
    first = outcome(publish_corrected_lines(spark, scratch, out, buckets=4))
    # -1 belongs to bucket 3, a missing document to bucket 0.
    assert first == {0: (0, 2, True), 1: (0, 2, True), 2: (0, 1, True), 3: (0, 1, True)}
    before = places(spark, out)
    # The late line merges with the one that document 4 has on account 1.
    tables(spark, scratch, [line(4, 2, "2.50", seq=2), *reversed(OLD)])
    assert outcome(publish_corrected_lines(spark, scratch, out, buckets=4)) == {
        0: (2, 2, True), 1: (2, 2, False), 2: (1, 1, False), 3: (1, 1, False)
    }
    after = places(spark, out)
    assert [b for b in range(4) if before[b] != after[b]] == [0]
    assert published(spark, out) == Counter(ledger.remap_dist_lines(spark, scratch).collect())
    assert not any(r[2] for r in outcome(publish_corrected_lines(spark, scratch, out, buckets=4)).values())


def test_repeats_and_missing_values_count_as_changes(spark, scratch):
    out = f"{scratch}/out"
    states = [[line(1, 5), line(2, 5), line(2, 6)], [line(1, 5), line(1, 5), line(2, 5), line(2, 5)], [line(1, None), line(1, 5), line(2, 5), line(2, 5)], []]
    seen = []
    for lines in states:
        tables(spark, scratch, lines)
        seen.append(outcome(publish_corrected_lines(spark, scratch, out, buckets=8)))
        assert published(spark, out) == Counter(ledger.remap_dist_lines(spark, scratch).collect())
    assert seen[1:] == [{1: (1, 2, True), 2: (2, 2, True)}, {1: (2, 2, True), 2: (2, 2, False)}, {}]


def test_a_stopped_refresh_leaves_the_old_table_and_can_be_repeated(spark, scratch, monkeypatch):
    out = f"{scratch}/out"
    tables(spark, scratch, OLD)
    publish_corrected_lines(spark, scratch, out, buckets=4)
    old = published(spark, out)
    tables(spark, scratch, [*OLD, line(7, 3)])

    def stop(self):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(Publisher, "publish", stop)
        publish_corrected_lines(spark, scratch, out, buckets=4)
    assert published(spark, out) == old
    assert outcome(publish_corrected_lines(spark, scratch, out, buckets=4))[3] == (1, 2, True)
    assert published(spark, out) == Counter(ledger.remap_dist_lines(spark, scratch).collect())
    with pytest.raises(ValueError, match="another number of buckets"):
        publish_corrected_lines(spark, scratch, out, buckets=5)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_late_loads_of_whole_tables(spark, data_dir, scratch, size):
    root, out = f"{data_dir}/{size}", f"{scratch}/out"
    lines = spark.read.parquet(f"{root}/project_dists.parquet")
    cutoff = lines.agg({"loaded_at": "max"}).first()[0] - timedelta(days=30)
    spark.read.parquet(f"{root}/account_xwalk.parquet").write.parquet(f"{scratch}/early/account_xwalk.parquet")
    lines.filter(lines.loaded_at < cutoff).write.parquet(f"{scratch}/early/project_dists.parquet")
    states = []
    for folder in (f"{scratch}/early", root):
        buckets = {}
        for r in ledger.remap_dist_lines(spark, folder).collect():
            buckets.setdefault((r.doc_id or 0) % 256, Counter())[r] += 1
        states.append(buckets)
    before, after = states
    want = {b: (before.get(b, Counter()).total(), rows.total(), before.get(b) != rows) for b, rows in after.items()}
    assert outcome(refresh_changed_buckets(spark, root, out)) == want
    assert published(spark, out) == sum(after.values(), Counter())
