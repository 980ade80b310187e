"""The closure estimate stays within its error bound; jobs publish whole results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import groups, jobs
from tidemark.sources.sinks import read_published


def test_closure_estimate_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = groups.group_closure_sizes(spark, root).select("group_dn", "all_users")
    approx = groups.approx_group_closure_sizes(spark, root)
    joined = exact.join(approx, "group_dn", "full_outer").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert r.all_users is not None and r.all_users_estimate is not None
        assert abs(r.all_users_estimate - r.all_users) <= max(0.05 * r.all_users, 1.0), r
        if r.all_users == 0:
            assert r.all_users_estimate < 1


def test_correct_ledger_publishes_and_reruns_identically(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    first = {r.table_name: r for r in jobs.correct_ledger(spark, root, out_dir=scratch).collect()}
    lines_1 = read_published(spark, scratch, "project_dists")
    rows_1 = sorted(map(tuple, lines_1.collect()), key=repr)
    again = {r.table_name: r for r in jobs.correct_ledger(spark, root, out_dir=scratch).collect()}
    rows_2 = sorted(map(tuple, read_published(spark, scratch, "project_dists").collect()), key=repr)
    assert first == again and rows_1 == rows_2
    assert first["project_dists"].rows_out == len(rows_1)
    absorbed = read_published(spark, scratch, "absorbed_lines").count()
    assert first["project_dists"].rows_in - first["project_dists"].rows_out == absorbed
    assert read_published(spark, scratch, "crosswalk_quarantine").where(F.col("verdict") == "ok").count() == 0


def test_directory_refresh_counts_match_tables(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    counts = {r.table_name: r.n_rows for r in jobs.refresh_directory_tables(spark, root, out_dir=scratch).collect()}
    for name, n in counts.items():
        assert read_published(spark, scratch, name).count() == n


def test_reruns_never_overwrite_and_publish_the_latest(spark, data_dir, scratch):
    import os

    root = f"{data_dir}/odd"
    jobs.initialize_row_ids(spark, root, out_dir=scratch)
    first = read_published(spark, scratch, "civic_addresses").inputFiles()
    jobs.initialize_row_ids(spark, root, out_dir=scratch)
    second = read_published(spark, scratch, "civic_addresses").inputFiles()
    assert set(first).isdisjoint(second)
    assert all(os.path.exists(f.replace("file:", "")) for f in first)


def test_validations_write_their_quarantine(spark, data_dir, scratch):
    from tidemark.plans import directory, ledger

    root = f"{data_dir}/odd"
    verdicts = ledger.validate_crosswalk(spark, root, out_dir=f"{scratch}/xwalk")
    quarantined = read_published(spark, f"{scratch}/xwalk", "crosswalk_quarantine")
    assert quarantined.count() == verdicts.where(F.col("verdict") != "ok").count() > 0
    snapshot = directory.validate_dir_snapshot(spark, root, out_dir=f"{scratch}/dir")
    held = read_published(spark, f"{scratch}/dir", "dir_quarantine")
    assert sorted(r.dn for r in held.collect()) == sorted(r.dn for r in snapshot.where("differs_outside_member").collect())
