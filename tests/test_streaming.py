"""Streaming jobs end equal to their batch queries, across batches and restarts."""

from __future__ import annotations

from tests.compare import spark_rows
from tidemark.plans import access, ledger, linkage
from tidemark.sources.catalog import read_table
from tidemark.streaming import jobs as S


def land(spark, root, name, landing, parts, repeat_first=False):
    """Split a snapshot into ``parts`` files in a landing folder; optionally send the
    first part again at the end, as a repeated delivery would."""
    df = read_table(spark, root, name)
    chunks = df.randomSplit([1.0] * parts, seed=7)
    if repeat_first:
        chunks.append(chunks[0])
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{landing}/part-{i:03d}"
        chunk.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_login_audit_stream_across_batches_with_repeats(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    land(spark, root, "server_logins", f"{scratch}/landing", 4, repeat_first=True)
    out = S.stream_login_audit(spark, root, out_dir=f"{scratch}/out", source=f"{scratch}/landing/*", max_files_per_trigger=1)
    assert spark_rows(out) == spark_rows(access.login_audit(spark, root))


def test_reconcile_stream_across_batches(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    land(spark, root, "db_users", f"{scratch}/landing", 3, repeat_first=True)
    out = S.stream_reconcile_users(spark, root, out_dir=f"{scratch}/out", source=f"{scratch}/landing/*", max_files_per_trigger=1)
    assert spark_rows(out) == spark_rows(access.reconcile_users(spark, root))


def test_parcel_stream_restart_neither_loses_nor_repeats(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    paths = land(spark, root, "parcel_addresses", f"{scratch}/all", 4)
    landing = f"{scratch}/landing"
    for i, p in enumerate(paths[:2]):
        spark.read.parquet(p).write.mode("overwrite").parquet(f"{landing}/part-{i:03d}")
    S.stream_backfill_parcel_ids(spark, root, out_dir=f"{scratch}/out", source=f"{landing}/*")
    for i, p in enumerate(paths[2:], start=2):
        spark.read.parquet(p).write.mode("overwrite").parquet(f"{landing}/part-{i:03d}")
    out = S.stream_backfill_parcel_ids(spark, root, out_dir=f"{scratch}/out", source=f"{landing}/*")
    assert spark_rows(out) == spark_rows(linkage.backfill_parcel_address_ids(spark, root))


def test_line_stream_merges_across_batches(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    land(spark, root, "project_dists", f"{scratch}/landing", 5)
    out = S.stream_remap_dist_lines(spark, root, out_dir=f"{scratch}/out", source=f"{scratch}/landing/*", max_files_per_trigger=1)
    assert spark_rows(out) == spark_rows(ledger.remap_dist_lines(spark, root))


def test_login_audit_stream_restart_with_late_repeats(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    paths = land(spark, root, "server_logins", f"{scratch}/all", 3)
    landing = f"{scratch}/landing"
    spark.read.parquet(paths[0]).write.parquet(f"{landing}/part-000")
    S.stream_login_audit(spark, root, out_dir=f"{scratch}/out", source=f"{landing}/*")
    spark.read.parquet(paths[1]).write.parquet(f"{landing}/part-001")
    spark.read.parquet(paths[2]).write.parquet(f"{landing}/part-002")
    # The first file delivered again, as a resend after an outage would.
    spark.read.parquet(paths[0]).write.parquet(f"{landing}/part-003")
    out = S.stream_login_audit(spark, root, out_dir=f"{scratch}/out", source=f"{landing}/*")
    assert spark_rows(out) == spark_rows(access.login_audit(spark, root))


def test_streams_with_nothing_landed_yet_return_empty_tables(spark, data_dir, scratch):
    import os

    root = f"{data_dir}/odd"
    os.makedirs(f"{scratch}/landing")
    for job in [S.stream_login_audit, S.stream_reconcile_users, S.stream_backfill_parcel_ids, S.stream_remap_dist_lines]:
        out = job(spark, root, out_dir=f"{scratch}/{job.__name__}", source=f"{scratch}/landing/*")
        assert out.count() == 0
