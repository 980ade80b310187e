"""Streaming jobs; their final output equals the batch query over all arrived rows."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import name_key
from tidemark.operators import access as A
from tidemark.operators.crosswalk import Crosswalk
from tidemark.operators.ledger import LINE_COLUMNS, SURVIVOR_ORDER, tag_candidates, remap_columns
from tidemark.operators.linkage import backfill_id, key_index
from tidemark.operators.sizing import is_small
from tidemark.plans.linkage import parcel_key, road_key
from tidemark.sources.catalog import read_table, snapshot_pattern, stream_table
from tidemark.sources.sinks import Publisher, output_root, run_id_for


def _run(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise its error if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def _job_root(spark: SparkSession, job: str, out_dir: str | None, source: str) -> str:
    """Output folder of a streaming job; by default one per landing source."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{output_root(spark, job)}/{hashlib.sha1(source.encode('utf-8')).hexdigest()[:16]}"


def _append_parquet(stream: DataFrame, root: str, name: str, trigger_once: bool = True) -> StreamingQuery:
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/{name}")
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def login_audit_stream(logins: DataFrame) -> DataFrame:
    """Streaming login audit: one row per (server, name), later repeats dropped."""
    rows = logins.where(F.col("type").isin(A.LOGIN_TYPES) & (name_key(F.col("name")) != F.lit(A.BUILTIN_ADMIN)))
    return A.decode_logins(rows.dropDuplicates(["server", "name"]))


def stream_login_audit(
    spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the login audit current while catalog snapshot files arrive."""
    source = source or snapshot_pattern(root, "server_logins")
    job = _job_root(spark, "stream_login_audit", out_dir, source)
    stream = login_audit_stream(stream_table(spark, source, "server_logins", max_files_per_trigger))
    _run(_append_parquet(stream, job, "login_audit"))
    return spark.read.schema(stream.schema).parquet(f"{job}/login_audit")


def reconcile_users_stream(db_users: DataFrame, logins: DataFrame) -> DataFrame:
    """Streaming reconciliation: database users stream in, logins are a fixed table."""
    return A.reconcile_users(db_users, logins)


def stream_reconcile_users(
    spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the orphaned-user report current while database-user snapshot files arrive."""
    source = source or snapshot_pattern(root, "db_users")
    job = _job_root(spark, "stream_reconcile_users", out_dir, source)
    users = stream_table(spark, source, "db_users", max_files_per_trigger)
    logins = read_table(spark, root, "server_logins")
    reconciled = reconcile_users_stream(users, logins)
    _run(_append_parquet(reconciled, job, "reconcile_users"))
    return spark.read.schema(reconciled.schema).parquet(f"{job}/reconcile_users")


def stream_backfill_parcel_ids(
    spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Link parcel rows to civic points as they arrive; the civic layer is fixed."""
    source = source or snapshot_pattern(root, "parcel_addresses")
    job = _job_root(spark, "stream_backfill_parcel_ids", out_dir, source)
    parcels = stream_table(spark, source, "parcel_addresses", max_files_per_trigger)
    civic = read_table(spark, root, "civic_addresses")
    index = key_index(civic, road_key(F.col("address")), "object_id")
    key = parcel_key(F.col("addr1"), F.col("addr2"), F.col("addr3"))
    linked = backfill_id(parcels, key, index, "addr_index", is_small(civic))
    _run(_append_parquet(linked, job, "parcel_addresses"))
    return spark.read.schema(linked.schema).parquet(f"{job}/parcel_addresses")


def stream_remap_dist_lines(
    spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Correct distribution lines continuously against the fixed crosswalk.

    Lines that cannot merge are re-keyed and appended as they arrive.  Lines
    that can merge feed a stateful aggregation per (doc_id, target); every
    micro-batch writes the groups it changed under its batch id, in a folder
    of its own attempt and then notes the attempt as complete; a batch replayed
    after a stop writes a second attempt, and the compaction keeps one complete
    attempt per batch.  The published table unites
    the plain lines with the latest state of every group, re-keyed, and so
    ends equal to the batch correction even when a group's lines arrived in
    different batches.
    """
    source = source or snapshot_pattern(root, "project_dists")
    job = _job_root(spark, "stream_remap_dist_lines", out_dir, source)
    xwalk = read_table(spark, root, "account_xwalk")
    cw = Crosswalk.from_table(xwalk)
    maps = cw.mappings()

    plain_stream = tag_candidates(
        stream_table(spark, source, "project_dists", max_files_per_trigger), cw.merge_sources()
    )
    plain = remap_columns(plain_stream.where(F.col("_target").isNull()).select(*LINE_COLUMNS), maps, ["account"])
    q_plain = _append_parquet(plain, job, "plain_lines")

    cand_stream = tag_candidates(
        stream_table(spark, source, "project_dists", max_files_per_trigger), cw.merge_sources()
    ).where(F.col("_target").isNotNull())
    groups = cand_stream.groupBy("doc_id", "_target").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("amount").alias("n_amounts"),
        F.sum("amount").alias("amount_sum"),
        F.min(F.struct(*SURVIVOR_ORDER)).alias("survivor"),
    )
    updates_path = f"{job}/group_updates"
    attempt = uuid.uuid4().hex[:12]
    # An empty, typed first update lets the compaction read the folder even
    # before any candidate line has arrived.
    spark.createDataFrame([], groups.schema).write.mode("ignore").parquet(f"{updates_path}/batch_id=-1/attempt=0")

    complete_path, complete_type = f"{job}/complete_updates", "batch_id long, attempt string"
    spark.createDataFrame([], complete_type).write.mode("ignore").parquet(complete_path)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{updates_path}/batch_id={batch_id}/attempt={attempt}")
        # Only now may the attempt be read; one that a stop cut short is never noted.
        noted = batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"))
        noted.coalesce(1).write.mode("append").parquet(complete_path)

    q_groups = (
        groups.writeStream.outputMode("update")
        .option("checkpointLocation", f"{job}/_checkpoints/group_updates")
        .foreachBatch(write_updates)
        .trigger(availableNow=True)
        .start()
    )
    try:
        _run(q_plain)
        _run(q_groups)
    finally:
        q_groups.stop()

    updates = spark.read.option("basePath", updates_path).schema(
        groups.schema.add("batch_id", "long").add("attempt", "string")
    ).parquet(updates_path)
    complete = spark.read.schema(complete_type).parquet(complete_path)
    one_attempt = complete.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    updates = updates.join(one_attempt, ["batch_id", "attempt"], "left_semi")
    latest = updates.groupBy("doc_id", "_target").agg(
        F.max_by(F.struct("n_lines", "n_amounts", "amount_sum", "survivor"), F.col("batch_id")).alias("g")
    )
    s = F.col("g.survivor")
    amount = F.when(F.col("g.n_amounts") == F.col("g.n_lines"), F.col("g.amount_sum")).cast("decimal(18,2)")
    merged = latest.select(
        "doc_id", s["line_seq"].alias("line_seq"), s["account"].alias("account"), amount.alias("amount"),
        s["dist_type"].alias("dist_type"), s["doc_date"].alias("doc_date"), s["loaded_at"].alias("loaded_at"),
        s["memo"].alias("memo"),
    )
    plain_out = spark.read.schema(plain.schema).parquet(f"{job}/plain_lines")
    final = plain_out.unionByName(remap_columns(merged, maps, ["account"]))
    pub = Publisher(spark, job, run_id_for("stream_remap_dist_lines", plain_out, updates))
    path = pub.write("project_dists", final)
    pub.publish()
    return spark.read.parquet(path)
