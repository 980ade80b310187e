"""Whole jobs that publish tables: ledger correction, address linkage,
directory refresh and the server security audit.

Each job writes its tables through a ``Publisher`` (all tables of a run,
then one manifest), measures what it wrote with Spark ``Observation``s
collected during the writes, and returns a small summary DataFrame.  Inputs
are only read.  A rerun on the same inputs writes the same run folder again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import access as A
from tidemark.operators import directory as Dops
from tidemark.operators.crosswalk import Crosswalk
from tidemark.operators.ledger import HEADER_ACCOUNTS, merge_lines, remap_ledger, remap_lines
from tidemark.operators.linkage import backfill_id, key_index
from tidemark.operators.sizing import is_small
from tidemark.plans import groups as G
from tidemark.plans.directory import BASE_DN, MAIL_DOMAIN
from tidemark.plans.linkage import parcel_key, road_key
from tidemark.sources.buckets import BUCKETS, refresh_buckets
from tidemark.sources.catalog import read_table
from tidemark.sources.sinks import Publisher, output_root, run_id_for

_TOTAL = T.DecimalType(28, 2)


def _changed(a: str, b: str) -> F.Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def _observed_write(pub: Publisher, table: str, df: DataFrame, metrics: list[F.Column], drop: list[str]) -> dict:
    obs = Observation(f"{table}-{uuid.uuid4().hex[:8]}")
    pub.write(table, df.observe(obs, *metrics).drop(*drop))
    return obs.get


def correct_ledger(
    spark: SparkSession, root: str, out_dir: str | None = None, on_collision: str = "merge"
) -> DataFrame:
    """Validate the crosswalk, re-key headers, merge and re-key lines, re-key assets,
    write the three corrected tables with a quarantine and an audit table, and
    publish them together.  Returns one summary row per corrected table.

    With ``on_collision='skip'`` colliding documents are left untouched for
    manual review instead of merged, and no line is absorbed.
    """
    xwalk = read_table(spark, root, "account_xwalk")
    docs = read_table(spark, root, "project_docs")
    dists = read_table(spark, root, "project_dists")
    assets = read_table(spark, root, "asset_dists")
    fix = remap_ledger(docs, dists, assets, Crosswalk.from_table(xwalk), on_collision, keep_input_accounts=True)
    pub = Publisher(
        spark,
        output_root(spark, "correct_ledger", out_dir),
        run_id_for(f"correct_ledger:{on_collision}", xwalk, docs, dists, assets),
    )
    count = F.count(F.lit(1)).alias("rows")
    header_changed = F.lit(False)
    for c in HEADER_ACCOUNTS:
        header_changed = header_changed | _changed(c, f"_in_{c}")
    header_metrics = [count, F.count(F.when(header_changed, 1)).alias("rekeyed")]
    line_metrics = [
        count,
        F.count(F.when(_changed("account", "_in_account"), 1)).alias("rekeyed"),
        F.sum("amount").alias("amount"),
    ]
    in_headers = [f"_in_{c}" for c in HEADER_ACCOUNTS]
    tasks = {
        "quarantine": lambda: pub.write("crosswalk_quarantine", fix.quarantine),
        "docs": lambda: _observed_write(pub, "project_docs", fix.headers, header_metrics, in_headers),
        "lines": lambda: _observed_write(pub, "project_dists", fix.lines, line_metrics, ["_in_account"]),
        "assets": lambda: _observed_write(pub, "asset_dists", fix.assets, line_metrics, ["_in_account"]),
    }
    if on_collision == "merge":
        tasks["absorbed"] = lambda: pub.write("absorbed_lines", fix.absorbed)
    done = pub.write_all(tasks)
    m_docs, m_lines, m_assets = done["docs"], done["lines"], done["assets"]
    pub.publish()

    inputs = (
        docs.select(F.lit("project_docs").alias("t"), F.lit(None).cast("decimal(18,2)").alias("amount"))
        .unionByName(dists.select(F.lit("project_dists").alias("t"), "amount"))
        .unionByName(assets.select(F.lit("asset_dists").alias("t"), "amount"))
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("rows_in"), F.sum("amount").cast(_TOTAL).alias("amount_in"))
    )
    out_rows = [
        ("project_docs", m_docs["rows"], m_docs["rekeyed"], None),
        ("project_dists", m_lines["rows"], m_lines["rekeyed"], m_lines["amount"]),
        ("asset_dists", m_assets["rows"], m_assets["rekeyed"], m_assets["amount"]),
    ]
    schema = T.StructType(
        [
            T.StructField("t", T.StringType()),
            T.StructField("rows_out", T.LongType()),
            T.StructField("rows_rekeyed", T.LongType()),
            T.StructField("amount_out", _TOTAL),
        ]
    )
    outputs = spark.createDataFrame(
        [(t, int(r), int(k), None if a is None else Decimal(a)) for t, r, k, a in out_rows], schema
    )
    # A table without rows has no input totals but is written all the same.
    return outputs.join(inputs, "t", "left").select(
        F.col("t").alias("table_name"), F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"), "rows_out", "rows_rekeyed", "amount_in", "amount_out"
    )


def publish_corrected_lines(
    spark: SparkSession, root: str, out_dir: str | None = None, loaded_before: datetime | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Publish the corrected distribution lines, rewriting only buckets of documents in which something changed.

    Lines loaded from ``loaded_before`` on are left out; without it all lines count.
    Returns the lines of each bucket before and after, and whether it was rewritten.
    ``sources.buckets.read_buckets`` reads the table, ``corrected_lines``, back.
    """
    xwalk, lines = read_table(spark, root, "account_xwalk"), read_table(spark, root, "project_dists")
    cw = Crosswalk.from_table(xwalk)
    pub = Publisher(
        spark, output_root(spark, "corrected_lines", out_dir), run_id_for(f"corrected_lines:{loaded_before}", xwalk, lines)
    )
    if loaded_before is not None:
        lines = lines.filter(F.col("loaded_at") < F.lit(loaded_before))
    # Lines merge within their document only, so a bucket of documents can be corrected alone.
    correct = lambda part: remap_lines(merge_lines(part, cw.merge_sources()), cw.mappings())
    return refresh_buckets(pub, "corrected_lines", lines, correct, "doc_id", buckets)


def refresh_changed_buckets(
    spark: SparkSession, root: str, out_dir: str | None = None, cutoff: datetime | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Publish the corrected lines as they stood at ``cutoff``, then refresh them with the lines loaded since.

    ``cutoff`` is 30 days before the latest load by default.  Returns what
    ``publish_corrected_lines`` says about the refresh.
    """
    if cutoff is None:
        latest = read_table(spark, root, "project_dists").agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        cutoff = datetime.fromtimestamp(0, timezone.utc) + timedelta(days=-30, microseconds=latest or 0)
    publish_corrected_lines(spark, root, out_dir, cutoff, buckets)
    return publish_corrected_lines(spark, root, out_dir, buckets=buckets)


def initialize_row_ids(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Backfill road ids into civic points and civic ids into parcels; write both
    linked tables and publish them together.  Returns link counts per table."""
    roads = read_table(spark, root, "road_names")
    civic = read_table(spark, root, "civic_addresses")
    parcels = read_table(spark, root, "parcel_addresses")
    pub = Publisher(
        spark, output_root(spark, "initialize_row_ids", out_dir), run_id_for("initialize_row_ids", roads, civic, parcels)
    )

    def metrics(link: str) -> list[F.Column]:
        mc = F.col("match_count")
        return [
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(mc == 1, 1)).alias("linked"),
            F.count(F.when(mc > 1, 1)).alias("ambiguous"),
            F.count(F.when(mc == 0, 1)).alias("unmatched"),
            F.count(F.when(_changed(link, "_old"), 1)).alias("changed"),
        ]

    road_index = key_index(roads, road_key(F.col("road")), "row_id")
    civic_out = backfill_id(
        civic.withColumn("_old", F.col("road_id")), road_key(F.col("road")), road_index, "road_id", is_small(roads)
    )

    civic_index = key_index(civic, road_key(F.col("address")), "object_id")
    parcel_out = backfill_id(
        parcels.withColumn("_old", F.col("addr_index")),
        parcel_key(F.col("addr1"), F.col("addr2"), F.col("addr3")),
        civic_index,
        "addr_index",
        is_small(civic),
    )
    done = pub.write_all(
        {
            "civic": lambda: _observed_write(pub, "civic_addresses", civic_out, metrics("road_id"), ["_old", "match_count"]),
            "parcels": lambda: _observed_write(
                pub, "parcel_addresses", parcel_out, metrics("addr_index"), ["_old", "match_count"]
            ),
        }
    )
    m_civic, m_parcels = done["civic"], done["parcels"]
    pub.publish()

    fields = ["n_rows", "linked", "ambiguous", "unmatched", "changed"]
    schema = T.StructType([T.StructField("table_name", T.StringType())] + [T.StructField(f, T.LongType()) for f in fields])
    rows = [(name, *[int(m[f]) for f in fields]) for name, m in [("civic_addresses", m_civic), ("parcel_addresses", m_parcels)]]
    return spark.createDataFrame(rows, schema)


def refresh_directory_tables(
    spark: SparkSession, root: str, out_dir: str | None = None, base_dn: str = BASE_DN, mail_domain: str = MAIL_DOMAIN
) -> DataFrame:
    """Publish the staff table, position roster, membership edges and effective
    groups from one directory export.  Returns the row count of each table."""
    entries = read_table(spark, root, "dir_entries")
    positions = read_table(spark, root, "position_logins")
    pub = Publisher(
        spark, output_root(spark, "refresh_directory_tables", out_dir), run_id_for("refresh_directory_tables", entries, positions)
    )
    users = Dops.directory_users(entries, base_dn, mail_domain)
    tables = {
        "directory_users": users,
        "position_roster": Dops.position_roster(positions, users),
        "group_membership_edges": G.group_membership_edges(spark, root, base_dn),
        "effective_groups_all": G.effective_groups_all(spark, root, base_dn),
    }
    done = pub.write_all(
        {name: (lambda n=name, d=df: _observed_write(pub, n, d, [F.count(F.lit(1)).alias("n")], [])) for name, df in tables.items()}
    )
    counts = {name: int(m["n"]) for name, m in done.items()}
    pub.publish()
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(sorted(counts.items()), schema)


def audit_server_security(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decode logins and reconcile database users over all servers, write both
    reports partitioned by server, and summarise each server."""
    logins = read_table(spark, root, "server_logins")
    db_users = read_table(spark, root, "db_users")
    pub = Publisher(
        spark, output_root(spark, "audit_server_security", out_dir), run_id_for("audit_server_security", logins, db_users)
    )
    decoded, reconciled = A.login_audit(logins), A.reconcile_users(db_users, logins)
    paths = pub.write_all(
        {
            "audit": lambda: pub.write("login_audit", decoded, partition_by=["server"]),
            "users": lambda: pub.write("reconcile_users", reconciled, partition_by=["server"]),
        }
    )
    audit_path, users_path = paths["audit"], paths["users"]
    pub.publish()

    # The schema keeps server names text: guessed from folder names, '001' and '1' would be one number.
    audit = spark.read.schema(decoded.schema).parquet(audit_path)
    users = spark.read.schema(reconciled.schema).parquet(users_path)

    def n(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, 1))

    per_login = audit.groupBy("server").agg(
        F.count(F.lit(1)).alias("logins"),
        n(F.col("access") == "granted").alias("granted"),
        n(F.col("access") == "revoked").alias("revoked"),
        n(F.col("access") == "denied").alias("denied"),
        n(F.col("is_disabled")).alias("disabled"),
    )
    per_user = users.groupBy("server").agg(
        F.count(F.lit(1)).alias("users"),
        n(F.col("status") == "relink").alias("relink"),
        n(F.col("status") == "no_login").alias("no_login"),
    )
    servers = logins.select("server").unionByName(db_users.select("server")).distinct()
    out = servers.join(per_login, "server", "left").join(per_user, "server", "left")
    zero = F.lit(0).cast("bigint")
    cols = ["logins", "granted", "revoked", "denied", "disabled", "users", "relink", "no_login"]
    return out.select("server", *[F.coalesce(F.col(c), zero).alias(c) for c in cols])
