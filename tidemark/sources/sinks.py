"""Writing job outputs so that readers only ever see complete result sets.

A job writes each of its tables under ``<out>/runs/<run_id>/<attempt>/<table>``,
a folder no earlier attempt used, and only after every write has succeeded
appends one manifest row per table to ``<out>/_published``.  Readers resolve a
table through the latest manifest entry, so a job stopped halfway publishes
nothing, a rerun writes a complete new set of tables without duplicating
rows, and nothing already written is ever overwritten or removed.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session (``spark.checkpoint.dir``); only when the
    session names none is one set, below the warehouse folder, which is
    shared storage on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if is_remote_session(spark):
        # A remote session has no local context; the server's setting applies.
        return (configured or "").rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(configured or f"{_warehouse(spark)}/_checkpoints")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def is_remote_session(spark: SparkSession) -> bool:
    """True for a Spark Connect session, which reaches Spark through a server."""
    return type(spark).__module__.startswith("pyspark.sql.connect")


def output_root(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for a job's outputs: ``out_dir`` when given, else under the warehouse."""
    return (out_dir or f"{_warehouse(spark)}/tidemark/{job}").rstrip("/")


def run_id_for(job: str, *inputs: DataFrame) -> str:
    """A run id that is the same whenever the job reads the same input files."""
    files: list[str] = sorted({f for df in inputs for f in df.inputFiles()})
    digest = hashlib.sha1("\n".join([job, *files]).encode("utf-8")).hexdigest()
    return digest[:16]


_MANIFEST = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


class Publisher:
    """Writes a set of tables for one run and publishes them together."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        self.attempt = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.written: dict[str, str] = {}
        self._lock = threading.Lock()

    def path(self, table: str) -> str:
        return f"{self.root}/runs/{self.run_id}/{self.attempt}/{table}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None, file_format: str = "parquet") -> str:
        path = self.path(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(file_format).save(path)
        with self._lock:
            self.written[table] = path
        return path

    def write_all(self, tasks: dict, parallel: int = 4) -> dict:
        """Run independent writes as concurrent Spark jobs and return their results.

        ``tasks`` maps a name to a function of no arguments that performs one
        or more ``write`` calls; results come back under the same names.  Any
        failure is raised after all tasks have ended, and nothing is published.
        """
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

    def publish(self) -> None:
        """Append the manifest rows; only called once every write succeeded."""
        now = datetime.now(timezone.utc)
        rows = [(self.run_id, t, p, now) for t, p in sorted(self.written.items())]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/_published")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The latest published version of ``table`` under a job's output folder."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{root.rstrip('/')}/_published")
    latest = (
        manifest.filter(F.col("table_name") == table).orderBy(F.col("published_at").desc()).select("path").first()
    )
    if latest is None:
        raise FileNotFoundError(f"no published version of {table} under {root}")
    return spark.read.parquet(latest["path"])
