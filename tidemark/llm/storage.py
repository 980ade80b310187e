"""Intermediate tables in the cluster's shared folder, and readers of the corpus tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.sources.sinks import checkpoint_root

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, below the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and several consumers share one computation.
    """
    spark = df.sparkSession
    path = shared_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Intermediate tables of one run, which can be removed as soon as nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[tuple[DataFrame, str]] = []

    def stored(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like ``stored``, but the shuffle files behind ``df`` go once it is written."""
        path = shared_folder(self._spark, purpose)
        self._write(df, path)
        return self._table(path, df.schema)

    def stored_parts(self, parts: Iterable[DataFrame], purpose: str) -> DataFrame:
        """One table of all parts, numbered by its column ``part``.

        Each is written, and its shuffle files are removed, before the next begins.
        """
        path = shared_folder(self._spark, purpose)
        for number, df in enumerate(parts):
            self._write(df, f"{path}/part={number}")
        return self._table(path, StructType([*df.schema, StructField("part", IntegerType())]))

    def _write(self, df: DataFrame, path: str) -> None:
        before = self._spark.conf.get(_SHUFFLE_CLEANUP)
        self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            # Spark notes the setting when a frame is made, so this needs one of its own.
            df.select("*").write.parquet(path)
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP, before)

    def _table(self, path: str, schema: StructType) -> DataFrame:
        table = self._spark.read.schema(schema).parquet(path)
        self._made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Removes tables that this workspace stored; others are left alone."""
        for path in [path for made, path in self._made if any(made is table for table in tables)]:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._made = [(made, path) for made, path in self._made if not any(made is table for table in tables)]


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``labels``, ``embeddings``, ``conversations``) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
