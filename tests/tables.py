"""Small hand-built tables with the snapshot schemas, for edge-case tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.catalog import SCHEMAS


def make(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of table ``name``; columns a row leaves out are NULL."""
    schema = SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def write(spark: SparkSession, root: str, name: str, rows: list[dict]) -> None:
    """Write table ``name`` under ``root`` as the jobs expect to find it."""
    make(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
