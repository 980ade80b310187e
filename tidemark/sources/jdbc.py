"""Remote tables over JDBC: a parallel partitioned read and a staging-table write.

Cross-system jobs read the other system's table directly and write their
result to a staging table there; the remote database then applies it with one
set-based statement, instead of Spark updating remote rows one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_remote_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` (or a parenthesised subquery) of a remote database.

    With ``partition_column`` and its bounds, executors read ``num_partitions``
    ranges of that numeric column in parallel instead of one task reading all.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_staging_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Replace a remote staging table with ``df``, written in batches.

    ``num_partitions`` caps the number of parallel connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (
        out.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "true")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
