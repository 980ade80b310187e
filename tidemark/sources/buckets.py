"""Tables published in hashed buckets, of which a refresh rewrites only the changed ones.

A version of such a table is a short list of its buckets: the folder that holds a
bucket's rows, how many there are and a checksum of them.  A refresh computes the
checksums of the new rows, writes the buckets whose checksum differs into a new
folder and publishes a list that names new folders and old ones.  Readers follow the
latest list, so they see the old table or the new one.  A refresh that stops halfway
has published nothing, and its repetition starts from the same list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions.codec import row_hashes
from tidemark.sources.sinks import Publisher, read_published

BUCKETS = 256
_LIST = "bucket int, path string, n_rows long, checksum string, buckets int"
_RESULT = "bucket int, lines_before long, lines_after long, rewritten boolean"


def bucket_of(key: str, buckets: int) -> Column:
    """A row's bucket, from 0 on, by an integer key; NULL keys belong to bucket 0."""
    return F.coalesce(F.pmod(F.col(key), F.lit(buckets)), F.lit(0)).cast("int")


def checksums(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Rows and checksum of each bucket, the same in any order of the rows.

    Two 64-bit hashes of every row are added up, so repeats count.
    """
    first, second = (F.sum(h.cast("decimal(20,0)")).cast("string") for h in row_hashes(rows.columns))
    return rows.groupBy(bucket_of(key, buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.concat_ws(" ", first, second).alias("checksum")
    )


def refresh_buckets(
    pub: Publisher, table: str, source: DataFrame, derive: Callable[[DataFrame], DataFrame], key: str, buckets: int = BUCKETS
) -> DataFrame:
    """Publishes ``derive(source)`` as ``table`` and rewrites only buckets that changed.

    ``derive`` must treat rows with different ``key`` apart and keep the key, so
    that a bucket's rows follow from that bucket of ``source`` alone.  Returns one row
    per bucket with rows: ``bucket``, ``lines_before``, ``lines_after`` and ``rewritten``.
    At most ``buckets`` short rows reach the driver.
    """
    spark = pub.spark
    old = {r.bucket: r for r in _published_list(spark, pub.root, table)}
    if any(r.buckets != buckets for r in old.values()):
        raise ValueError(f"{table} is published in another number of buckets than {buckets}; publish it to another folder")
    new = checksums(derive(source), key, buckets).collect()
    changed = {r.bucket for r in new if r.bucket not in old or (old[r.bucket].n_rows, old[r.bucket].checksum) != (r.n_rows, r.checksum)}
    folder = pub.path(f"{table}-rows")
    if changed:
        touched = derive(source.filter(bucket_of(key, buckets).isin(sorted(changed))))
        # Rebalancing gives a bucket few files, and a very large one several tasks.
        placed = touched.withColumn("_bucket", bucket_of(key, buckets)).hint("rebalance", "_bucket")
        placed.write.partitionBy("_bucket").parquet(folder)
    path = lambda b: f"{folder}/_bucket={b}" if b in changed else old[b].path
    if changed or old.keys() != {r.bucket for r in new}:
        listed = [(r.bucket, path(r.bucket), r.n_rows, r.checksum, buckets) for r in new]
        pub.write(table, spark.createDataFrame(listed, _LIST).coalesce(1))
        pub.publish()
    before = lambda b: old[b].n_rows if b in old else 0
    return spark.createDataFrame([(r.bucket, before(r.bucket), r.n_rows, r.bucket in changed) for r in new], _RESULT)


def read_buckets(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """The latest version of a table published by ``refresh_buckets``; ``schema`` is that of its rows."""
    paths = [r.path for r in read_published(spark, root, table).collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _published_list(spark: SparkSession, root: str, table: str) -> list:
    """The buckets of the latest version; none before the first."""
    try:
        return read_published(spark, root, table).collect()
    except FileNotFoundError:
        return []
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
