"""Labelled documents for the text classifiers, and the split into learning and held-out rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str = "doc_id"):
    """A document's fold, 0 to 4, from the CRC-32 of its id as text; NULL for a NULL id."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, y) of at most ``rows`` labelled documents outside fold 0, drawn by a hash of their id.

    The bound holds for the labels alone: a model is fitted on a sample of fixed
    size, while every document is scored.  Rows without a label or id are passed over.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & (fold() != 0))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")


def kept_rows(docs: DataFrame, judge: Callable[[], Callable[[list[bytes]], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` passes.

    ``judge`` is called once per task and returns the function that judges a list of texts.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                yield part.filter(pa.array(passes([t or b"" for t in part.column(at).cast(pa.binary()).to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
