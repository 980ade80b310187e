"""From raw documents to token ids for training: filter, deduplicate, mix, encode.

Each stage takes the session, the documents its predecessor kept and the folder
of the corpus tables, and returns a table that is written as Parquet in the
cluster's shared folder before the next one reads it.  A run that loses executors
repeats no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.mixing import mixed_documents
from tidemark.llm.pieces import encode_pieces
from tidemark.llm.quality import fit_quality, keep_good
from tidemark.llm.simhash import one_per_group
from tidemark.llm.storage import corpus_table, stored
from tidemark.llm.toxicity import drop_toxic, fit_toxicity


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly good text."""
    model = fit_quality(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels"))
    return keep_good(docs, model)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model lets pass."""
    model = fit_toxicity(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with the model in the folder that TOKENIZER_DIR names."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the last one's table."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
