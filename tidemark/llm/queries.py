"""The operators applied to the corpus tables of a folder, each over its whole table.

Every query takes the session and a folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chat import format_conversations
from tidemark.llm.language_model import score_texts
from tidemark.llm.maxscore import search_products
from tidemark.llm.mixing import mix_sources
from tidemark.llm.neighbours import nearest_vectors
from tidemark.llm.pieces import encode_pieces
from tidemark.llm.quality import fit_quality, score_quality
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.storage import corpus_table
from tidemark.llm.tokencounts import count_tokens
from tidemark.llm.tokenfile import read_token_files, write_token_files
from tidemark.llm.toxicity import fit_toxicity, score_toxicity


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's text is, judged by its nearest labelled neighbours."""
    docs = corpus_table(spark, root, "documents")
    return score_quality(docs, fit_quality(docs, corpus_table(spark, root, "labels")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = corpus_table(spark, root, "documents")
    return score_toxicity(docs, fit_toxicity(docs, corpus_table(spark, root, "labels")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(corpus_table(spark, root, "documents"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """One training text per logged conversation that no other one continues."""
    return format_conversations(corpus_table(spark, root, "conversations"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(corpus_table(spark, root, "documents"))


def product_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 rows with the highest inner product for every twentieth vector."""
    return search_products(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """About the 5 nearest rows by cosine for every fiftieth vector."""
    return nearest_vectors(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def token_files(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns where each starts, its length and checksum, read from them.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    read = read_token_files(write_token_files(corpus_table(spark, root, "documents"), path))
    return read.select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def piece_ids(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of all documents, and whether they decode to the same text.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(corpus_table(spark, root, "documents"), path)


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is under a word model of the corpus."""
    return score_texts(corpus_table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and exact tokens of all documents, and which have more than ``limit`` tokens.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(corpus_table(spark, root, "documents"), path, (limit,))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).select("doc_id", "n_bytes", "n_tokens", "over_limit", "fits")
