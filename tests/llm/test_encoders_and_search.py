"""Encoders against their libraries, searches against all pairs, on small made-up rows."""

import os
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.maxscore import search_products
from tidemark.llm.neighbours import nearest_vectors
from tidemark.llm.pieces import encode_pieces
from tidemark.llm.tokenfile import TextEncoder, TokenFile, read_token_files, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR")
TEXTS = ["", None, "The cat  sat.\n\n  Then...!! it's 42,000 naïve 日本🙂", " lead", "tail \t", "a" * 300, "<|endoftext|> <s>", "word, word. " * 900]
SCHEMA = "doc_id long, text string, start string"


def docs(spark):
    return spark.createDataFrame([(i * 7 % 11, t, "clash") for i, t in enumerate(TEXTS)] + [(3, "again", "x"), (3, "again", "x")], SCHEMA)


@pytest.mark.skipif(not FOLDER, reason="needs public tokenizer files")
def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    out = encode_pieces(docs(spark), path).collect()
    want = {(r.doc_id, tuple(library.encode(r.text or ""))) for r in docs(spark).collect()}
    assert len(out) == len(TEXTS) + 2 and {(r.doc_id, tuple(r.ids)) for r in out} == want
    assert all(r.restored and r.n_tokens == len(r.ids) for r in out)
    assert encode_pieces(docs(spark).limit(0), path).count() == 0


@pytest.mark.skipif(not FOLDER, reason="needs public tokenizer files")
def test_token_files_hold_the_library_ids_in_order(spark):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = write_token_files(docs(spark), path)
    out = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in out] == sorted(r.doc_id for r in out) and len(out) == len(TEXTS) + 2
    want = {(r.doc_id, *library.encode(r.text or "", add_special_tokens=False).ids, 0) for r in docs(spark).collect()}
    assert {(r.doc_id, *array("I", bytes(r.tokens))) for r in out} == want
    assert [r.start for r in out] == np.cumsum([0, *(len(r.tokens) // 4 for r in out[:-1])]).tolist()
    first = TokenFile(files.orderBy("part").first().path)
    assert first.document(len(first.entries) - 1)[-1] == 0


def vectors(spark, n=900):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(n, 8)).round(2)
    x[50:80] = x[50]
    odd = [(5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8), (5003, [0.0] * 8), (5004, []), (None, [1.0] * 8), (5020, [1.0, 2.0])]
    return x, spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)] + odd, "vec_id long, embedding array<double>")


def test_products_equal_all_pairs(spark):
    x, table = vectors(spark)
    z = np.floor(64 * x)
    out = [(r.query_id, r.rank, r.vec_id, r.score) for r in search_products(table, F.col("vec_id") % 20 == 0).collect()]
    want = []
    for q in range(0, len(z), 20):
        s = np.r_[z @ z[q], 0]  # the zero vector 5003 takes part
        ids = np.r_[np.arange(len(z)), 5003]
        best = [i for i in np.lexsort((ids, -s)) if ids[i] != q][:20]
        want += [(q, k + 1, int(ids[i]), int(s[i])) for k, i in enumerate(best)]
    assert sorted(out) == want


def test_huge_components_end_at_the_limits_of_a_long(spark):
    rows = [(0, [1e200, 1.0], "clash"), (1, [1e200, 2.0], "clash"), (2, [-1e200, 3.0], "clash"), (3, [0.0, 1.0], "clash")]
    out = search_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in sorted(out, key=lambda r: r.rank)] == [(1, 2**63 - 1024), (3, 4096), (2, 1024 - 2**63)]


def test_neighbours_reach_nine_of_ten(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
        assert r.score == pytest.approx(unit[r.query_id] @ unit[r.vec_id])
    hits = [sum(s >= np.sort(np.delete(unit @ unit[q], q))[-5] - 1e-9 for s in own.values()) / 5 for q, own in found.items()]
    assert len(found) == 90 and np.mean(hits) >= 0.9
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.skipif(not FOLDER, reason="needs public tokenizer files")
def test_words_encoded_together_have_the_ids_of_whole_texts():
    # Made-up texts with odd white space, signs and line breaks.
    texts = ["", "\n", "a\n b", "x \n\n y.\nEr, z...", "\x1c a\u3000 b", "<|endoftext|> a", "a  <|endoftext|>", "tab\t end\t", "a  b   c ", "it's we'll!? 12.5", "\r\n a\r b"]
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    for text in [*texts, " ".join(texts), *texts]:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text


@pytest.mark.skipif(not FOLDER, reason="needs public tokenizer files")
@pytest.mark.parametrize("start", ["\u00a0\u00a0", " \u00a0", "\t\t", "\u3000\u3000", "  "])
def test_white_space_before_the_first_word_leaves_other_words_their_ids(start):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    # Made-up texts; the order in which new words are encoded varies with their spelling.
    for i in range(20):
        text = f"{start}word{i} then{i} some{i} more{i} words{i}"
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text
