"""Token counts of every prefix against the library, on made-up texts with odd characters."""

import os

import pytest

from tidemark.llm.tokencounts import PrefixCounter, count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs public tokenizer files")
TEXTS = [
    "", "it's we'll I'llama ''ve  're 'll", "a  b\n\n c \t d  ", "x<|endoftext|>  <|endoftext|>b <|endof", "naïve 日本\U0001f642é  ü",
    "\x1c a　 b\x85c  d", "-" * 40 + "===", "12.5%!? \r\n\r\n ok", " " * 70 + "x", "\n", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(FOLDER, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_has_the_count_of_a_text_of_its_own(path, library):
    with open(path, encoding="utf-8") as f:
        counter = PrefixCounter(f.read())
    for text, counts in zip(TEXTS, counter.counts(TEXTS)):
        assert counts.tolist() == [library(text[:i]) for i in range(1, len(text) + 1)], text


def test_limits_name_the_longest_beginning_that_fits(spark, path, library):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, None, "x"), (None, "again", "y"), (None, "again", "y"), (50, "word, " * 20_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fits string")
    out = count_tokens(docs, path, (0, 5)).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in out) == sorted(
        (i or -1, len((t or "").encode()), library(t or "")) for i, t, _ in rows
    )
    texts = {i: t for i, t, _ in rows if t is not None}
    for r in out:
        text = texts[r.doc_id]
        if r.doc_id in (3, 50):
            continue
        assert r.fits == [max(i for i in range(len(text) + 1) if library(text[:i]) <= most) for most in (0, 5)]
    assert count_tokens(docs.limit(0), path).count() == 0


def test_a_very_long_word_is_counted_whole(path, library):
    with open(path, encoding="utf-8") as f:
        counter = PrefixCounter(f.read())
    assert counter.counts(["ab" * 4000])[0][-1] == library("ab" * 4000)
