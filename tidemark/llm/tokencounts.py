"""Exact token counts of every prefix of a text, for length limits and token budgets.

A text is cut into chunks of white space and the visible characters after it, which
no token crosses, and each different chunk is counted once.  Words of equal length
go through one dynamic programme together: for every prefix of a word, the last token
of its encoding follows from the last tokens of shorter prefixes, and the count is one
more than that of the prefix before it.  The chunks' changes from one prefix to the next
are strung together, so their running sum is the count at every prefix of the text:
where a text must end to keep within a limit is read off without encoding it again.

The tokenizers read here are byte-level byte-pair models.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.pieces import _BASE, _BUCKET_SHIFT, PairJudge, PieceModel

LIMITS = (512,)
_KNOWN_CHUNKS = 1_000_000
_BATCH_CHARS = 1 << 20
_BLOCK_CELLS = 1 << 18
# White space as tokenizers see it, which leaves out some control characters that Python counts as such.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# How byte-level models cut a text into words: the public pattern of the tokenizers library.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BLANKS = re.compile(f"[{WHITE_SPACE}]{{2,}}(?=[^{WHITE_SPACE}])")
_LONG_ENDINGS = {"'re", "'ve", "'ll"}


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_pair_model(definition: dict) -> PieceModel:
    """The merges of a byte-level tokenizer definition as arrays."""
    before = definition["pre_tokenizer"] or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if not plain or definition["normalizer"] or definition["model"]["type"] != "BPE" or definition["model"].get("ignore_merges"):
        raise ValueError("only byte-level byte-pair tokenizers that keep texts as they are can be read")
    of = _byte_characters()
    spelled = {bytes([b]): b for b in range(256)}
    merges = [m if isinstance(m, list) else m.split(" ") for m in definition["model"]["merges"]]
    n = 256 + len(merges)
    order, left, right = np.zeros(n + 1, np.int64), np.full(n + 1, n), np.full(n + 1, n)
    for turn, (a, b) in enumerate(merges, 1):
        a, b = bytes(map(of.__getitem__, a)), bytes(map(of.__getitem__, b))
        piece = spelled.setdefault(a + b, 255 + turn)
        if piece == 255 + turn:
            order[piece], left[piece], right[piece] = turn, spelled[a], spelled[b]
    hashes, lengths = np.zeros(n + 1, np.uint64), np.ones(n + 1, np.int64)
    for text, i in spelled.items():
        h = 0
        for byte in text:
            h = (h * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        hashes[i], lengths[i] = h, len(text)
    ids = np.array(list(spelled.values()))
    ids = ids[np.argsort(hashes[ids] * _BASE)]
    keys = hashes[ids] * _BASE
    sizes = np.bincount((keys >> _BUCKET_SHIFT).astype(np.int64), minlength=1 << 20)
    buckets = np.r_[0, sizes.cumsum()].astype(np.int32)
    return PieceModel(keys, ids, hashes, lengths, order, left, right, np.arange(256), [], buckets, int(sizes.max()), "")


def word_prefix_counts(model: PieceModel, words: list[bytes], judge: PairJudge) -> np.ndarray:
    """Tokens of the first 1, 2, ... bytes of words that are all of one length, one row per word."""
    count, size = len(words), len(words[0])
    chars = np.frombuffer(b"".join(words), np.uint8).reshape(count, size).astype(np.uint64) + np.uint64(1)
    lengths = np.unique(model.lengths)[::-1]
    powers = np.cumprod(np.r_[np.uint64(1), np.full(int(lengths[0]), _BASE)], dtype=np.uint64)
    sums, last = np.zeros((size + 1, count), np.uint64), np.full((size + 1, count), -1)
    tokens = np.zeros((size + 1, count), np.int32)
    for end in range(1, size + 1):
        sums[end] = sums[end - 1] * _BASE + chars[:, end - 1]
        starts = end - lengths[lengths <= end]
        ids = model.probe(sums[end] - sums[starts] * powers[end - starts][:, None])
        where, word = np.nonzero(ids >= 0)
        piece, before = ids[where, word], last[starts[where], word]
        able = before < 0
        able[~able] = judge.hold(before[~able], piece[~able])
        # Starts ascend, so the first able one has the longest token; a consistent model leaves one.
        word, first = np.unique(word[able], return_index=True)
        last[end, word] = piece[able][first]
        tokens[end, word] = tokens[starts[where[able][first]], word] + 1
    return tokens[1:].T


class PrefixCounter:
    """Counts the tokens of every prefix of texts and remembers their chunks."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        self.model = byte_pair_model(read)
        self.judge = PairJudge(self.model)
        added = read["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("special tokens that take up their surroundings can't be read")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added)) if added else None
        # The change of the count at each character of a word or chunk, as 16-bit integers.
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.forget()

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the tokens of its first 1, 2, ... characters, each prefix counted as a text of its own."""
        cut = [_CHUNK.findall(t) for t in texts]
        self._learn(set().union(*cut).difference(self.chunks))
        found = [np.frombuffer(b"".join(map(self.chunks.__getitem__, c)), np.int16).cumsum(dtype=np.int64) for c in cut]
        for i, text in enumerate(texts):
            if self.special and self.special.search(text):
                found[i] = self._with_special(text)
        return found

    def _with_special(self, text: str) -> np.ndarray:
        """A special token is one token once it is complete; until then its characters are ordinary ones."""
        parts, done, at = [], 0, 0
        for hit in self.special.finditer(text):
            (until,) = self._plain(text[at : hit.end() - 1])
            parts.append(until + done)
            done += (int(until[hit.start() - at - 1]) if hit.start() > at else 0) + 1
            parts.append([done])
            at = hit.end()
        return np.concatenate([*parts, *(c + done for c in self._plain(text[at:]))])

    def _plain(self, text: str) -> list[np.ndarray]:
        chunks = _CHUNK.findall(text)
        self._learn(set(chunks).difference(self.chunks))
        return [np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), np.int16).cumsum(dtype=np.int64)]

    def forget(self) -> None:
        self.chunks.clear()
        self.words.clear()
        self._learn_words(set(_LONG_ENDINGS))
        for ending in _LONG_ENDINGS:
            # Without its last letter such an ending is an apostrophe and a letter.
            last = np.frombuffer(self.words[ending], np.int16).sum()
            self.words[ending] = np.array([1, 1, last - 2], np.int16).tobytes()

    def _learn(self, chunks: set[str]) -> None:
        cut = {chunk: _WORD.findall(chunk) for chunk in chunks}
        blanks = {chunk: run[0] for chunk, words in cut.items() if len(words) > 1 and (run := _BLANKS.match(chunk))}
        self._learn_words(set().union(*cut.values(), blanks.values()).difference(self.words))
        known = self.words
        self.chunks.update((chunk, known[chunk] if len(words) == 1 else b"".join([known[w] for w in words])) for chunk, words in cut.items())
        for chunk, run in blanks.items():
            # White space at the end of a text is one word; before a visible character its last part is not.
            steps, own = np.frombuffer(self.chunks[chunk], np.int16).copy(), np.frombuffer(known[run], np.int16)
            more = own.sum() - steps[: len(own)].sum()
            steps[len(own) - 1] += more
            steps[len(own)] -= more
            self.chunks[chunk] = steps.tobytes()

    def _learn_words(self, words: set[str]) -> None:
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            spelled = word.encode()
            by_length.setdefault(len(spelled), []).append((word, spelled))
        for size, same in by_length.items():
            step = max(1, _BLOCK_CELLS // size)
            for lo in range(0, len(same), step):
                some, spelled = zip(*same[lo : lo + step])
                counts = word_prefix_counts(self.model, spelled, self.judge)
                # Prefixes end between characters, not inside one.
                after = np.frombuffer(b"".join(spelled), np.uint8).reshape(counts.shape)[:, 1:]
                whole = np.c_[after & 0xC0 != 0x80, np.ones(len(counts), bool)]
                ends = whole.sum(1).cumsum()
                at = counts[whole]
                steps = np.diff(at, prepend=0)
                steps[ends[:-1]] = at[ends[:-1]]
                data, stops = steps.astype(np.int16).tobytes(), (2 * ends).tolist()
                self.words.update((word, data[a:b]) for word, a, b in zip(some, [0, *stops], stops))


_COUNTERS: dict[str, PrefixCounter] = {}


def _worker_counter(definition: str) -> PrefixCounter:
    """This worker process's counter, which keeps its chunks from one task to the next."""
    if definition not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[definition] = PrefixCounter(definition)
    return _COUNTERS[definition]


def count_tokens(docs: DataFrame, tokenizer_path: str, limits: tuple[int, ...] = LIMITS) -> DataFrame:
    """Exact token counts of every row of ``docs`` (doc_id, text), and where its text meets each limit.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``fits``: for each of
    ``limits``, the characters of the longest beginning of the text that has no more tokens than
    that.  Counts are the tokenizers library's for the same definition without added
    begin or end tokens.  A NULL text is an empty one, which has no tokens; repeated rows
    each get their own; an empty table gives an empty one.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(definition.value)
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            before, lo = np.r_[0, sizes.cumsum()], 0
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(before, before[lo] + _BATCH_CHARS, "right")) - 1)
                texts = [t or "" for t in batch.column(1).slice(lo, hi - lo).to_pylist()]
                if len(counter.chunks) > _KNOWN_CHUNKS:
                    counter.forget()
                totals, fits = [], []
                for counts in counter.counts(texts):
                    total = int(counts[-1]) if len(counts) else 0
                    totals.append(total)
                    fits.append([len(counts) if total <= most else int(np.flatnonzero(np.r_[0, counts] <= most)[-1]) for most in limits])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(sizes[lo:hi]), pa.array(totals, pa.int64()), pa.array(fits, pa.list_(pa.int64()))],
                    ["doc_id", "n_bytes", "n_tokens", "fits"],
                )
                lo = hi

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long, fits array<long>")
