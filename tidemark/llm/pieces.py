"""SentencePiece encoding and decoding of many words at once.

A text is cut into words wherever no piece of the model can reach across, such as
before a space or between a letter and a full stop, and every different word is
encoded once.  Words of equal length advance together, one
character at a time: for each end position, hashes of all substrings that end
there probe the sorted hashes of the pieces, and the best way to reach the
position is kept with a pointer back to where its last piece begins.

The models read here are byte-pair models.  Their encoding is the one sequence of
pieces in which no two neighbours would have been merged differently, so a way
counts only if its last two pieces hold together; see ``_hold``.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 1 << 40
_BUCKET_SHIFT = np.uint64(44)
_JUDGED_PAIRS = 1 << 21
_BATCH_CHARS = 1 << 20
_KNOWN_WORDS = 500_000


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)], dtype=np.uint64)


def _text_hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
    return h


@dataclass
class PieceModel:
    """A model's pieces as arrays; row n of n pieces stands for a character that no piece has.

    ``order`` is 0 for single characters and else the turn in which merging makes
    the piece; ``left`` and ``right`` are the pieces of its last merge.  ``buckets``
    tells where the sorted ``keys`` with the same leading bits begin, ``crowd`` how many
    there are at most.  ``word`` is the pattern of a word.
    """

    keys: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    order: np.ndarray
    left: np.ndarray
    right: np.ndarray
    byte_ids: np.ndarray
    output: list[bytes]
    buckets: np.ndarray
    crowd: int
    word: str

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, -1 where there is none."""
        found = np.full(hashes.shape, -1)
        hashes = hashes * _BASE
        bucket = hashes >> _BUCKET_SHIFT
        # Most substrings are no piece; an empty bucket tells.
        likely = np.nonzero(self.buckets[bucket] < self.buckets[bucket + np.uint64(1)])
        some, at = hashes[likely], self.buckets[bucket[likely]]
        ids = np.full(len(some), -1)
        for step in range(self.crowd):
            near = np.minimum(at + step, len(self.keys) - 1)
            ids = np.where(self.keys[near] == some, self.ids[near], ids)
        found[likely] = ids
        return found


def _word_pattern(pieces: Iterable[str]) -> str:
    """A pattern that cuts texts only where no piece reaches across.

    Characters that stand side by side in some piece are linked.  Those linked with
    a letter of the Latin alphabet, directly or through others, make one kind and all other
    known ones a second kind; a word is a run of either, with the spaces before it.
    """
    linked: dict[str, set[str]] = {}
    for piece in pieces:
        chars = piece.lstrip(SPACE)
        for c, d in zip(chars, chars[1:] or chars):
            linked.setdefault(c, set()).add(d)
            linked.setdefault(d, set()).add(c)
    first, new = set(), {c for c in linked if c.isascii() and c.isalpha()}
    while new:
        first |= new
        new = set().union(*(linked[c] for c in new)) - first
    second = "".join(re.escape(c) for c in sorted(set(linked) - first))
    return f"{SPACE}*[^{second}{SPACE}]+|{SPACE}*[{second}]+|{SPACE}+" if second else f"{SPACE}*[^{SPACE}]+|{SPACE}+"


def load_pieces(path: str) -> PieceModel:
    """Reads a byte-pair SentencePiece model with byte fallback and unchanged characters."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    spec = model.normalizer_spec
    if model.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
        raise ValueError("only byte-pair models that keep characters and white space as they are can be read")
    n = len(model.pieces)
    usual = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (1, 4)}
    if any(SPACE in p.lstrip(SPACE) for p in usual):
        raise ValueError("a piece of this model spans several words")
    turns = {p: t for t, p in enumerate(sorted((p for p in usual if len(p) > 1), key=lambda p: -model.pieces[usual[p]].score), 1)}
    order, left, right = np.zeros(n + 1, np.int64), np.full(n + 1, n), np.full(n + 1, n)
    made = set()
    for piece, turn in turns.items():
        parts = list(piece)
        while len(parts) > 2:
            turn_at, i = min((turns.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if turn_at == _NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            made.add(piece)
            order[usual[piece]] = turn
            left[usual[piece]], right[usual[piece]] = (usual.get(p, n) for p in parts)
    known = [(p, i) for p, i in usual.items() if len(p) == 1 or p in made]
    hashes, lengths = np.zeros(n + 1, np.uint64), np.ones(n + 1, np.int64)
    for p, i in known:
        hashes[i], lengths[i] = _text_hash(p), len(p)
    ids = np.array([i for _, i in known])
    # One more factor spreads the hashes of short pieces, which are small numbers.
    ids = ids[np.argsort(hashes[ids] * _BASE)]
    keys = hashes[ids] * _BASE
    byte_ids, output = np.zeros(256, np.int64), [p.piece.replace(SPACE, " ").encode() for p in model.pieces]
    for i, p in enumerate(model.pieces):
        if p.type == 6:
            byte_ids[int(p.piece[3:5], 16)] = i
            output[i] = bytes([int(p.piece[3:5], 16)])
        elif p.type in (2, 3):
            output[i] = b" \xe2\x81\x87 " if p.type == 2 else b""
    sizes = np.bincount((keys >> _BUCKET_SHIFT).astype(np.int64), minlength=1 << 20)
    buckets = np.r_[0, sizes.cumsum()].astype(np.int32)
    return PieceModel(
        keys, ids, hashes, lengths, order, left, right, byte_ids, output, buckets, int(sizes.max()), _word_pattern(usual)
    )


def _hold(model: PieceModel, a: np.ndarray, b: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Whether merging leaves each pair of neighbouring pieces as it is.

    The merges that made both pieces are taken back, the latest first.  A pair
    fails if at some point its touching ends would have been merged with each other
    earlier than what really happened to them.
    """
    good = np.ones(len(a), bool)
    open_, limit = np.arange(len(a)), np.full(len(a), _NEVER)
    a, b = a.copy(), b.copy()
    while len(open_):
        joined = model.probe(model.hashes[a] * powers[model.lengths[b]] + model.hashes[b])
        joined[(model.hashes[a] == 0) | (model.hashes[b] == 0)] = -1
        clash = (joined >= 0) & (model.order[joined] < limit)
        good[open_[clash]] = False
        first = model.order[a] > model.order[b]
        go = ~clash & ((model.order[a] > 0) | (model.order[b] > 0))
        limit = np.where(first, model.order[a], model.order[b] + 1)[go]
        a, b, open_ = np.where(first, model.right[a], a)[go], np.where(first, b, model.left[b])[go], open_[go]
    return good


class PairJudge:
    """Remembers for many pairs of pieces whether they hold together; a newer pair takes an older one's place."""

    def __init__(self, model: PieceModel):
        self.model, self.powers = model, _powers(int(model.lengths.max()))
        self.pairs, self.good = np.full(_JUDGED_PAIRS, -1), np.zeros(_JUDGED_PAIRS, bool)

    def hold(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a * len(self.model.order) + b
        place = pair % _JUDGED_PAIRS
        good = self.good[place]
        new = np.flatnonzero(self.pairs[place] != pair)
        if len(new):
            good[new] = _hold(self.model, a[new], b[new], self.powers)
            # Of several new pairs for one place the last one written stays, in both arrays.
            self.pairs[place[new]], self.good[place[new]] = pair[new], good[new]
        return good


def encode_words(model: PieceModel, words: list[str], judge: PairJudge) -> np.ndarray:
    """Piece ids of words that are all of one length, one row per word with -1 in unused places.

    There is no byte fallback yet: n marks an unknown character.
    """
    size, count, unknown = len(words[0]), len(words), len(model.order) - 1
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(count, size).astype(np.uint64) + np.uint64(1)
    powers, longest = _powers(max(size, int(model.lengths.max()))), int(model.lengths.max())
    sums = np.zeros((size + 1, count), np.uint64)
    last = np.full((size + 1, count), -1)
    for end in range(1, size + 1):
        sums[end] = sums[end - 1] * _BASE + chars[:, end - 1]
        starts = np.arange(max(0, end - longest), end)
        ids = model.probe(sums[end] - sums[starts] * powers[end - starts][:, None])
        ids[-1] = np.where(ids[-1] < 0, unknown, ids[-1])
        where, word = np.nonzero(ids >= 0)
        piece, before = ids[where, word], last[starts[where], word]
        able = before < 0
        able[~able] = judge.hold(before[~able], piece[~able])
        # The longest piece wins where several could end here; a consistent model leaves one.
        best = np.full(count, end)
        np.minimum.at(best, word[able], starts[where[able]])
        last[end] = ids[np.minimum(best, end - 1) - starts[0], np.arange(count)]
    out = np.full((size, count), -1)
    end = np.full(count, size)
    for place in range(size - 1, -1, -1):
        going = np.flatnonzero(end > 0)
        out[place, going] = last[end[going], going]
        end[going] -= model.lengths[out[place, going]]
    return out.T


class PieceEncoder:
    """Encodes texts word by word and remembers the words."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}
        self.judge, self.word = PairJudge(model), re.compile(model.word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's piece ids as 32-bit integers; an empty text has none."""
        cut = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = set().union(*cut)
        if len(self.known) + len(words) > _KNOWN_WORDS:
            self.known.clear()
        by_length: dict[int, list[str]] = {}
        for word in words.difference(self.known):
            by_length.setdefault(len(word), []).append(word)
        unknown = len(self.model.order) - 1
        for same in by_length.values():
            for lo in range(0, len(same), 20_000):
                some = same[lo : lo + 20_000]
                rows = encode_words(self.model, some, self.judge)
                used = rows >= 0
                data, ends = rows[used].astype(np.int32).tobytes(), (4 * used.sum(1).cumsum()).tolist()
                self.known.update((word, data[lo:hi]) for word, lo, hi in zip(some, [0, *ends], ends))
                for i in np.flatnonzero((rows == unknown).any(1)).tolist():
                    self.known[some[i]] = self._with_bytes(some[i], rows[i][used[i]].tolist(), unknown).astype(np.int32).tobytes()
        return [b"".join(map(self.known.__getitem__, c)) for c in cut]

    def _with_bytes(self, word: str, ids: list[int], unknown: int) -> np.ndarray:
        """Characters that no piece has become the pieces of their UTF-8 bytes."""
        out, at = array("q"), 0
        for i in ids:
            out.extend(self.model.byte_ids[list(word[at].encode())].tolist() if i == unknown else [i])
            at += int(self.model.lengths[i])
        return np.array(out)

    def decode(self, ids: bytes) -> str:
        """The text of piece ids."""
        return b"".join(map(self.model.output.__getitem__, array("i", ids))).decode("utf-8", "replace")[1:]


_ENCODERS: dict[str, PieceEncoder] = {}


def _worker_encoder(name: str, model: Broadcast) -> PieceEncoder:
    """This worker process's encoder, which keeps its words from one task to the next."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = PieceEncoder(PieceModel(**model.value))
    return _ENCODERS[name]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids array<int>, n_tokens, restored) of every row of ``docs`` (doc_id, text).

    ``restored`` tells whether decoding the ids gives the text back.  A NULL text is
    encoded as an empty one, which has no ids; repeated rows each get their own.  Other columns are ignored.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(vars(load_pieces(model_path))), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(name, shared)
        for batch in batches:
            sizes = np.r_[0, pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_numpy()].cumsum()
            lo = 0
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(sizes, sizes[lo] + _BATCH_CHARS, "right")) - 1)
                texts = [t or "" for t in batch.column(1).slice(lo, hi - lo).to_pylist()]
                ids = encoder.encode(texts)
                same = [encoder.decode(i) == t for i, t in zip(ids, texts)]
                ends = np.r_[0, np.cumsum([len(i) // 4 for i in ids])].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(same)],
                    ["doc_id", "ids", "n_tokens", "restored"],
                )
                lo = hi

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>, n_tokens long, restored boolean")
