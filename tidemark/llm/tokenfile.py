"""Token ids of documents in compressed files that can be read document by document.

A file is a series of Zstandard frames, one per document, each holding the
document's ids as little-endian unsigned 32-bit integers.  After them come two
frames that decompressors skip: the documents' ids, and the seek table of the
public Zstandard seekable format with every frame's compressed size, size and
checksum.  A reader takes the table from the end of the file and decompresses
only the frames it wants.

Documents are sorted by doc_id across files.  Every writing task makes a file of
its own name and returns a row about it; only files with a row belong to the
data, so an attempt that was lost or repeated leaves no trace in what is read.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import shared_folder, stored
from tidemark.llm.tokencounts import WHITE_SPACE

END_ID = 0
_SKIPPED, _TABLE = 0x184D2A50, 0x184D2A5E
_FOOTER_MAGIC, _WITH_CHECKSUMS = 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOC = np.dtype([("known", "u1"), ("doc_id", "<i8")])
_READ_BYTES = 1 << 23
_KNOWN_PIECES = 700_000
# A run of visible characters takes one space before it along; white space before that is one token's, as is a last odd one.
# Pieces cut there are encoded alike anywhere.
_PIECE = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?=[{WHITE_SPACE}][^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
_LINE = re.compile(r" ?\S(?:[^\n]*\S)?")
_SIGNS = ".,;:!?#$%&*"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TextEncoder:
    """A byte-level BPE tokenizer that encodes each piece of text, mostly a word, once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        (self.line_break,) = self._ids("\n")

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return np.array(self._ids(text), "<u4").tobytes()
        pieces = _PIECE.findall(text)
        found = list(map(self.known.get, pieces))
        if None in found:
            missing = [i for i, ids in enumerate(found) if ids is None]
            new = {pieces[i] for i in missing}
            if len(self.known) > _KNOWN_PIECES:
                # Frequent pieces come up early, so the older half is worth keeping.
                self.known = dict(islice(self.known.items(), _KNOWN_PIECES // 2))
            # Signs after a letter or digit start a token, so the word before them may be known already.
            stems = {p: p.rstrip(_SIGNS) for p in new if p[-1:] in _SIGNS}
            stems = {p: stem for p, stem in stems.items() if stem and stem[-1].isalnum()}
            parts = new.difference(stems).union(stems.values(), (p[len(stem) :] for p, stem in stems.items()))
            self._learn({p for p in parts if p not in self.known})
            for p, stem in stems.items():
                self.known[p] = self.known[stem] + self.known[p[len(stem) :]]
            for i in missing:
                found[i] = self.known[pieces[i]]
        return b"".join(found)

    def _learn(self, pieces: set[str]) -> None:
        """Encodes words as the lines of one text, as a call for each costs more than its encoding.

        A line break between visible characters is a token of its own, also with one space after it.
        Pieces with other white space at their ends could merge with the break and are encoded alone.
        """
        lines = [p for p in pieces if _LINE.fullmatch(p)]
        ids = np.array(self._ids("\n".join(lines)), "<u4")
        breaks = np.flatnonzero(ids == self.line_break)
        if len(breaks) + 1 != len(lines):
            lines = []
        data, start = ids.tobytes(), 0
        for piece, end in zip(lines, [*(4 * breaks).tolist(), len(data)]):
            self.known[piece] = data[start:end]
            start = end + 4
        for piece in pieces.difference(lines):
            self.known[piece] = np.array(self._ids(piece), "<u4").tobytes()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> TextEncoder:
    """This worker process's encoder, which keeps its pieces from one task to the next."""
    return TextEncoder(definition)


class TokenFileWriter:
    """Appends documents to an open binary stream; ``close`` adds the tables."""

    def __init__(self, stream):
        self.stream, self.packer = stream, zstandard.ZstdCompressor(level=3)
        self.entries: list[tuple[int, int, int]] = []
        self.docs: list[tuple[bool, int]] = []

    def add(self, doc_id: int | None, data: bytes) -> None:
        """Adds a document's ids, given as little-endian unsigned 32-bit integers."""
        frame = self.packer.compress(data)
        self.stream.write(frame)
        self.entries.append((len(frame), len(data), _checksum(data)))
        self.docs.append((doc_id is not None, doc_id or 0))

    def close(self) -> None:
        docs = np.array(self.docs, _DOC).tobytes()
        table = np.array(self.entries, _ENTRY).tobytes()
        footer = np.array([len(self.entries)], "<u4").tobytes() + bytes([_WITH_CHECKSUMS]) + np.array([_FOOTER_MAGIC], "<u4").tobytes()
        for magic, body in ((_SKIPPED, docs), (_TABLE, table + footer)):
            self.stream.write(np.array([magic, len(body)], "<u4").tobytes() + body)
        self.stream.close()


class TokenFile:
    """A file of documents' token ids, opened at a URI or path of any file system that Arrow knows."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        count, magic = np.frombuffer(self._at(size - 9, 4) + self._at(size - 4, 4), "<u4")
        if magic != _FOOTER_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        count = int(count)
        table_at = size - 9 - count * _ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table_at, count * _ENTRY.itemsize), _ENTRY)
        self.docs = np.frombuffer(self._at(table_at - 8 - count * _DOC.itemsize, count * _DOC.itemsize), _DOC)
        self.starts = np.r_[0, self.entries["packed"].astype(np.int64).cumsum()]
        self.unpacker = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        return self.file.read_at(size, start)

    def _unpacked(self, i: int, frame: bytes) -> bytes:
        data = self.unpacker.decompress(frame, max_output_size=int(self.entries["size"][i]))
        if _checksum(data) != self.entries["checksum"][i]:
            raise ValueError(f"document {i} of the file does not match its checksum")
        return data

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document; nothing else is read."""
        return np.frombuffer(self._unpacked(i, self._at(int(self.starts[i]), int(self.entries["packed"][i]))), "<u4")

    def __iter__(self) -> Iterator[tuple[int | None, bytes]]:
        """(doc_id, ids as bytes) of all documents in order, read in large pieces."""
        i, n = 0, len(self.entries)
        while i < n:
            end = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + _READ_BYTES, "right")) - 1)
            piece, base = self._at(int(self.starts[i]), int(self.starts[end] - self.starts[i])), self.starts[i]
            for j in range(i, end):
                frame = piece[self.starts[j] - base : self.starts[j + 1] - base]
                yield (int(self.docs["doc_id"][j]) if self.docs["known"][j] else None), self._unpacked(j, frame)
            i = end


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encodes every text and writes the ids; returns one row per file.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are ignored.  A NULL text
    is an empty one, and every document ends with ``end_id``.  NULL ids come first; rows
    that share an id follow each other by a hash of their text.  Strings of the
    tokenizer's special tokens become these tokens, as the library has it.  The result has ``part`` (the
    files' order), ``path``, ``n_docs``, ``n_tokens`` and ``start`` (ids in all
    files before).  ``folder`` must be shared storage; by default a new one in the cluster's
    shared folder.
    """
    spark = docs.sparkSession
    folder = folder or shared_folder(spark, "token-files")
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _worker_encoder(definition.value), np.array([end_id], "<u4").tobytes()
        out, path, total = None, f"{folder}/{uuid.uuid4().hex}.zst", 0
        for batch in batches:
            if out is None and len(batch):
                store, at = fs.FileSystem.from_uri(folder)
                store.create_dir(at, recursive=True)
                out = TokenFileWriter(store.open_output_stream(f"{at}/{path.rsplit('/', 1)[1]}", compression=None))
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                data = encoder.encode(text.as_py() or "") + end
                out.add(doc_id.as_py(), data)
                total += len(data) // 4
        if out is not None:
            out.close()
            row = {"part": [TaskContext.get().partitionId()], "path": [path], "n_docs": [len(out.docs)], "n_tokens": [total]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    order = [F.col("doc_id").cast("long").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, tokens) of every document in ``files``, as ``write_token_files`` returned them.

    ``start`` counts the ids of all documents before; ``tokens`` holds the
    document's ids as little-endian unsigned 32-bit integers, end id included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "tokens"]
        make = lambda ids, starts, data: pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(data, pa.binary())], names
        )
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, starts, data, held = [], [], [], 0
                for doc_id, tokens in TokenFile(path):
                    ids.append(doc_id)
                    starts.append(start)
                    data.append(tokens)
                    start, held = start + len(tokens) // 4, held + len(tokens)
                    if held >= _READ_BYTES:
                        yield make(ids, starts, data)
                        ids, starts, data, held = [], [], [], 0
                yield make(ids, starts, data)

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, tokens binary")
