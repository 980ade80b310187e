"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint is 64 bits, each the majority of that bit over the hashes of the
document's word shingles.  Documents are linked when their fingerprints differ
in at most ``radius`` bits, and grouped by the links.

Candidates come from a covering family of bit masks: every bit position gets a
nonzero vector of radius + 1 bits, and for every nonzero vector v there is one
table that looks only at the positions whose vector has an odd overlap with v.
Any ``radius`` positions leave some v without overlap, so two fingerprints
within the radius agree on all bits of at least one table: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Bucket members compared directly; members of larger buckets meet through shared midpoints.
DIRECT_MEMBERS = 4096
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned 64-bit integer; 0 for a text without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    n = max(len(tokens) - words + 1, 1)
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, _BLOCK):
        part = tokens[lo : lo + _BLOCK + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(part) >= words else [b" ".join(part)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def simhash_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long) of every row; the long holds the 64 bits as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks, of about half the 64 bits each, of which any ``radius`` positions leave one untouched."""
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << i for i in range(64) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, direct_members: int = DIRECT_MEMBERS) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints within ``radius`` bits of each other.

    Not every close pair gets a row of its own: a bucket's members that reach
    each other are linked to the smallest among them.  ``prints`` has one row
    per distinct ``fingerprint``.
    """
    masks = covering_masks(radius)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])
    keyed = (
        prints.select("fingerprint", F.posexplode(keys).alias("tab", "key"))
        .repartition("tab", "key")
        .sortWithinPartitions("tab", "key")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tab, members, large in _buckets(batches, direct_members):
            if large:
                yield _link_batch(members, members, np.full(len(members), tab, np.int32))
            else:
                a, b = _forest(members, radius)
                if len(a):
                    yield _link_batch(a, b, np.full(len(a), -1, np.int32))

    found = stored(keyed.mapInArrow(scan, "a long, b long, tab int"), "candidates")
    crowded = found.filter("tab >= 0").select("a", "tab")
    if crowded.isEmpty():
        return found.select("a", "b").distinct()
    # A member of a large bucket is sent to every point up to half the radius away, changing only
    # bits the bucket's mask leaves open.  Two members within the radius share such a point, and
    # all that share a point within the near half are within the radius of each other.
    near, far = radius // 2, (radius + 1) // 2
    flips = [
        (tab, _signed(sum(bits)), size <= near)
        for tab, mask in enumerate(masks)
        for size in range(far + 1)
        for bits in combinations([1 << i for i in range(64) if not mask >> i & 1], size)
    ]
    steps = F.broadcast(prints.sparkSession.createDataFrame(flips, "tab int, flip long, near boolean"))
    points = stored(
        crowded.join(steps, "tab").select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("point"), "near").distinct(),
        "midpoints",
    )
    centre = stored(points.filter("near").groupBy("point").agg(F.min("a").alias("b")), "centres")
    through = points.join(centre, "point").filter("a != b").select("a", "b")
    return found.filter("tab < 0").select("a", "b").unionByName(through).distinct()


def _link_batch(a: np.ndarray, b: np.ndarray, tab: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(tab)], ["a", "b", "tab"])


def _buckets(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Buckets of two or more members from rows sorted by table and key.

    A bucket of more than ``limit`` members comes in several pieces marked
    large, so that no more than that and one batch are ever held.
    """
    held, owner, large = np.empty(0, np.int64), None, False
    for batch in batches:
        fp, tab, key = (batch.column(i).to_numpy() for i in range(3))
        if not len(fp):
            continue
        starts = np.flatnonzero(np.r_[True, (tab[1:] != tab[:-1]) | (key[1:] != key[:-1])])
        ends = np.r_[starts[1:], len(fp)]
        last = len(starts) - 1
        # Only buckets that are shared, or that touch the batch's ends, need a look.
        for i in np.flatnonzero((ends - starts > 1) | (np.arange(last + 1) == 0) | (np.arange(last + 1) == last)):
            s, e = starts[i], ends[i]
            if (tab[s], key[s]) == owner:
                held = np.r_[held, fp[s:e]]
            else:
                if owner is not None and (large or len(held) > 1) and len(held):
                    yield owner[0], held, large
                held, owner, large = fp[s:e], (tab[s], key[s]), False
            if large or len(held) > limit:
                large = True
                yield owner[0], held, True
                held = held[:0]
    if owner is not None and len(held) and (large or len(held) > 1):
        yield owner[0], held, large


def _forest(members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each member that reaches a smaller one over steps of at most ``radius`` bits, with the smallest it reaches."""
    rest = np.unique(members)
    nodes, roots = [], []
    while len(rest) > 1:
        root, rest, front = rest[0], rest[1:], rest[:1]
        while len(front) and len(rest):
            hit = np.zeros(len(rest), bool)
            for x in front:
                hit |= np.bitwise_count((rest ^ x).view(np.uint64)) <= radius
            front, rest = rest[hit], rest[~hit]
            nodes.append(front)
            roots.append(np.full(len(front), root))
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *nodes]), np.concatenate([empty, *roots])


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, direct_members: int = DIRECT_MEMBERS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    doc_id that links reach, the row's own included.  Texts that are NULL or
    have no words get fingerprint zero and are linked like any other.  Rows
    repeated exactly, or under one doc_id, each keep a row.  A NULL doc_id never
    names a group unless all its members lack one.  Other columns are ignored.
    """
    marked = stored(simhash_fingerprints(docs, words), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = stored(
        connected_components(fingerprint_links(prints, radius, direct_members)).withColumnRenamed("node", "fingerprint"),
        "components",
    )
    linked = prints.join(components, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = stored(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "group-ids")
    names = stored(linked.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(names, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one with the smallest doc_id.

    Rows are compared by their text alone, whether they share a doc_id or have none.
    One without a doc_id stays only if its whole group lacks one.
    """
    key = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    # Stored, so that every later read finds the same key at the same row.
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("row"))
    groups = near_duplicate_groups(keyed.select(rank.alias("doc_id"), "text"), words, radius)
    kept = groups.filter("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("row"))
    # One bit per document goes to every task, so the texts are read in place and never shuffled.
    block, bits = f"{key}block", f"{key}bits"
    bitmaps = stored(
        kept.groupBy(F.bitmap_bucket_number("row").alias(block)).agg(F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias(bits)),
        "kept-documents",
    )
    place = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = keyed.withColumn(block, F.bitmap_bucket_number(key)).join(F.broadcast(bitmaps), block)
    return found.filter(F.getbit(byte, place % 8) == 1).select(docs.columns)
