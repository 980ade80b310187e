"""Fingerprints against the definition, groups against all pairs, on small made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import covering_masks, fingerprint, fingerprint_links, near_duplicate_groups, one_per_group


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(prints: list[int], radius: int) -> list[int]:
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if (x ^ y).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one two THREE", "a b c d", "a b c d e a b c d é É f " * 9])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_long_texts_are_counted_in_blocks():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_every_close_pair_agrees_on_some_mask(radius):
    rng = random.Random(radius)
    masks = covering_masks(radius)
    for _ in range(2000):
        flipped = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not flipped & m for m in masks)


@pytest.mark.parametrize("radius", [3, 4])
@pytest.mark.parametrize("direct_members", [2, 4096])
def test_links_connect_the_same_prints_as_all_pairs(spark, radius, direct_members):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(25)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    found = {r.node: r.root for r in connected_components(fingerprint_links(df, radius, direct_members)).collect()}
    want = groups_by_pairs(prints, radius)
    mine = [found.get(x, x) for x in signed]
    assert len(set(zip(mine, want))) == len(set(mine)) == len(set(want))


def test_groups_of_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog near the old river bank"
    rows = [(3, text, "x"), (1, text.upper(), "y"), (1, text.upper(), "y"), (2, None, "x"), (7, "", None), (9, "alone here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    out = sorted((r.doc_id, r.component_id, r.fingerprint) for r in near_duplicate_groups(docs).collect())
    assert [(a, b) for a, b, _ in out] == [(1, 1), (1, 1), (2, 2), (3, 1), (7, 2), (9, 9)]
    assert out[2][2] == "0" * 16


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    fox, rain = "the quick brown fox jumps over the lazy dog", "rain fell on the quiet harbour all night long"
    snow, alone = "snow covered every roof of the small town", "nobody else wrote this line about old clocks"
    rows = [(None, fox), (None, fox.upper()), (5, rain), (5, snow), (4, rain), (None, rain), (8, snow), (5, alone), (6, alone), (6, alone)]
    out = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in out) == sorted([(0, fox), (4, rain), (5, snow), (5, alone)])


def test_texts_are_not_shuffled_however_many_rows_stay(spark):
    rows = [(i, f"{i} {i * 7919} {i * 104729} {i * i}" if i % 3 else "made up for every third row") for i in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = one_per_group(docs)
        assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
        ids = {r.doc_id for r in near_duplicate_groups(docs).filter("doc_id = component_id").collect()}
        assert sorted(r.doc_id for r in out.collect()) == sorted(ids) and len(ids) > 20_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_table(spark):
    assert one_per_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
