"""Address-key linking on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.tables import make, write
from tidemark.operators.linkage import backfill_id, key_index
from tidemark.plans.linkage import parcel_key, road_key, suggest_road_names


def test_smallest_id_wins_and_counts_every_match(spark):
    roads = make(spark, "road_names", [{"row_id": 7, "road": "RANGEROAD 2"}, {"row_id": 4, "road": "range road2"}])
    civic = make(spark, "civic_addresses", [{"object_id": 1, "road": "Range Road 2", "road_id": 99}])
    out = backfill_id(civic, road_key(F.col("road")), key_index(roads, road_key(F.col("road")), "row_id"), "road_id")
    row = out.first()
    assert (row.road_id, row.match_count) == (4, 2)


def test_tabs_and_no_break_spaces_still_count(spark):
    # U+0009 and U+00A0 are part of the key; only U+0020 is forgiven.
    roads = make(spark, "road_names", [{"row_id": 1, "road": "Main\tSt"}, {"row_id": 2, "road": "Main St"}])
    civic = make(spark, "civic_addresses", [{"object_id": 1, "road": "MAIN ST", "road_id": None}])
    out = backfill_id(civic, road_key(F.col("road")), key_index(roads, road_key(F.col("road")), "row_id"), "road_id")
    row = out.first()
    assert (row.road_id, row.match_count) == (None, 0)


def test_null_or_blank_keys_match_nothing(spark):
    civic = make(
        spark,
        "civic_addresses",
        [{"object_id": 1, "address": "12Main St"}, {"object_id": 2, "address": "  "}, {"object_id": 3, "address": None}],
    )
    parcels = make(
        spark,
        "parcel_addresses",
        [
            {"row_id": 1, "addr1": "12", "addr2": None, "addr3": "Main St", "addr_index": 5},
            {"row_id": 2, "addr1": " ", "addr2": "", "addr3": " ", "addr_index": 0},
            {"row_id": 3, "addr1": "1", "addr2": "", "addr3": "2 Main St", "addr_index": None},
        ],
    )
    key = parcel_key(F.col("addr1"), F.col("addr2"), F.col("addr3"))
    out = backfill_id(parcels, key, key_index(civic, road_key(F.col("address")), "object_id"), "addr_index")
    got = sorted((r.row_id, r.addr_index, r.match_count) for r in out.collect())
    # Parts are joined blindly, so '1' + '' + '2 Main St' matches '12Main St'.
    assert got == [(1, 5, 0), (2, 0, 0), (3, 1, 1)]


def test_case_and_plain_spaces_never_change_links(spark):
    import random

    rng = random.Random(8)
    base = ["Range Road 21", "Main Street", "Township Road 300", "Elm\tAvenue", "Cedar Drive"]

    def scramble(text):
        out = "".join(ch.upper() if rng.random() < 0.5 else ch.lower() for ch in text)
        return " ".join(c + " " * rng.randrange(0, 3) for c in out.split(" ")) + " " * rng.randrange(0, 3)

    roads = [{"row_id": i + 1, "road": r} for i, r in enumerate(base)]
    civic = [{"object_id": 100 + i, "road": rng.choice(base), "road_id": None} for i in range(30)]
    scrambled_roads = [{**r, "road": scramble(r["road"])} for r in roads]
    scrambled_civic = [{**c, "road": scramble(c["road"])} for c in civic]

    def links(road_rows, civic_rows):
        rd = make(spark, "road_names", road_rows)
        cv = make(spark, "civic_addresses", civic_rows)
        out = backfill_id(cv, road_key(F.col("road")), key_index(rd, road_key(F.col("road")), "row_id"), "road_id")
        return sorted((r.object_id, r.road_id, r.match_count) for r in out.collect())

    assert links(roads, civic) == links(scrambled_roads, scrambled_civic)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_pairs(spark, tmp_path):
    import random

    rng = random.Random(3)
    roads = ["Main Road", "Mäin Road", "Elm", "El", "E", "7", "Oak Avenue", "Oak Avenues", "", None, "Main  Road", "Range Road 21"]

    def typo(text):
        chars = list(text)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(chars) + 1)
            chars[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "\U0001f642"])
        return "".join(chars)

    civic = [typo(r) for r in roads if r for _ in range(12)] + ["q", "qq", "qqq", " ", None, "MAIN ROAD", "e lm"]
    write(spark, str(tmp_path), "road_names", [{"row_id": i, "road": r} for i, r in enumerate(roads)])
    write(spark, str(tmp_path), "civic_addresses", [{"object_id": i, "road": r} for i, r in enumerate(civic)])
    key = lambda t: (t or "").replace(" ", "").lower()
    known, want = {key(r) for r in roads} - {""}, {}
    for k in {key(c) for c in civic} - known - {""}:
        far = min(_edits(k, r) for r in known)
        near = sorted(r for r in known if _edits(k, r) == far) if far <= 2 else []
        want[k] = (sum(key(c) == k for c in civic), far if near else None, near)
    got = {r.road_key: (r.n_addresses, r.distance, r.suggestions) for r in suggest_road_names(spark, str(tmp_path)).collect()}
    assert got == want
