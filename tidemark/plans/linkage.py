"""Address linkage: road ids into civic points, civic object ids into parcels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import space_key
from tidemark.operators.linkage import backfill_id, candidate_lists, key_index, nearest_texts, spread_key
from tidemark.operators.sizing import is_small, side
from tidemark.sources.catalog import read_table


def road_key(c: Column) -> Column:
    """Road match key: U+0020 spaces removed, lower-cased; NULL when empty."""
    return space_key(c)


def parcel_key(addr1: Column, addr2: Column, addr3: Column) -> Column:
    """Parcel match key: the three parts, trailing spaces removed, joined blindly.

    NULL when any part is NULL; then normalised like a road key.
    """
    return space_key(F.concat(F.rtrim(addr1), F.rtrim(addr2), F.rtrim(addr3)))


def _road_backfill(spark: SparkSession, root: str) -> DataFrame:
    roads = read_table(spark, root, "road_names")
    civic = read_table(spark, root, "civic_addresses")
    index = key_index(roads, road_key(F.col("road")), "row_id")
    return backfill_id(civic, road_key(F.col("road")), index, "road_id", is_small(roads))


def _parcel_backfill(spark: SparkSession, root: str) -> DataFrame:
    civic = read_table(spark, root, "civic_addresses")
    parcels = read_table(spark, root, "parcel_addresses")
    index = key_index(civic, road_key(F.col("address")), "object_id")
    key = parcel_key(F.col("addr1"), F.col("addr2"), F.col("addr3"))
    return backfill_id(parcels, key, index, "addr_index", is_small(civic))


def backfill_road_ids(spark: SparkSession, root: str) -> DataFrame:
    """Civic address points with road_id copied from the ERP road of the same key."""
    return _road_backfill(spark, root)


def backfill_parcel_address_ids(spark: SparkSession, root: str) -> DataFrame:
    """Parcel addresses with addr_index copied from the civic point of the same key."""
    return _parcel_backfill(spark, root)


def parcel_address_register(spark: SparkSession, root: str) -> DataFrame:
    """Every parcel once, with its civic address, postal code and ERP road where the backfilled ids lead to them."""
    roads = read_table(spark, root, "road_names")
    road = roads.select(F.col("row_id").alias("_road"), "road", "municipality", F.lit(True).alias("_has_road"))
    civic = _road_backfill(spark, root).select("object_id", F.col("address").alias("civic_address"), "postal_code", "road_id")
    points = civic.join(side(road, is_small(roads)), F.col("road_id") == F.col("_road"), "left").withColumn("_has_point", F.lit(True))
    value, real = spread_key(F.col("addr_index"), "long", ["row_id"])
    parcels = _parcel_backfill(spark, root).select("row_id", "roll_number", value.alias("_point"), real.alias("_real"))
    joined = parcels.join(points, (F.col("_point") == F.col("object_id")) & (F.col("_real") == F.col("_has_point")), "left")
    status = F.when(F.col("_has_road"), "linked").when(F.col("_has_point"), "no_road").otherwise("no_civic")
    return joined.select(
        "row_id", "roll_number", "object_id", "civic_address", "postal_code", "road_id", "road", "municipality", status.alias("status")
    )


def road_link_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    """Civic points whose road matches several ERP road rows, with every candidate."""
    roads = read_table(spark, root, "road_names")
    civic = read_table(spark, root, "civic_addresses")
    index = key_index(roads, road_key(F.col("road")), "row_id")
    lists = candidate_lists(roads, road_key(F.col("road")), "row_id", index)
    keyed = civic.select("object_id", "road", road_key(F.col("road")).alias("_key"))
    hits = keyed.join(index.where(F.col("match_count") >= 2), "_key").join(lists, "_key")
    return hits.select("object_id", "road", F.col("_key").alias("road_key"), "match_count", "candidate_ids")


def parcel_link_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    """Parcels whose joined address matches several civic points, with every candidate."""
    civic = read_table(spark, root, "civic_addresses")
    parcels = read_table(spark, root, "parcel_addresses")
    index = key_index(civic, road_key(F.col("address")), "object_id")
    lists = candidate_lists(civic, road_key(F.col("address")), "object_id", index)
    keyed = parcels.select("row_id", parcel_key(F.col("addr1"), F.col("addr2"), F.col("addr3")).alias("_key"))
    hits = keyed.join(index.where(F.col("match_count") >= 2), "_key").join(lists, "_key")
    return hits.select("row_id", F.col("_key").alias("address_key"), "match_count", "candidate_ids")


def road_id_changes(spark: SparkSession, root: str) -> DataFrame:
    """Civic points whose road_id the backfill would change, old and new value."""
    civic = read_table(spark, root, "civic_addresses")
    roads = read_table(spark, root, "road_names")
    index = key_index(roads, road_key(F.col("road")), "row_id")
    tagged = civic.withColumn("old_road_id", F.col("road_id"))
    out = backfill_id(tagged, road_key(F.col("road")), index, "road_id", is_small(roads))
    changed = (F.col("match_count") >= 1) & ~F.col("road_id").eqNullSafe(F.col("old_road_id"))
    return out.where(changed).select("object_id", "old_road_id", F.col("road_id").alias("new_road_id"), "match_count")


def parcel_index_changes(spark: SparkSession, root: str) -> DataFrame:
    """Parcels whose civic link the backfill would change, old and new value."""
    civic = read_table(spark, root, "civic_addresses")
    parcels = read_table(spark, root, "parcel_addresses").withColumn("old_addr_index", F.col("addr_index"))
    index = key_index(civic, road_key(F.col("address")), "object_id")
    key = parcel_key(F.col("addr1"), F.col("addr2"), F.col("addr3"))
    out = backfill_id(parcels, key, index, "addr_index", is_small(civic))
    changed = (F.col("match_count") >= 1) & ~F.col("addr_index").eqNullSafe(F.col("old_addr_index"))
    return out.where(changed).select(
        "row_id", "old_addr_index", F.col("addr_index").alias("new_addr_index"), "match_count"
    )


def unmatched_road_keys(spark: SparkSession, root: str) -> DataFrame:
    """Civic road keys that no ERP road has, with address and spelling counts.

    Civic rows without a key form one row with road_key NULL.  Rows are counted per
    spelling before anything is joined, so frequent roads shrink within each task.
    """
    roads = read_table(spark, root, "road_names")
    civic = read_table(spark, root, "civic_addresses")
    spellings = civic.groupBy("road").agg(F.count(F.lit(1)).alias("n")).withColumn("road_key", road_key(F.col("road")))
    counts = spellings.groupBy("road_key").agg(F.sum("n").alias("n_addresses"), F.count("road").alias("n_spellings"))
    return counts.join(_road_keys(roads), "road_key", "left_anti").select("road_key", "n_addresses", "n_spellings")


def _road_keys(roads: DataFrame) -> DataFrame:
    return roads.select(road_key(F.col("road")).alias("road_key")).where(F.col("road_key").isNotNull()).distinct()


def suggest_road_names(spark: SparkSession, root: str, most: int = 2) -> DataFrame:
    """The nearest ERP road keys of every civic road key that no ERP road has.

    ``distance`` is the fewest single characters inserted, deleted or replaced, NULL
    and without suggestions where no key is within ``most``.
    """
    unmatched = unmatched_road_keys(spark, root).where(F.col("road_key").isNotNull()).select("road_key", "n_addresses")
    near = nearest_texts(unmatched.select("road_key"), _road_keys(read_table(spark, root, "road_names")), most)
    none = F.array().cast("array<string>")
    return unmatched.join(near, F.col("road_key") == F.col("text"), "left").select(
        "road_key", "n_addresses", "distance", F.coalesce("nearest", none).alias("suggestions")
    )


def road_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per road key, the distinct raw spellings across both tables and row counts of each."""
    roads = read_table(spark, root, "road_names").select("road", F.lit(1).alias("_r"), F.lit(0).alias("_a"))
    civic = read_table(spark, root, "civic_addresses").select("road", F.lit(0).alias("_r"), F.lit(1).alias("_a"))
    both = roads.unionByName(civic).withColumn("road_key", road_key(F.col("road"))).where(F.col("road_key").isNotNull())
    return both.groupBy("road_key").agg(
        F.countDistinct("road").alias("n_spellings"),
        F.sum("_r").cast("bigint").alias("road_rows"),
        F.sum("_a").cast("bigint").alias("address_rows"),
    )
