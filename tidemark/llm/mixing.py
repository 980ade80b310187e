"""Mixing sources to target weights, counted in words.

Every source has a weight; together the sources share a budget of words in
proportion to their weights, but none gives more than ``max_epochs`` times what
it has.  A source first gives all its documents as many times as its target
holds whole epochs.  What is left is filled by weighted sampling without
replacement: each document draws an exponential key divided by its quality
weight, and the documents with the smallest keys are taken until their words
fill the rest.  The last of them gives only the words that still fit.

No source is ever sorted as a whole.  Keys are cut into 256 ranges, and each of
these into 256 again; sums per range say in which one the budget ends, and only
the documents of that small range are put in order.  Whatever the weights, no
range is expected to hold more than seven 65,536ths of a source's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
_RANGES = 256


def quality_weight(text: str = "text"):
    """A document's sampling weight from its text: the share of letters and spaces, at least 0.1."""
    kept = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\s]+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(kept / F.nullif(F.length(text), F.lit(0)), F.lit(0.1)))


def draw_range(draw):
    """The range, 0 to 65,535, of an exponential key; greater keys never come earlier.

    x / (1 + x) spreads keys of every weight from 0.1 to 1 over many ranges.  Its leading
    bits name the range, the next the sub-range.
    """
    return F.least(F.floor(draw / (1 + draw) * _RANGES * _RANGES), F.lit(_RANGES * _RANGES - 1))


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    The budget is the sum of all sizes.  Sources take ``weights`` in turn by
    code point order, NULL last.  Where a share exceeds ``max_epochs`` times the
    source's size, the excess goes to the others by weight, until none exceeds.
    Sources that fill up first are those with the least room per weight, so one
    running sum in that order finds where the filling stops.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    room = F.col("source_size") * F.lit(float(max_epochs))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("room", room)
        .withColumn("budget", F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0)))
        .withColumn("left", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.greatest(F.lit(0.0), F.col("budget")) / F.col("left"))
    )
    # The first source whose room holds its share sets the level for itself and all after it.
    fits = F.col("level") * F.col("weight") <= F.col("room")
    level = F.first(F.when(fits, F.col("level")), ignorenulls=True).over(
        by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        ranked.withColumn("final", level)
        .withColumn("target", F.least("room", F.coalesce(F.col("final") * F.col("weight"), F.col("room"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, weights=SOURCE_WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 17, keep: tuple[str, ...] = ()
) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns ``doc_id``,
    ``size`` (words of the text, 0 for NULL), ``source_size``, ``target``, ``taken``,
    ``source`` and the columns named in ``keep``: ``taken / size`` is the number of
    times the text is used, the last time perhaps only in part.  Draws depend on
    doc_id, text and seed alone, so reruns agree.  Repeated rows are mixed as
    documents of their own; an empty table gives an empty mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    slim = stored(
        docs.select("doc_id", "source", *keep, size.alias("size"), (-F.log(uniform) / quality_weight()).alias("draw")),
        "mix",
    )
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source; the filling needs them in one order.
    targets = source_targets(sizes, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(
        targets.withColumn("epochs", epochs.cast("long")).withColumn(
            "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
        ),
        "mix-targets",
    )
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    placed = slim.withColumn("place", draw_range(F.col("draw")))
    outer = _last_range(placed, plan, F.floor(F.col("place") / _RANGES), "outer")
    inside = placed.join(outer.select("source", "outer"), same_source(placed, outer), "left_semi").alias("p")
    inside = inside.join(outer.alias("o"), F.col("p.source").eqNullSafe(F.col("o.source"))).filter(
        F.floor(F.col("p.place") / _RANGES) == F.col("o.outer")
    )
    inner = _last_range(inside.select("p.*"), outer.withColumnRenamed("left_over", "rest").drop("outer"), F.col("place"), "inner")
    ends = stored(inner.select(F.col("source").alias("at"), F.col("inner"), F.col("left_over")), "mix-ends")
    full = plan.select(F.col("source").alias("src"), "source_size", "target", "epochs", "rest")
    joined = placed.join(full, F.col("source").eqNullSafe(F.col("src")), "left").join(
        ends, F.col("source").eqNullSafe(F.col("at")), "left"
    )
    in_last = F.col("place") == F.col("inner")
    by_draw = Window.partitionBy("source", "place").orderBy("draw", "doc_id", "size")
    before = F.coalesce(F.sum("size").over(by_draw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("left_over") - before))
    whole = F.when((F.col("rest") > 0) & (F.col("place") < F.col("inner")), F.col("size")).otherwise(F.lit(0))
    out = ["doc_id", *keep, "source", "size", "source_size", "target"]
    base = F.col("epochs") * F.col("size")
    settled = joined.filter(F.coalesce(~in_last, F.lit(True))).select(*out, (base + whole).cast("long").alias("taken"))
    ordered = joined.filter(in_last).select(*out, (base + part).cast("long").alias("taken"))
    first = ["doc_id", "size", "source_size", "target", "taken"]
    return settled.unionByName(ordered).select(*first, "source", *keep)


def mixed_documents(docs: DataFrame, weights=SOURCE_WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """The mix as documents: each row as often as the mix takes its text, with the columns of ``docs``.

    Where the last time takes only a part, the text ends after that many words
    and ``n_chars``, if there is one, counts what is left.
    """
    keep = tuple(c for c in docs.columns if c not in ("doc_id", "source"))
    renamed = {c: f"_{c}" for c in keep if c != "text"}
    mix = mix_sources(docs.withColumnsRenamed(renamed), weights, max_epochs, seed, tuple(renamed.get(c, c) for c in keep))
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copies = mix.filter("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    ends = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    cut = F.array_join(F.slice(F.split("text", ends), F.lit(1), left), "")
    partly = left < F.col("size")
    texts = copies.withColumn("partly", partly).withColumn("text", F.when(partly, cut).otherwise(F.col("text")))
    if "_n_chars" in texts.columns:
        texts = texts.withColumn("_n_chars", F.when(F.col("partly"), F.length("text")).otherwise(F.col("_n_chars")))
    return texts.select([F.col(renamed.get(c, c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def _last_range(docs: DataFrame, budgets: DataFrame, place, name: str) -> DataFrame:
    """Per source with a ``rest`` to fill: the range of draws in which it ends, and what is left for that range."""
    sums = docs.groupBy("source", place.alias(name)).agg(F.sum("size").alias("words"))
    limits = budgets.select(F.col("source").alias("of"), "rest").filter("rest > 0")
    running = Window.partitionBy("source").orderBy(name)
    return stored(
        sums.join(limits, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("upto", F.sum("words").over(running))
        .filter((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        .select("source", name, (F.col("rest") - F.col("upto") + F.col("words")).alias("left_over")),
        f"mix-{name}",
    )
