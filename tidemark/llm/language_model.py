"""Log probabilities of texts under a hierarchical Pitman-Yor word model.

Every context is a restaurant whose customers are the words that followed it and
whose tables each serve one word.  Each previous word is a context.  Its tables are
customers of its class, the words with the same last two letters, and the tables
of a class are customers of one restaurant for all.  So a word pair that was seen
keeps its own count, and one that was not is judged by similar words.

The seats of a previous word are rows (before, word), as many as the corpus has
pairs.  Above them, everything about one word in all classes is one row.  A Gibbs
sweep empties the tables of each word and seats its customers anew, given all
other words, which a row knows by the restaurants' totals.  Classes are fitted
first with one table per pair, then pairs are seated, and classes are fitted to
these tables; their probabilities are averaged over sweeps.

The log probability of a token is a sum of three: what its previous word leaves to
the class, what the class gives the word, and the gain of a pair that was seen.
A text has the same tokens as previous words and as words, so the first two need
only words.  Scoring broadcasts the commonest words and pairs, fixed numbers, and
joins the others.  There are about as many pairs as a third of the tokens, so they are
joined in parts, one after another: only one part's shuffle files are on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace
from tidemark.llm.training import fold

CONTEXTS = 128
SHARED_WORDS = 1 << 16
SHARED_PAIRS = 1 << 21
PARTS = 8  # a power of two
SWEEPS = 6
BURN_IN = 2
STRENGTH = 1.0
HELD_OUT_FOLD = 1
_TEXTS = 500
_PART_BITS = 20


def tokens(texts: pa.Array, contexts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word and previous word of every token; each text ends with an end token.

    Words are hashes whose lowest bits are the word's class.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    spelled = pa.concat_arrays([coded.dictionary.cast(pa.binary()), pa.array([b""], pa.binary())])
    own = np.fromiter(map(xxhash.xxh64_intdigest, spelled.to_pylist()), np.uint64, len(spelled)).view(np.int64)
    ends = pc.binary_slice(spelled, -2).dictionary_encode()
    last = np.array([xxhash.xxh32_intdigest(e) % contexts for e in ends.dictionary.to_pylist()])
    hashes = own & -contexts | last[ends.indices.to_numpy()]
    # Blanks at either end of a text leave an empty word there.
    real = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0
    codes = coded.indices.to_numpy()
    kept = real[codes]
    text = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())[kept]
    word = np.full(len(text) + len(texts), hashes[-1])
    word[np.arange(len(text)) + text] = hashes[codes[kept]]
    # A text's first token follows an end token.
    return np.repeat(np.arange(len(texts)), np.bincount(text, minlength=len(texts)) + 1), word, np.r_[hashes[-1], word[:-1]]


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of word hashes."""
    turned = before.view(np.uint64)
    return word ^ (turned << np.uint64(23) | turned >> np.uint64(41)).view(np.int64)


def _places(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in the sorted ``keys``, and whether it is there at all."""
    if not len(keys):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    # Sorted values are found several times faster, as neighbours share the memory they touch.
    order, at = np.argsort(values), np.empty(len(values), np.int64)
    at[order] = np.minimum(np.searchsorted(keys, values[order]), len(keys) - 1)
    return at, keys[at] == values


def _pair_key():
    """``pair_keys`` of the columns ``before`` and ``word``."""
    return F.col("word").bitwiseXOR(F.shiftleft("before", 23).bitwiseOR(F.shiftrightunsigned("before", 41)))


def _texts(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    column = pc.cast(column, options=pc.CastOptions(target_type=pa.string(), allow_invalid_utf8=True))
    for lo in range(0, len(column), _TEXTS):
        yield lo, column.slice(lo, _TEXTS)


def pair_counts(docs: DataFrame, contexts: int = CONTEXTS) -> DataFrame:
    """(before, word, n) over all texts; both words are hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _texts(batch.column(0)):
                _, word, before = tokens(texts, contexts)
                _, first, n = np.unique(pair_keys(before, word), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(before[first]), pa.array(word[first]), pa.array(n)], ["before", "word", "n"])

    counted = docs.select("text").mapInArrow(count, "before long, word long, n long")
    return counted.groupBy("before", "word").agg(F.sum("n").alias("n"))


def seated(rng: np.random.Generator, customers: np.ndarray, new: np.ndarray, discount: float) -> np.ndarray:
    """Tables that customers of one word open, seated one after another; long queues go in growing groups.

    ``new`` is the weight of an unoccupied table, (strength + discount * tables) * parent's probability.
    """
    tables, done = np.minimum(customers, 1).astype(float), np.minimum(customers, 1).astype(float)
    while len(open_ := np.flatnonzero(done < customers)):
        group = np.minimum(np.maximum(1, done[open_] // 8), customers[open_] - done[open_])
        chance = new[open_] / (new[open_] + done[open_] - discount * tables[open_])
        tables[open_] += rng.binomial(group.astype(np.int64), np.clip(chance, 0, 1))
        done[open_] += group
    return tables


def fit_words(space: Workspace, counts: DataFrame, contexts: int = CONTEXTS, sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> tuple[DataFrame, dict]:
    """(word, n, root, contexts, own) per word, and the totals that go with them.

    ``counts`` has ``word``, ``context`` (a class), ``n`` (customers) and ``tokens`` (how often the word came).
    """
    menu = space.stored(
        counts.groupBy("word").agg(F.sum("tokens").alias("n"), F.collect_list(F.struct("context", "n")).alias("seats"))
        .select("word", "n", F.col("seats.context").alias("contexts"), F.col("seats.n").alias("ns")),
        "word-menu",
    )
    once, twice = F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))
    rows = counts.groupBy("context").agg(F.sum("n").alias("c"), F.count("n").alias("t"), once.alias("one"), twice.alias("two")).collect()
    at = F.size("ns")
    words, total, few, some = menu.agg(F.count("n"), F.sum("n"), F.count(F.when(at == 1, 1)), F.count(F.when(at == 2, 1))).first()
    share = lambda one, two: min(0.95, max(0.1, one / max(one + 2 * two, 1)))
    customers, tables = np.zeros(contexts), np.zeros(contexts)
    for r in rows:
        customers[r.context], tables[r.context] = r.c, r.t
    d, d0 = share(sum(r.one for r in rows), sum(r.two for r in rows)), share(few, some)

    def sweep(result: str, tables: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng([7, TaskContext.get().partitionId()])
            opened = np.zeros(contexts)
            for batch in batches:
                if not len(batch):
                    continue
                k, n = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(float)
                ends = np.cumsum(batch.column(2).value_lengths().to_numpy())
                starts = np.r_[0, ends[:-1]]
                word = np.repeat(np.arange(len(batch)), ends - starts)
                t, base, sat = np.ones(len(n)), (STRENGTH + d0 * words) / (words + 1), tables.sum()
                own, root, kept = np.zeros(len(n)), np.zeros(len(batch)), 0
                for i in range(sweeps):
                    guests = np.add.reduceat(t, starts)
                    above = seated(rng, guests, np.full(len(guests), base), d0)
                    parent = (guests - d0 * above + base) / (STRENGTH + sat)
                    t = seated(rng, n, (STRENGTH + d * tables[k]) * parent[word], d)
                    if i >= burn_in:
                        own, root, kept = own + (n - d * t) / (STRENGTH + customers[k]), root + parent, kept + 1
                opened += np.bincount(k, t, contexts)
                if result == "words":
                    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(own / kept))
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(root / kept), batch.column(2), lists], ["word", "n", "root", "contexts", "own"])
            if result == "tables":
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(contexts, dtype=np.int32)), pa.array(opened)], ["context", "t"])

        return run

    # The first round finds how many tables the restaurants have, the second seats with these totals.
    found = menu.mapInArrow(sweep("tables", tables), "context int, t double").groupBy("context").agg(F.sum("t").alias("t")).collect()
    for r in found:
        tables[r.context] = r.t
    model = menu.mapInArrow(sweep("words", tables), "word long, n long, root double, contexts array<int>, own array<double>")
    totals = {
        "words": words, "tokens": total or 0, "unseen": (STRENGTH + d0 * words) / (words + 1) / (STRENGTH + tables.sum()),
        "backoff": (STRENGTH + d * tables) / (STRENGTH + customers),
    }
    fitted = space.stored(model, "word-model")
    space.drop(menu)
    return fitted, totals


def _class(contexts: int):
    return F.col("before").bitwiseAND(F.lit(contexts - 1)).cast("int")


def _by_context(values: np.ndarray):
    return F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("context"))


def _new_table(pairs: DataFrame, tables: DataFrame, model: DataFrame, totals: dict, discount: float, contexts: int) -> DataFrame:
    """``pairs`` with ``new``, the weight of an unoccupied table for the word at its previous word."""
    dishes = model.select("word", "root", F.explode(F.arrays_zip("contexts", "own")).alias("at")).select(
        "word", F.col("at.contexts").alias("context"), F.col("at.own").alias("own"), "root"
    ).select("word", "context", (F.col("own") + _by_context(totals["backoff"]) * F.col("root")).alias("p"))
    return (
        pairs.withColumn("context", _class(contexts)).join(dishes, ["word", "context"]).join(tables, "before")
        .withColumn("new", (STRENGTH + discount * F.col("tables")) * F.col("p")).drop("context", "p", "tables")
    )


def _part():
    """Which of the parts ``word`` is in, with all pairs that end in it; the lowest bits of a word are its class."""
    return F.shiftright("word", _PART_BITS).bitwiseAND(F.lit(PARTS - 1))


def fit_pairs(space: Workspace, pairs: DataFrame, contexts: int = CONTEXTS) -> tuple[DataFrame, DataFrame, dict]:
    """Gains (pair, n, gain) of the pairs seen; words as ``fit_words`` returns them with ``leaves``; and totals.

    ``pairs`` is a table of ``space`` and removed when the gains are stored.

    ``leaves`` is the log10 of what a previous word leaves to its class.
    """
    one, two = pairs.agg(F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).first()
    d = min(0.95, max(0.1, one / max(one + 2 * two, 1)))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([11, TaskContext.get().partitionId()])
        for batch in batches:
            before, word, n, new = (batch.column(c) for c in ("before", "word", "n", "new"))
            t = seated(rng, n.to_numpy().astype(float), new.to_numpy(), d)
            yield pa.RecordBatch.from_arrays([before, word, n, pa.array(t.astype(np.int64))], ["before", "word", "n", "t"])

    def above(seats: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Tables of each previous word, and customers of the classes."""
        guests = seats.groupBy("word", _class(contexts).alias("context")).agg(F.sum("t").alias("n"), F.sum("n").alias("tokens"))
        return space.stored(seats.groupBy("before").agg(F.sum("t").alias("tables")), "pair-tables"), space.stored(guests, "word-counts")

    single = F.lit(1).cast("long")
    tables, guests = above(pairs.withColumn("t", single))
    model, totals = fit_words(space, guests, contexts)
    space.drop(guests)
    repeated = _new_table(pairs.filter("n > 1"), tables, model, totals, d, contexts)
    drawn = space.stored(repeated.mapInArrow(seat, "before long, word long, n long, t long"), "pair-seats")
    space.drop(tables, model)
    seats = pairs.filter("n = 1").withColumn("t", single).unionByName(drawn)
    tables, guests = above(seats)
    model, totals = fit_words(space, guests, contexts)
    space.drop(guests)
    gain = F.log10(1 + (F.col("n") - d * F.col("t")) / F.col("new")).cast("float")

    def gains_of(part: int) -> DataFrame:
        mine = _part() == part
        return _new_table(seats.filter(mine), tables.hint("shuffle_hash"), model.filter(mine), totals, d, contexts).select(_pair_key().alias("pair"), "n", gain.alias("gain"))

    gains = space.stored_parts(map(gains_of, range(PARTS)), "pair-gains")
    space.drop(pairs, drawn)
    # A word is followed by another as often as it comes.
    leaves = F.log10((STRENGTH + d * F.col("tables")) / (STRENGTH + F.col("n")))
    words = space.stored(model.join(tables.withColumnRenamed("before", "word"), "word").withColumn("leaves", leaves).drop("tables"), "word-leaves")
    space.drop(tables, model)
    return gains, words, totals


def _commonest(gains: DataFrame, most: int) -> pa.Table:
    """The gains of all pairs seen at least so often that no more than ``most`` are."""
    least, found = None, 0
    for r in gains.groupBy("n").agg(F.count("n").alias("pairs")).orderBy(F.col("n").desc()).toLocalIterator():
        found += r.pairs
        if found > most:
            break
        least = r.n
    return gains.filter(F.col("n") >= least if least else F.lit(False)).select("pair", "gain").toArrow().sort_by("pair")


def score_texts(docs: DataFrame, contexts: int = CONTEXTS, shared_words: int = SHARED_WORDS, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text) by a model of the rows outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (words
    alone, half a count added) and ``score`` (the model's), both as log10 of the
    text's probability.  A NULL text is an empty one, which has only an end token;
    repeated rows each get their own; a row without doc_id is learned from.  Other columns are ignored.
    ``contexts``, the number of classes, is a power of two.
    """
    held = F.coalesce(fold() == HELD_OUT_FOLD, F.lit(False))
    space = Workspace(docs.sparkSession)
    gains, model, totals = fit_pairs(space, space.stored(pair_counts(docs.filter(~held), contexts), "pair-counts"), contexts)
    often = _commonest(gains, shared_pairs)
    first = space.stored(model.orderBy(F.col("n").desc(), "word").limit(shared_words), "common-words")
    common = first.toArrow().sort_by("word")
    space.drop(first)
    count, log_all = len(common), float(np.log10(totals["tokens"] + 0.5 * (totals["words"] + 1)))
    table = np.outer(common.column("root").to_numpy(), totals["backoff"])
    lists = common.column("contexts").combine_chunks()
    table[np.repeat(np.arange(count), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] += common.column("own").combine_chunks().flatten().to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(
        (common.column("word").to_numpy(), np.log10(common.column("n").to_numpy() + 0.5) - log_all,
         (np.log10(table) + common.column("leaves").to_numpy()[:, None]).astype(np.float32), often.column("pair").to_numpy(), often.column("gain").to_numpy())
    )
    lists = [f"{kind}{part}" for part in range(PARTS) for kind in ("pairs", "words")]
    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", *lists]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, base, logs, seen, gain = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for lo, texts in _texts(batch.column(2)):
                text, word, before = tokens(texts, contexts)
                context, pair, part = before & (contexts - 1), pair_keys(before, word), word >> _PART_BITS & (PARTS - 1)
                spot, often = _places(seen, pair)
                at, known = _places(words, word)
                add = lambda x, which: np.bincount(text[which], x, len(texts))
                ends = lambda which: pa.array(np.r_[0, np.cumsum(np.bincount(text[which], minlength=len(texts)))].astype(np.int32))
                others = []
                for i in range(PARTS):
                    pairs, rare = np.flatnonzero(~often & (part == i)), np.flatnonzero(~known & (part == i))
                    places = pa.StructArray.from_arrays([pa.array(word[rare]), pa.array(context[rare].astype(np.int32))], ["word", "context"])
                    others += [pa.ListArray.from_arrays(ends(pairs), pa.array(pair[pairs])), pa.ListArray.from_arrays(ends(rare), places)]
                mine = batch.slice(lo, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), mine.column(0), mine.column(1), pa.array(np.bincount(text, minlength=len(texts))),
                     pa.array(add(None, known).astype(np.int64)), pa.array(add(base[at[known]], known)),
                     pa.array(add(gain[spot[often]], often) + add(logs[at[known], context[known]], known)), *others], names)
                row += len(texts)

    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double, " + ", ".join(
        f"{name} array<{'long' if name.startswith('pairs') else 'struct<word:long,context:int>'}>" for name in lists
    )
    texts = space.stored(docs.select("doc_id", held.alias("held_out"), "text").mapInArrow(run, schema), "text-parts")
    place = F.array_position("contexts", F.col("context"))
    own = F.when(place > 0, F.get("own", (place - 1).cast("int"))).otherwise(0.0)
    backoff = _by_context(totals["backoff"])

    def rest_of(part: int) -> DataFrame:
        """What the words and pairs that were not broadcast add to each text."""
        known = model.filter(_part() == part).hint("shuffle_hash")
        words = texts.select("row", F.inline(f"words{part}")).join(known, "word", "left").select(
            "row", F.when(F.col("n") > 0, 1).otherwise(0).cast("long").alias("n_known"), (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - log_all).alias("base_score"),
            (F.log10(F.coalesce(own, F.lit(0.0)) + backoff * F.coalesce("root", F.lit(float(totals["unseen"])))) + F.coalesce("leaves", F.lit(0.0))).alias("score"),
        )
        seen = gains.filter(F.col("part") == part).select("pair", "gain").hint("shuffle_hash")
        pairs = texts.select("row", F.explode(f"pairs{part}").alias("pair")).join(seen, "pair").select("row", F.col("gain").cast("double").alias("score"))
        return words.unionByName(pairs, allowMissingColumns=True).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_known", "base_score", "score")])

    rest = space.stored_parts(map(rest_of, range(PARTS)), "rare-scores")
    whole = texts.drop(*lists).unionByName(rest.drop("part"), allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    )
    scores = space.stored(
        whole.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(totals["tokens"])).cast("long").alias("train_tokens"), "base_score", "score"), "text-scores"
    )
    space.drop(texts, rest, model, gains)
    return scores
