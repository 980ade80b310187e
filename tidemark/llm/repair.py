"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Turns may be kept (K), given another role (R), deleted (D)
or inserted without text (I).  Each turn is one of a few symbols: its role and whether it is
sound, cut off, a duplicate or blank.  For every place of a conversation a vector holds what the
rest costs at least from each state of that pattern.

Such vectors differ from their smallest entry by little, so only a few dozen exist.  By the
method of the Four Russians, what a block of turns makes of a vector is looked up in a table over
all blocks of four symbols.  Blocks are processed from the last to the first, keeping one vector
for each; then each block is expanded backward from the vector behind it, which gives the
costs at every turn, and the edits are read off forward.  Of several cheapest edits this
finds those whose letters come first, as the costs of all ways are at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
_VISIBLE = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"
# A turn's symbol is its role (s, u, a, other) plus 4 if it is cut off; 8 must be deleted, 9 is no turn at all.
_ROLES, _MUST_GO, _NOTHING, _SYMBOLS = "sua", 8, 9, 10
# State 0: nothing yet; 1: after a system turn; 2: after a user turn; 3: after an assistant turn.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = ("u", "u", "a", "u")
_FINAL = (0, 3)
_NAMES = {"u": "user", "a": "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """What each edit costs, all above 0; a turn that stays although it is cut off adds ``cut_off``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


class EditTables:
    """Every cost vector, and what each block of turns makes of it."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        never = 100 * sum(vars(costs).values())
        self.end = self._with_inserts([0 if q in _FINAL else never for q in range(4)])
        self.vectors, known = [self.end], {self.end: 0}
        step, more = [], []
        for vector in self.vectors:
            ahead = [self.ahead(symbol, vector) for symbol in range(_SYMBOLS)]
            more.append([min(v) for v in ahead])
            for v, least in zip(ahead, more[-1]):
                v = tuple(c - least for c in v)
                if v not in known:
                    known[v] = len(self.vectors)
                    self.vectors.append(v)
            step.append([known[tuple(c - min(v) for c in v)] for v in ahead])
        step, more = np.array(step), np.array(more)
        steps, costs_of = step, more
        for _ in range(BLOCK - 1):
            # One more turn ahead of all shorter blocks; its symbol is the leading digit.
            costs_of = (costs_of[:, :, None] + more[steps]).transpose(0, 2, 1).reshape(len(step), -1)
            steps = step[steps].transpose(0, 2, 1).reshape(len(step), -1)
        self.steps, self.block_costs = steps.tolist(), costs_of.tolist()
        self.expanded = lru_cache(1 << 18)(self._expanded)

    def _with_inserts(self, vector: list[int]) -> tuple[int, ...]:
        for _ in range(3):
            vector = [min(c, self.costs.insert + vector[_AFTER[q, _WANTED[q]]]) for q, c in enumerate(vector)]
        return tuple(vector)

    def _edits(self, symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
        """(letter, cost, next state) of every edit of a turn."""
        yield "D", self.costs.delete, state
        if symbol < _MUST_GO:
            stays, role = self.costs.cut_off * (symbol >= 4), (*_ROLES, None)[symbol % 4]
            if (state, role) in _AFTER:
                yield "K", stays, _AFTER[state, role]
            yield "R", stays + self.costs.rerole, _AFTER[state, _WANTED[state]]

    def ahead(self, symbol: int, vector: tuple[int, ...]) -> tuple[int, ...]:
        """The costs ahead of a turn, given those behind it."""
        if symbol == _NOTHING:
            return vector
        return self._with_inserts([min(cost + vector[after] for _, cost, after in self._edits(symbol, q)) for q in range(4)])

    def _expanded(self, behind: int, block: bytes, state: int) -> tuple[str, int]:
        """The edits of one block from ``state`` on, and the state they lead to."""
        vectors, symbols, letters = [self.vectors[behind]], [c - 48 for c in block], []
        for symbol in reversed(symbols):
            vectors.append(self.ahead(symbol, vectors[-1]))
        for symbol in symbols:
            here, after = vectors.pop(), vectors[-1]
            while symbol != _NOTHING:
                ways = [(letter, to) for letter, cost, to in self._edits(symbol, state) if cost + after[to] == here[state]]
                inserted = _AFTER[state, _WANTED[state]]
                if self.costs.insert + here[inserted] == here[state]:
                    ways.append(("I", inserted))
                letter, state = min(ways)
                letters.append(letter)
                if letter != "I":
                    break
        return "".join(letters), state

    def cheapest(self, symbols: bytes) -> tuple[int, str]:
        """Cost and letters of the cheapest edits of a conversation, given as one digit per turn."""
        symbols += str(_NOTHING).encode() * (-len(symbols) % BLOCK)
        blocks = [symbols[i : i + BLOCK] for i in range(0, len(symbols), BLOCK)]
        cost, vector, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            code = int(block)
            cost, vector = cost + self.block_costs[vector][code], self.steps[vector][code]
        state, letters = 0, []
        for block in blocks:
            some, state = self.expanded(behind.pop(), block, state)
            letters.append(some)
        cost += self.vectors[vector][0]
        while self.end[state]:
            letters.append("I")
            state = _AFTER[state, _WANTED[state]]
        return cost, "".join(letters)


@lru_cache(4)
def edit_tables(costs: EditCosts) -> EditTables:
    return EditTables(costs)


def _plain(turns: DataFrame) -> DataFrame:
    """The columns that count, with a space for a NULL role or text, and ``digest``, which tells role and text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text)
    return rows.withColumn("digest", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def judge_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``.  Returns one row per ``conv_id``: ``gaps``
    (numbers missing between its first and last turn), turns that are ``blank``, else ``duplicate``
    (role and text were seen earlier), else ``truncated`` (no full stop, exclamation or question mark at the
    end), ``illegal`` neighbours, the ``cost`` of the repair and ``audit``, its edits in order.

    NULL turns come first, and a NULL role or text counts as one space.  Turns of one number are ordered by
    role and a digest of the text.  A NULL conv_id is a conversation like others.  A conversation of any length is read as
    a stream of short rows; a task holds a few bytes for each of its turns, as its audit does.
    """
    role = F.expr("CASE left(role, 1) WHEN 's' THEN 0 WHEN 'u' THEN 1 WHEN 'a' THEN 2 ELSE 3 END")
    fault = F.when(~F.col("text").rlike(_VISIBLE), 3).when(F.col("text").rlike(_ENDED), 0).otherwise(1)
    slim = _plain(turns).select("conv_id", "turn", "role", "digest", (role + 4 * fault).alias("symbol")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    symbol = F.when(again & (F.col("symbol") < 12), 8 + F.col("symbol") % 4).otherwise(F.col("symbol")).cast("int")
    ordered = slim.withColumn("symbol", symbol).sortWithinPartitions("conv_id", *_order()).select("conv_id", "turn", "symbol")
    # Of 16 symbols, role + 4 * (sound, truncated, duplicate, blank), the last 8 must go.
    roles, faults = bytes(b"suax"[i % 4] for i in range(16)), bytes(48 + i // 4 for i in range(16))
    digits = bytes(48 + min(i, _MUST_GO) for i in range(16))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = edit_tables(costs)
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist()))
        found = []
        for conv_id, own in groupby(rows, itemgetter(0)):
            symbols, first, last, distinct = bytearray(), None, None, 0
            for _, turn, symbol in own:
                symbols.append(symbol)
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            who, what = symbols.translate(roles.ljust(256)), symbols.translate(faults.ljust(256))
            legal = sum(who.count(pair) for pair in (b"su", b"ua", b"au"))
            gaps = last - first + 1 - distinct if distinct else 0
            found.append((conv_id, gaps, *map(what.count, (b"3", b"2", b"1")), len(who) - 1 - legal, *tables.cheapest(bytes(symbols.translate(digits.ljust(256))))))
            if len(found) == 5000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), types)), names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), types)), names)

    id_type = turns.schema["conv_id"].dataType
    types = [pa.string() if id_type.simpleString() == "string" else pa.int64(), *[pa.int64()] * 6, pa.string()]
    whole = ordered if id_type.simpleString() == "string" else ordered.withColumn("conv_id", F.col("conv_id").cast("long"))
    out = whole.mapInArrow(run, f"conv_id {'string' if id_type.simpleString() == 'string' else 'long'}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return out.withColumn("conv_id", F.col("conv_id").cast(id_type))


def repaired_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``place`` from 0, ``role``, ``text``) of all conversations after their repair.

    ``judged`` is what ``judge_conversations`` returned for the same ``turns``.  Each conversation's audit
    travels ahead of its turns, which are edited as they stream past.  Conversations stay
    whole and in order within a task's output.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    audits = judged.select("conv_id", F.lit(0).alias("kind"), F.col("audit").alias("text"))
    rows = _plain(turns).withColumn("kind", F.lit(1)).unionByName(audits, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_order()).select("conv_id", "kind", "role", "text")
    names = ["conv_id", "place", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state, current = "", 0, 0, 0, None
        for batch in batches:
            out = []

            def put(role: str, text: str) -> None:
                nonlocal place, state
                out.append((current, place, role, text))
                place, state = place + 1, _AFTER[state, role[0]]

            def put_inserted() -> None:
                nonlocal at
                while at < len(audit) and audit[at] == "I":
                    put(_NAMES[_WANTED[state]], "")
                    at += 1

            for conv_id, kind, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if kind == 0:
                    audit, at, place, state, current = text, 0, 0, 0, conv_id
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        put(role if edit == "K" else _NAMES[_WANTED[state]], text)
                put_inserted()
            ids, *others = zip(*out) if out else ((), (), (), ())
            types = (batch.column(0).type, pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip((ids, *others), types)], names)

    return ordered.mapInArrow(run, f"conv_id {id_type}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation, as ``repaired_turns`` returns them.

    A conversation without turns has no row.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if place == 0:
                    if digest:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    digest, current = hashlib.sha256(), conv_id
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(0).type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {id_type}, sha256 string")
