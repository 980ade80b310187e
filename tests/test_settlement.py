"""Settling made-up debits and credits, against a queue that pays cent by cent."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from tests.tables import make
from tidemark.operators.settlement import settle


def queued(lines):
    out, accounts = Counter(), {r["account"] for r in lines} - {None}
    for account in accounts:
        own = [r for r in lines if r["account"] == account and r["amount"]]
        own.sort(key=lambda r: (r["doc_date"], r["doc_id"] is not None, r["doc_id"] or 0, r["line_seq"], r["amount"]))
        debits, credits = ([[(r["doc_id"], r["line_seq"], r["doc_date"]), abs(r["amount"])] for r in own if (r["amount"] > 0) == side] for side in (True, False))
        while debits or credits:
            paid = min(side[0][1] for side in (debits, credits) if side)
            row = [account]
            for side in (debits, credits):
                row += side[0][0] if side else (None, None, None)
                if side:
                    side[0][1] -= paid
            out[(*row, paid)] += 1
            for side in (debits, credits):
                if side and not side[0][1]:
                    side.pop(0)
    return out


def test_settlement_equals_a_queue(spark):
    rng = random.Random(4)
    amounts = [Decimal(a) / 100 for a in (-1000, -500, -333, -1, 0, 1, 250, 500, 999, 1000)] + [None]
    lines = [
        {"account": rng.choice([1, 1, 1, 1, 2, 3, 4, None]), "doc_id": rng.choice([None, *range(6)]), "line_seq": rng.randrange(3),
         "doc_date": dt.datetime(2024, 1, rng.randint(1, 9)), "amount": rng.choice(amounts)}
        for _ in range(700)
    ]
    # One account has debits only, one a single credit.
    lines += [{"account": 8, "doc_id": i, "line_seq": 1, "doc_date": dt.datetime(2024, 1, 1), "amount": Decimal(5)} for i in range(3)]
    lines += [{"account": 9, "doc_id": 1, "line_seq": 1, "doc_date": dt.datetime(2024, 1, 1), "amount": Decimal(-5)}]
    got = Counter(tuple(r) for r in settle(make(spark, "project_dists", lines).repartition(5)).collect())
    assert got == queued(lines)
    assert settle(make(spark, "project_dists", [])).count() == 0
