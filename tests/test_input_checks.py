"""The profile of the ledger inputs on hand-written rows."""

from __future__ import annotations

from decimal import Decimal

from tests.tables import write
from tidemark.plans.ledger import ledger_input_checks


def test_counts_of_every_check(spark, scratch):
    line = {"doc_id": 1, "line_seq": 2, "account": 5, "amount": Decimal("1.00")}
    # The second and third differ only in which column holds the 7.
    odd = [{"doc_id": 1, "line_seq": 7}, {"doc_id": 1, "account": 7}, {"doc_id": None, "account": 5}, {"doc_id": 3, "account": 5}]
    write(spark, scratch, "project_dists", [line, line, line, *odd, odd[3]])
    write(spark, scratch, "project_docs", [{"doc_id": 1}, {"doc_id": 1}, {"doc_id": None, "debit_account": 4}])
    write(spark, scratch, "asset_dists", [])
    found = {(r.table_name, r.check_name): r.n_rows for r in ledger_input_checks(spark, scratch).collect()}
    assert found == {
        ("project_dists", "null_doc_id"): 1, ("project_dists", "null_account"): 1, ("project_dists", "null_amount"): 5,
        ("project_dists", "repeated_row"): 3, ("project_dists", "missing_header"): 2,
        ("project_docs", "repeated_row"): 1, ("project_docs", "null_debit_account"): 2,
        ("asset_dists", "repeated_row"): 0, ("asset_dists", "null_account"): 0,
    }
