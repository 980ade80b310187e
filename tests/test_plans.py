"""Physical plans stay in the JVM and never pair rows blindly."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemark.plans import access, directory, groups, ledger, linkage


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


QUERIES = [
    ledger.remap_dist_lines,
    ledger.project_cost_totals,
    linkage.backfill_parcel_address_ids,
    directory.position_roster,
    access.reconcile_users,
    groups.group_membership_edges,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_udf_and_no_cartesian_product(spark, data_dir, query):
    text = plan_text(query(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_header_rekey_adds_no_shuffle_of_the_headers(spark, data_dir):
    text = plan_text(ledger.remap_doc_headers(spark, f"{data_dir}/sf0.001"))
    physical = text.split("\n\n")[0]
    assert physical.count("BroadcastHashJoin") == 3


def test_scans_read_only_needed_columns(spark, data_dir):
    df = ledger.find_merge_collisions(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<doc_id:bigint,account:int>" in text


def test_input_checks_shuffle_no_whole_lines(spark, data_dir):
    text = plan_text(ledger.ledger_input_checks(spark, f"{data_dir}/sf0.001"))
    keys = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert keys and not any("memo" in k or "amount" in k for k in keys)


@pytest.mark.parametrize("query", [ledger.find_merge_collisions, ledger.merge_dist_lines], ids=lambda q: q.__name__)
def test_merge_groups_are_pre_aggregated_before_the_shuffle(spark, data_dir, query):
    text = plan_text(query(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in text
    assert text.split("\n\n")[0].count("Exchange") >= 1
