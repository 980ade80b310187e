"""The command-line runner prints or writes one query's result."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemark.__main__ import main


def test_prints_a_query(spark, data_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["login_audit_one", f"{data_dir}/sf0.001", "--show", "5"])
    assert "sid_hex" in out.getvalue()


def test_writes_a_query(spark, data_dir, tmp_path):
    target = str(tmp_path / "balances")
    main(["account_balances", f"{data_dir}/sf0.001", "--out", target])
    assert spark.read.parquet(target).count() > 0


def test_unknown_query(spark, data_dir):
    with pytest.raises(SystemExit):
        main(["no_such_query", f"{data_dir}/sf0.001"])
