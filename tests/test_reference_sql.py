"""Every query with a reference SQL file returns exactly the rows of that SQL,
run by DuckDB over the same snapshot tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_over, spark_rows, sql_rows
from tidemark.plans import access, directory, groups, jobs, ledger, linkage
from tidemark.plans import sql as reference_sql

MODULES = [ledger, linkage, directory, groups, access, jobs]


def query_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, data_dir, table_set, name, tmp_path):
    root = f"{data_dir}/{table_set}"
    fn = query_function(name)
    kwargs = {"out_dir": str(tmp_path / name)} if "out_dir" in fn.__code__.co_varnames else {}
    got = spark_rows(fn(spark, root, **kwargs))
    want = sql_rows(duckdb_over(root), reference_sql.load(name))
    assert got == want, diff(got, want)
