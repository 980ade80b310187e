"""Snapshot views and remote-table argument checks."""

from __future__ import annotations

import pytest

from tidemark.sources.catalog import register_views
from tidemark.sources.jdbc import read_remote_table


def test_views_answer_sql(spark, data_dir):
    names = register_views(spark, f"{data_dir}/sf0.001", ["road_names", "civic_addresses"])
    assert names == ["road_names", "civic_addresses"]
    n = spark.sql("SELECT count(*) AS n FROM civic_addresses c JOIN road_names r ON c.road_id = r.row_id").first().n
    assert n >= 0


def test_partitioned_remote_read_needs_bounds(spark):
    # The URL is made up for the test; the check fails before any connection.
    with pytest.raises(ValueError):
        read_remote_table(spark, "jdbc:example://db/erp", "roads", partition_column="row_id")
