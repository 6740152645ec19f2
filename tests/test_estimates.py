"""Tests that approximate results stay within their error bounds of the exact results."""

import pytest

from starkiln.quality.queries import approx_column_cardinality
from starkiln.reports.sketches import find_heavy_hitters
from starkiln.specs import build_spec_sql
from tests.support import to_multiset, get_data_dir, expected, run_duckdb_query


@pytest.fixture(params=["ordinary", "awkward"])
def folder(request, awkward_folder):
    return get_data_dir("sf0.1") if request.param == "ordinary" else awkward_folder


def assert_close(approx_df, exact_table):
    """Assert that the distinct count (last column) is within 5% or 2 of the exact value and all other columns match."""
    approx_counts = {row[:-1]: row[-1] for row in approx_df.collect()}
    exact_counts = {row[:-1]: row[-1] for row in zip(*exact_table.to_pydict().values())}
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_column_cardinality_is_within_tolerance(spark, folder):
    columns = "table_name, column_name, n_rows - n_null, n_distinct"
    exact_table = run_duckdb_query(
        folder, f"SELECT {columns} FROM ({build_spec_sql('column_profile')})"
    )
    assert_close(approx_column_cardinality(spark, folder), exact_table)


def test_finds_heavy_hitter_at_exact_threshold_among_rare_keys(spark):
    sales_df = spark.range(50_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END AS sls_cust_id",
        "if(id % 2 = 0, NULL, string(id)) AS sls_prd_key",
    )
    assert to_multiset(find_heavy_hitters(sales_df, 0.01)) == to_multiset(
        [("customer", "-1", 500, 50_000)]
    )
