"""Tests that sales rows clustered by month are written without a shuffle and unclustered rows still produce few files."""

import pytest

from starkiln.incremental import sales
from starkiln.plans.derived import DerivedWarehouse
from starkiln.session import settings
from starkiln.sources.extracts import NEXT_LOAD_TIME
from tests.support import to_multiset, feed, shuffle_meter

N_LINES, N_MONTHS = 24_000, 12


@pytest.fixture(autouse=True)
def little_room(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.files.minPartitionNum": "8",
        },
    ):
        yield


def extracts(spark, data_dir, month_expr):
    spark.range(0, N_LINES, 1, 8).selectExpr(
        "md5(string(id)) AS sls_ord_num",
        "'P' AS sls_prd_key",
        "id % 3 AS sls_cust_id",
        f"int(20240101 + 100 * ({month_expr})) AS sls_order_dt",
    ).write.parquet(f"{data_dir}/crm_sales_details.parquet")
    return DerivedWarehouse(spark, str(data_dir))


def test_clustered_rows_load_into_fact_table_without_full_shuffle(spark, tmp_path):
    derived = extracts(spark, tmp_path, f"id * {N_MONTHS} DIV {N_LINES}")
    moved_order_number = (
        derived.sales().filter("month(sls_order_dt) = 1").first().sls_ord_num
    )
    updates_df = feed(
        spark,
        "crm_sales_changes",
        [(moved_order_number, "P", 1, 20240201, 0, 0, 5, 1, 5)],
    )
    dimensions = {
        "dim_customers": spark.range(0, 3, 1, 1).selectExpr(
            "id + 1 AS customer_key", "id AS customer_id"
        ),
        "dim_products": spark.range(0, 1, 1, 1).selectExpr(
            "id + 9 AS product_key", "'P' AS product_number"
        ),
    }
    with shuffle_meter(spark) as count_shuffled_rows:
        warehouse = derived.store_silver("silver_sales")
        warehouse.store("gold", dimensions)
        sales.refresh_fact(warehouse)
        sales.merge_orders(warehouse, updates_df, NEXT_LOAD_TIME)
        sales.refresh_fact(warehouse)
    fact_df = sales.fact_table(warehouse).read()
    expected_counts = {(month + 1, 9): 2000 for month in range(N_MONTHS)} | {
        (1, 9): 1999,
        (2, 9): 2001,
    }
    assert (
        to_multiset(fact_df.selectExpr("month(order_date)", "product_key"))
        == expected_counts
    )
    assert 0 < count_shuffled_rows() < N_LINES / 20


def test_unclustered_rows_are_written_to_one_file_per_month(spark, tmp_path):
    stored_df = sales.sales_table(
        extracts(spark, tmp_path, f"id % {N_MONTHS}").store_silver("silver_sales")
    ).read()
    assert stored_df.count() == N_LINES and len(stored_df.inputFiles()) == N_MONTHS
