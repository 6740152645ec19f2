"""Regression tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starkiln.catalog import QUERIES
from starkiln.operators.sizing import ROWS_PER_KEY_SETTING
from starkiln.plans import gold, views
from starkiln.plans.derived import DerivedWarehouse
from starkiln.quality.sales import find_rule_violations
from starkiln.session import settings
from tests.support import get_data_dir, get_max_partition_share, write_extracts


@pytest.fixture
def derived(spark):
    return DerivedWarehouse(spark, get_data_dir("sf0.001"))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame the test writes as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_sales_scan_columns(df):
    """Return the comma-separated columns of each Parquet scan that reads only sales columns."""
    return re.findall(
        r"FileScan parquet \[((?:sls_\w+,?)+)\]",
        re.sub(r"#\w+", "", get_physical_plan(df)),
    )


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.mark.parametrize(
    ("table", "count"),
    [
        ("silver_customers", 1),
        ("silver_products", 1),
        ("silver_sales", 0),
        ("silver_locations", 0),
        ("silver_demographics", 0),
        ("silver_categories", 0),
    ],
)
def test_cleaning_shuffles_only_to_compare_versions(derived, table, count):
    assert count_shuffles(derived.silver(table)) == count


def test_customer_deduplication_uses_predicate_pushdown_and_partial_aggregation(
    derived,
):
    pre_shuffle_plan = get_physical_plan(derived.silver("silver_customers")).partition(
        "Exchange "
    )[2]
    assert (
        "partial_max" in pre_shuffle_plan
        and "PushedFilters: [IsNotNull(cst_id)]" in pre_shuffle_plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_master",
        "join_demographics",
        "join_location",
        "gender_source_profile",
        "duplicate_customer_pairs",
    ],
)
def test_skew_detection_does_not_repeat_customer_deduplication(
    as_if_large, derived, written_plans, name
):
    final_plan = get_physical_plan(QUERIES[name](derived.spark, derived.folder))
    assert sum("partial_max" in plan for plan in (*written_plans, final_plan)) == 1


def test_only_small_dimensions_are_broadcast_and_only_skewed_keys_are_salted(
    spark, derived
):
    fact_inputs = derived.star_parts()
    assert count_shuffles(gold.fact_sales(*fact_inputs)) == 0
    for rows_per_key, is_salted in (("100000", False), ("50", True)):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "100",
                ROWS_PER_KEY_SETTING: rows_per_key,
            },
        ):
            join_keys = re.findall(
                r"SortMergeJoin \[[^\]]*",
                get_physical_plan(gold.fact_sales(*fact_inputs)),
            )
        assert ["_left_piece" in keys for keys in join_keys] == [is_salted, is_salted]


def test_aqe_handles_skew_in_both_fact_view_joins(spark, monkeypatch):
    # Simulate keys that become skewed only after the views are published.
    monkeypatch.setattr(views, "HEAVY_SHARE", 1)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxRecordsPerFile": "5000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.05",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        fact_df = QUERIES["publish_view"](spark, get_data_dir("sf0.01"))
        fact_df.toArrow()
    assert (
        len(re.findall(r"Join\(skew=true\) \[[^\]]*sls_", get_physical_plan(fact_df)))
        == 2
    )


def test_fact_view_distributes_skewed_customer_and_joins_wide_rows_once(
    spark, tmp_path
):
    order_lines = [
        (f"O{n}", f"P{n % 97}", n if n % 3 else 0, 20240101, 0, 0, 1, 1, 1)
        for n in range(3000)
    ]
    tables = {
        "crm_sales_details": order_lines,
        "crm_customer_info": [(0, *"CABSF", None)],
    }
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        fact_df = QUERIES["publish_view"](spark, write_extracts(tmp_path, tables))
        assert (
            fact_df.filter("customer_key = 1").count() == 1000
            and get_max_partition_share(fact_df) < 0.2
        )
        scans = re.findall(r"FileScan parquet (\S+)", get_physical_plan(fact_df))
    assert len(scans) <= 13
    assert [
        sum(column in scan for scan in scans)
        for column in ("sls_ord_num", "cntry", "bdate", "prd_nm")
    ] == [1] * 4


def test_reports_prune_unused_columns(spark, derived):
    assert get_sales_scan_columns(
        QUERIES["rolling_active_customers"](spark, derived.folder)
    ) == ["sls_cust_id,sls_order_dt"]


def test_columns_are_pruned_through_salted_joins(as_if_large, derived):
    assert get_sales_scan_columns(derived.star().select("country", "quantity")) == [
        "sls_prd_key,sls_cust_id,sls_quantity"
    ]


def test_validation_rules_do_not_duplicate_cleaning_expressions(derived):
    assert get_physical_plan(find_rule_violations(derived.sales())).count(
        "make_date"
    ) == get_physical_plan(derived.sales()).count("make_date")


@pytest.mark.parametrize(
    "name",
    [
        "star_join",
        "csv_bulk_load",
        "product_abc_classes",
        "daily_backlog",
        "rolling_active_customers",
        "fact_sales_as_of",
        "duplicate_customer_pairs",
        "product_pair_affinity",
        "sales_cube",
    ],
)
def test_plans_avoid_single_partitions_nested_loop_joins_and_python_udfs(
    spark, derived, written_plans, name
):
    final_plan = get_physical_plan(QUERIES[name](spark, derived.folder))
    assert (
        re.findall(
            "SinglePartition|CartesianProduct|NestedLoop|EvalPython",
            "".join([*written_plans, final_plan]),
        )
        == []
    )
