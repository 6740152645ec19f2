import pytest
from pyspark.sql import functions as F

from starkiln.catalog import QUERIES
from starkiln.operators.checks import QualityError, raise_first_failure, run_checks
from starkiln.plans.derived import DerivedWarehouse
from starkiln.plans.silver import TABLE_SPECS, build_silver_table
from starkiln.quality import queries
from starkiln.quality.suite import CHECKED_TABLES, get_silver_checks
from starkiln.sources.extracts import LOAD_TIME
from starkiln.steps.modelling import schema_conform, sorted_profile
from tests.support import to_multiset, expected, feed, write_extracts


@pytest.fixture
def sound_tables(spark):
    rows_by_feed = {
        "crm_customer_info": [(1, "C1", "A", "B", "S", "?", None)],
        "crm_sales_details": [("O1", "P1", 1, 0, 0, 0, 2**31 - 1, 1, 5)] * 2,
        "erp_customer_location": [("C1", "DE")],
    }
    bronze_tables = {
        name: feed(spark, name, rows) for name, rows in rows_by_feed.items()
    }
    return bronze_tables | {
        name: build_silver_table(name, bronze_tables[TABLE_SPECS[name].feed], LOAD_TIME)
        for name in CHECKED_TABLES
    }


def with_constant_column(column, value):
    return lambda df: df.withColumn(
        column, F.lit(value).cast(df.schema[column].dataType)
    )


@pytest.mark.parametrize(
    ("table", "damage", "failing"),
    [
        ("silver_sales", lambda df: df, []),
        ("silver_sales", lambda df: df.limit(1), [1, 7]),
        ("silver_locations", lambda df: df.union(df), [2]),
        ("silver_customers", with_constant_column("cst_id", None), [3]),
        ("silver_sales", with_constant_column("sls_ord_num", None), [4]),
        ("silver_customers", with_constant_column("cst_marital_status", "X"), [5]),
        ("silver_customers", with_constant_column("cst_gndr", "X"), [6]),
        ("silver_customers", with_constant_column("cst_gndr", None), []),
        ("silver_sales", with_constant_column("sls_sales", 1), [7]),
        ("silver_sales", with_constant_column("sls_sales", None), [7]),
    ],
)
def test_each_check_detects_its_target_violation(sound_tables, table, damage, failing):
    report = run_checks(
        sound_tables | {table: damage(sound_tables[table])}, get_silver_checks()
    )
    rows = report.collect()
    assert [row.check_no for row in rows if not row.passed] == failing
    assert [row.check_no for row in rows if row.reached] == list(
        range(1, min(failing, default=7) + 1)
    )
    if failing:
        with pytest.raises(QualityError, match=rows[failing[0] - 1].check_name):
            raise_first_failure(report)
    else:
        raise_first_failure(report)


def test_column_profile_includes_empty_tables(spark, empty_folder):
    profile = queries.column_profile(spark, empty_folder).drop(
        "table_name", "column_name"
    )
    assert to_multiset(profile) == {
        (0, 0, 0, None, None, 0, 0, None): 18,
        (0, 0, 0, None, None, None, None, None): 14,
    }


def test_schema_conform_flags_columns_exceeding_declared_width(spark, tmp_path):
    rows = [(width, "K", "é" * width, 1, "M", None, None) for width in (50, 51)]
    conformed_df = schema_conform(
        spark, write_extracts(tmp_path, {"crm_product_info": rows})
    )
    assert to_multiset(conformed_df.select("prd_id", "too_wide")) == to_multiset(
        [(50, None), (51, "prd_nm")]
    )


@pytest.mark.parametrize(
    ("check", "table", "damage"),
    [
        ("sales_row_parity", "silver_sales", {}),
        ("location_row_parity", "silver_locations", {}),
        ("customer_id_not_null", "silver_customers", {"cst_id": "bigint(NULL)"}),
        ("order_number_not_null", "silver_sales", {"sls_ord_num": "string(NULL)"}),
        ("marital_domain", "silver_customers", {"cst_marital_status": "'S'"}),
        ("gender_domain", "silver_customers", {"cst_gndr": "'F'"}),
        ("sales_reconciliation", "silver_sales", {}),
    ],
)
def test_each_check_query_detects_corruption_in_stored_silver_table(
    spark, tmp_path, check, table, damage
):
    valid_extracts = {
        "crm_sales_details": [("O1", "P1", 1, 0, 0, 0, 4, 1, 4)],
        "crm_customer_info": [(1, *"CABSF", None)],
        "erp_customer_location": [("C", "DE")],
    }
    data_dir = write_extracts(tmp_path, valid_extracts)
    warehouse = DerivedWarehouse(spark, data_dir).store_silver(table)
    assert QUERIES[f"check_{check}"](spark, data_dir, warehouse).first().passed
    silver_table = warehouse.table("silver", table)
    silver_table.append(
        silver_table.read().withColumns(
            {name: F.expr(value) for name, value in damage.items()}
        )
    )
    assert not QUERIES[f"check_{check}"](spark, data_dir, warehouse).first().passed
