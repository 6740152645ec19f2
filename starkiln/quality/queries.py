"""Data quality checks and reports as queries over a folder of extracts.

The seven checks that accept a ``warehouse`` run against its stored silver tables. If none is given, they first load
the table they need into a scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from starkiln.jobs.silver import check_tables
from starkiln.operators import profiling
from starkiln.operators.shaping import union_all
from starkiln.plans.derived import DerivedWarehouse
from starkiln.quality import integrity, master_data, sales
from starkiln.quality.suite import get_checks_by_name
from starkiln.schemas import TEXT_KEYS
from starkiln.sources.extracts import read_bronze, read_extract
from starkiln.sources.warehouse import Warehouse


def check_sales_row_parity(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that cleaning neither drops nor adds order lines."""
    return _run_single_check(spark, folder, warehouse, "sales_row_parity")


def check_location_row_parity(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that cleaning neither drops nor adds location rows."""
    return _run_single_check(spark, folder, warehouse, "location_row_parity")


def check_customer_id_not_null(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that every silver customer has an id."""
    return _run_single_check(spark, folder, warehouse, "customer_id_not_null")


def check_order_number_not_null(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that every silver order line has an order number."""
    return _run_single_check(spark, folder, warehouse, "order_number_not_null")


def check_marital_domain(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that silver contains only accepted marital status values."""
    return _run_single_check(spark, folder, warehouse, "marital_domain")


def check_gender_domain(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that silver contains only accepted gender values."""
    return _run_single_check(spark, folder, warehouse, "gender_domain")


def check_sales_reconciliation(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that cleaning preserves the sales total."""
    return _run_single_check(spark, folder, warehouse, "sales_reconciliation")


def check_customer_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers that fan out in the ERP joins."""
    return integrity.find_customer_fanout(
        *DerivedWarehouse(spark, folder).customer_sources()
    )


def check_current_product_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find product numbers that have more than one current row after the category join."""
    return integrity.repeated_product_numbers(
        DerivedWarehouse(spark, folder).product_catalog()
    )


def check_fact_orphans(
    spark: SparkSession, folder: str, dimension: str = "products"
) -> DataFrame:
    """Find fact rows with no match in ``dimension``, either "products" or "customers"."""
    return integrity.find_sales_orphans(
        *DerivedWarehouse(spark, folder).star_parts(), of=dimension
    )


def gender_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each combination of CRM and ERP gender with the resolved gender."""
    derived = DerivedWarehouse(spark, folder)
    return master_data.profile_gender_sources(
        derived.silver("silver_customers"), derived.silver("silver_demographics")
    )


def missing_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer, product and category foreign keys with no match in the referenced table."""
    table_names = (
        "silver_sales",
        "silver_customers",
        "silver_products",
        "silver_categories",
    )
    return integrity.find_missing_references(
        *map(DerivedWarehouse(spark, folder).silver, table_names)
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in the master data feeds and whether their rows conflict, after cleaning ERP numbers."""
    bronze = read_bronze(spark, folder)
    derived = DerivedWarehouse(spark, folder)
    feeds_with_keys = {
        "crm_customer_info": (bronze["crm_customer_info"], "cst_id"),
        "crm_product_info": (bronze["crm_product_info"], "prd_id"),
        "erp_customer_location": (derived.silver("silver_locations"), "cid"),
        "erp_customer_data": (derived.silver("silver_demographics"), "cid"),
        "erp_product_categories": (bronze["erp_product_categories"], "id"),
    }
    return union_all(
        integrity.find_conflicting_keys(feed, df, key)
        for feed, (df, key) in feeds_with_keys.items()
    )


def crm_erp_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer numbers that are missing from the CRM or from either ERP feed."""
    return integrity.find_unmatched_customer_numbers(
        *DerivedWarehouse(spark, folder).customer_sources()
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly sales totals across bronze, silver and gold, breaking down the differences by cause."""
    fanout_dfs = check_customer_fanout(spark, folder), check_current_product_unique(
        spark, folder
    )
    return sales.reconcile_layers(
        read_extract(spark, folder, "crm_sales_details"), *fanout_dfs
    )


def sales_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the order lines that are still invalid after cleaning, and return the quarantine table."""
    quarantine = Warehouse.scratch(spark).table("quarantine", "sales_rule_violations")
    quarantine.replace(
        sales.find_rule_violations(DerivedWarehouse(spark, folder).sales())
    )
    return quarantine.read()


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order lines and the excess revenue they add."""
    return sales.find_duplicate_lines(read_extract(spark, folder, "crm_sales_details"))


def price_outliers(spark: SparkSession, folder: str, factor: float = 3) -> DataFrame:
    """Find order lines whose unit price is an outlier relative to the product's median."""
    return sales.find_price_outliers(DerivedWarehouse(spark, folder).sales(), factor)


def product_history_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find inverted date ranges, overlaps and gaps in the product feed, and retired products treated as current."""
    return master_data.find_history_issues(
        read_extract(spark, folder, "crm_product_info")
    )


def dropped_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw customer records dropped by the silver load, with the reason for each."""
    return master_data.find_discarded_records(
        read_extract(spark, folder, "crm_customer_info")
    )


def code_mapping_profile(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw value of the coded columns with its label, to reveal unmapped codes that default to n/a."""
    return master_data.profile_code_mappings(read_bronze(spark, folder))


def key_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed's key formats, to catch a new prefix or separator before it causes join mismatches."""
    key_dfs = {
        feed: df.select(*TEXT_KEYS[feed])
        for feed, df in read_bronze(spark, folder).items()
    }
    return profiling.count_format_patterns(key_dfs).withColumnRenamed(
        "shape", "key_format"
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values, range and length for every column of the raw feeds."""
    return profiling.profile_columns(read_bronze(spark, folder))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a low-cost approximate distinct count for every column of the raw feeds."""
    return profiling.estimate_cardinalities(read_bronze(spark, folder))


def _run_single_check(
    spark: SparkSession, folder: str, warehouse: Warehouse | None, name: str
) -> DataFrame:
    (check,) = get_checks_by_name([name])
    warehouse = warehouse or DerivedWarehouse(spark, folder).store_silver(
        check.actual.table
    )
    return check_tables(warehouse, read_bronze(spark, folder), only=[name]).drop(
        "check_no", "reached"
    )
