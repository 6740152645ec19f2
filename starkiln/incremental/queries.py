"""Incremental load queries: store a folder's extracts, apply its follow-up batch and read the result.

The ``merge_`` queries apply the batch twice to simulate a retry; the merges must be idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.measures import total
from starkiln.functions.text import first_matching_label
from starkiln.incremental import customers, keys, products, sales
from starkiln.plans import gold
from starkiln.plans.derived import DerivedWarehouse
from starkiln.plans.silver import clean_customers, build_silver_table
from starkiln.session import run_concurrently
from starkiln.sources.extracts import LOAD_TIME, NEXT_LOAD_TIME, read_extract
from starkiln.sources.scratch import stage
from starkiln.sources.warehouse import Warehouse


def customer_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes between two full customer extracts, after cleaning."""
    old_df = read_extract(spark, folder, "crm_customer_info")
    new_df = read_extract(spark, folder, "crm_customer_next")
    return customers.diff_snapshots(clean_customers(old_df), clean_customers(new_df))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a version history with validity ranges from historical customer records."""
    return customers.build_version_history(
        read_extract(spark, folder, "crm_customer_info")
    )


def merge_silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the next extract into silver customers and return the result."""
    warehouse = Warehouse.scratch(spark)
    table = customers.customer_table(warehouse)
    table.replace(
        build_silver_table(
            "silver_customers",
            read_extract(spark, folder, "crm_customer_info"),
            LOAD_TIME,
        )
    )
    for _ in range(2):
        customers.merge_customers(
            warehouse, read_extract(spark, folder, "crm_customer_next"), NEXT_LOAD_TIME
        )
    return table.read()


def merge_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new, corrected and backdated versions into the product history and return the result."""
    warehouse = Warehouse.scratch(spark)
    table = products.history_table(warehouse)
    table.replace(
        products.build_history_rows(read_extract(spark, folder, "crm_product_info"))
    )
    for _ in range(2):
        products.merge_versions(
            warehouse,
            read_extract(spark, folder, "crm_product_changes"),
            "crm_product_changes",
        )
    return table.read().drop("raw")


def merge_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new, late-arriving and corrected orders into silver sales and return the result."""
    warehouse = DerivedWarehouse(spark, folder).store_silver("silver_sales")
    for _ in range(2):
        sales.merge_orders(
            warehouse, read_extract(spark, folder, "crm_sales_changes"), NEXT_LOAD_TIME
        )
    return sales.sales_table(warehouse).read()


def refresh_monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly product mart after merging late-arriving and corrected orders, flagging changed rows."""
    warehouse = DerivedWarehouse(spark, folder).store_silver("silver_sales")
    sales.refresh_mart(warehouse)
    sales.merge_orders(
        warehouse, read_extract(spark, folder, "crm_sales_changes"), NEXT_LOAD_TIME
    )
    sales.refresh_mart(warehouse)
    is_changed = F.col("sales_version") == sales.sales_table(warehouse).version().number
    return (
        sales.mart_table(warehouse)
        .read()
        .withColumn("changed", is_changed)
        .drop("sales_version")
    )


def refresh_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after merging late-arriving and corrected orders, rewriting only the affected months."""
    warehouse = DerivedWarehouse(spark, folder).store_silver("silver_sales")
    DerivedWarehouse(spark, folder).store_dimensions(warehouse)
    sales.refresh_fact(warehouse)
    sales.merge_orders(
        warehouse, read_extract(spark, folder, "crm_sales_changes"), NEXT_LOAD_TIME
    )
    sales.refresh_fact(warehouse)
    return sales.fact_table(warehouse).read()


def stable_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's stable surrogate key after the next extract, and the key a full rebuild would assign."""
    warehouse = Warehouse.scratch(spark)
    extract = read_extract(spark, folder, "crm_customer_next")
    current_df, *erp_dfs = DerivedWarehouse(spark, folder).customer_sources()

    def assign_stable_keys() -> DataFrame:
        keys.initialize_key_map(
            warehouse, gold.dim_customers(gold.customer_master(current_df, *erp_dfs))
        )
        initial_max_key = keys.key_map_table(warehouse).version().notes["last_key"]
        for _ in range(2):
            keys.extend_key_map(warehouse, extract)
        return (
            keys.key_map_table(warehouse)
            .read()
            .withColumn("is_new", F.col("customer_key") > initial_max_key)
        )

    def rebuild_keys() -> DataFrame:
        dim_df = gold.dim_customers(
            gold.customer_master(clean_customers(extract), *erp_dfs)
        )
        return keys.get_min_customer_keys(dim_df).withColumnRenamed(
            "customer_key", "rebuilt_key"
        )

    stable_df, rebuilt_df = run_concurrently(spark, assign_stable_keys, rebuild_keys)
    status = first_matching_label(
        {
            "new": F.col("is_new"),
            "retired": F.col("rebuilt_key").isNull(),
            "kept": F.lit(True),
        }
    )
    return stable_df.join(rebuilt_df, "customer_id", "left").select(
        "customer_id", "customer_key", status.alias("status"), "rebuilt_key"
    )


def late_arriving_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder dimension rows and sales for buyers missing from the CRM, backfilled from the next extract."""
    warehouse = Warehouse.scratch(spark)
    derived = DerivedWarehouse(spark, folder)
    customer_sales_df = stage(
        derived.sales()
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(F.count("*").alias("n_lines"), total("sls_sales").alias("sales_amount"))
    )
    keys.add_placeholders(
        warehouse, customer_sales_df, derived.silver("silver_customers")
    )
    keys.resolve_placeholders(
        warehouse, clean_customers(read_extract(spark, folder, "crm_customer_next"))
    )
    return (
        keys.placeholder_table(warehouse).read().join(customer_sales_df, "customer_id")
    )


def fact_sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order line's cost from the product version as of its order date instead of the current version."""
    derived = DerivedWarehouse(spark, folder)
    return products.cost_as_of(derived.sales(), derived.silver("silver_products"))
