"""Individual table-level transformations, each applied to the same table as in the full load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln import schemas
from starkiln.operators import shaping, versions
from starkiln.operators.checks import get_sorted_combinations
from starkiln.operators.profiling import profile_tables
from starkiln.plans import gold, silver
from starkiln.plans.derived import DerivedWarehouse
from starkiln.sources.extracts import LOAD_TIME, read_bronze, read_extract


def schema_conform(
    spark: SparkSession, folder: str, feed: str = "crm_product_info"
) -> DataFrame:
    """Conform a feed to its schema. ``too_wide`` names each row's first string column that exceeds its max length."""
    schema = schemas.BRONZE[feed]
    conformed_df = shaping.conform_to_schema(
        spark.read.parquet(f"{folder}/{feed}.parquet"), schema
    )
    return conformed_df.withColumn("too_wide", shaping.first_oversized_column(schema))


def audit_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by silver table and load timestamp. All tables share the same timestamp."""
    bronze_tables = read_bronze(spark, folder)
    silver_df = shaping.union_all(
        silver.build_silver_table(name, bronze_tables[spec.feed], LOAD_TIME).withColumn(
            "table_name", F.lit(name)
        )
        for name, spec in silver.TABLE_SPECS.items()
    )
    return silver_df.groupBy("table_name", schemas.LOAD_TIMESTAMP_COLUMN).agg(
        F.count("*").alias("n_rows")
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw customer records with a non-null ID."""
    return shaping.drop_null_keys(
        read_extract(spark, folder, "crm_customer_info"), "cst_id"
    )


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest raw record for each customer, before cleaning."""
    return silver.get_latest_customer_records(
        read_extract(spark, folder, "crm_customer_info")
    )


def validity_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Add a ``valid_to`` date to each raw product version, derived from the next version's start date."""
    raw_df = read_extract(spark, folder, "crm_product_info")
    return versions.add_validity_ranges(
        raw_df,
        silver.product_business_key(),
        "prd_start_dt",
        silver.PRODUCT_TIEBREAKERS,
        "valid_to",
    )


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver product versions that have not been superseded."""
    return versions.filter_current_versions(
        DerivedWarehouse(spark, folder).silver("silver_products"), "prd_end_dt"
    )


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Project the silver order lines to the fact table's column names, before surrogate key lookups."""
    sales_df = DerivedWarehouse(spark, folder).sales()
    column_mapping = {
        name: source
        for name, source in gold.FACT_COLUMNS.items()
        if source in sales_df.columns
    }
    return shaping.project_rename(sales_df, column_mapping)


def join_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the silver customers with birth date and gender from the ERP."""
    return DerivedWarehouse(spark, folder).customers_with("silver_demographics")


def join_location(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the silver customers with country from the ERP (null for unmatched customers)."""
    return DerivedWarehouse(spark, folder).customers_with("silver_locations")


def join_category(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich all silver product versions with their category labels."""
    warehouse = DerivedWarehouse(spark, folder)
    return gold.join_category(
        warehouse.silver("silver_products"), warehouse.silver("silver_categories")
    )


def resolve_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CRM, ERP and resolved gender for each customer."""
    joined_df = join_demographics(spark, folder)
    return joined_df.selectExpr(
        "cst_id", "cst_gndr", "gen", f"{gold.RESOLVED_GENDER} AS new_gen"
    )


def customer_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping from customer surrogate key to customer ID."""
    return (
        DerivedWarehouse(spark, folder)
        .dim_customers()
        .select("customer_key", "customer_id")
    )


def product_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping from product surrogate key to product number."""
    return (
        DerivedWarehouse(spark, folder)
        .dim_products()
        .select("product_key", "product_number")
    )


def lookup_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Add the customer surrogate key to each silver order line."""
    keys_df = customer_surrogate_key(spark, folder)
    return gold.join_customers(DerivedWarehouse(spark, folder).sales(), keys_df).drop(
        "customer_id"
    )


def lookup_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Add the surrogate key of the current product version to each silver order line."""
    keys_df = product_surrogate_key(spark, folder)
    return gold.join_products(DerivedWarehouse(spark, folder).sales(), keys_df).drop(
        "product_number"
    )


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each bronze and silver table."""
    silver_tables = {
        name: DerivedWarehouse(spark, folder).silver(name)
        for name in silver.TABLE_SPECS
    }
    return profile_tables(read_bronze(spark, folder) | silver_tables).select(
        "table_name", "n_rows"
    )


def measure_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total sales amount and quantity before and after cleaning."""
    raw_df = read_extract(spark, folder, "crm_sales_details")
    cleaned_df = silver.clean_sales(raw_df.withColumn("raw_sales", F.col("sls_sales")))
    totals = [
        {
            "layer": F.lit(layer),
            "sales_amount": F.sum(amount_col),
            "quantity": F.sum("sls_quantity"),
        }
        for layer, amount_col in (("bronze", "raw_sales"), ("silver", "sls_sales"))
    ]
    return cleaned_df.select(shaping.explode_rows(*totals))


def distinct_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct category, subcategory and product line combinations of current products."""
    return (
        DerivedWarehouse(spark, folder)
        .product_catalog()
        .select("category", "subcategory", "product_line")
        .distinct()
    )


def sorted_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct customer country and gender combinations, sorted ascending with nulls first."""
    return get_sorted_combinations(
        DerivedWarehouse(spark, folder).customer_master(), "country", "new_gen"
    )
