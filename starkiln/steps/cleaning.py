"""Individual cleaning rules, each applied to a full feed and returning raw and cleaned values side by side."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.plans import silver
from starkiln.sources.extracts import LOAD_TIME, read_extract


def trim_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing spaces from customer names."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_customers", "cst_id", "cst_firstname", "cst_lastname"
    )


def decode_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer record's marital status code to its label."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_customers", "cst_id", "cst_marital_status"
    )


def decode_crm_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Map each CRM gender code to its label. The CRM uses only single-letter codes."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_customers", "cst_id", "cst_gndr"
    )


def decode_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Map each product version's product line code to its label."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_products", "prd_id", "prd_line"
    )


def extract_category_id(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the category ID from each product key."""
    products_df = _clean_with_raw(spark, folder, "silver_products")
    return products_df.selectExpr("prd_id", "raw.prd_key AS raw_prd_key", "cat_id")


def extract_product_number(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the product number from each product key."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_products", "prd_id", "prd_key"
    )


def default_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null product costs with 0."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_products", "prd_id", "prd_cost"
    )


def timestamp_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each product version's start timestamp to a date."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_products", "prd_id", "prd_start_dt"
    )


def parse_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each order line's three yyyyMMdd integers as dates."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_sales", "sls_ord_num", *silver.SALES_DATES
    )


def repair_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Derive missing order line amounts from quantity and price."""
    return _select_repaired_column(spark, folder, "sls_sales")


def repair_price(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute missing or non-positive order line prices from amount and quantity."""
    return _select_repaired_column(spark, folder, "sls_price")


def strip_id_separators(spark: SparkSession, folder: str) -> DataFrame:
    """Remove hyphens from customer numbers in the location feed."""
    return _compare_raw_and_cleaned(spark, folder, "silver_locations", "cntry", "cid")


def normalize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Expand country codes in the location feed to full names."""
    return _compare_raw_and_cleaned(spark, folder, "silver_locations", "cid", "cntry")


def strip_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the prefix from customer numbers in the demographics feed."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_demographics", "bdate", "cid"
    )


def null_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Set birth dates in the demographics feed to null if they are after the load date."""
    return _compare_raw_and_cleaned(
        spark, folder, "silver_demographics", "cid", "bdate"
    )


def decode_erp_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Map each ERP gender value, which may be a letter or a word, to its label."""
    return _compare_raw_and_cleaned(spark, folder, "silver_demographics", "cid", "gen")


def _clean_with_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Apply the pipeline's cleaning logic to every row of a silver table's feed, keeping the original in ``raw``."""
    spec = silver.TABLE_SPECS[table]
    raw_df = read_extract(spark, folder, spec.feed).withColumn("raw", F.struct("*"))
    return (
        silver.clean_customer_records(raw_df)
        if table == "silver_customers"
        else spec.clean(raw_df, LOAD_TIME.date())
    )


def _compare_raw_and_cleaned(
    spark: SparkSession, folder: str, table: str, label: str, *columns: str
) -> DataFrame:
    select_exprs = [
        expr for name in columns for expr in (f"raw.{name} AS raw_{name}", name)
    ]
    return _clean_with_raw(spark, folder, table).selectExpr(
        f"raw.{label}", *select_exprs
    )


def _select_repaired_column(spark: SparkSession, folder: str, column: str) -> DataFrame:
    raw_exprs = [
        f"raw.{name} AS raw_{name}"
        for name in ("sls_sales", "sls_quantity", "sls_price")
    ]
    return _clean_with_raw(spark, folder, "silver_sales").selectExpr(
        "sls_ord_num", *raw_exprs, column
    )
