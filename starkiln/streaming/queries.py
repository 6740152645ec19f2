"""Query wrappers for the streaming jobs: replay extracts in three deliveries, restarting the job for each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkiln.incremental.products import history_table
from starkiln.incremental.sales import sales_table
from starkiln.plans.derived import DerivedWarehouse
from starkiln.schemas import LOAD_TIMESTAMP_COLUMN
from starkiln.session import run_concurrently
from starkiln.sources.extracts import LOAD_TIME, read_extract
from starkiln.sources.warehouse import Warehouse
from starkiln.streaming import master_data, sales
from starkiln.streaming.replay import Replay, run_replay


def stream_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each sales CSV file from a watched folder exactly once and return the silver order lines."""
    warehouse = Warehouse.scratch(spark)
    replay = Replay.of_files(
        read_extract(spark, folder, "feed_lines"), "crm_sales_details"
    )
    run_replay(partial(sales.ingest_files, warehouse), replay)
    sales_df = sales_table(warehouse).read()
    return sales_df.select(
        "file_name", *sales_df.drop("file_name", LOAD_TIMESTAMP_COLUMN).columns
    )


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact table by appending streamed order lines joined to static dimensions."""
    warehouse = Warehouse.scratch(spark)
    store_dimensions = partial(
        DerivedWarehouse(spark, folder).store_dimensions, warehouse
    )
    replay, _ = run_concurrently(
        spark,
        partial(_create_replay, spark, folder, "crm_sales_details"),
        store_dimensions,
    )
    run_replay(partial(sales.append_facts, warehouse), replay)
    return warehouse.table("gold", "fact_sales").read()


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed order lines into daily sales per category, including arbitrarily late data."""
    warehouse = Warehouse.scratch(spark)
    store_products = partial(
        DerivedWarehouse(spark, folder).store_dimensions, warehouse, "dim_products"
    )
    replay, _ = run_concurrently(
        spark,
        partial(_create_replay, spark, folder, "crm_sales_details"),
        store_products,
    )
    run_replay(partial(sales.total_daily_sales, warehouse), replay)
    return warehouse.table("gold", "daily_sales").read()


def stream_dedup_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed order lines and return the cleaned result."""
    warehouse = Warehouse.scratch(spark)
    run_replay(
        partial(sales.drop_redeliveries, warehouse),
        _create_replay(spark, folder, "crm_sales_details"),
    )
    return sales_table(warehouse).read().drop(LOAD_TIMESTAMP_COLUMN)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running data quality counts and sales reconciliation per order month from streamed order lines."""
    warehouse = Warehouse.scratch(spark)
    run_replay(
        partial(sales.monitor_quality, warehouse),
        _create_replay(spark, folder, "crm_sales_details"),
    )
    return warehouse.table("audit", "sales_quality").read()


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest silver record for each customer from an out-of-order stream."""
    warehouse = Warehouse.scratch(spark)
    run_replay(
        partial(master_data.keep_latest_customers, warehouse),
        _create_replay(spark, folder, "crm_customer_info"),
    )
    return master_data.latest_customers_table(warehouse).read().drop("raw")


def stream_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product history and its validity ranges from an out-of-order stream of versions."""
    warehouse = Warehouse.scratch(spark)
    run_replay(
        partial(master_data.keep_product_history, warehouse),
        _create_replay(spark, folder, "crm_product_info"),
    )
    return history_table(warehouse).read().drop("raw")


def stream_customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer master from independent streams of the CRM feed and both ERP feeds."""
    warehouse = Warehouse.scratch(spark)
    feeds = ("crm_customer_info", "erp_customer_data", "erp_customer_location")
    replays = run_concurrently(
        spark, *[partial(_create_replay, spark, folder, feed) for feed in feeds]
    )
    run_replay(
        partial(
            master_data.keep_customer_master, warehouse, load_date=LOAD_TIME.date()
        ),
        *replays
    )
    return master_data.master_table(warehouse).read()


def _create_replay(spark: SparkSession, folder: str, feed: str) -> Replay:
    return Replay.of_rows(read_extract(spark, folder, feed))
