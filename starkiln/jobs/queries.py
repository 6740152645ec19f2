"""Load jobs as queries: each loads a folder of extracts into a scratch warehouse and returns the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln import schemas
from starkiln.functions.measures import total
from starkiln.jobs import bronze, silver
from starkiln.jobs.build import build_from_files
from starkiln.jobs.gold import read_star_schema
from starkiln.jobs.run import LoadError, Run
from starkiln.operators.profiling import profile_tables
from starkiln.plans import calendar, gold
from starkiln.plans.derived import DerivedWarehouse
from starkiln.plans.silver import build_silver_table
from starkiln.plans.views import publish_views
from starkiln.quality.suite import CHECKED_TABLES
from starkiln.session import run_concurrently
from starkiln.sources.csv_feed import MAX_ERRORS
from starkiln.sources.extracts import (
    LOAD_TIME,
    NEXT_LOAD_TIME,
    create_local_dataframe,
    read_bronze,
    read_extract,
)
from starkiln.sources.line_archive import restore_feeds_to_scratch
from starkiln.sources.warehouse import Warehouse


def csv_bulk_load(
    spark: SparkSession,
    folder: str,
    feed: str = "crm_sales_details",
    max_errors: int = MAX_ERRORS,
) -> DataFrame:
    """Load one feed's CSV files into its bronze table, skipping bad lines up to the error limit."""
    manifest = {feed: f"{restore_feeds_to_scratch(spark, folder, [feed])}/{feed}"}
    with Run.start(Warehouse.scratch(spark)) as run:
        bronze.load_feeds(run, manifest, max_errors)
    return run.warehouse.by_name("bronze", feed)


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all six bronze tables from their CSV files and reconcile the line counts."""
    return bronze.reconcile_line_counts(_build_bronze_warehouse(spark, folder))


def bronze_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CSV lines quarantined by a bronze load, with their rejection reasons."""
    return bronze.rejects_table(_build_bronze_warehouse(spark, folder)).read()


def load_bronze_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Reload a populated bronze layer feed by feed, stopping at the first feed with a rejected file."""
    warehouse = Warehouse.scratch(spark)
    source_dir, _ = run_concurrently(
        spark,
        lambda: restore_feeds_to_scratch(spark, folder),
        lambda: warehouse.store("bronze", read_bronze(spark, folder)),
    )
    rejection = None
    try:
        with Run.start(warehouse) as run:
            bronze.load_feeds(run, bronze.feed_manifest(source_dir), strict=True)
    except LoadError as error:
        if not isinstance(error.__cause__, bronze.FeedRejectedError):
            raise
        rejection = error.__cause__

    steps, status = [], "loaded"
    for step, feed in enumerate(schemas.BRONZE, start=1):
        if rejection and rejection.feed == feed:
            steps.append((step, feed, "failed", rejection.file_name, str(rejection)))
            status = "skipped"
        else:
            steps.append((step, feed, status, None, None))
    report = create_local_dataframe(
        spark,
        steps,
        "step int, table_name string, status string, failed_file string, error string",
    )
    report_with_counts = report.join(
        profile_tables(silver.read_bronze_tables(warehouse)), "table_name"
    )
    return report_with_counts.select(
        "step", "table_name", "status", "n_rows", "failed_file", "error"
    )


def silver_customers(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the latest record for each CRM customer, with names trimmed and codes mapped to labels."""
    return _build_silver_table(spark, folder, "silver_customers", load_time)


def silver_products(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return all product versions, with the key split, the product line decoded and validity ranges recomputed."""
    return _build_silver_table(spark, folder, "silver_products", load_time)


def silver_sales(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return all order lines, with dates parsed and missing amounts and prices filled in."""
    return _build_silver_table(spark, folder, "silver_sales", load_time)


def silver_locations(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return ERP customer countries, with customer numbers in CRM format and country codes expanded."""
    return _build_silver_table(spark, folder, "silver_locations", load_time)


def silver_demographics(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return ERP birth dates and genders, with customer numbers in CRM format and no future birth dates."""
    return _build_silver_table(spark, folder, "silver_demographics", load_time)


def silver_categories(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the ERP category lookup table, unchanged except for the load timestamp."""
    return _build_silver_table(spark, folder, "silver_categories", load_time)


def load_silver(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Refresh and validate all six silver tables, and summarize the load of each."""
    feeds = read_bronze(spark, folder)
    with Run.start(Warehouse.scratch(spark), load_time) as run:
        silver.load_layer(run, feeds)
    return silver.summarize_load(run, feeds)


def quality_suite(
    spark: SparkSession, folder: str, raise_on_fail: bool = False
) -> DataFrame:
    """Run the seven checks on the stored silver tables: row counts, null keys, allowed values and the sales total."""
    warehouse = DerivedWarehouse(spark, folder).store_silver(*CHECKED_TABLES)
    return silver.check_tables(warehouse, read_bronze(spark, folder), raise_on_fail)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite silver customers with the next full extract. The refresh is idempotent."""
    warehouse = DerivedWarehouse(spark, folder).store_silver("silver_customers")
    for _ in range(2):
        _refresh_customers(warehouse, folder)
    return warehouse.by_name("silver", "silver_customers")


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Join CRM customers with ERP demographics and locations. The CRM takes precedence for gender."""
    return DerivedWarehouse(spark, folder).customer_master()


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the customer dimension: the customer master with a dense surrogate key."""
    return DerivedWarehouse(spark, folder).store_dimensions(
        Warehouse.scratch(spark), "dim_customers"
    )[0]


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the product dimension: current versions with their category and a dense surrogate key."""
    return DerivedWarehouse(spark, folder).store_dimensions(
        Warehouse.scratch(spark), "dim_products"
    )[0]


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the date dimension, which covers every date the fact table references."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("gold", "dim_date").replace(
        calendar.build_dim_date(DerivedWarehouse(spark, folder).sales())
    )
    return warehouse.by_name("gold", "dim_date")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales fact table with the two dimensions it references, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    derived = DerivedWarehouse(spark, folder)
    dimensions = derived.store_dimensions(warehouse)
    warehouse.table("gold", "fact_sales").replace(
        gold.fact_sales(derived.sales(), *dimensions)
    )
    return warehouse.by_name("gold", "fact_sales")


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return a denormalized reporting table: the fact table with all columns of both dimensions."""
    return DerivedWarehouse(spark, folder).star()


def publish_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema as views over silver and read the fact view, which depends on the dimension views."""
    warehouse = DerivedWarehouse(spark, folder).store_silver()
    publish_views(warehouse)
    return warehouse.by_name("gold", "fact_sales")


def publish_gold_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per customer from gold views published before silver customers were reloaded."""
    warehouse = DerivedWarehouse(spark, folder).store_silver()
    publish_views(warehouse)
    _refresh_customers(warehouse, folder)
    customer_sales_df = (
        warehouse.by_name("gold", "fact_sales")
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("product_key").alias("n_products"),
            total("sales_amount").alias("sales_amount"),
        )
    )
    enriched_df = customer_sales_df.join(
        warehouse.by_name("gold", "dim_customers"), "customer_key", "left"
    )
    return enriched_df.select(
        "customer_key",
        "customer_id",
        "last_name",
        "n_lines",
        "n_products",
        "sales_amount",
    )


def build_warehouse(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build all three layers from the CSV feeds and return the published fact table with its main dimension columns."""
    run = build_from_files(
        restore_feeds_to_scratch(spark, folder), Warehouse.scratch(spark), load_time
    )
    dim_columns = (
        "customer_id",
        "country",
        "new_gen",
        "birthdate",
        "product_number",
        "category",
        "product_cost",
    )
    return gold.star_join(*read_star_schema(run.warehouse)).select(
        *gold.FACT_COLUMNS, *dim_columns
    )


def load_audit(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build all three layers from the CSV feeds and return that run's audit trail."""
    run = build_from_files(
        restore_feeds_to_scratch(spark, folder), Warehouse.scratch(spark), load_time
    )
    return run.steps().drop("attempt", "load_time")


def _build_bronze_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    with Run.start(Warehouse.scratch(spark)) as run:
        bronze.load_feeds(
            run, bronze.feed_manifest(restore_feeds_to_scratch(spark, folder))
        )
    return run.warehouse


def _build_silver_table(
    spark: SparkSession, folder: str, name: str, load_time: datetime
) -> DataFrame:
    return (
        DerivedWarehouse(spark, folder, load_time)
        .store_silver(name)
        .by_name("silver", name)
    )


def _refresh_customers(warehouse: Warehouse, folder: str) -> None:
    extract = read_extract(warehouse.spark, folder, "crm_customer_next")
    warehouse.table("silver", "silver_customers").replace(
        build_silver_table("silver_customers", extract, NEXT_LOAD_TIME)
    )
