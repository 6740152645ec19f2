"""Streaming jobs for order lines."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from starkiln import schemas
from starkiln.functions.dates import month_start
from starkiln.functions.measures import total
from starkiln.incremental.sales import fact_table, refresh_fact, sales_table
from starkiln.operators.shaping import add_load_timestamp, project_rename
from starkiln.plans import gold
from starkiln.plans.silver import clean_sales
from starkiln.session import settings, run_concurrently
from starkiln.sources.csv_feed import MAX_ERRORS, validate_lines
from starkiln.sources.scratch import stage
from starkiln.sources.warehouse import Table, Warehouse
from starkiln.streaming.sink import AVAILABLE_NOW, MicroBatch, Trigger, start_sink

_FEED_SCHEMA = schemas.BRONZE["crm_sales_details"]

# Keep state on disk and checkpoint only the changes from each batch.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ingest_files(
    warehouse: Warehouse,
    lines: DataFrame,
    max_errors: int = MAX_ERRORS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append incoming CSV files (``stream_lines``) to the bronze and silver sales tables, adding ``file_name``.

    Invalid lines go to ``quarantine.streamed_sales``. ``refresh_fact`` or a gold load adds the rest to the star schema.
    """
    tables = _create_sales_tables(warehouse, StructField("file_name", StringType()))
    quarantine = warehouse.table("quarantine", "streamed_sales").create(schemas.REJECTS)

    def process_batch(batch: MicroBatch) -> None:
        validated = validate_lines(batch.rows, _FEED_SCHEMA, max_errors)
        run_concurrently(
            warehouse.spark,
            partial(_append_lines, batch, *tables, validated.accepted("file_name")),
            partial(batch.append, quarantine, validated.rejects()),
        )

    return start_sink(
        lines, warehouse, "sales_files", process_batch, trigger, [*tables, quarantine]
    )


def append_facts(
    warehouse: Warehouse, raw: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append raw order lines to bronze and silver, then refresh the fact table using the stored dimensions.

    The fact table tracks the silver rows it has loaded, so crashes, refreshes and gold loads cannot lose or duplicate any.
    """
    tables = _create_sales_tables(warehouse)
    refresh_fact(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        _append_lines(batch, *tables, batch.rows)
        refresh_fact(warehouse)

    return start_sink(
        raw.select(*_FEED_SCHEMA.names),
        warehouse,
        "facts",
        process_batch,
        trigger,
        [*tables, fact_table(warehouse)],
    )


def drop_redeliveries(
    warehouse: Warehouse, raw: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate raw order lines across the stream's entire history and append them to bronze and silver."""
    tables = _create_sales_tables(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        # Staging forces a retried batch to execute, which the state store needs even if the tables already committed it.
        _append_lines(batch, *tables, stage(batch.rows))

    deduplicated_df = raw.select(*_FEED_SCHEMA.names).dropDuplicates()
    with settings(raw.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_sink(
            deduplicated_df, warehouse, "distinct_sales", process_batch, trigger, tables
        )


def total_daily_sales(
    warehouse: Warehouse, raw: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``gold.daily_sales``: line count, quantity and sales amount by order date and ``dim_products`` category.

    Each batch is merged into the stored aggregates, which grow with the number of dates rather than order lines.
    """
    table = warehouse.table("gold", "daily_sales").create(
        StructType.fromDDL(
            "order_date date, category string, n_lines bigint, quantity bigint, sales_amount bigint"
        )
    )
    group_keys = {"order_date": "sls_order_dt", "category": "category"}
    measures = {"n_lines": "1", "quantity": "sls_quantity", "sales_amount": "sls_sales"}

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            products_df = (
                warehouse.table("gold", "dim_products")
                .read()
                .select("product_number", "category")
            )
            combined_df = table.read().unionByName(
                project_rename(
                    gold.join_products(batch.rows, products_df), group_keys | measures
                )
            )
            table.replace(
                combined_df.groupBy(*group_keys).agg(
                    *[total(name).alias(name) for name in measures]
                ),
                **batch.receipt
            )

    sales_df = clean_sales(raw).select(
        "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    return start_sink(sales_df, warehouse, "daily_sales", process_batch, trigger)


def monitor_quality(
    warehouse: Warehouse, raw: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``audit.sales_quality``: data quality counts and bronze-to-silver reconciliation per order month."""
    report_df = (
        clean_sales(
            raw.withColumns(
                {"raw_sales": F.col("sls_sales"), "raw_price": F.col("sls_price")}
            )
        )
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("sls_ord_num").isNull()).alias("n_null_order_number"),
            F.count_if(~F.col("sls_sales").eqNullSafe(F.col("raw_sales"))).alias(
                "n_sales_changed"
            ),
            F.count_if(~F.col("sls_price").eqNullSafe(F.col("raw_price"))).alias(
                "n_price_changed"
            ),
            F.sum("raw_sales").alias("bronze_amount"),
            F.sum("sls_sales").alias("silver_amount"),
        )
        .withColumn(
            "reconciled",
            F.coalesce(F.col("bronze_amount") == F.col("silver_amount"), F.lit(False)),
        )
    )
    table = warehouse.table("audit", "sales_quality").create(report_df.schema)
    # Use few shuffle partitions: state is only one row per month, and each partition checkpoints its own state store.
    with settings(warehouse.spark, {"spark.sql.shuffle.partitions": "4"}):
        return start_sink(
            report_df,
            warehouse,
            "quality",
            lambda batch: table.replace(batch.rows),
            trigger,
            output_mode="complete",
        )


def _create_sales_tables(
    warehouse: Warehouse, *extra_fields: StructField
) -> tuple[Table, Table]:
    bronze = warehouse.table("bronze", "crm_sales_details").create(
        StructType([*_FEED_SCHEMA, *extra_fields])
    )
    return bronze, sales_table(warehouse).create(
        StructType([*schemas.SILVER["silver_sales"], *extra_fields])
    )


def _append_lines(
    batch: MicroBatch, bronze: Table, silver: Table, raw: DataFrame
) -> None:
    cleaned_df = add_load_timestamp(clean_sales(raw), datetime.now())
    run_concurrently(
        bronze.spark,
        partial(batch.append, bronze, raw),
        partial(batch.append, silver, cleaned_df),
    )
