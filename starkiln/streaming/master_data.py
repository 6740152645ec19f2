"""Streaming jobs for customer and product records, which may arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkiln import schemas
from starkiln.functions.text import match_key_sql
from starkiln.incremental.products import (
    add_versions,
    build_history_rows,
    history_table,
)
from starkiln.operators.joins import stage_distinct_keys
from starkiln.operators.shaping import drop_null_keys, union_all
from starkiln.plans import gold, silver
from starkiln.session import run_concurrently
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.keyed_table import KeyedTable
from starkiln.sources.scratch import stage
from starkiln.sources.warehouse import Warehouse
from starkiln.streaming.sink import AVAILABLE_NOW, MicroBatch, Trigger, start_sink


def latest_customers_table(
    warehouse: Warehouse, name: str = "latest_customers"
) -> KeyedTable:
    """Return the table of latest cleaned customer records. ``raw`` holds the source record for later tie-breaking."""
    return KeyedTable(warehouse, "silver", name, "cst_id")


def keep_latest_customers(
    warehouse: Warehouse, raw: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert raw customer records into ``latest_customers_table``. A late record never overwrites a newer one."""
    table = latest_customers_table(warehouse).create(_latest(raw).schema)

    def process_batch(batch: MicroBatch) -> None:
        _upsert_latest(batch, table, batch.rows)

    return start_sink(raw, warehouse, "customers", process_batch, trigger, [table])


def keep_product_history(
    warehouse: Warehouse, raw: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge raw versions into the product history. A late version shortens its predecessor's validity range."""
    table = history_table(warehouse).create(
        build_history_rows(
            create_local_dataframe(warehouse.spark, [], raw.schema)
        ).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            add_versions(table, batch.rows, **batch.receipt)

    return start_sink(
        raw, warehouse, "product_versions", process_batch, trigger, [table]
    )


def master_table(warehouse: Warehouse) -> KeyedTable:
    """Return the customer master table maintained by ``keep_customer_master``."""
    return KeyedTable(warehouse, "gold", "customer_master", "customer_id")


def keep_customer_master(
    warehouse: Warehouse,
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    load_date: date | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``master_table`` from three raw streams. ``load_date`` defaults to each batch's processing date.

    A stream-stream join cannot retract an unmatched row when its match arrives, so the inputs are persisted instead.
    CRM records are keyed by customer ID. ERP rows and all historical number-to-ID mappings are keyed by customer
    number. Each batch looks up and rebuilds only the customers whose ID or number appears in it.
    """
    spark = warehouse.spark
    feeds = {
        "crm_customer_info": customers,
        "erp_customer_data": demographics,
        "erp_customer_location": locations,
    }
    empty_dfs = [
        create_local_dataframe(spark, [], schemas.BRONZE[feed]) for feed in feeds
    ]
    master = master_table(warehouse).create(gold.customer_master(*empty_dfs).schema)
    crm_table = latest_customers_table(warehouse, "master_crm_records").create(
        _latest(customers).schema
    )
    number_index = KeyedTable(
        warehouse, "silver", "master_numbers", match_key_sql("cid")
    )
    number_index.create(
        union_all([_get_customer_key_mapping(empty_dfs[0]), *empty_dfs[1:]]).schema
    )

    def lookup_by_number(df: DataFrame) -> DataFrame:
        return number_index.rows_of(stage_distinct_keys(df, number_index.key))

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(master):
            return

        def select_feed(feed: str) -> DataFrame:
            return batch.rows.filter(F.col("feed") == feed).select(
                *schemas.BRONZE[feed].names
            )

        new_crm_df = select_feed("crm_customer_info")
        demographics_df = silver.clean_demographics(
            select_feed("erp_customer_data"), load_date or date.today()
        )
        new_erp_df = drop_null_keys(
            union_all(
                [
                    demographics_df,
                    silver.clean_locations(select_feed("erp_customer_location")),
                ]
            ),
            "cid",
        )

        def update_number_index() -> None:
            mappings_df = _get_customer_key_mapping(new_crm_df)
            new_mappings_df = mappings_df.join(
                lookup_by_number(mappings_df), mappings_df.columns, "left_anti"
            )
            batch.append(number_index, union_all([new_mappings_df, new_erp_df]))

        affected_ids, *_ = run_concurrently(
            spark,
            lambda: stage_distinct_keys(
                union_all([new_crm_df, lookup_by_number(new_erp_df)]), crm_table.key
            ),
            lambda: _upsert_latest(batch, crm_table, new_crm_df),
            update_number_index,
        )
        affected_df = stage(crm_table.rows_of(affected_ids).drop("raw"))
        matches_df = stage(lookup_by_number(_get_customer_key_mapping(affected_df)))
        # After cleaning, gender is non-null in every demographics row and country in every location row.
        rebuilt_df = gold.customer_master(
            affected_df,
            drop_null_keys(matches_df, "gen"),
            drop_null_keys(matches_df, "cntry"),
        )
        master.upsert(
            affected_df.withColumnRenamed("cst_id", "customer_id"),
            lambda _: rebuilt_df,
            **batch.receipt
        )

    combined_df = union_all(
        stream.withColumn("feed", F.lit(feed)) for feed, stream in feeds.items()
    )
    return start_sink(
        combined_df,
        warehouse,
        "customer_master",
        process_batch,
        trigger,
        [crm_table, number_index, master],
    )


def _get_customer_key_mapping(df: DataFrame) -> DataFrame:
    return (
        drop_null_keys(df, "cst_key", "cst_id")
        .selectExpr("cst_key AS cid", "cst_id")
        .distinct()
    )


def _upsert_latest(batch: MicroBatch, table: KeyedTable, raw: DataFrame) -> None:
    if batch.is_new_to(table):
        table.upsert(
            raw,
            lambda existing_df: _latest(raw, existing_df.select("raw.*")),
            **batch.receipt
        )


def _latest(*raw: DataFrame) -> DataFrame:
    latest_df = silver.get_latest_customer_records(
        union_all(raw).select(*schemas.BRONZE["crm_customer_info"].names)
    )
    return silver.clean_customer_records(latest_df.withColumn("raw", F.struct("*")))
