"""Product version history with in-place corrections, and point-in-time costing of sales."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln import schemas
from starkiln.functions.text import match_key, match_key_sql
from starkiln.incremental.quarantine import quarantine_rows
from starkiln.operators.intervals import join_as_of
from starkiln.operators.joins import stage_distinct_keys, semi_join_keys, anti_join_keys
from starkiln.operators.shaping import add_load_timestamp, drop_null_keys
from starkiln.plans.silver import clean_products
from starkiln.session import run_concurrently
from starkiln.sources.compaction import compact
from starkiln.sources.keyed_table import KeyedTable
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.warehouse import Warehouse

VERSION_COLUMNS = [
    name
    for name in schemas.SILVER["silver_products"].names
    if name != schemas.LOAD_TIMESTAMP_COLUMN
]


def history_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of cleaned product versions. Each keeps its ``raw`` row because cleaning loses the sort keys."""
    return KeyedTable(
        warehouse, "silver", "product_history", match_key_sql("raw.prd_key")
    )


def build_history_rows(raw_df: DataFrame) -> DataFrame:
    """Build ``history_table`` rows. The input must include every raw version of the products it contains."""
    return clean_products(_with_raw_struct(raw_df)).select(*VERSION_COLUMNS, "raw")


def add_versions(table: KeyedTable, raw_df: DataFrame, **metadata: Any) -> None:
    """Add raw versions, including backdated ones, and recompute validity ranges for the affected products only."""

    def rebuild_history(existing_df: DataFrame) -> DataFrame:
        return build_history_rows(existing_df.select("raw.*").unionByName(raw_df))

    table.upsert(_with_raw_struct(raw_df), rebuild_history, **metadata)


def merge_versions(warehouse: Warehouse, changes: DataFrame, delivery_id: str) -> None:
    """Upsert versions by ``prd_id`` and recompute validity ranges for products that gain or lose a version.

    Changes with a null ID cannot be merged and are quarantined under ``delivery_id``.
    """
    table = history_table(warehouse)
    version_id = F.col("prd_id")
    incoming = drop_null_keys(changes, "prd_id")
    with scratch_scope():
        ids, _ = run_concurrently(
            warehouse.spark,
            lambda: stage_distinct_keys(incoming, version_id),
            lambda: quarantine_rows(
                warehouse,
                "product_changes",
                changes.filter(version_id.isNull()),
                delivery_id,
            ),
        )
        replaced_versions = semi_join_keys(table.read(), version_id, ids).select("raw")
        table.upsert(
            replaced_versions.union(_with_raw_struct(incoming).select("raw")),
            lambda old_df: build_history_rows(
                anti_join_keys(old_df.select("raw.*"), version_id, ids).unionByName(
                    incoming
                )
            ),
        )
    compact(table)


def merge_into_silver(
    warehouse: Warehouse, changes: DataFrame, load_time: datetime
) -> None:
    """Merge changes into an existing warehouse so they appear in ``silver_products`` and the next gold load.

    The history is initialized from the bronze products and reset whenever a full load has replaced them.
    """
    history = history_table(warehouse)
    bronze = warehouse.table("bronze", "crm_product_info")
    if (
        history.version().notes.get("bronze_version")
        != (bronze_version := bronze.version()).number
    ):
        with scratch_scope():
            history.replace(
                build_history_rows(bronze.read(version=bronze_version)),
                bronze_version=bronze_version.number,
            )
    merge_versions(warehouse, changes, load_time.isoformat())
    warehouse.table("silver", "silver_products").replace(
        add_load_timestamp(history.read().drop("raw"), load_time)
    )


def cost_as_of(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each silver sales line to the product version valid on its order date and compute the margin."""
    sales_columns = (
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_quantity",
        "sls_sales",
    )
    sales_with_cost = join_as_of(
        sales.select(*sales_columns, match_key("sls_prd_key").alias("product")),
        versions.withColumn("product", match_key("prd_key")),
        key="product",
        day="sls_order_dt",
        start="prd_start_dt",
        end="prd_end_dt",
        preference=("prd_start_dt", "prd_id", "prd_cost"),
    )
    margin = F.col("sls_sales") - F.col("sls_quantity").cast("long") * F.col("prd_cost")
    return sales_with_cost.select(
        *sales_columns, "prd_id", "prd_start_dt", "prd_cost", margin.alias("margin")
    )


def _with_raw_struct(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("raw", F.struct(*schemas.BRONZE["crm_product_info"].names))
