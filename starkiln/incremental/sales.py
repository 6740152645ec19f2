"""Merge order batches into silver sales, and incrementally refresh the fact table and the monthly mart."""

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import month_start
from starkiln.functions.measures import total
from starkiln.functions.text import match_key
from starkiln.incremental.quarantine import quarantine_rows
from starkiln.operators.joins import stage_distinct_keys, semi_join_keys, anti_join_keys
from starkiln.operators.shaping import drop_null_keys, union_all
from starkiln.operators.sizing import is_small
from starkiln.plans.gold import fact_sales
from starkiln.plans.silver import build_silver_table
from starkiln.session import run_concurrently
from starkiln.sources.ledger import Version
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.warehouse import STAR_TABLES, Table, Warehouse

_MART_GROUP_KEYS = ("order_month", "product_number")
_MART_MEASURES = ("n_lines", "n_orders", "quantity", "sales_amount")


def sales_table(warehouse: Warehouse) -> Table:
    """Return the silver table of order lines, partitioned by order month."""
    return warehouse.table("silver", "silver_sales")


def merge_orders(
    warehouse: Warehouse, batch_df: DataFrame, load_time: datetime
) -> None:
    """Upsert raw order lines by order number. Lines have no ID, so a resent order replaces all of its existing lines.

    Only the months that gain or lose lines are rewritten. Lines without an order number are quarantined.
    """
    table = sales_table(warehouse)
    order_key = F.col("sls_ord_num")
    incoming_df = build_silver_table(
        "silver_sales", drop_null_keys(batch_df, "sls_ord_num"), load_time
    )
    with scratch_scope():
        incoming_keys, _ = run_concurrently(
            warehouse.spark,
            lambda: stage_distinct_keys(incoming_df, order_key),
            lambda: quarantine_rows(
                warehouse,
                "sales_changes",
                batch_df.filter(order_key.isNull()),
                load_time.isoformat(),
            ),
        )
        months = table.partitions_of(
            union_all(
                [semi_join_keys(table.read(), order_key, incoming_keys), incoming_df]
            )
        )
        existing_df = table.read(months)
        dfs = [anti_join_keys(existing_df, order_key, incoming_keys), incoming_df]
        if is_small(incoming_keys) and not table.layout.is_scattered(existing_df):
            dfs = [table.layout.marked(dfs[0]), table.layout.gathered(incoming_df)]
        table.rewrite(months, union_all(dfs))


def mart_table(warehouse: Warehouse) -> Table:
    """Return the monthly product sales mart. ``sales_version`` is the silver sales version that last changed a row."""
    return warehouse.table("gold", "monthly_product_sales")


def monthly_product_sales(sales_df: DataFrame) -> DataFrame:
    """Aggregate line count, order count, quantity and sales amount by order month and product number."""
    return sales_df.groupBy(
        month_start("sls_order_dt").alias("order_month"),
        match_key("sls_prd_key").alias("product_number"),
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("sls_ord_num").alias("n_orders"),
        total("sls_quantity").alias("quantity"),
        total("sls_sales").alias("sales_amount"),
    )


def refresh_mart(warehouse: Warehouse) -> None:
    """Build the mart, or recompute the months whose silver sales partitions were written since its last refresh.

    The mart records the last sales version it processed, so it catches up after any number of merges.
    """
    sales = sales_table(warehouse)
    mart = mart_table(warehouse)
    latest = sales.version()
    last_processed = mart.version().notes.get("sales_version")
    if last_processed == latest.number:
        return
    version_col = F.lit(latest.number).cast("long")
    if last_processed is None:
        summary_df = monthly_product_sales(sales.read(version=latest))
        mart.replace(
            summary_df.withColumn("sales_version", version_col),
            sales_version=latest.number,
        )
        return
    months = sales.changed_partitions(
        _latest_equivalent_version(sales, last_processed, latest), latest
    )
    row_struct = F.struct(*_MART_GROUP_KEYS, *_MART_MEASURES).alias("row")
    recomputed_df = monthly_product_sales(sales.read(months, latest)).select(row_struct)
    joined_df = recomputed_df.join(
        mart.read(months).select(row_struct, "sales_version"), "row", "left"
    )
    refreshed_df = joined_df.select(
        "row.*", F.coalesce("sales_version", version_col).alias("sales_version")
    )
    mart.rewrite(months, refreshed_df, sales_version=latest.number)


def fact_table(warehouse: Warehouse) -> Table:
    """Return the sales fact table, partitioned by order month."""
    return warehouse.table("gold", "fact_sales")


def refresh_fact(warehouse: Warehouse) -> None:
    """Refresh the fact table from silver sales using the stored dimensions.

    Lines appended to silver are appended to the fact table, and months with deleted lines are rewritten. The table is
    fully rebuilt if it or a dimension was written by anything but a gold load or this function. A view is skipped.
    """
    sales = sales_table(warehouse)
    fact = fact_table(warehouse)
    latest = sales.version()
    fact_version = fact.version()
    lineage_matches = (
        fact_version.notes.get("star_changes")
        == build_fact_lineage(warehouse, latest, ())["star_changes"]
    )
    if fact_version.view or (
        lineage_matches and fact_version.notes["sales_version"] == latest.number
    ):
        return
    months, folders = None, latest.folders
    if lineage_matches:
        processed = set(
            _latest_equivalent_version(
                sales, fact_version.notes["sales_version"], latest
            ).folders
        )
        months = {sales.partition_of(folder) for folder in processed - set(folders)}
        folders = [
            folder
            for folder in folders
            if folder not in processed or sales.partition_of(folder) in months
        ]
    dimensions = [
        warehouse.table("gold", name).read()
        for name in ("dim_customers", "dim_products")
    ]
    with scratch_scope():
        fact_df = fact_sales(
            sales.read(version=replace(latest, folders=folders)),
            *dimensions,
            sales.layout,
        )
        fact.rewrite(
            months,
            fact.layout.marked(fact_df),
            **build_fact_lineage(warehouse, latest, [fact.name]),
        )


def build_fact_lineage(
    warehouse: Warehouse, sales_version: Version, written_tables: Collection[str]
) -> dict:
    """Build the fact table's lineage metadata for a commit of the star schema tables in ``written_tables``."""
    versions = fact_table(warehouse).ledger.read()
    change_counts = [
        versions.get(name, Version()).changes + (name in written_tables)
        for name in STAR_TABLES
    ]
    return {"sales_version": sales_version.number, "star_changes": change_counts}


def _latest_equivalent_version(sales: Table, number: int, latest: Version) -> Version:
    """Return version ``number``, advanced past any compactions directly after it, since they change no data."""
    version = sales.version(number)
    while (
        version.number < latest.number
        and (successor := sales.version(version.number + 1)).changes == version.changes
    ):
        version = successor
    return version
