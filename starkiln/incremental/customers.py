"""Change detection, upserts and SCD Type 2 history for customer extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.text import all_matching_labels, first_matching_label
from starkiln.operators.shaping import add_load_timestamp, drop_null_keys
from starkiln.operators.upserts import replace_keys
from starkiln.operators.versions import latest_per_key
from starkiln.plans.silver import (
    CUSTOMER_ATTRIBUTES,
    clean_customer_records,
    clean_customers,
)
from starkiln.sources.layouts import Layout
from starkiln.sources.scratch import scratch_scope, stage
from starkiln.sources.warehouse import Table, Warehouse

_COMPARED_COLUMNS = (*CUSTOMER_ATTRIBUTES, "cst_create_date")


def customer_table(warehouse: Warehouse) -> Table:
    """Return the silver customers table, hash-partitioned by customer ID for merges."""
    return warehouse.table(
        "silver",
        "silver_customers",
        Layout.by_hash(warehouse.spark, "id", F.col("cst_id")),
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two cleaned customer snapshots."""
    change_type = first_matching_label(
        {
            "insert": F.col("old").isNull(),
            "delete": F.col("new").isNull(),
            "update": F.lit(True),
        }
    )
    diff_columns = all_matching_labels(
        {
            name: ~F.col("old")[name].eqNullSafe(F.col("new")[name])
            for name in _COMPARED_COLUMNS
        }
    )
    changes = _find_changed_rows(old_df, new_df, "full").withColumns(
        {"record": F.coalesce("new", "old"), "change_type": change_type}
    )
    changed_columns = F.when(F.col("change_type") == "update", diff_columns).alias(
        "changed_columns"
    )
    return changes.select("cst_id", "record.*", "change_type", changed_columns)


def merge_customers(
    warehouse: Warehouse, extract: DataFrame, load_time: datetime
) -> None:
    """Upsert a raw extract into silver customers, updating a row only if the incoming one differs and is not older.

    Customers missing from the extract are retained, and unchanged rows keep their load timestamp.
    """
    table = customer_table(warehouse)
    stored_date = F.col("old.cst_create_date")
    new_date = F.col("new.cst_create_date")
    with scratch_scope():
        incoming = stage(clean_customers(extract))
        candidates = _find_changed_rows(
            table.read(table.partitions_of(incoming)), incoming, "right"
        )
        upserts = candidates.filter(
            stored_date.isNull() | (new_date >= stored_date)
        ).select("cst_id", "new.*")
        upserts = stage(add_load_timestamp(upserts, load_time))
        if not upserts.isEmpty():
            replace_keys(table, F.col("cst_id"), upserts, lambda _: upserts)


def build_version_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a validity range for each dated record that changes a customer's attributes.

    Records are first deduplicated to one per customer per day, which bounds the size of each window partition.
    """
    daily_key = ["cst_id", "cst_create_date"]
    daily_df = clean_customer_records(
        latest_per_key(
            drop_null_keys(raw_df, *daily_key), daily_key, CUSTOMER_ATTRIBUTES
        )
    )
    window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    record = F.struct(*CUSTOMER_ATTRIBUTES)
    changes = daily_df.withColumn(
        "_repeats", record.eqNullSafe(F.lag(record).over(window))
    ).filter(~F.col("_repeats"))
    return changes.select(
        "cst_id",
        F.row_number().over(window).alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.lead("cst_create_date").over(window), 1).alias("valid_to"),
    )


def _find_changed_rows(old_df: DataFrame, new_df: DataFrame, how: str) -> DataFrame:
    before = old_df.select("cst_id", F.struct(*_COMPARED_COLUMNS).alias("old"))
    after = new_df.select("cst_id", F.struct(*_COMPARED_COLUMNS).alias("new"))
    return before.join(after, "cst_id", how).filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
