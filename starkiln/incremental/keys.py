"""Surrogate keys that are stable across builds: a persistent key map and placeholders for late-arriving customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.codes import UNKNOWN
from starkiln.functions.measures import zero_if_null
from starkiln.operators.ordering import add_row_number
from starkiln.operators.shaping import drop_null_keys, project_rename
from starkiln.operators.upserts import replace_keys
from starkiln.plans.gold import CUSTOMER_COLUMNS
from starkiln.sources.layouts import Layout
from starkiln.sources.scratch import scratch_scope, stage
from starkiln.sources.warehouse import Table, Warehouse

# Default attribute values for a placeholder until the customer's record arrives.
_PLACEHOLDER_VALUES = {
    "first_name": "CAST(NULL AS string)",
    "last_name": "CAST(NULL AS string)",
    "marital_status": f"'{UNKNOWN}'",
    "create_date": "CAST(NULL AS date)",
}


def key_map_table(warehouse: Warehouse) -> Table:
    """Return the table that maps every customer ID seen so far to its permanent surrogate key."""
    return warehouse.table("gold", "customer_keys")


def get_min_customer_keys(dimension: DataFrame) -> DataFrame:
    """Return the minimum surrogate key for each customer in the dimension."""
    return dimension.groupBy("customer_id").agg(
        F.min("customer_key").alias("customer_key")
    )


def initialize_key_map(warehouse: Warehouse, dimension: DataFrame) -> None:
    """Seed the key map from a dimension. Its keys are never reused, including those of duplicate customer rows."""
    key_map_table(warehouse).replace(
        get_min_customer_keys(dimension),
        last_key=dimension.agg(zero_if_null(F.max("customer_key"))).first()[0],
    )


def extend_key_map(warehouse: Warehouse, extract: DataFrame) -> None:
    """Assign the next available surrogate keys to new customers in the extract, in ID order."""
    table = key_map_table(warehouse)
    last_key = table.version().notes["last_key"]
    ids = (
        drop_null_keys(extract, "cst_id")
        .select(F.col("cst_id").alias("customer_id"))
        .distinct()
    )
    with scratch_scope():
        new_ids = add_row_number(
            ids.join(table.read(), "customer_id", "left_anti"),
            ["customer_id"],
            "number",
        )
        if n_new := new_ids.count():
            new_keys = new_ids.select(
                "customer_id", (F.col("number") + last_key).alias("customer_key")
            )
            table.append(new_keys, last_key=last_key + n_new)


def placeholder_table(warehouse: Warehouse) -> Table:
    """Return the table of inferred members: customers with orders but no CRM record yet. Their keys are negative."""
    layout = Layout.by_hash(warehouse.spark, "id", F.col("customer_id"))
    return warehouse.table("gold", "inferred_customers", layout)


def add_placeholders(
    warehouse: Warehouse, order_customers: DataFrame, customers: DataFrame
) -> None:
    """Insert a placeholder for each ``customer_id`` in ``order_customers`` with no silver row or placeholder."""
    table = placeholder_table(warehouse)
    known_ids = customers.select(F.col("cst_id").alias("customer_id"))
    n_placeholders = 0
    if table.exists():
        known_ids = known_ids.union(table.read().select("customer_id"))
        n_placeholders = table.read().count()
    ids = (
        drop_null_keys(order_customers, "customer_id").select("customer_id").distinct()
    )
    columns = {
        "customer_id": "customer_id",
        "customer_key": f"-number - {n_placeholders}",
        "resolved": "false",
    }
    with scratch_scope():
        new_ids = add_row_number(
            ids.join(known_ids, "customer_id", "left_anti"), ["customer_id"], "number"
        )
        table.append(project_rename(new_ids, {**columns, **_PLACEHOLDER_VALUES}))


def resolve_placeholders(warehouse: Warehouse, customers: DataFrame) -> None:
    """Backfill placeholders from matching rows in the cleaned ``customers``, preserving their surrogate keys."""
    table = placeholder_table(warehouse)
    columns = {
        name: CUSTOMER_COLUMNS[name] for name in ("customer_id", *_PLACEHOLDER_VALUES)
    }
    keys = table.read().select(
        "customer_id", "customer_key", F.lit(True).alias("resolved")
    )
    with scratch_scope():
        resolved = stage(keys.join(project_rename(customers, columns), "customer_id"))
        replace_keys(table, F.col("customer_id"), resolved, lambda _: resolved)
