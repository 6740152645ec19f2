"""Quarantine for incoming rows that cannot be merged."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.sources.layouts import Layout
from starkiln.sources.warehouse import Warehouse


def quarantine_rows(
    warehouse: Warehouse, table_name: str, df: DataFrame, delivery_id: str
) -> None:
    """Write rows to a quarantine table. Reprocessing a delivery overwrites only that delivery's partition."""
    partition = sha256(delivery_id.encode()).hexdigest()[:16]
    table = warehouse.table(
        "quarantine", table_name, Layout("of_delivery", F.lit(partition))
    )
    table.rewrite({partition}, df.withColumn("delivery", F.lit(delivery_id)))
