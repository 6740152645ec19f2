"""Publish stored tables to the Spark catalog as views over external tables with one partition per data folder."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import TYPE_CHECKING
from urllib.parse import unquote
from zlib import crc32

from pyspark.sql.types import StructType

from starkiln.session import run_concurrently
from starkiln.sources.ledger import Version

if TYPE_CHECKING:
    from starkiln.sources.warehouse import Table

# Placeholders in stored view SQL for the warehouse name and the table's own stored rows.
OWN_NAME, OWN_ROWS = "{warehouse}", "{rows}"


def publish_table(table: "Table") -> None:
    """Point a table's catalog view at its current version.

    On a table partitioned by month, a filter on a single date prunes the scan to one month. For range queries, a
    second view, ``<name>_by_month``, exposes the month as an extra column.
    """
    version = table.version()
    layout = table.layout
    publish_view = partial(table.warehouse.publish_view, table.layer)
    view_sql = (version.view or f"SELECT * FROM {OWN_ROWS}").replace(
        OWN_NAME, table.warehouse.name
    )
    if not version.schema:
        publish_view(table.name, view_sql)
        return
    current_folders = ", ".join(map(repr, version.folders or [""]))
    columns = "* EXCEPT (_month, _folder)"
    with _register_external_table(table, version) as external_table:
        source = f"{external_table} WHERE _folder IN ({current_folders})"
        if layout and layout.month_sql:
            publish_view(
                f"{table.name}_by_month",
                f"SELECT {columns}, _month AS {layout.name} FROM {source}",
            )
            source += f" AND _month = {layout.month_sql}"
        publish_view(
            table.name, view_sql.replace(OWN_ROWS, f"(SELECT {columns} FROM {source})")
        )


def publish_together(tables: Sequence["Table"]) -> None:
    """Publish tables where the last references the others. Its views are dropped first to avoid mismatched keys."""
    *referenced_tables, dependent_table = tables
    qualified_name = dependent_table.warehouse.declare(
        dependent_table.layer, dependent_table.name
    )
    for view in (qualified_name, f"{qualified_name}_by_month"):
        dependent_table.spark.sql(f"DROP VIEW IF EXISTS {view}")
    run_concurrently(
        dependent_table.spark, *[table.publish for table in referenced_tables]
    )
    dependent_table.publish()


@contextmanager
def _register_external_table(table: "Table", version: Version) -> Iterator[str]:
    """Add the version's new folders as partitions and yield the external table name. Drop stale partitions on exit."""
    sql = table.spark.sql
    schema_ddl = StructType.fromJson(version.schema).toDDL()
    external_table = table.warehouse.declare(
        table.layer, f"{table.name}_files_{crc32(schema_ddl.encode()):08x}"
    )
    if table.spark.catalog.tableExists(external_table):
        registered_folders = {
            unquote(spec.partition("/_folder=")[2])
            for (spec,) in sql(f"SHOW PARTITIONS {external_table}").collect()
        }
    else:
        registered_folders = set()
        sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({schema_ddl}, _month INT, _folder STRING) "
            f"USING parquet PARTITIONED BY (_month, _folder) LOCATION {table.path!r}"
        )

    def build_partition_spec(folder: str) -> str:
        month = (
            table.partition_of(folder) if table.layout and table.layout.month_sql else 0
        )
        return f"PARTITION (_month = {month}, _folder = {folder!r})"

    if new_partitions := [
        f"{build_partition_spec(name)} LOCATION {f'{table.path}/{name}'!r}"
        for name in set(version.folders) - registered_folders
    ]:
        sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(new_partitions)}"
        )
    yield external_table
    if stale_folders := registered_folders - set(version.folders):
        sql(
            f"ALTER TABLE {external_table} DROP IF EXISTS {', '.join(map(build_partition_spec, stale_folders))}"
        )
