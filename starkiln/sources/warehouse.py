"""Versioned Parquet tables with atomic commits, so that a failed write cannot corrupt a table.

Overwriting plain Parquet deletes the old rows before the new ones exist. Here every write goes to a new folder
instead. Once the write completes, a commit log entry records the table's current folders and its view in the Spark
catalog is updated to read them. Data files are never deleted, so concurrent readers are unaffected.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkiln.session import run_concurrently
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.files import Location
from starkiln.sources.layouts import MONTHLY_TABLES, Layout
from starkiln.sources.ledger import CommitLog, Version
from starkiln.sources.publishing import publish_table
from starkiln.sources.scratch import register_cleanup, scratch_path

LAYERS = ("bronze", "silver", "gold", "quarantine", "audit")

# The fact table's foreign keys only match dimensions from the same build, so these gold tables share a commit log.
STAR_TABLES = ("dim_customers", "dim_products", "fact_sales")

# Every table version is retained on disk, so use stronger compression than Spark's default.
COMPRESSION = "zstd"


class Warehouse:
    """The tables under one root folder. Layer ``silver`` of warehouse ``shop`` is catalog schema ``shop_silver``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "warehouse"):
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(
                f"a warehouse name must be a plain identifier, not {name!r}"
            )
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space. The enclosing ``scratch_scope``, if any, drops it on exit."""
        warehouse = cls(
            spark, scratch_path(spark, "warehouse"), f"scratch_{uuid4().hex[:12]}"
        )
        for layer in LAYERS:
            register_cleanup(
                partial(
                    spark.sql, f"DROP SCHEMA IF EXISTS {warehouse.name}_{layer} CASCADE"
                )
            )
        return warehouse

    def table(self, layer: str, name: str, layout: Layout | None = None) -> "Table":
        date_column = MONTHLY_TABLES.get((layer, name))
        return Table(
            self, layer, name, Layout.by_month(date_column) if date_column else layout
        )

    def store(self, layer: str, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in a layer concurrently."""
        run_concurrently(
            self.spark,
            *[
                partial(self.table(layer, name).replace, df)
                for name, df in tables.items()
            ],
        )

    def catalog_name(self, layer: str, name: str) -> str:
        return f"{self.name}_{layer}.{name}"

    def by_name(self, layer: str, name: str) -> DataFrame:
        """Read a table or view through the catalog, as a SQL user would."""
        return self.spark.table(self.catalog_name(layer, name))

    def declare(self, layer: str, name: str) -> str:
        """Create the layer's schema if it is missing and return the catalog name for a table or view."""
        if not self.spark.catalog.databaseExists(f"{self.name}_{layer}"):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.name}_{layer} LOCATION {f'{self.root}/{layer}'!r}"
            )
        return self.catalog_name(layer, name)

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a catalog view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.declare(layer, name)} AS {query}")

    def tables(self, *layers: str) -> list["Table"]:
        """List the stored tables and views in the given layers (default: all) in dependency order."""
        root, candidates = Location(self.spark, self.root), []
        for layer in layers or LAYERS:
            names = [
                *(STAR_TABLES if layer == "gold" else ()),
                *(root / layer).names("[!_]*"),
            ]
            candidates += [self.table(layer, name) for name in dict.fromkeys(names)]
        return [table for table in candidates if table.exists()]

    def attach(self, *layers: str) -> None:
        """Sync this session's catalog with the stored tables. Only needed without a persistent metastore."""
        for table in self.tables(*layers):
            table.publish()


class Table:
    """A versioned table that supports a single writer and any number of concurrent readers."""

    def __init__(
        self, warehouse: Warehouse, layer: str, name: str, layout: Layout | None = None
    ):
        self.warehouse = warehouse
        self.layer = layer
        self.name = name
        self.layout = layout
        self.spark = warehouse.spark
        self.path = f"{warehouse.root}/{layer}/{name}"
        log_root = (
            f"{warehouse.root}/gold/_star"
            if layer == "gold" and name in STAR_TABLES
            else self.path
        )
        self.ledger = CommitLog(Location(self.spark, f"{log_root}/_versions"))

    def version(self, entry_id: int | None = None) -> Version:
        """Return the version at a commit log entry (default: the latest). Version 0 means never written."""
        return self.ledger.read(entry_id).get(self.name, Version())

    def exists(self) -> bool:
        version = self.version()
        return bool(version.schema or version.view)

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot that is unaffected by later writes. ``partitions`` prunes the folders of other partitions."""
        version = version or self.version()
        if version.view and not version.schema:
            self.warehouse.attach("silver", "gold")
            return self.warehouse.by_name(self.layer, self.name)
        stored_df = self.stored_rows(version, partitions)
        return (
            self.spark.sql(version.view, rows=stored_df) if version.view else stored_df
        )

    def stored_rows(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version's data folders without applying its view."""
        if version.schema is None:
            raise FileNotFoundError(
                f"{self.layer} table {self.name} has not been loaded in {self.warehouse.root}"
            )
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self.path}/{folder}"
            for folder in version.folders
            if self._may_hold(folder, partitions)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self.rewrite(None, rows, **notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to the table."""
        self.rewrite((), rows, **notes)

    def rewrite(
        self, partitions: Collection[str] | None, rows: DataFrame, **notes: Any
    ) -> None:
        """Overwrite the data that ``read(partitions)`` returns with ``rows``, leaving all other files untouched."""
        self.commit(self.draft(rows), replacing=partitions, **notes)
        self.publish()

    def create(self, schema: StructType, view_sql: str | None = None) -> "Table":
        """Create the table or add any missing columns to it, then publish it to the catalog."""
        target_version = Version(schema=schema.toNullable().jsonValue(), view=view_sql)
        if (current_schema := self.version().schema) != _merge_schemas(
            current_schema, target_version.schema
        ):
            self.commit(target_version, replacing=())
        self.publish()
        return self

    def annotate(self, **notes: Any) -> None:
        """Commit ``notes`` as a metadata-only change. The table does not need to have any data yet."""
        self.commit(Version(schema=self.version().schema), replacing=(), **notes)

    def placed(self, df: DataFrame) -> DataFrame:
        """Prepare a cheap-to-scan DataFrame for writing, rebalancing only if needed to avoid small files."""
        if not self.layout:
            return df
        return (
            self.layout.gathered(df)
            if self.layout.is_scattered(df)
            else self.layout.marked(df)
        )

    def draft(self, rows: DataFrame, observation: Observation | None = None) -> Version:
        """Write ``rows`` to a new folder, invisible to readers until committed. ``observation`` records ``n_rows``."""
        folder, output_df = uuid4().hex, rows
        target = Location(self.spark, f"{self.path}/{folder}")
        if self.layout:
            output_df = (
                rows if self.layout.name in rows.columns else self.layout.gathered(rows)
            )
            rows = rows.drop(self.layout.name)
        if observation:
            output_df = output_df.observe(observation, F.count("*").alias("n_rows"))
        output_df.write.parquet(
            target.path,
            partitionBy=self.layout and self.layout.name,
            compression=COMPRESSION,
        )
        folders = (
            [f"{folder}/{name}" for name in target.names(f"{self.layout.name}=*")]
            if self.layout
            else [folder]
        )
        return Version(schema=rows.schema.toNullable().jsonValue(), folders=folders)

    def gather(self, folders: Sequence[str], version: Version) -> Version:
        """Compact ``folders`` into fewer files and return the uncommitted draft."""
        df = self.read(version=replace(version, folders=folders))
        return self.draft(df if self.layout else df.hint("rebalance"))

    def commit(
        self, draft: Version, replacing: Collection[str] | None = None, **notes: Any
    ) -> None:
        """Commit a draft, overwriting the partitions in ``replacing`` (default: all)."""
        self.ledger.append({self.name: self.next_version(draft, replacing, **notes)})

    def next_version(
        self, draft: Version, replacing: Collection[str] | None = None, **notes: Any
    ) -> Version:
        """Build the version ``commit`` would store. Notes are merged, as are schemas unless it is a full overwrite."""
        current = self.version()
        if current.view and not current.schema and replacing is not None:
            raise ValueError(f"{self.name} is a view, whose rows cannot be changed")
        folders = [
            *(
                folder
                for folder in current.folders
                if not self._may_hold(folder, replacing)
            ),
            *draft.folders,
        ]
        schema = (
            draft.schema
            if replacing is None
            else _merge_schemas(current.schema, draft.schema)
        )
        return Version(
            current.number + 1,
            schema,
            folders,
            {**current.notes, **notes},
            draft.view,
            current.changes + 1,
        )

    def publish(self) -> None:
        """Publish the current version to the catalog."""
        publish_table(self)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``. The layout bounds the size of the result."""
        return {
            str(value)
            for (value,) in rows.select(self.layout.value).distinct().collect()
        }

    def changed_partitions(
        self, from_version: Version, to_version: Version
    ) -> set[str] | None:
        """Return the partitions that changed between two versions, or None if any partition may have changed."""
        partitions = {
            self.partition_of(folder)
            for folder in set(from_version.folders) ^ set(to_version.folders)
        }
        return None if None in partitions else partitions

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions and uncommitted drafts, for a retention policy to remove."""
        active_folders = {folder.partition("/")[0] for folder in self.version().folders}
        return [
            f"{self.path}/{name}"
            for name in Location(self.spark, self.path).names("[!_]*")
            if name not in active_folders
        ]

    def partition_of(self, folder: str) -> str | None:
        """Return a folder's partition value, or None if it was not written with this layout."""
        name, _, value = folder.rpartition("/")[2].partition("=")
        return value if self.layout and name == self.layout.name else None

    def _may_hold(self, folder: str, partitions: Collection[str] | None) -> bool:
        """Return whether a folder may contain rows of ``partitions``. One not written with this layout matches any."""
        if partitions is None:
            return True
        partition = self.partition_of(folder)
        return bool(partitions) if partition is None else partition in partitions


def commit_atomically(drafts: Sequence[tuple[Table, Version]], **notes: Any) -> None:
    """Overwrite tables that share a commit log in a single atomic commit."""
    drafts[0][0].ledger.append(
        {table.name: table.next_version(draft, **notes) for table, draft in drafts}
    )


def _merge_schemas(existing: dict | None, new: dict | None) -> dict | None:
    """Append columns that appear only in the new schema to the existing schema."""
    if not existing or not new:
        return new
    existing_names = {field["name"] for field in existing["fields"]}
    return existing | {
        "fields": existing["fields"]
        + [field for field in new["fields"] if field["name"] not in existing_names]
    }
