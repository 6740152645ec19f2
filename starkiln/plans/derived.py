"""Silver and gold tables derived directly from a folder of extracts, for queries that need no stored warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkiln.operators.joins import stage_for_lookup
from starkiln.plans import gold, silver
from starkiln.schemas import LOAD_TIMESTAMP_COLUMN
from starkiln.session import run_concurrently
from starkiln.sources.extracts import LOAD_TIME, read_extract
from starkiln.sources.scratch import scratch_scope, stage
from starkiln.sources.warehouse import Warehouse

ALL_DIMENSION_COLUMNS = (
    "customer_key",
    *gold.CUSTOMER_COLUMNS,
    "product_key",
    *gold.PRODUCT_COLUMNS,
)


@dataclass(frozen=True)
class DerivedWarehouse:
    """Computes warehouse tables on demand from the extracts in ``folder``, as if loaded at ``load_time``."""

    spark: SparkSession
    folder: str
    load_time: datetime = LOAD_TIME

    def silver(self, name: str) -> DataFrame:
        """Return a silver table without its load timestamp column."""
        raw_df = read_extract(self.spark, self.folder, silver.TABLE_SPECS[name].feed)
        return silver.build_silver_table(name, raw_df, self.load_time).drop(
            LOAD_TIMESTAMP_COLUMN
        )

    def sales(self) -> DataFrame:
        return self.silver("silver_sales")

    def customer_sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the silver customers, demographics and locations tables."""
        return (
            self.silver("silver_customers"),
            self.silver("silver_demographics"),
            self.silver("silver_locations"),
        )

    def customers_with(self, erp_table_name: str) -> DataFrame:
        """Return the silver customers joined to one silver ERP table."""
        erp_df = self.silver(erp_table_name)
        return gold.join_erp(
            stage_for_lookup(self.silver("silver_customers"), erp_df), erp_df
        )

    def customer_master(self) -> DataFrame:
        customers, *erp_dfs = self.customer_sources()
        return gold.customer_master(stage_for_lookup(customers, *erp_dfs), *erp_dfs)

    def product_catalog(self) -> DataFrame:
        return gold.product_catalog(
            self.silver("silver_products"), self.silver("silver_categories")
        )

    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customer_master())

    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.product_catalog())

    def store_silver(self, *names: str) -> Warehouse:
        """Write the named silver tables (default: all) to a scratch warehouse and return it."""
        feeds = {
            name: silver.TABLE_SPECS[name].feed for name in names or silver.TABLE_SPECS
        }
        raw_dfs = {
            name: read_extract(self.spark, self.folder, feed)
            for name, feed in feeds.items()
        }
        warehouse = Warehouse.scratch(self.spark)
        silver_dfs = {
            name: silver.build_silver_table(name, df, self.load_time)
            for name, df in raw_dfs.items()
        }
        warehouse.store(
            "silver",
            {
                name: warehouse.table("silver", name).placed(silver_dfs[name])
                for name in silver_dfs
            },
        )
        return warehouse

    def store_dimensions(self, warehouse: Warehouse, *names: str) -> list[DataFrame]:
        """Build and write the named dimensions (default: both) concurrently, then read them back."""
        builders = {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
        }

        def store_dimension(name: str) -> DataFrame:
            table = warehouse.table("gold", name)
            with scratch_scope():
                table.replace(builders[name]())
            return table.read()

        return run_concurrently(
            self.spark, *[partial(store_dimension, name) for name in names or builders]
        )

    def star_parts(self, *columns: str) -> list[DataFrame]:
        """Return silver sales and both dimensions, each pruned to its natural key and ``columns`` (default: all).

        Sorting and surrogate key generation are skipped unless the dimension's surrogate key is requested.
        """
        dim_cols = columns or ALL_DIMENSION_COLUMNS
        return run_concurrently(
            self.spark,
            self.sales,
            lambda: self._customers(dim_cols),
            lambda: self._products(dim_cols),
        )

    def star(self, *columns: str) -> DataFrame:
        """Return the sales fact denormalized with the named dimension columns (default: all)."""
        return gold.build_wide_sales(*self.star_parts(*columns))

    def _customers(self, dim_cols: Sequence[str]) -> DataFrame:
        columns = [
            name
            for name in gold.CUSTOMER_COLUMNS
            if name in dim_cols or name == "customer_id"
        ]
        if "customer_key" in dim_cols:
            return self.dim_customers().select("customer_key", *columns)
        return stage(self.customer_master().select(*columns))

    def _products(self, dim_cols: Sequence[str]) -> DataFrame:
        columns = [
            name
            for name in gold.PRODUCT_COLUMNS
            if name in dim_cols or name == "product_number"
        ]
        if "product_key" in dim_cols:
            return self.dim_products().select("product_key", *columns)
        return stage(self.product_catalog().select(*columns))
