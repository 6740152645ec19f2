"""Load and validate the star schema."""

from functools import partial

from pyspark.sql import DataFrame

from starkiln.incremental.sales import build_fact_lineage, fact_table, sales_table
from starkiln.jobs.run import Run
from starkiln.jobs.silver import save_report
from starkiln.operators.checks import expect_empty, run_checks
from starkiln.plans import gold
from starkiln.quality import integrity
from starkiln.session import run_concurrently
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.warehouse import STAR_TABLES, Warehouse


def load_star_schema(run: Run) -> None:
    """Rebuild both dimensions and the fact table from the stored silver tables.

    Every build reassigns surrogate keys, so all three tables are written first and then committed atomically. They
    also replace any published views.
    """
    warehouse = run.warehouse
    sales_version = sales_table(warehouse).version()

    def read_silver(*names: str) -> list[DataFrame]:
        return [warehouse.table("silver", f"silver_{name}").read() for name in names]

    def build_customers() -> DataFrame:
        return gold.dim_customers(
            gold.customer_master(*read_silver("customers", "demographics", "locations"))
        )

    def build_products() -> DataFrame:
        return gold.dim_products(
            gold.product_catalog(*read_silver("products", "categories"))
        )

    def build_fact() -> DataFrame:
        sales = sales_table(warehouse)
        df = gold.fact_sales(
            sales.read(version=sales_version),
            *[dim.rows() for dim in dim_results],
            sales.layout,
        )
        return fact_table(warehouse).layout.marked(df)

    steps = list(
        zip(
            [warehouse.table("gold", name) for name in STAR_TABLES],
            [build_customers, build_products, build_fact],
        )
    )
    with scratch_scope():
        dim_results = run.require(run.write(steps[:2]))
        run.publish_as_one(
            [*dim_results, *run.write(steps[2:])],
            **build_fact_lineage(warehouse, sales_version, STAR_TABLES),
        )


def read_star_schema(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read a consistent snapshot of the fact, customer dimension and product dimension, whether tables or views."""
    tables = [warehouse.table("gold", name) for name in STAR_TABLES]
    versions = tables[0].ledger.read()
    customers_df, products_df, fact_df = (
        table.read(version=versions.get(table.name)) for table in tables
    )
    return fact_df, customers_df, products_df


def check_star_schema(run: Run) -> None:
    """Quarantine customer fan-out, duplicate product numbers and facts without a product, and report their counts."""
    fact_df, customers_df, products_df = read_star_schema(run.warehouse)
    checks = {
        "customer_fanout": partial(integrity.repeated_customers, customers_df),
        "repeated_current_products": partial(
            integrity.repeated_product_numbers, products_df
        ),
        "fact_orphans": partial(
            integrity.orphans_of_fact, fact_df, customers_df, products_df
        ),
    }

    def quarantine_violations(name: str) -> DataFrame:
        table = run.warehouse.table("quarantine", name)
        table.replace(checks[name]())
        return table.read()

    with scratch_scope():
        violations = run_concurrently(
            run.warehouse.spark,
            *[partial(quarantine_violations, name) for name in checks],
        )
    save_report(
        run,
        "gold",
        run_checks(
            dict(zip(checks, violations)),
            [expect_empty(f"no_{name}", name) for name in checks],
        ),
    )
