"""Entry points for building the warehouse end to end."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.measures import total
from starkiln.jobs import bronze, gold, silver
from starkiln.jobs.run import Run
from starkiln.operators.shaping import union_all
from starkiln.plans.silver import TABLE_SPECS
from starkiln.quality.suite import QualityGates
from starkiln.sources.csv_feed import MAX_ERRORS
from starkiln.sources.warehouse import STAR_TABLES, Warehouse

_SALES_COLUMNS = {"silver_sales": "sls_sales", "fact_sales": "sales_amount"}


def build_from_files(
    source: str | Mapping[str, str],
    warehouse: Warehouse,
    load_time: datetime | None = None,
    max_errors: int = MAX_ERRORS,
    strict: bool = False,
    resume: bool = False,
    gates: QualityGates = QualityGates(),
) -> Run:
    """Load CSV feeds from a source folder or manifest into bronze, then build and validate silver and the star schema.

    Rejected files and failed checks are recorded, and abort the build only if ``strict`` or ``gates`` require it. Any
    other error always aborts it. ``resume`` continues an unfinished build, skipping its completed tables.
    """
    manifest = bronze.feed_manifest(source) if isinstance(source, str) else source
    with _start_or_resume_run(warehouse, "build from files", load_time, resume) as run:
        bronze.load_feeds(run, manifest, max_errors, strict)
        _build_silver_and_gold(run, silver.read_bronze_tables(warehouse), gates)
    return run


def build_from_tables(
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    load_time: datetime | None = None,
    resume: bool = False,
    gates: QualityGates = QualityGates(),
) -> Run:
    """Build silver and gold like ``build_from_files``, from six feeds that are already typed DataFrames."""
    with _start_or_resume_run(warehouse, "build from tables", load_time, resume) as run:
        _build_silver_and_gold(run, feeds, gates)
    return run


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """List the silver and gold tables in build order, with the attempt that wrote them, row counts and sales totals."""
    tables = [warehouse.table("silver", name) for name in TABLE_SPECS]
    tables += [warehouse.table("gold", name) for name in STAR_TABLES]
    summaries = []
    for step, table in enumerate(tables, start=1):
        sales_total = (
            total(_SALES_COLUMNS[table.name])
            if table.name in _SALES_COLUMNS
            else F.lit(None).cast("long")
        )
        summaries.append(
            table.read().agg(
                F.lit(step).alias("step"),
                F.lit(table.name).alias("table_name"),
                F.lit(table.version().notes.get("attempt"))
                .cast("int")
                .alias("attempt"),
                F.count("*").alias("n_rows"),
                sales_total.alias("sales_total"),
            )
        )
    return union_all(summaries)


def _start_or_resume_run(
    warehouse: Warehouse, job: str, load_time: datetime | None, resume: bool
) -> Run:
    return (
        Run.resume(warehouse, job) if resume else Run.start(warehouse, load_time, job)
    )


def _build_silver_and_gold(
    run: Run, feeds: Mapping[str, DataFrame], gates: QualityGates
) -> None:
    silver.load_layer(run, feeds, gates)
    gold.load_star_schema(run)
    gold.check_star_schema(run)
