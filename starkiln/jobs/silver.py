"""Overwrite the silver tables with cleaned bronze data and run data quality checks on the result."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln import schemas
from starkiln.jobs.run import Run
from starkiln.operators.checks import raise_first_failure, run_checks
from starkiln.operators.profiling import profile_tables
from starkiln.operators.shaping import union_all
from starkiln.plans.silver import TABLE_SPECS, build_silver_table
from starkiln.quality.suite import (
    QualityGates,
    get_checks_by_name,
    expect_valid_dates,
    get_silver_checks,
)
from starkiln.sources.compaction import compact
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.warehouse import Table, Warehouse


def read_bronze_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the warehouse's six bronze tables, keyed by feed name."""
    return {feed: warehouse.table("bronze", feed).read() for feed in schemas.BRONZE}


def report_table(warehouse: Warehouse) -> Table:
    """Return the audit table of quality check results for all runs."""
    return warehouse.table("audit", "quality_checks")


def load_tables(run: Run, bronze: Mapping[str, DataFrame]) -> None:
    """Overwrite the silver table of every feed in ``bronze``, adding the run's load timestamp to all rows."""

    def build_cleaned_df(table: Table) -> DataFrame:
        return table.placed(
            build_silver_table(
                table.name, bronze[TABLE_SPECS[table.name].feed], run.load_time
            )
        )

    tables = [
        run.warehouse.table("silver", name)
        for name, spec in TABLE_SPECS.items()
        if spec.feed in bronze
    ]
    steps = [(table, partial(build_cleaned_df, table)) for table in tables]
    with scratch_scope():
        run.load(steps)


def check_tables(
    warehouse: Warehouse,
    bronze: Mapping[str, DataFrame],
    raise_on_fail: bool = False,
    only: Collection[str] = (),
) -> DataFrame:
    """Run all seven checks, or those named in ``only``, on the stored silver tables without reloading them."""
    checks = get_checks_by_name(only) or get_silver_checks()
    silver_dfs = {
        name: warehouse.table("silver", name).read()
        for name in {check.actual.table for check in checks}
    }
    report = run_checks({**bronze, **silver_dfs}, checks)
    if raise_on_fail:
        raise_first_failure(report)
    return report


def save_report(run: Run, layer: str, report: DataFrame) -> None:
    """Append a report to the quality check history."""
    run_columns = (
        F.lit(run.run_id).alias("run_id"),
        F.lit(run.attempt).alias("attempt"),
        F.lit(layer).alias("layer"),
    )
    history = report_table(run.warehouse)
    history.append(report.select(*run_columns, "*"))
    compact(history)


def read_check_results(run: Run) -> DataFrame:
    """Read the quality check results for the run's current attempt."""
    is_current_attempt = (F.col("run_id") == run.run_id) & (
        F.col("attempt") == run.attempt
    )
    return (
        report_table(run.warehouse)
        .read()
        .filter(is_current_attempt)
        .drop("run_id", "attempt")
    )


def load_layer(
    run: Run, bronze: Mapping[str, DataFrame], gates: QualityGates = QualityGates()
) -> None:
    """Overwrite all six silver tables and save the quality report. A failed gate aborts the run without rollback."""
    required_checks = [
        check.name for check in get_checks_by_name(gates.required_checks)
    ]
    if gates.strict_dates:
        raise_first_failure(run_checks(bronze, [expect_valid_dates()]))
    load_tables(run, bronze)
    save_report(run, "silver", check_tables(run.warehouse, bronze))
    if required_checks:
        raise_first_failure(
            read_check_results(run).filter(F.col("check_name").isin(required_checks))
        )


def summarize_load(run: Run, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each table ``load_layer`` wrote: input and output rows, nulls, failed checks, load time, duration."""
    load_timestamp = F.max(schemas.LOAD_TIMESTAMP_COLUMN).alias(
        schemas.LOAD_TIMESTAMP_COLUMN
    )
    profile_df = profile_tables(
        {name: run.warehouse.table("silver", name).read() for name in TABLE_SPECS},
        load_timestamp,
    )
    source_dfs = [
        bronze[spec.feed].select(
            F.lit(name).alias("table_name"), F.lit(1).alias("bronze_row")
        )
        for name, spec in TABLE_SPECS.items()
    ]
    checks_df = read_check_results(run).select("table_name", "passed")
    steps_df = (
        run.steps()
        .filter(F.col("status") == "ok")
        .select("table_name", "step", "seconds")
    )
    summary_df = (
        union_all([profile_df, *source_dfs, checks_df, steps_df])
        .filter(F.col("table_name").isin(*TABLE_SPECS))
        .groupBy("table_name")
        .agg(
            F.max("step").alias("step"),
            F.count("bronze_row").alias("bronze_rows"),
            F.max("n_rows").alias("silver_rows"),
            F.max("n_null_cells").alias("n_null_cells"),
            F.count_if(~F.col("passed")).alias("failed_checks"),
            load_timestamp,
            F.max("seconds").alias("seconds"),
        )
    )
    return summary_df.select("step", *summary_df.drop("step").columns)
