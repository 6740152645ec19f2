"""Load CSV feeds into typed bronze tables, quarantining bad lines and recording each file's validation result."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln import schemas
from starkiln.functions.measures import total
from starkiln.jobs.run import Run
from starkiln.operators.profiling import profile_tables
from starkiln.operators.shaping import union_all
from starkiln.session import run_concurrently
from starkiln.sources.csv_feed import (
    MAX_ERRORS,
    FeedValidationResult,
    validate_lines,
    read_lines,
)
from starkiln.sources.layouts import Layout
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.warehouse import Table, Warehouse


class FeedRejectedError(Exception):
    """Raised when a strict load encounters a file with too many bad lines."""

    def __init__(self, feed: str, file_name: str, max_errors: int):
        super().__init__(
            f"file {file_name} of feed {feed} has more than {max_errors} bad lines"
        )
        self.feed, self.file_name = feed, file_name


def feed_manifest(source_dir: str) -> dict[str, str]:
    """Return the default manifest, which maps each feed to the subdirectory of the same name."""
    return {feed: f"{source_dir}/{feed}" for feed in schemas.BRONZE}


def rejects_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table of bad lines from each feed's last load."""
    return warehouse.table(
        "quarantine", "bronze_rejects", Layout("of_feed", F.col("feed"))
    )


def files_table(warehouse: Warehouse) -> Table:
    """Return the audit table of each bronze table's source files, with line counts and validation results."""
    return warehouse.table("audit", "bronze_files", Layout("of_feed", F.col("feed")))


def load_feeds(
    run: Run,
    manifest: Mapping[str, str],
    max_errors: int = MAX_ERRORS,
    strict: bool = False,
) -> None:
    """Overwrite the bronze table of every feed in ``manifest``, which maps feeds to a file, folder or glob.

    A file with more than ``max_errors`` bad lines is rejected entirely. If ``strict``, it fails its feed and aborts the
    run before later feeds are read. An empty folder truncates its table, but a path that does not exist is an error.
    """
    if unknown := set(manifest) - set(schemas.BRONZE):
        raise ValueError(f"unknown feeds: {', '.join(sorted(unknown))}")
    warehouse, validations = run.warehouse, {}

    def read_valid_rows(feed: str) -> DataFrame:
        validations[feed] = validate_lines(
            read_lines(warehouse.spark, manifest[feed]),
            schemas.BRONZE[feed],
            max_errors,
        )
        if (
            strict
            and (rejected_file := validations[feed].first_refused_file()) is not None
        ):
            raise FeedRejectedError(feed, rejected_file, max_errors)
        return validations[feed].accepted()

    feeds = [feed for feed in schemas.BRONZE if feed in manifest]
    steps = [
        (warehouse.table("bronze", feed), partial(read_valid_rows, feed))
        for feed in feeds
    ]
    with scratch_scope():
        results = []
        for step_group in [[step] for step in steps] if strict else [steps]:
            results += run.write(step_group)
            if any(result.error for result in results):
                break
        try:
            run.publish(results)
        finally:
            _save_validation_results(run, validations)


def reconcile_line_counts(warehouse: Warehouse) -> DataFrame:
    """Count each feed's lines that were loaded, quarantined, or withheld because their file was rejected."""
    is_rejected = F.col("file_refused")
    tables = {feed: warehouse.table("bronze", feed).read() for feed in schemas.BRONZE}
    files_df = files_table(warehouse).read().withColumnRenamed("feed", "table_name")
    return (
        union_all([files_df, profile_tables(tables)])
        .groupBy("table_name")
        .agg(
            F.count("file_name").alias("n_files"),
            F.count_if(is_rejected).alias("n_refused_files"),
            total("n_lines").alias("n_lines"),
            total("n_bad").alias("n_bad"),
            total(F.when(is_rejected, F.col("n_lines") - F.col("n_bad"))).alias(
                "n_withheld"
            ),
            total("n_rows").alias("n_rows"),
            total("n_null_cells").alias("n_null_cells"),
        )
    )


def _save_validation_results(
    run: Run, validations: Mapping[str, FeedValidationResult]
) -> None:
    """Save the bad lines of every feed read, but per-file results only for feeds whose table was overwritten."""

    def save(table: Table, dfs_by_feed: Mapping[str, DataFrame]) -> None:
        if labelled_dfs := [
            df.select(F.lit(feed).alias("feed"), "*")
            for feed, df in dfs_by_feed.items()
        ]:
            table.rewrite(set(dfs_by_feed), union_all(labelled_dfs))

    warehouse = run.warehouse
    loaded_feeds = [
        feed for feed in validations if run.has_loaded(warehouse.table("bronze", feed))
    ]
    run_concurrently(
        warehouse.spark,
        lambda: save(
            rejects_table(warehouse),
            {feed: result.rejects() for feed, result in validations.items()},
        ),
        lambda: save(
            files_table(warehouse),
            {feed: validations[feed].files() for feed in loaded_feeds},
        ),
    )
