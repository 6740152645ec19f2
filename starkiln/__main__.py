"""Command-line interface. Run ``python -m starkiln --help``, or pass this file to ``spark-submit``."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starkiln.catalog import QUERIES
from starkiln.jobs import bronze, gold, silver
from starkiln.jobs.build import build_from_files
from starkiln.jobs.run import LoadError, Run
from starkiln.operators.checks import QualityError, raise_first_failure
from starkiln.plans.views import publish_views
from starkiln.quality.suite import QualityGates
from starkiln.session import build_session
from starkiln.sources.csv_feed import MAX_ERRORS
from starkiln.sources.files import Location
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a load or a required check failed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starkiln").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (LoadError, QualityError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    target.add_argument(
        "--name", default="warehouse", help="prefix of the warehouse's catalog schemas"
    )

    feeds = argparse.ArgumentParser(add_help=False)
    source_group = feeds.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder with one folder of CSV files per feed"
    )
    source_group.add_argument(
        "--manifest", help="JSON file that maps each feed to its file, folder or glob"
    )
    feeds.add_argument(
        "--max-errors",
        type=int,
        default=MAX_ERRORS,
        help="bad lines that one file may have",
    )
    feeds.add_argument(
        "--strict",
        action="store_true",
        help="fail on a refused file instead of withholding it",
    )

    cleaning = argparse.ArgumentParser(add_help=False)
    cleaning.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="ISO time to stamp silver with, or else now",
    )
    cleaning.add_argument(
        "--require",
        nargs="+",
        default=(),
        metavar="CHECK",
        help="stop if one of these checks fails",
    )
    cleaning.add_argument(
        "--strict-dates",
        action="store_true",
        help="stop at an order line with an impossible date",
    )

    parser = argparse.ArgumentParser(
        prog="starkiln", description="Load, check and query the sales warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    build = add_command(
        "build",
        _run_build,
        "load all three layers from CSV feeds",
        target,
        feeds,
        cleaning,
    )
    build.add_argument(
        "--resume", action="store_true", help="continue the build that stopped"
    )
    add_command(
        "load-bronze", _load_bronze, "replace bronze from CSV feeds", target, feeds
    )
    add_command(
        "load-silver",
        _load_silver,
        "replace silver from bronze and check it",
        target,
        cleaning,
    )
    add_command("load-gold", _load_gold, "store the star schema and check it", target)
    add_command(
        "publish-views",
        _publish_views,
        "publish the star as views over silver instead",
        target,
    )
    check = add_command(
        "check", _run_checks, "run the quality checks on stored silver", target
    )
    check.add_argument(
        "--require", action="store_true", help="exit with status 1 if a check fails"
    )
    sql = add_command(
        "sql", _run_sql, "run a SQL statement on the warehouse's tables", target
    )
    sql.add_argument("statement")
    query = add_command(
        "query", _run_query, "run a query on a folder of Parquet extracts"
    )
    query.add_argument("query", choices=QUERIES, metavar="QUERY")
    query.add_argument(
        "--extracts", required=True, help="folder with one <feed>.parquet per feed"
    )
    for command_parser in (sql, query):
        command_parser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet (default: show the start)",
        )
    add_command("list", None, "list the queries")
    return parser


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    options = (
        args.load_time,
        args.max_errors,
        args.strict,
        args.resume,
        QualityGates(args.require, args.strict_dates),
    )
    run = build_from_files(
        _resolve_manifest(spark, args), _get_warehouse(spark, args), *options
    )
    _show_or_write(silver.read_check_results(run))


def _load_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    with Run.start(_get_warehouse(spark, args)) as run:
        bronze.load_feeds(
            run, _resolve_manifest(spark, args), args.max_errors, args.strict
        )


def _load_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    with Run.start(_get_warehouse(spark, args), args.load_time) as run:
        silver.load_layer(
            run,
            silver.read_bronze_tables(run.warehouse),
            QualityGates(args.require, args.strict_dates),
        )
    _show_or_write(silver.read_check_results(run))


def _load_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    with Run.start(_get_warehouse(spark, args)) as run:
        gold.load_star_schema(run)
        gold.check_star_schema(run)
    _show_or_write(silver.read_check_results(run))


def _publish_views(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(spark, args)
    warehouse.attach()
    publish_views(warehouse)


def _run_checks(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(spark, args)
    report = silver.check_tables(warehouse, silver.read_bronze_tables(warehouse))
    _show_or_write(report)
    if args.require:
        raise_first_failure(report)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(spark, args)
    warehouse.attach()
    _show_or_write(spark.sql(args.statement), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    with scratch_scope():
        _show_or_write(QUERIES[args.query](spark, args.extracts), args.output)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _resolve_manifest(spark: SparkSession, args: argparse.Namespace) -> dict[str, str]:
    return (
        bronze.feed_manifest(args.source)
        if args.source
        else json.loads(Location(spark, args.manifest).read_text())
    )


def _show_or_write(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


if __name__ == "__main__":
    sys.exit(main())
