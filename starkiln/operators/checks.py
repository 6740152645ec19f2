"""Data quality checks that compare two aggregates. Each table is scanned once, however many checks use it."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.shaping import explode_rows, union_all


class QualityError(Exception):
    """Raised when a data quality check fails and the caller treats failures as errors."""

    def __init__(
        self, check_name: str, table_name: str, expected: int | None, actual: int | None
    ):
        super().__init__(
            f"{check_name} failed on {table_name}: expected {expected}, found {actual}"
        )
        self.check_name = check_name
        self.table_name = table_name
        self.expected = expected
        self.actual = actual


@dataclass(frozen=True)
class Metric:
    """An integer aggregate over all rows of a named table."""

    table: str
    aggregate: Column


@dataclass(frozen=True)
class Check:
    """A check that passes if both metrics are non-null and equal. Without ``expected``, ``actual`` must be zero."""

    name: str
    actual: Metric
    expected: Metric | None = None


def expect_equal_row_count(name: str, source: str, target: str) -> Check:
    """Expect ``target`` to have the same row count as ``source``."""
    return Check(name, Metric(target, F.count("*")), Metric(source, F.count("*")))


def expect_equal_sum(name: str, source: str, target: str, column: str) -> Check:
    """Expect ``column`` to have the same sum in both tables. Fails if either table has no non-null values."""
    return Check(name, Metric(target, F.sum(column)), Metric(source, F.sum(column)))


def expect_not_null(name: str, table: str, column: str) -> Check:
    """Expect ``column`` to contain no nulls."""
    return Check(name, Metric(table, F.count_if(F.col(column).isNull())))


def expect_in_domain(
    name: str, table: str, column: str, allowed_values: Iterable[str]
) -> Check:
    """Expect every non-null value of ``column`` to be in ``allowed_values``."""
    return Check(name, Metric(table, F.count_if(~F.col(column).isin(*allowed_values))))


def expect_empty(name: str, table: str) -> Check:
    """Expect a table of violations to be empty."""
    return Check(name, Metric(table, F.count("*")))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run all checks and return one report row for each. ``reached`` is true if every earlier check passed."""
    aggregates: dict[str, dict[str, Column]] = {}
    for check_no, check in enumerate(checks, start=1):
        for side, metric in (("expected", check.expected), ("actual", check.actual)):
            if metric is not None:
                aggregates.setdefault(metric.table, {})[f"{side}_{check_no}"] = (
                    metric.aggregate.cast("long")
                )
    table_metrics = union_all(
        tables[table].agg(*[expr.alias(name) for name, expr in exprs.items()])
        for table, exprs in aggregates.items()
    )
    metrics = table_metrics.agg(
        *[F.max(name).alias(name) for name in table_metrics.columns]
    )

    report_rows, reached = [], F.lit(True)
    for check_no, check in enumerate(checks, start=1):
        expected = (
            F.lit(0).cast("long")
            if check.expected is None
            else F.col(f"expected_{check_no}")
        )
        passed = F.coalesce(expected == F.col(f"actual_{check_no}"), F.lit(False))
        report_rows.append(
            {
                "check_no": F.lit(check_no),
                "check_name": F.lit(check.name),
                "table_name": F.lit(check.actual.table),
                "expected": expected,
                "actual": F.col(f"actual_{check_no}"),
                "passed": passed,
                "reached": reached,
            }
        )
        reached = reached & passed
    return metrics.select(explode_rows(*report_rows))


def raise_first_failure(report: DataFrame) -> None:
    """Raise ``QualityError`` for the first failed check in the report, if any."""
    if failure := report.filter(~F.col("passed")).orderBy("check_no").first():
        raise QualityError(
            failure.check_name, failure.table_name, failure.expected, failure.actual
        )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[Column | str], *measures: Column
) -> DataFrame:
    """Return the keys that occur more than once, with ``n_rows`` and any extra aggregates. Nulls count as one key."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), *measures)
        .filter(F.col("n_rows") > 1)
    )


def get_sorted_combinations(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` in ascending order, nulls first."""
    return df.select(*columns).distinct().orderBy(*columns)
