"""Operators for versioned records: deduplication, validity ranges and current-version filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.ordering import add_lead_by_key


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the greatest row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest.

    Partial aggregation reduces each task's rows to one per key before the shuffle, so skewed keys are not a bottleneck.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
    latest_df = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_latest"))
    return latest_df.select(
        *[name if name in keys else f"_latest.{name}" for name in df.columns]
    )


def add_next_start_date(
    df: DataFrame,
    key: Column,
    start_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the start date of the next version of the same key. Versions with a null start sort first."""
    return add_lead_by_key(
        df, key, [start_col, *tiebreakers], F.col(start_col).cast("date"), output_col
    )


def add_validity_ranges(
    df: DataFrame, key: Column, start_col: str, tiebreakers: Sequence[str], end_col: str
) -> DataFrame:
    """Set ``end_col`` to the day before the next version starts, or to null for the latest version."""
    with_next_start_df = add_next_start_date(
        df, key, start_col, tiebreakers, "_next_start"
    )
    return with_next_start_df.withColumn(end_col, F.date_sub("_next_start", 1)).drop(
        "_next_start"
    )


def filter_current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, identified by a null ``end_col``."""
    return df.filter(F.col(end_col).isNull())
