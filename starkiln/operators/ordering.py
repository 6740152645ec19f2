"""Row numbers, running totals and lead values without moving a whole table or skewed key to a single partition.

Rows are range-partitioned and sorted. Each partition is processed independently and then offset by the totals of
the preceding partitions. Only those totals, one value per partition, are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.measures import zero_if_null, total
from starkiln.operators.joins import lookup_join
from starkiln.operators.sizing import has_skewed_key
from starkiln.sources.scratch import stage

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row's position in the lower 33 bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def add_row_number(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Prepend a column ``name`` that numbers the rows 1 to N in the given order, without gaps."""
    partitioned = _range_partition_and_sort(df, order_by)
    return partitioned.select(_global_row_number(partitioned).alias(name), *df.columns)


def add_running_total(
    df: DataFrame, order_by: Order, value: Column, name: str, number: str | None = None
) -> DataFrame:
    """Add the inclusive running total of the integer ``value``, and optionally a row number column ``number``."""
    partitioned = _range_partition_and_sort(df, order_by)
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {
        name: _partition_offset(partitioned, value)
        + F.sum(zero_if_null(value)).over(running_window)
    }
    if number:
        new_cols[number] = _global_row_number(partitioned)
    return partitioned.withColumns(new_cols).drop("_slice", "_position")


def add_running_total_by_key(
    df: DataFrame, key: str, order_by: Order, value: Column, name: str, total_name: str
) -> DataFrame:
    """Add each key's running total of a positive count as ``name``, and the key's overall total as ``total_name``."""
    if not has_skewed_key(df, F.col(key)):
        key_window = Window.partitionBy(key).orderBy(*order_by)
        running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: F.sum(value).over(running_window),
                total_name: F.sum(value).over(full_window),
            }
        )
    global_totals = stage(
        add_running_total(df, [key, *order_by], value, name).withColumn(
            "_group", F.struct(key)
        )
    )
    offsets = global_totals.groupBy("_group").agg(
        F.min(F.col(name) - value).alias("_start"), F.sum(value).alias(total_name)
    )
    with_offsets = lookup_join(global_totals, stage(offsets), "_group", "inner")
    return with_offsets.select(
        *df.columns, (F.col(name) - F.col("_start")).alias(name), total_name
    )


def add_lead_by_key(
    df: DataFrame, key: Column, order_by: Order, value: Column, name: str
) -> DataFrame:
    """Add the ``value`` of the next row with the same key, or null for the last row. Null keys form one group.

    Uses a ``lead`` window if no key is skewed, and otherwise a self-join on the next row number.
    """
    if not has_skewed_key(df, key):
        return df.withColumn(
            name, F.lead(value).over(Window.partitionBy(key).orderBy(*order_by))
        )
    numbered = add_row_number(df, [key, *order_by], "_number").withColumn(
        "_group", F.struct(key.alias("key"))
    )
    next_rows = numbered.select(
        (F.col("_number") - 1).alias("_number"), "_group", value.alias(name)
    )
    return numbered.join(next_rows, ["_number", "_group"], "left").select(
        *df.columns, name
    )


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID (``_slice``) and index within it (``_position``).

    The result is staged because Spark resamples the range bounds on every run.
    """
    # Using the input partition ID as the last range key spreads even a large group of ties across partitions.
    partitioned = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    position_cols = {"_slice": F.spark_partition_id(), "_position": position}
    return stage(partitioned.sortWithinPartitions(*order_by).withColumns(position_cols))


def _global_row_number(partitioned: DataFrame) -> Column:
    return _partition_offset(partitioned, F.lit(1)) + F.col("_position") + 1


def _partition_offset(partitioned: DataFrame, value: Column) -> Column:
    totals = dict(partitioned.groupBy("_slice").agg(total(value)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
