"""High-cardinality aggregations whose per-task memory does not grow with the input."""

import re

from pyspark.sql import DataFrame

from starkiln.session import settings
from starkiln.sources.scratch import stage

# Spark sizes tasks by compressed bytes, but a group takes 10 to 50 times as much space in a task's hash table.
SCAN_BYTES_PER_TASK = 8 << 20
SHUFFLE_BYTES_PER_TASK = 16 << 20

_SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def aggregate_in_small_tasks(df: DataFrame) -> DataFrame:
    """Eagerly compute and stage an aggregation in small partitions, or return it as is if its input fits in one.

    Larger inputs produce more tasks rather than larger ones, on both sides of every shuffle. Unlike repartitioning by
    the grouping keys, this preserves map-side partial aggregation of skewed keys. Parquet row groups are never split.
    """
    spark = df.sparkSession
    input_bytes = _estimate_input_bytes(df)
    scan_bytes = min(
        _parse_byte_size(spark.conf.get(_SCAN_SETTING)), SCAN_BYTES_PER_TASK
    )
    if input_bytes <= scan_bytes:
        return df
    conf_overrides = {
        _SCAN_SETTING: scan_bytes,
        _SHUFFLE_SETTING: min(
            _parse_byte_size(spark.conf.get(_SHUFFLE_SETTING, "64m")),
            SHUFFLE_BYTES_PER_TASK,
        ),
        _PARTITIONS_SETTING: max(
            int(spark.conf.get(_PARTITIONS_SETTING)), input_bytes // SCAN_BYTES_PER_TASK
        ),
    }
    with settings(spark, {key: str(value) for key, value in conf_overrides.items()}):
        return stage(df)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the sizes of the plan's inputs, skipping unknown sizes, which Spark reports as ``Long.MaxValue``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    return sum(size for size in sizes if size < (1 << 63) - 1)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
