"""Size and skew checks used to choose between a standard plan and one that splits skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_KEY_SETTING = "spark.starkiln.maxRowsPerKey"
DEFAULT_ROWS_PER_KEY = 250_000


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task may process before the key is split."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on its source files. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold. Does not trigger a job."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def has_skewed_key(rows: DataFrame, key: Column) -> bool:
    """Return whether any value of ``key``, including null, exceeds the per-key row limit."""
    if is_small(rows):
        return False
    return (
        not rows.groupBy(key)
        .count()
        .filter(F.col("count") > get_max_rows_per_key(rows.sparkSession))
        .isEmpty()
    )
