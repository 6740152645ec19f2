"""Partitioning schemes for stored tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.sizing import is_small

# Tables that are always partitioned by month, mapped to their date columns.
MONTHLY_TABLES = {
    ("silver", "silver_sales"): "sls_order_dt",
    ("gold", "fact_sales"): "order_date",
    ("gold", "monthly_product_sales"): "order_month",
}

BUCKETS_SETTING = "spark.starkiln.buckets"
DEFAULT_BUCKETS = 8

# Skip the pre-write shuffle if the output file count is at most this factor times (tasks + partitions).
_FILES_IN_PLACE = 3


@dataclass(frozen=True)
class Layout:
    """A partitioning scheme whose folders can be read and overwritten independently. ``value`` is never null."""

    name: str
    value: Column
    month_sql: str | None = None

    @classmethod
    def by_month(cls, date_column: str) -> "Layout":
        """Partition by the calendar month (yyyyMM) of a date column. Null dates go to partition 0."""
        month_sql = f"coalesce(year({date_column}) * 100 + month({date_column}), 0)"
        return cls(f"month_of_{date_column}", F.expr(month_sql), month_sql)

    @classmethod
    def by_hash(cls, spark: SparkSession, name: str, key: Column) -> "Layout":
        """Hash-partition by ``key`` into the number of buckets set by ``spark.starkiln.buckets``."""
        n_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return cls(
            f"{name}_bucket_of_{n_buckets}", F.pmod(F.xxhash64(key), F.lit(n_buckets))
        )

    def marked(self, df: DataFrame) -> DataFrame:
        """Add the partition column. Tables write DataFrames that already have it without a shuffle."""
        return df.withColumn(self.name, self.value)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files. Large partitions span several tasks."""
        return self.marked(df).hint("rebalance", self.name)

    def is_scattered(self, df: DataFrame) -> bool:
        """Return whether to rebalance a cheap-to-scan ``df``. Small inputs are faster to shuffle than to measure."""
        if is_small(df):
            return True
        files_df = df.select(
            F.spark_partition_id().alias("task"), self.value.alias("part")
        ).distinct()
        n_files, n_tasks, n_partitions = files_df.agg(
            F.count("*"), F.count_distinct("task"), F.count_distinct("part")
        ).first()
        return n_files > _FILES_IN_PLACE * (n_tasks + n_partitions)
