"""Readers for typed extracts: a folder with one Parquet table per feed, named ``<feed>.parquet``."""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkiln import schemas

# Default load timestamps for a folder's initial extracts and its follow-up delivery.
LOAD_TIME = datetime(2025, 1, 1)
NEXT_LOAD_TIME = datetime(2025, 2, 1)

_SCHEMAS = {**schemas.BRONZE, **schemas.DELIVERIES, "feed_lines": schemas.LINE_ARCHIVE}


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the six raw feeds, keyed by feed name."""
    return {feed: read_extract(spark, folder, feed) for feed in schemas.BRONZE}


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a run log, that has a known size and is read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
