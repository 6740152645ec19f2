"""Operators that conform a DataFrame to a target table's keys, column names, schema and load timestamp."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starkiln.functions.dates import timestamp_literal
from starkiln.functions.text import first_matching_label
from starkiln.schemas import LOAD_TIMESTAMP_COLUMN, MAX_TEXT_WIDTH


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return reduce(lambda acc, key: acc.filter(F.col(key).isNotNull()), keys, df)


def project_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``{new name: column or SQL expression}`` in the given order."""
    return df.selectExpr(*select_list(columns))


def select_list(columns: Mapping[str, str]) -> list[str]:
    """Build a SQL select list from ``{new name: column or SQL expression}``."""
    return [f"{source} AS {name}" for name, source in columns.items()]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in order and cast to their declared types. Raises if one is missing."""
    return df.selectExpr(
        *[
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ]
    )


def first_oversized_column(
    schema: StructType, max_length: int = MAX_TEXT_WIDTH
) -> Column:
    """Return the name of a row's first string column longer than ``max_length`` characters, or null."""
    return first_matching_label(
        {
            field.name: F.length(field.name) > max_length
            for field in schema
            if field.dataType == StringType()
        }
    )


def add_load_timestamp(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add a fixed load timestamp to all rows, so that a repeated or resumed run writes identical output."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_literal(load_time))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Return a generator column that explodes each input row into ``rows``, each given as ``{column name: value}``."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )
