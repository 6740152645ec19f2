"""Column statistics for any number of tables, computed in a single scan of each."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starkiln.functions.measures import zero_if_null, total
from starkiln.functions.text import shape
from starkiln.operators.grouping import aggregate_in_small_tasks
from starkiln.operators.shaping import explode_rows, union_all
from starkiln.sources.extracts import create_local_dataframe

# 2^14 HyperLogLog registers: about 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# All columns share one shuffle. Each value goes in a typed column (slot) to preserve its type's sort order.
_SLOT_TYPES = {
    "number": "bigint",
    "day": "date",
    "moment": "timestamp_ntz",
    "text": "string",
}
_SLOT_OF_TYPE = {
    "int": "number",
    **{data_type: slot for slot, data_type in _SLOT_TYPES.items()},
}


def profile_tables(tables: Mapping[str, DataFrame], *measures: Column) -> DataFrame:
    """Return each table's row count, null cell count and any extra aggregates."""
    profiles = []
    for name, df in tables.items():
        null_count = F.expr(
            " + ".join(f"count(*) - count(`{column}`)" for column in df.columns)
        )
        counts = F.count("*").alias("n_rows"), null_count.alias("n_null_cells")
        profiles.append(df.agg(F.lit(name).alias("table_name"), *counts, *measures))
    return union_all(profiles)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact counts and min/max for every column, plus blank count, padded count and max length for strings."""
    fields = [(name, field) for name, df in tables.items() for field in df.schema]
    unpivoted = union_all(
        df.select(
            explode_rows(
                *[
                    _build_cell_columns(i, field)
                    for i, (table, field) in enumerate(fields)
                    if table == name
                ]
            )
        )
        for name, df in tables.items()
    )
    text, frequency = F.col("text"), F.col("count")
    is_null = F.expr(" AND ".join(f"{slot} IS NULL" for slot in _SLOT_TYPES))
    statistics = (
        unpivoted.groupBy("column_no", *_SLOT_TYPES)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("n_rows"),
            total(F.when(is_null, frequency)).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            _as_text({slot: F.min(slot) for slot in _SLOT_TYPES}).alias("min_value"),
            _as_text({slot: F.max(slot) for slot in _SLOT_TYPES}).alias("max_value"),
            F.sum(F.when(F.trim(text) == "", frequency)).alias("n_blank"),
            F.sum(
                F.when((F.trim(text) != "") & (F.trim(text) != text), frequency)
            ).alias("n_padded"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
    metadata = [
        (index, table, field.name, _get_slot(field) == "text")
        for index, (table, field) in enumerate(fields)
    ]
    metadata_df = create_local_dataframe(
        unpivoted.sparkSession,
        metadata,
        "column_no int, table_name string, column_name string, is_text boolean",
    )
    return metadata_df.join(
        aggregate_in_small_tasks(statistics), "column_no", "left"
    ).select(
        "table_name",
        "column_name",
        *[
            zero_if_null(name).alias(name)
            for name in ("n_rows", "n_null", "n_distinct")
        ],
        "min_value",
        "max_value",
        *[
            F.when(F.col("is_text"), zero_if_null(name)).alias(name)
            for name in ("n_blank", "n_padded")
        ],
        "max_length",
    )


def estimate_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Only the sketches are shuffled."""

    def estimate_column(table: str, column: str) -> dict[str, Column]:
        # Hashing maps all types to one, and preserves empty strings, which the sketch would otherwise ignore.
        sketch = F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
        )
        return {
            "table_name": F.lit(table),
            "column_name": F.lit(column),
            "n_values": F.count(column),
            "approx_distinct": F.least(F.hll_sketch_estimate(sketch), F.count(column)),
        }

    return union_all(
        df.select(
            explode_rows(*[estimate_column(name, column) for column in df.columns])
        )
        for name, df in tables.items()
    )


def count_format_patterns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each format pattern (``shape``) per column, for tables of string columns."""
    unpivoted = union_all(
        df.unpivot(
            [F.lit(name).alias("table_name")], df.columns, "column_name", "value"
        )
        for name, df in tables.items()
    )
    return unpivoted.groupBy(
        "table_name", "column_name", shape("value").alias("shape")
    ).agg(F.count("*").alias("n_rows"))


def _get_slot(field: StructField) -> str:
    return _SLOT_OF_TYPE[field.dataType.simpleString()]


def _build_cell_columns(index: int, field: StructField) -> dict[str, Column]:
    sources = {
        slot: f"`{field.name}`" if slot == _get_slot(field) else "NULL"
        for slot in _SLOT_TYPES
    }
    values = {
        slot: F.expr(f"CAST({sources[slot]} AS {data_type})")
        for slot, data_type in _SLOT_TYPES.items()
    }
    return {"column_no": F.lit(index), **values}


def _as_text(slots: Mapping[str, Column]) -> Column:
    truncated_timestamp = F.substring_index(slots["moment"].cast("string"), ".", 1)
    return F.coalesce(
        slots["text"],
        slots["number"].cast("string"),
        slots["day"].cast("string"),
        truncated_timestamp,
    )
