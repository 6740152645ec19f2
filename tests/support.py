"""Helpers shared by the tests."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starkiln import schemas
from starkiln.operators.sizing import ROWS_PER_KEY_SETTING
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.ledger import Version
from starkiln.sources.warehouse import Table
from starkiln.specs import build_spec_sql

EXTRACT_SCHEMAS = {
    **schemas.BRONZE,
    **schemas.DELIVERIES,
    "feed_lines": schemas.LINE_ARCHIVE,
}

# Force small inputs onto the large-data code paths: no broadcast joins, no partition coalescing, a low skew threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_KEY_SETTING: "3",
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def feed(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, EXTRACT_SCHEMAS[name])


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def write_extracts(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write one Parquet file per extract. Extracts missing from `tables` are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def expected(data_dir: str, query_name: str) -> pa.Table:
    return run_duckdb_query(data_dir, build_spec_sql(query_name))


def assert_same_table(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert equal column names, types and rows (including duplicates), ignoring row order. Floats use a tolerance."""
    actual_table = actual_df.toArrow()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    float_columns = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(
            actual_table.column_names, key=lambda name: name in float_columns
        )
    ]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for name in actual_table.column_names:
        if actual_table[name].equals(expected_table[name]):
            continue
        for index, (left, right) in enumerate(
            zip(actual_table[name].to_pylist(), expected_table[name].to_pylist())
        ):
            is_close = (
                name in float_columns
                and None not in (left, right)
                and math.isclose(left, right, rel_tol=1e-9)
            )
            assert (
                is_close or left == right
            ), f"{actual_table.slice(index, 1).to_pylist()} != {expected_table.slice(index, 1).to_pylist()}"


def count_rows_written_since(table: Table, base_version: Version) -> int:
    """Count the rows in files added to the table since `base_version`."""
    version = table.version()
    added_folders = [
        folder for folder in version.folders if folder not in base_version.folders
    ]
    return table.stored_rows(replace(version, folders=added_folders)).count()


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.selectExpr("spark_partition_id() AS task", "*").toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def shuffle_meter(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the shuffle records written by jobs run inside the `with` block."""
    sc, tag = spark.sparkContext, uuid4().hex

    def count_shuffled_rows() -> int:
        jvm_sc = sc._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
            if has_run(stage_id)
        )

    def has_run(stage_id: int) -> bool:
        return sc.statusTracker().getStageInfo(stage_id) is not None

    sc.addJobTag(tag)
    try:
        yield count_shuffled_rows
    finally:
        sc.removeJobTag(tag)
