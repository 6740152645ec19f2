from datetime import date
from functools import partial

import pytest

from starkiln.catalog import QUERIES
from starkiln.schemas import LOAD_TIMESTAMP_COLUMN
from starkiln.sources.extracts import read_extract
from starkiln.sources.warehouse import Table
from starkiln.streaming import master_data, sales
from starkiln.streaming.replay import Replay, run_replay
from starkiln.streaming.sink import MicroBatch
from tests.support import (
    EXTRACT_SCHEMAS,
    assert_same_table,
    to_multiset,
    expected,
    feed,
    count_rows_written_since,
)

STREAMING_QUERY_NAMES = [name for name in QUERIES if name.startswith("stream_")]


def test_redelivered_order_lines_are_deduplicated(
    spark, either_route, awkward_folder, warehouse
):
    order_lines = read_extract(spark, awkward_folder, "crm_sales_details")
    stream_reader = spark.readStream.schema(order_lines.schema)
    for _ in range(2):
        order_lines.write.mode("append").parquet(f"{warehouse.root}/inbox")
        sales.drop_redeliveries(
            warehouse, stream_reader.parquet(f"{warehouse.root}/inbox")
        ).awaitTermination()
    actual_df = warehouse.by_name("silver", "silver_sales").drop(LOAD_TIMESTAMP_COLUMN)
    assert_same_table(actual_df, expected(awkward_folder, "stream_dedup_sales"))


def test_customer_master_retracts_rows_on_new_matches_and_join_key_changes(
    spark, warehouse, tmp_path
):
    feed_names = ("crm_customer_info", "erp_customer_data", "erp_customer_location")
    for name in feed_names:
        (tmp_path / name).mkdir()
    streams = [
        spark.readStream.schema(EXTRACT_SCHEMAS[name]).parquet(f"{tmp_path}/{name}")
        for name in feed_names
    ]

    def ingest_and_collect(name, *rows):
        feed(spark, name, rows).write.mode("append").parquet(f"{tmp_path}/{name}")
        master_data.keep_customer_master(warehouse, *streams).awaitTermination()
        return to_multiset(
            master_data.master_table(warehouse)
            .read()
            .select("customer_number", "country", "new_gen")
        )

    def make_customer(customer_number, year):
        return 1, customer_number, "A", "B", "S", None, date(year, 1, 1)

    assert ingest_and_collect("erp_customer_data", ("NASC2", None, "F")) == {}
    assert ingest_and_collect("crm_customer_info", make_customer("C1", 2020)) == {
        ("C1", None, "n/a"): 1
    }
    assert ingest_and_collect(
        "erp_customer_location", ("c-1", "DE"), ("C1 ", "DE")
    ) == {("C1", "Germany", "n/a"): 2}
    assert ingest_and_collect("crm_customer_info", make_customer("C2", 2022)) == {
        ("C2", None, "Female"): 1
    }
    assert ingest_and_collect("crm_customer_info", make_customer("C1", 2021)) == {
        ("C2", None, "Female"): 1
    }


def test_micro_batch_writes_only_changed_customers(spark, warehouse, tmp_path):
    def ingest_and_count_written_rows(customer_ids, year):
        previous_version = table.version()
        records = [
            (customer_id, f"C{customer_id}", "A", "B", "S", "F", date(year, 1, 1))
            for customer_id in customer_ids
        ]
        feed(spark, "crm_customer_info", records).write.mode("append").parquet(
            str(tmp_path)
        )
        stream = spark.readStream.schema(EXTRACT_SCHEMAS["crm_customer_info"]).parquet(
            str(tmp_path)
        )
        master_data.keep_latest_customers(warehouse, stream).awaitTermination()
        return count_rows_written_since(table, previous_version)

    table = master_data.latest_customers_table(warehouse)
    assert ingest_and_count_written_rows(range(5000), 2020) == 5000
    assert (
        ingest_and_count_written_rows(range(50), 2020)
        == ingest_and_count_written_rows(range(50), 2019)
        == 0
    )
    assert ingest_and_count_written_rows(range(4975, 5025), 2021) == 50
    assert table.read().count() == 5025


def test_table_rejects_batches_from_different_checkpoint(
    spark, awkward_folder, warehouse
):
    replay = Replay.of_rows(read_extract(spark, awkward_folder, "crm_customer_info"))
    run_replay(
        partial(master_data.keep_latest_customers, warehouse), replay, deliveries=1
    )
    table = master_data.latest_customers_table(warehouse)
    query_id, batch_id = table.version().notes["stream_customers"]
    assert query_id and batch_id == 0
    with pytest.raises(RuntimeError, match="another checkpoint"):
        MicroBatch("customers", "another query", 0, spark.range(0)).is_new_to(table)
