import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starkiln.operators.ordering import (
    add_lead_by_key,
    add_row_number,
    add_running_total,
    add_running_total_by_key,
)
from starkiln.operators.versions import latest_per_key
from starkiln.plans.views import build_row_number_query
from starkiln.sources.extracts import create_local_dataframe
from tests.support import to_multiset, get_max_partition_share


@pytest.fixture
def rows(spark):
    random_choice = random.Random(2).choice
    column_domains = [None, "hot", "hot", "é", "z", ""], [None, *range(9)], [1, 2, 50]
    values = [tuple(map(random_choice, column_domains)) for _ in range(200)]
    return create_local_dataframe(spark, values, "key string, place int, amount int")


def test_row_numbers_match_global_window(either_route, rows):
    expected_df = rows.select(F.row_number().over(Window.orderBy(*rows.columns)), "*")
    assert to_multiset(add_row_number(rows, rows.columns, "n")) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("slice_bits", [1, 3, 10])
def test_row_number_query_matches_global_window(spark, rows, slice_bits):
    expected_df = rows.select(F.row_number().over(Window.orderBy(*rows.columns)), "*")
    query = build_row_number_query(
        "SELECT *, count(*) AS copies FROM {rows} GROUP BY ALL",
        rows.columns,
        "n",
        slice_bits,
    )
    assert to_multiset(spark.sql(query, rows=rows)) == to_multiset(expected_df)


def test_row_number_query_distributes_duplicates_across_tasks(spark, as_if_large):
    query = build_row_number_query(
        "SELECT id, if(id = 1, 200001, 1) AS copies FROM range(3)", ["id"], "n"
    )
    numbered_df = spark.sql(query)
    assert to_multiset(
        numbered_df.groupBy("id").agg(
            F.min("n"), F.max("n"), F.count_distinct("n"), F.count("*")
        )
    ) == to_multiset(
        [
            (0, 1, 1, 1, 1),
            (1, 2, 200_002, 200_001, 200_001),
            (2, 200_003, 200_003, 1, 1),
        ]
    )
    assert get_max_partition_share(numbered_df) < 0.3


def test_add_row_number_handles_empty_input(rows):
    assert add_row_number(rows.filter("amount < 0"), ["key"], "n").collect() == []


def test_duplicate_rows_are_spread_across_partitions_and_numbered_consecutively(
    spark, as_if_large
):
    skewed_df = spark.range(24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 5000, id) AS key"
    )
    numbered_df = add_row_number(skewed_df, ["key"], "n")
    assert (
        numbered_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 6_000
    )
    assert tuple(
        numbered_df.filter("key = 5000")
        .selectExpr("min(n)", "max(n)", "count(DISTINCT n)")
        .first()
    ) == (
        2_501,
        14_500,
        12_000,
    )


def test_running_totals_match_global_window(either_route, rows):
    order_by = [F.desc("amount"), "key", "place"]
    window = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    expected_df = rows.select(
        "*", F.sum("amount").over(window), F.row_number().over(window)
    )
    assert to_multiset(
        add_running_total(rows, order_by, F.col("amount"), "so_far", number="n")
    ) == to_multiset(expected_df)


def test_running_totals_by_key_match_partitioned_window(either_route, rows):
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy("place", "amount").rowsBetween(
        Window.unboundedPreceding, 0
    )
    expected_df = rows.select(
        "*", F.sum("amount").over(running_window), F.sum("amount").over(key_window)
    )
    assert to_multiset(
        add_running_total_by_key(
            rows, "key", ["place", "amount"], F.col("amount"), "so_far", "all"
        )
    ) == to_multiset(expected_df)


def test_lead_by_key_matches_partitioned_window(either_route, rows):
    expected_df = rows.select(
        "*", F.lead("place").over(Window.partitionBy("key").orderBy("place", "amount"))
    )
    assert to_multiset(
        add_lead_by_key(rows, F.col("key"), ["place", "amount"], F.col("place"), "next")
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_keeps_entire_row_regardless_of_partitioning(spark, partitions):
    values = [
        (1, 1, "old"),
        (1, 2, None),
        (1, None, "z"),
        (2, 3, "a"),
        (2, 3, "b"),
        (2, 3, None),
        (3, None, None),
    ]
    df = create_local_dataframe(
        spark, values, "id int, day int, name string"
    ).repartition(partitions)
    assert to_multiset(latest_per_key(df, ["id"], ["day"])) == to_multiset(
        [(1, 2, None), (2, 3, "b"), (3, None, None)]
    )
