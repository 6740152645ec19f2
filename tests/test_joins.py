import random

import pytest
from pyspark.sql import functions as F

from starkiln.operators.joins import (
    stage_distinct_keys,
    lookup_join,
    semi_join_keys,
    anti_join_keys,
)
from starkiln.operators.sizing import ROWS_PER_KEY_SETTING, has_skewed_key
from starkiln.session import settings
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.scratch import stage
from tests.support import to_multiset, get_max_partition_share


@pytest.fixture
def sides(spark):
    choice = random.Random(1).choice
    left_rows = [
        (
            choice([None, "left", "left", "both", "both", "right", "alone", "few"]),
            choice([1, 2, 3]),
        )
        for _ in range(60)
    ]
    right_rows = [
        (choice([None, "right", "both", "unused"]), choice([2, 3])) for _ in range(30)
    ] + [("left", 2), ("few", 1)]
    return create_local_dataframe(
        spark, left_rows, "key string, a int"
    ), create_local_dataframe(spark, right_rows, "key string, b int")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("condition", [None, "a < b"])
def test_lookup_join_matches_native_join(either_route, sides, how, condition):
    left_df, right_df = sides
    predicate = F.expr(condition) if condition else None
    expected_df = left_df.join(
        right_df.toDF("other", "b"),
        F.expr(f"key = other AND {condition or 'true'}"),
        how,
    ).drop("other")
    assert to_multiset(
        lookup_join(left_df, right_df, "key", how, predicate).select(
            *expected_df.columns
        )
    ) == to_multiset(expected_df)


def test_skewed_right_key_adds_no_rows_for_empty_salt_buckets(spark, as_if_large):
    right_df = spark.range(20, numPartitions=1).selectExpr("1 AS key", "id")
    assert to_multiset(
        lookup_join(spark.sql("SELECT 1 AS key"), right_df, "key")
    ) == to_multiset((1, n) for n in range(20))


@pytest.mark.parametrize(
    ("left_key", "right_key"), [("0", "id"), ("NULL", "id"), ("id", "1")]
)
def test_skewed_key_on_either_side_is_spread_across_partitions(
    spark, as_if_large, left_key, right_key
):
    df = spark.range(30_000, numPartitions=32)
    left_df = df.selectExpr(f"if(id % 3 = 0, {left_key}, id) AS key")
    right_df = df.selectExpr(f"if(id % 3 = 0, {right_key}, id) AS key", "id AS value")
    with settings(
        spark, {ROWS_PER_KEY_SETTING: "500", "spark.sql.shuffle.partitions": "32"}
    ):
        assert get_max_partition_share(left_df.join(right_df, "key", "left")) > 0.25
        assert get_max_partition_share(lookup_join(left_df, right_df, "key")) < 0.12


def test_large_table_join_preserves_column_order_and_struct_fields(spark, as_if_large):
    df = stage(
        spark.range(9).selectExpr(
            "named_struct('a', id, 'b', -id, 'unused', 0) AS nested", "id % 2 AS key"
        )
    )
    assert lookup_join(
        df, spark.sql("SELECT 'x' AS label, 1 AS key"), "key"
    ).columns == ["nested", "key", "label"]
    unmatched_df = lookup_join(df, spark.sql("SELECT 0L AS key"), "key", "left_anti")
    assert to_multiset(unmatched_df.select("nested.a", "nested.b")) == to_multiset(
        (n, -n) for n in (1, 3, 5, 7)
    )


def test_lookup_join_rejects_unsupported_join_type(sides):
    with pytest.raises(ValueError, match="full"):
        lookup_join(*sides, "key", "full")


def test_null_keys_match_only_inside_a_struct(spark, either_route):
    df = create_local_dataframe(spark, [(None,), (1,), (2,)], "id int")
    filtered_df = df.filter("id IS NULL OR id = 1")
    for key, expected_matches in (
        (F.col("id"), [(1,)]),
        (F.struct("id"), [(None,), (1,)]),
    ):
        keys = stage_distinct_keys(filtered_df, key)
        assert to_multiset(semi_join_keys(df, key, keys)) == to_multiset(
            expected_matches
        )
        assert to_multiset(anti_join_keys(df, key, keys)) == to_multiset(
            df
        ) - to_multiset(expected_matches)


def test_detects_skewed_keys(spark, as_if_large):
    df = spark.range(12)
    assert not has_skewed_key(df, F.col("id") % 4)
    assert has_skewed_key(df, F.when(F.col("id") > 3, F.col("id")))
