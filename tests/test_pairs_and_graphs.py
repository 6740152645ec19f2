import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from starkiln.operators.baskets import find_frequent_itemsets, compute_pair_affinity
from starkiln.operators.graph import connected_components
from starkiln.operators.similarity import (
    count_one_edit_pairs,
    expand_member_pairs,
    find_one_edit_pairs,
)
from starkiln.sources.extracts import create_local_dataframe
from tests.support import to_multiset


def test_one_edit_pairs_match_brute_force_levenshtein(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("aé😀", repeat=size)
    ]
    rows = [(1, word) for word in words] + [(2, "a"), (2, "ab"), (2, "ba"), (3, "b")]
    words_df = create_local_dataframe(spark, rows, "block int, word string")
    expected_pairs = (
        words_df.toDF("block", "a")
        .join(words_df.toDF("block", "b"), "block")
        .filter("a < b AND levenshtein(a, b) = 1")
    )
    actual_pairs = find_one_edit_pairs(words_df, ["block"], "word")
    assert to_multiset(
        actual_pairs.selectExpr(
            "block", "least(word_a, word_b)", "greatest(word_a, word_b)"
        )
    ) == to_multiset(expected_pairs)

    actual_counts = count_one_edit_pairs(
        words_df.withColumn("n", F.length("word") + 1), ["block"], "word", "n"
    )
    expected_counts = expected_pairs.groupBy("block").agg(
        F.expr("sum((length(a) + 1) * (length(b) + 1))")
    )
    assert to_multiset(actual_counts) == to_multiset(expected_counts) + to_multiset(
        [(3, 0)]
    )


def test_large_block_of_similar_strings_avoids_pairwise_comparison(spark):
    words_df = spark.range(60_000).selectExpr(
        "1 AS block", "concat('same start ', id, '/', id) AS word"
    )
    assert find_one_edit_pairs(words_df, ["block"], "word").collect() == []


@pytest.mark.parametrize("tile_side", [2, 512])
def test_expand_member_pairs_returns_each_pair_once(spark, tile_side):
    groups = {"x": range(7), "y": range(10, 15), "unlinked": range(20, 23)}
    members = create_local_dataframe(
        spark,
        [(name, n) for name, ids in groups.items() for n in ids],
        "group string, member int",
    )
    group_pairs = create_local_dataframe(
        spark, [("x", "x"), ("y", "x")], "group_a string, group_b string"
    )
    expected_pairs = [*combinations(groups["x"], 2), *product(groups["y"], groups["x"])]
    assert to_multiset(
        expand_member_pairs(group_pairs, members, tile_side).select(
            "member_a", "member_b"
        )
    ) == to_multiset(expected_pairs)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((1000, n) for n in range(900, 1000)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-3, -1),
    ]
    actual_df = connected_components(
        create_local_dataframe(
            spark, [*edges, (7777, 7777), (None, 8888)], "a bigint, b bigint"
        )
    )
    components = [range(400), range(900, 1001), range(-3, 0)]
    assert to_multiset(actual_df) == to_multiset(
        (node, nodes[0], len(nodes)) for nodes in components for node in nodes
    )


@pytest.fixture
def baskets():
    rng = random.Random(6)
    random_baskets = [
        sorted(rng.sample("abcdefgh", rng.choice([1, 2, 2, 3, 7]))) for _ in range(40)
    ]
    return random_baskets + [list("auvwxyz")] * 3 + [list("pqrstu")] * 2


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_local_dataframe(spark, rows, "basket int, item string")


@pytest.mark.parametrize(("min_baskets", "large_basket"), [(3, 256), (3, 4), (1, 2)])
def test_pair_counts_are_exact_for_any_large_basket_threshold(
    spark, baskets, min_baskets, large_basket
):
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected_rows = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n / item_counts[a],
            n / item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert to_multiset(
        compute_pair_affinity(
            make_basket_items(spark, baskets), min_baskets, large_basket
        )
    ) == to_multiset(expected_rows)


def test_basket_with_all_items_is_counted_without_pair_explosion(spark):
    small_baskets = spark.range(100_000).selectExpr(
        "id DIV 2 AS basket", "id % 50000 AS item"
    )
    all_items_basket = spark.range(50_000).selectExpr("-1 AS basket", "id AS item")
    actual_df = compute_pair_affinity(
        small_baskets.union(all_items_basket), min_baskets=3
    )
    assert to_multiset(
        actual_df.groupBy(F.col("item_b") - F.col("item_a"), "n_both").count()
    ) == to_multiset([(1, 3, 25_000)])


@pytest.mark.parametrize(
    ("min_baskets", "min_share", "needed"),
    [(3, 0.001, 3), (1, 0.2, 9), (99, 0.001, 99)],
)
def test_frequent_itemsets_match_brute_force_counts(
    spark, baskets, min_baskets, min_share, needed
):
    subset_counts = Counter(
        subset
        for items in baskets
        for size in range(2, 8)
        for subset in combinations(items, size)
    )
    actual_rows = find_frequent_itemsets(
        make_basket_items(spark, baskets), min_baskets, min_share
    ).collect()
    assert {tuple(row["items"]): row.n_baskets for row in actual_rows} == {
        s: n for s, n in subset_counts.items() if n >= needed
    }
