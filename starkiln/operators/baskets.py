"""Market basket analysis. The input is a DataFrame of distinct, non-null (``basket``, ``item``) rows."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.measures import zero_if_null
from starkiln.operators.joins import lookup_join
from starkiln.operators.shaping import union_all
from starkiln.operators.similarity import expand_member_pairs
from starkiln.session import run_concurrently
from starkiln.sources.scratch import stage

# Baskets up to this size are exploded into pairs, which bounds the work per input row. Larger ones are only probed.
LARGE_BASKET_THRESHOLD = 256


def compute_pair_affinity(
    items: DataFrame, min_baskets: int, size_threshold: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return exact counts, confidence and lift for item pairs that co-occur in at least ``min_baskets`` baskets."""
    items = stage(items)
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    n_baskets, frequent_items, large_baskets = run_concurrently(
        items.sparkSession,
        basket_sizes.count,
        lambda: _find_frequent_items(items, min_baskets),
        lambda: stage(basket_sizes.filter(F.col("size") > size_threshold)),
    )
    candidates = lookup_join(items, frequent_items, "item", "left_semi")
    pairs = _count_small_basket_pairs(
        lookup_join(candidates, large_baskets, "basket", "left_anti", like=items)
    )
    if not large_baskets.isEmpty():
        pairs = _add_large_basket_counts(
            pairs,
            stage(
                lookup_join(candidates, large_baskets, "basket", "inner", like=items)
            ),
            min_baskets,
        )

    counts = pairs = stage(pairs.filter(F.col("n_both") >= min_baskets))
    for side in "ab":
        counts = lookup_join(
            counts,
            frequent_items.toDF(f"item_{side}", f"n_{side}"),
            f"item_{side}",
            "inner",
            like=pairs,
        )
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return counts.withColumns(
        {
            "confidence_ab": n_both / n_a,
            "confidence_ba": n_both / n_b,
            "lift": n_both * float(n_baskets) / (n_a.cast("double") * n_b),
        }
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, min_share: float
) -> DataFrame:
    """Return the itemsets of two or more items found in at least ``min_baskets`` and ``min_share`` of all baskets.

    Baskets are first pruned to their frequent items. There are at most (mean basket size / ``min_share``) of those,
    which bounds the size of every pruned basket. Each iteration then extends the frequent itemsets by one item.
    An iteration is an aggregation and a join, both of which can spill to disk; identical baskets collapse to one row.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    items = stage(items)
    n_baskets = items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_share)) * n_baskets), 1)
    pruned = lookup_join(
        items, _find_frequent_items(items, min_count), "item", "left_semi"
    )
    baskets = pruned.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("rest")
    )
    candidates = _extend_itemsets(
        baskets.select(
            F.slice("rest", 1, 0).alias("items"), "rest", F.lit(1).alias("n_baskets")
        )
    )
    frequent_itemsets = []
    support_count = F.sum("n_baskets").alias("n_baskets")
    while not frequent_itemsets or not frequent_itemsets[-1].isEmpty():
        if frequent_itemsets:
            candidates = lookup_join(
                candidates, frequent_itemsets[-1].select("items"), "items", "left_semi"
            )
        candidates = _extend_itemsets(
            stage(
                candidates.filter(F.size("rest") > 0)
                .groupBy("items", "rest")
                .agg(support_count)
            )
        )
        frequent_itemsets.append(
            stage(
                candidates.groupBy("items")
                .agg(support_count)
                .filter(F.col("n_baskets") >= min_count)
            )
        )
    return union_all(frequent_itemsets).withColumn(
        "support", F.col("n_baskets") / n_baskets
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by each item in ``rest``, keeping the items after that one as the new ``rest``."""
    exploded = itemsets.select("*", F.posexplode("rest").alias("position", "item"))
    suffix = F.slice("rest", F.col("position") + 2, F.size("rest"))
    return exploded.select(
        F.array_append("items", F.col("item")).alias("items"),
        suffix.alias("rest"),
        "n_baskets",
    )


def _find_frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    return stage(items.groupBy("item").count().filter(F.col("count") >= min_baskets))


def _count_small_basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select(
        "items", F.posexplode("items").alias("position", "item_a")
    )
    suffix = F.slice("items", F.col("position") + 2, F.size("items"))
    pairs = exploded.select("item_a", F.explode(suffix).alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("n_both"))


def _add_large_basket_counts(
    pairs: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Add co-occurrence counts from large baskets, probing only for pairs that can still reach ``min_baskets``."""
    merged = union_all(
        [pairs, _find_large_basket_candidate_pairs(large_baskets, min_baskets)]
    )
    candidates = merged = stage(
        merged.groupBy("item_a", "item_b").agg(
            zero_if_null(F.sum("n_both")).alias("n_small")
        )
    )
    item_counts = stage(large_baskets.groupBy("item").count())
    for side in "ab":
        candidates = lookup_join(
            candidates,
            item_counts.toDF(f"item_{side}", f"large_{side}"),
            f"item_{side}",
            like=merged,
        )
    large_a = zero_if_null("large_a")
    large_b = zero_if_null("large_b")
    candidates = stage(
        candidates.filter(F.col("n_small") + F.least(large_a, large_b) >= min_baskets)
    )

    rarer_item = F.when(large_a <= large_b, F.col("item_a")).otherwise(F.col("item_b"))
    other_item = F.when(large_a <= large_b, F.col("item_b")).otherwise(F.col("item_a"))
    probes = lookup_join(
        candidates.withColumn("item", rarer_item),
        large_baskets.select("item", "basket"),
        "item",
        "inner",
    )
    matches = probes.withColumn("item", other_item).join(
        large_baskets, ["item", "basket"], "left_semi"
    )
    counts = [
        candidates.withColumn("n", F.col("n_small")),
        matches.withColumn("n", F.lit(1)),
    ]
    return union_all(counts).groupBy("item_a", "item_b").agg(F.sum("n").alias("n_both"))


def _find_large_basket_candidate_pairs(
    large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Return a superset of the pairs that share ``min_baskets`` large baskets, using prefix filtering.

    The smallest of k shared baskets cannot be among either item's k - 1 largest. Those can therefore be pruned
    without losing a pair, so a few huge baskets generate no candidates at all.
    """
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    largest = large_baskets.withColumn(
        "_rank", F.row_number().over(size_window)
    ).filter(F.col("_rank") < min_baskets)
    pruned = (
        large_baskets.join(largest, ["item", "basket"], "left_anti")
        .select("basket", "item")
        .toDF("group", "member")
    )
    self_links = pruned.select(
        F.col("group").alias("group_a"), F.col("group").alias("group_b")
    ).distinct()
    return (
        expand_member_pairs(self_links, pruned)
        .select("member_a", "member_b")
        .toDF("item_a", "item_b")
    )
