"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.operators.joins import lookup_join
from starkiln.operators.shaping import explode_rows
from starkiln.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component ID (the component's smallest node) and component size.

    ``edge_list`` has two integer columns. In each iteration, every node merges into the node with the smallest hash
    among itself and its neighbours. The graph shrinks by a constant factor on average regardless of its topology, so
    even a long chain needs only O(log n) iterations, and fully contracted components drop out. Each iteration is
    staged to truncate the lineage.
    """
    src, dst = (F.col(name) for name in edge_list.columns)
    bidirectional = explode_rows(
        {"node": src, "neighbour": dst}, {"node": dst, "neighbour": src}
    )
    edges = stage(edge_list.filter(src != dst).select(bidirectional))
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(stage(_choose_merge_targets(edges, seed=len(merges))))
        contracted = _relabel(edges, merges[-1], "node", "neighbour")
        edges = stage(contracted.filter(F.col("node") != F.col("neighbour")).distinct())

    roots = merges.pop()
    while merges:
        roots = stage(_relabel(merges.pop(), roots, "target"))
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, stage(components), "target", "inner").drop("target")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        "node", F.explode(F.array("node", "neighbour")).alias("choice")
    )
    return candidates.groupBy("node").agg(
        F.min_by("choice", F.xxhash64(F.lit(seed), "choice")).alias("target")
    )


def _relabel(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    relabelled = df
    for column in columns:
        joined = lookup_join(
            relabelled,
            mapping.select("node", "target").toDF(column, "_merged"),
            column,
            like=df,
        )
        relabelled = joined.withColumn(column, F.coalesce("_merged", column)).drop(
            "_merged"
        )
    return relabelled
