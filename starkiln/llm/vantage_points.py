"""Exact near-duplicate search over distinct 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node partitions its fingerprints by Hamming distance to a vantage point. By the triangle inequality, fingerprints
within r bits of each other differ by at most r in that distance, so only those near the boundary can have a match on
the other side. The top of the tree is built by aggregation, one level at a time, replicating fingerprints up to r bits
outside the boundary to the inner side. Every close pair therefore shares a leaf. These leaves are the shards, and each
task builds the remaining subtree for one shard in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.operators.graph import connected_components
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import stage

# The default size targets one shard per shuffle partition, within these limits. Larger shards need less replication.
MIN_SHARD_SIZE = 100_000
MAX_SHARD_SIZE = 2_000_000

_LEAF_SIZE = 128
_COMPARISONS_PER_STEP = 1 << 18

# A split is not worth its overhead if the larger side retains more than this fraction of the rows.
_USEFUL_SHARE = 0.9


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return all pairs ``one`` < ``other`` within ``max_distance`` bits. ``fingerprint`` values must be distinct."""

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        values = np.unique(shard["fingerprint"].to_numpy())
        left, right = np.sort(
            np.hstack([np.empty((2, 0), int), *search(values, max_distance)]), axis=0
        )
        return pa.table({"one": values[left], "other": values[right]})

    shards = build_overlapping_shards(fingerprints, max_distance, shard_size)
    return (
        shards.groupBy("shard")
        .applyInArrow(find_shard_pairs, "one bigint, other bigint")
        .distinct()
    )


def find_close_components(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Label each fingerprint with its ``component``: the smallest fingerprint reachable through close pairs.

    Pairs are never shuffled. Each shard computes local components, which are merged via the replicated boundary rows.
    """

    def find_shard_components(shard: pa.Table) -> pa.Table:
        values = np.unique(shard["fingerprint"].to_numpy())
        return pa.table(
            {
                "fingerprint": values,
                "root": values[
                    _union_find_roots(len(values), search(values, max_distance))
                ],
            }
        )

    shards = build_overlapping_shards(fingerprints, max_distance, shard_size)
    local_roots = shards.groupBy("shard").applyInArrow(
        find_shard_components, "fingerprint bigint, root bigint"
    )
    roots = stage(
        local_roots.groupBy("fingerprint").agg(
            F.min("root").alias("node"), F.collect_set("root").alias("roots")
        )
    )
    cross_shard_edges = roots.select(
        "node", F.explode(F.array_remove("roots", F.col("node")))
    ).distinct()
    if roots.filter(F.size("roots") > 1).isEmpty():
        return roots.select("fingerprint", F.col("node").alias("component"))
    joined = lookup_join(roots, stage(connected_components(cross_shard_edges)), "node")
    return joined.select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )


def build_overlapping_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return (shard, fingerprint) rows such that any two fingerprints within ``max_distance`` share a shard.

    Shards are split until they fit ``shard_size``, unless a split would replicate nearly all rows. That happens at
    distances of around ten bits, where the triangle inequality no longer prunes any candidates.
    """
    if shard_size is None:
        n_partitions = int(
            fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shard_size = min(
            max(fingerprints.count() // n_partitions, MIN_SHARD_SIZE), MAX_SHARD_SIZE
        )
    # A shard's ID is its path in the tree. A pseudo-random vantage point splits even a dense cluster.
    shards = stage(fingerprints.select(F.lit("").alias("shard"), "fingerprint"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.xxhash64("shard")))
    while True:
        distances = shards.withColumn("distance", distance)
        radii = stage(_choose_split_radii(distances, max_distance, shard_size))
        if radii.isEmpty():
            return shards
        sides = F.array(
            F.when(F.col("radius").isNull(), F.lit("")),
            F.when(F.col("distance") <= F.col("radius") + max_distance, F.lit("i")),
            F.when(F.col("distance") > F.col("radius"), F.lit("o")),
        )
        assignments = lookup_join(distances, radii, "shard").withColumn(
            "side", F.explode(F.array_compact(sides))
        )
        shards = stage(
            assignments.select(F.concat("shard", "side").alias("shard"), "fingerprint")
        )


def search(values: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the indices of every close pair exactly once, in arrays of shape (2, n).

    Each node compares its members with each other and with query points from other branches.
    """
    bits = values.view(np.uint64)
    rng = np.random.default_rng(0)
    stack = [(np.arange(len(bits)), np.arange(0))]
    while stack:
        members, queries = stack.pop()
        if len(members) <= _LEAF_SIZE:
            yield from _compare_fingerprints(bits, members, queries, max_distance)
            continue
        vantage_point = rng.integers(2**64, dtype=np.uint64)
        member_dist, query_dist = (
            np.bitwise_count(bits[indices] ^ vantage_point)
            for indices in (members, queries)
        )
        radius = int(
            np.abs(np.cumsum(np.bincount(member_dist)) - len(member_dist) / 2).argmin()
        )
        is_inner = member_dist <= radius
        bound = radius + max_distance
        stack.append(
            (
                members[is_inner],
                np.append(
                    queries[query_dist <= bound],
                    members[~is_inner & (member_dist <= bound)],
                ),
            )
        )
        stack.append((members[~is_inner], queries[query_dist > radius - max_distance]))


def _choose_split_radii(
    distances: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """For each oversized shard, return the split radius that minimizes the size of its larger side."""
    by_distance = Window.partitionBy("shard").orderBy("distance")
    inner_size = F.sum("count").over(
        by_distance.rangeBetween(Window.unboundedPreceding, max_distance)
    )
    outer_size = F.sum("count").over(
        by_distance.rangeBetween(1, Window.unboundedFollowing)
    )
    sizes = {
        "size": F.sum("count").over(Window.partitionBy("shard")),
        "larger": F.greatest(inner_size, outer_size),
    }
    return (
        distances.groupBy("shard", "distance")
        .count()
        .withColumns(sizes)
        .filter(
            (F.col("size") > shard_size)
            & (F.col("larger") <= _USEFUL_SHARE * F.col("size"))
        )
        .groupBy("shard")
        .agg(F.min_by("distance", F.struct("larger", "distance")).alias("radius"))
    )


def _compare_fingerprints(
    bits: np.ndarray, members: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    candidates = np.append(members, queries)
    batch_size = _COMPARISONS_PER_STEP // _LEAF_SIZE
    for start in range(0, len(candidates) if len(members) else 0, batch_size):
        is_close = (
            np.bitwise_count(
                bits[candidates[start : start + batch_size], None] ^ bits[members]
            )
            <= max_distance
        )
        candidate_idx, member_idx = np.divmod(np.flatnonzero(is_close), len(members))
        if (is_ordered := member_idx < candidate_idx + start).any():
            yield np.stack(
                [
                    members[member_idx[is_ordered]],
                    candidates[candidate_idx[is_ordered] + start],
                ]
            )


def _union_find_roots(n_nodes: int, edge_batches: Iterator[np.ndarray]) -> np.ndarray:
    """Return the smallest index in each node's component, running union-find on one batch of edges at a time."""
    parents = np.arange(n_nodes)

    def find(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(
            node_parents := parents[nodes], grandparents := parents[node_parents]
        ):
            parents[nodes] = grandparents
        return node_parents

    for edges in edge_batches:
        while edges.size:
            edges = np.sort(find(edges), axis=0)
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(parents, edges[1], edges[0])
    return find(np.arange(n_nodes))
