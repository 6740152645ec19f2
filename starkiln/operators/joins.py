"""Equi-joins that handle key skew on either side."""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.shaping import union_all
from starkiln.operators.sizing import (
    get_broadcast_threshold,
    is_small,
    get_max_rows_per_key,
    estimate_size_bytes,
)
from starkiln.session import run_concurrently
from starkiln.sources.layouts import Layout
from starkiln.sources.scratch import stage

# Caps the broadcast list of skewed keys. Less skewed keys are still joined, each in a single task.
MAX_HEAVY_KEYS = 10_000

# The sampling fraction is chosen so that a key at the skew threshold is sampled about this many times.
_SAMPLE_HITS_AT_THRESHOLD = 200

# Initial estimate of a lookup row's stored size, used to derive how many keys fit in a broadcast.
_BYTES_PER_KEY = 32

# A partial broadcast costs extra scans of the left side. It does not pay off below this key count or share of rows.
_MIN_FREQUENT_KEYS = 100
_MIN_FREQUENT_SHARE = 0.2


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "left",
    where: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join on the column ``on`` and the optional ``where`` condition, with the same result as a regular join.

    A ``table`` within the broadcast threshold is left for Spark to broadcast; ``stage`` a derived table first so
    that its size is known. A larger one is shuffled, with skewed keys (including null) salted across many tasks.
    ``like`` is a cheaper DataFrame with the key distribution of ``rows``, such as the input to a chain of joins.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"lookup cannot do a {how} join")
    if is_small(table):
        return _join(rows, table, [on], how, where)
    table = table.filter(F.col(on).isNotNull())
    # Salting the right side is only correct if the join never has to detect that a row matched in no salt bucket.
    can_salt_right = how == "inner" or (how == "left" and where is None)
    skewed_keys = _estimate_skewed_keys(
        rows if like is None else like,
        table if can_salt_right else table.filter(F.lit(False)),
        on,
    )
    return (
        _join(rows, table, [on], how, where)
        if skewed_keys.isEmpty()
        else _grid_join(rows, table, skewed_keys, on, how, where)
    )


def lookup_join_all(
    rows: DataFrame, tables: Mapping[str, DataFrame], layout: Layout | None = None
) -> DataFrame:
    """Left-join each ``{join key: table}`` to cheap-to-scan ``rows``, with the same result as regular joins.

    Chained lookups shuffle every row once per large table, wider each time. Instead, this broadcasts each large
    table's most frequent keys and shuffles a row only where its key is rare, before the broadcast joins widen it.
    With a ``layout``, the result is clustered by it; already clustered rows that need no shuffle join are not moved.
    """
    if layout and layout.is_scattered(rows):
        return layout.gathered(lookup_join_all(rows, tables)).drop(layout.name)
    if is_small(rows) or all(map(is_small, tables.values())):
        joined = rows
        for on, table in tables.items():
            joined = lookup_join(joined, table, on, like=rows)
        return joined
    join_plans = run_concurrently(
        rows.sparkSession,
        *[
            partial(_plan_join_branches, rows, table, on)
            for on, table in tables.items()
        ],
    )
    subsets, shuffled_subsets = [], []
    for branches in product(*join_plans):
        subset = rows
        # Filter on numeric keys first, as they are cheaper to look up than strings.
        for branch in sorted(
            branches, key=lambda branch: (branch.on, "string") in rows.dtypes
        ):
            subset = branch.choose(subset)
        for branch in sorted(branches, key=lambda branch: branch.is_broadcast):
            subset = branch.join(subset)
        (
            subsets
            if all(branch.is_broadcast for branch in branches)
            else shuffled_subsets
        ).append(subset)
    subsets.insert(
        0,
        (
            layout.gathered(union_all(shuffled_subsets)).drop(layout.name)
            if layout
            else union_all(shuffled_subsets)
        ),
    )
    lookup_cols = [
        name for on, table in tables.items() for name in table.columns if name != on
    ]
    return union_all(subsets).select(*rows.columns, *lookup_cols)


def stage_for_lookup(rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """Stage expensive ``rows`` if a ``lookup_join`` with any of the tables would recompute them to detect skew."""
    return rows if all(map(is_small, tables)) else stage(rows)


def stage_distinct_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Stage the distinct values of ``key`` for ``semi_join_keys`` and ``anti_join_keys``."""
    return stage(rows.select(key.alias("_key")).distinct())


def semi_join_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``. The comparison is null-safe only inside a struct key."""
    return lookup_join(rows.withColumn("_key", key), keys, "_key", "left_semi").drop(
        "_key"
    )


def anti_join_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose key has no match in ``keys``, the complement of ``semi_join_keys``."""
    return lookup_join(rows.withColumn("_key", key), keys, "_key", "left_anti").drop(
        "_key"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    aliases = {key: f"{key}_of_table" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()] + (
        [] if where is None else [where]
    )
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class _JoinBranch:
    """A broadcast or shuffle branch of a join, covering all rows or only those with or without ``frequent`` keys."""

    table: DataFrame
    on: str
    is_broadcast: bool
    frequent: DataFrame | None = None
    heavy: DataFrame | None = None

    def choose(self, rows: DataFrame) -> DataFrame:
        if self.frequent is None:
            return rows
        return _join(
            rows,
            F.broadcast(self.frequent),
            [self.on],
            "left_semi" if self.is_broadcast else "left_anti",
        )

    def join(self, rows: DataFrame) -> DataFrame:
        if self.heavy is None:
            return _join(rows, self.table, [self.on], "left")
        return _grid_join(rows, self.table, self.heavy, self.on, "left", None)


def _plan_join_branches(
    rows: DataFrame, table: DataFrame, on: str
) -> list[_JoinBranch]:
    """Plan one or two join branches for the table. Every row belongs to exactly one."""
    if is_small(table):
        return [_JoinBranch(table, on, True)]
    broadcast_subset = _select_broadcast_subset(rows, table, on)
    frequent_keys = None if broadcast_subset is None else broadcast_subset.select(on)
    shuffle_branch = _JoinBranch(
        table.filter(F.col(on).isNotNull()), on, False, frequent_keys
    )
    skewed_keys = shuffle_branch.choose(
        _estimate_skewed_keys(rows, shuffle_branch.table, on)
    )
    shuffle_branch = (
        shuffle_branch
        if skewed_keys.isEmpty()
        else replace(shuffle_branch, heavy=skewed_keys)
    )
    return (
        [shuffle_branch]
        if broadcast_subset is None
        else [shuffle_branch, _JoinBranch(broadcast_subset, on, True, frequent_keys)]
    )


def _select_broadcast_subset(
    rows: DataFrame, table: DataFrame, on: str
) -> DataFrame | None:
    """Return the table's rows for as many of the most frequent keys as can be broadcast, or None if not worthwhile."""
    threshold = get_broadcast_threshold(rows.sparkSession)
    max_keys = threshold // _BYTES_PER_KEY
    if max_keys < _MIN_FREQUENT_KEYS:
        return None
    key_counts = stage(rows.groupBy(on).agg(F.count("*").alias("_uses")))
    # Safe to collect: n rows have fewer than sqrt(2n) distinct key frequencies.
    histogram = sorted(key_counts.groupBy("_uses").count().collect(), reverse=True)
    cum_keys = list(accumulate(n_keys for _, n_keys in histogram))
    cum_rows = list(accumulate(frequency * n_keys for frequency, n_keys in histogram))
    while (cutoff := bisect_right(cum_keys, max_keys) - 1) >= 0 and cum_rows[
        cutoff
    ] >= _MIN_FREQUENT_SHARE * cum_rows[-1]:
        frequent_keys = key_counts.filter(
            F.col("_uses") >= histogram[cutoff][0]
        ).select(on)
        subset = stage(
            _join(table, F.broadcast(frequent_keys), [on], "left_semi").hint(
                "rebalance"
            ),
            "zstd",
        )
        if is_small(subset):
            return subset
        max_keys = int(0.9 * cum_keys[cutoff] * threshold / estimate_size_bytes(subset))
    return None


def _estimate_skewed_keys(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Estimate how many salt buckets each skewed key needs on each side. This affects task balance, never results."""
    threshold = get_max_rows_per_key(left.sparkSession)
    fraction = min(1.0, _SAMPLE_HITS_AT_THRESHOLD / threshold)
    sample = (
        left.select(on, F.lit(True).alias("_left"))
        .union(right.select(on, F.lit(False)))
        .sample(fraction, seed=1)
    )
    # A few buckets per task even out hash partitioning; more would only replicate the other side further.
    max_buckets = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def bucket_count(is_side: Column) -> Column:
        required = F.ceil(F.count_if(is_side) / (fraction * threshold))
        return F.greatest(F.least(required, F.lit(max_buckets)), F.lit(1)).cast("int")

    grid_size = F.col("_left_pieces").cast("long") * F.col("_right_pieces")
    return stage(
        sample.groupBy(on)
        .agg(
            bucket_count(F.col("_left")).alias("_left_pieces"),
            bucket_count(~F.col("_left")).alias("_right_pieces"),
        )
        .filter(grid_size > 1)
        .orderBy(grid_size.desc())
        .limit(MAX_HEAVY_KEYS)
    )


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    skewed_keys: DataFrame,
    on: str,
    how: str,
    where: Column | None,
) -> DataFrame:
    """Join each skewed key on a (left salt, right salt) grid, so that each pair of rows matches in exactly one cell.

    A row's salt is derived from its input partition ID. Unlike a random salt, this is deterministic across task
    retries; unlike a row hash, it also spreads identical rows.
    """

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # The counts must come first: after pruning a struct column, Spark 4.1 misplaces a later generator input.
        bucket_counts = [
            F.coalesce(name, F.lit(1)).alias(name)
            for name in ("_left_pieces", "_right_pieces")
        ]
        with_counts = _join(df, F.broadcast(skewed_keys), [on], "left").select(
            *bucket_counts, *df.columns
        )
        partition_id = F.spark_partition_id()
        salt = F.when(F.col(on).isNull(), partition_id).otherwise(
            partition_id % F.col(f"_{side}_pieces")
        )
        other_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"_{other_side}_pieces") - 1)
        )
        return with_counts.withColumn(f"_{side}_piece", salt).withColumn(
            f"_{other_side}_piece", other_salts
        )

    salted_right = (
        add_salts(right, "right", "left")
        .drop("_left_pieces", "_right_pieces")
        .withColumn("_hit", F.lit(True))
    )
    joined = _join(
        add_salts(left, "left", "right"),
        salted_right,
        [on, "_left_piece", "_right_piece"],
        how,
        where,
    )
    if how == "left":
        # A key that is skewed on the right always has matches, so drop the unmatched rows from its empty cells.
        joined = joined.filter(F.col("_hit") | (F.col("_right_pieces") == 1))
    return joined.drop(
        "_left_piece", "_right_piece", "_left_pieces", "_right_pieces", "_hit"
    )
