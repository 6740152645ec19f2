"""Similarity joins and pair generation that avoid an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.measures import total
from starkiln.operators.checks import find_duplicate_keys
from starkiln.operators.joins import lookup_join, semi_join_keys
from starkiln.operators.shaping import union_all
from starkiln.sources.scratch import stage

# A group's pairs are generated in square tiles with about this many members per side.
TILE_SIDE = 512


def find_one_edit_pairs(
    df: DataFrame, block_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return the unique pairs of strings at edit distance 1 in each block, as ``<text_col>_a`` and ``<text_col>_b``.

    The rows of ``df`` must be distinct. Each string is indexed by its single-character deletion variants. Two strings
    differ by a substitution if they share a variant at the same position, and by an insertion if one is a variant of
    the other. The joins produce only true matches, so block size does not matter.
    """
    position = F.col("_position")
    text_a = f"{text_col}_a"
    text_b = f"{text_col}_b"
    variants = _generate_deletion_variants(df, text_col)
    # Nearly all variants are unique, so shuffle only their hashes to find the few duplicates.
    variant_hash = F.xxhash64(*block_keys, "_rest")
    shared_hashes = stage(
        find_duplicate_keys(variants, [variant_hash.alias("_key")]).select("_key")
    )
    candidates = stage(
        semi_join_keys(variants, variant_hash, shared_hashes).select(
            *block_keys, "_rest", "_position", F.col(text_col).alias(text_a)
        )
    )

    left = candidates.filter(position > 0)
    right = candidates.withColumnRenamed(text_a, text_b)
    substitutions = left.join(right, [*block_keys, "_rest", "_position"]).filter(
        F.col(text_a) < F.col(text_b)
    )
    insertions = left.join(
        right.filter(position == 0).drop("_position"), [*block_keys, "_rest"]
    )
    return (
        union_all([substitutions, insertions])
        .select(*block_keys, text_a, text_b)
        .distinct()
    )


def count_one_edit_pairs(
    df: DataFrame, block_keys: Sequence[str], text_col: str, weight_col: str
) -> DataFrame:
    """Count the pairs ``find_one_edit_pairs`` would return per block, as ``n_pairs``, without materialising them.

    Each string counts as ``weight_col`` occurrences.
    """
    position = F.col("_position")
    weight = F.col(weight_col).cast("double")
    # Deleting any character in a run of repeats gives the same variant, so only the first counts as an insertion.
    is_run_start = (position == 1) | (
        F.substring(text_col, position, 1) != F.substring(text_col, position - 1, 1)
    )
    by_position = (
        _generate_deletion_variants(df, text_col)
        .repartition(*block_keys, "_rest")
        .groupBy(*block_keys, "_rest", "_position")
        .agg(
            F.when(
                position > 0,
                (F.sum(weight) * F.sum(weight) - F.sum(weight * weight)) / 2,
            ).alias("replaced"),
            F.sum(F.when(position == 0, weight)).alias("shorter"),
            F.sum(F.when((position > 0) & is_run_start, weight)).alias("longer"),
        )
    )
    n_pairs = (total("replaced") + total("shorter") * total("longer")).alias("n_pairs")
    return (
        by_position.groupBy(*block_keys, "_rest")
        .agg(n_pairs)
        .groupBy(*block_keys)
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )


def expand_member_pairs(
    group_pairs: DataFrame, members: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Expand group pairs (``group_a``, ``group_b``) into member pairs (``member_a``, ``member_b``).

    ``members`` has the columns ``group`` and ``member``. A group paired with itself yields each member pair once.
    Call this last, when every pair belongs in the output. Pairs of large groups are spread across many tasks.
    """
    members = stage(members)
    tile_counts = stage(
        members.groupBy("group").agg(F.ceil(F.count("*") / tile_side).alias("tiles"))
    )
    tile = F.struct("group", F.pmod(F.xxhash64("member"), "tiles").alias("tile"))
    tiled_members = stage(
        lookup_join(members, tile_counts, "group", "inner").select(
            tile.alias("tile"), "member"
        )
    )

    pairs = group_pairs
    for side in "ab":
        group_col = f"group_{side}"
        with_counts = lookup_join(
            pairs, tile_counts.withColumnRenamed("group", group_col), group_col, "inner"
        )
        exploded = with_counts.withColumn(
            "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
        )
        pairs = exploded.withColumn(
            f"tile_{side}", F.struct(F.col(group_col).alias("group"), "tile")
        ).drop("tile", "tiles")
    # Tile pairs are small but expensive to expand, so set the partition count to prevent size-based coalescing.
    pairs = pairs.repartition(
        group_pairs.sparkSession.sparkContext.defaultParallelism, "tile_a", "tile_b"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            tiled_members.toDF(f"tile_{side}", f"member_{side}"),
            f"tile_{side}",
            "inner",
        )
    is_canonical_pair = (F.col("group_a") != F.col("group_b")) | (
        F.col("member_a") < F.col("member_b")
    )
    return pairs.filter(is_canonical_pair).select(
        *group_pairs.columns, "member_a", "member_b"
    )


def _generate_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one row per character ``_position``, with ``_rest`` holding the string with that character deleted.

    Position 0 holds the unchanged string.
    """
    position = F.col("_position")
    variant = F.concat(
        F.left(F.col(text_col), position - 1), F.substr(F.col(text_col), position + 1)
    )
    return df.withColumn(
        "_position", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    ).withColumn("_rest", variant)
