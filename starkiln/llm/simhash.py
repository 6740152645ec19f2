"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Documents whose fingerprints are within a small Hamming distance are linked and grouped into connected components.
Only distinct fingerprints are searched, so exact duplicates, which share a fingerprint, add no search cost.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starkiln.llm.batches import map_slices
from starkiln.llm.documents import with_row_key, row_key
from starkiln.llm.hash_sets import drop_rows
from starkiln.llm.vantage_points import find_close_components
from starkiln.operators.graph import connected_components
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed integer: the strict bitwise majority of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and lowercased (ASCII only). A text shorter than a shingle is treated as a
    single shingle. Null and blank texts have fingerprint 0.
    """
    return map_slices(
        text, lambda: partial(_compute_fingerprints, shingle_words), "bigint"
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, ``fingerprint`` and ``component_id`` (the component's minimum doc_id) for each row of ``docs``.

    Null and blank texts share a component. Duplicate rows are preserved. Rows with a null id are linked as usual, and
    ``component_id`` is null only if every id in the component is null. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    members, representatives = _find_components(fingerprints, max_distance)
    component_ids = lookup_join(
        members,
        representatives.select("component", F.col("key.doc_id").alias("component_id")),
        "component",
        "inner",
    )
    labelled = lookup_join(
        fingerprints,
        stage(component_ids.select("fingerprint", "component_id")),
        "fingerprint",
    )
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per component, keeping the smallest doc_id (nulls last).

    Ties on doc_id, such as duplicate rows, are broken by row content.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    _, representatives = _find_components(fingerprints, max_distance)
    key_counts = (
        fingerprints.groupBy("key").count().join(representatives, "key", "left")
    )
    duplicate_keys = stage(
        key_counts.filter(F.col("component").isNull() | (F.col("count") > 1))
    )
    unique_docs = drop_rows(docs, duplicate_keys.select("key"))
    tied_keys = duplicate_keys.dropna(subset="component").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    first_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unique_docs.union(
        lookup_join(with_row_key(docs), tied_keys, "key", "inner")
        .groupBy("key")
        .agg(first_row)
        .select("row.*")
    )


def merge_close_clusters(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Reassign ``cluster`` so that rows linked by an existing cluster or a similar ``fingerprint`` share one value.

    ``df`` should already be staged, and neither column may be null. Ids are not used, so they may be null or
    duplicated.
    """
    members = stage(
        find_close_components(stage(df.select("fingerprint").distinct()), max_distance)
    )
    df = stage(
        lookup_join(df, members.withColumnRenamed("component", "node"), "fingerprint")
    )
    node_ranges = df.groupBy("cluster").agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    split_clusters = stage(node_ranges.filter(F.col("least") < F.col("greatest")))
    if split_clusters.isEmpty():
        return df.withColumn("cluster", F.col("node")).drop("node")
    edges = (
        lookup_join(df, split_clusters, "cluster", "inner")
        .select("node", "least")
        .filter("node != least")
        .distinct()
    )
    joined = lookup_join(df, stage(connected_components(edges)), "node")
    return joined.withColumn("cluster", F.coalesce("component", "node")).drop(
        "node", "component"
    )


def _stage_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stage(
        docs.select(
            row_key().alias("key"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )


def _find_components(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``component`` of each distinct fingerprint and the ``key`` of each component's representative row."""
    rank = F.struct(F.col("key.doc_id").isNull().alias("unknown"), "key")
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    members = stage(
        find_close_components(
            distinct_fingerprints.select("fingerprint"), max_distance
        ).join(distinct_fingerprints, "fingerprint")
    )
    return members, stage(
        members.groupBy("component").agg(F.min("rank")["key"].alias("key"))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.LargeBinaryArray) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        majority_bits[row] = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return pa.array(np.packbits(majority_bits).view(np.int64))
