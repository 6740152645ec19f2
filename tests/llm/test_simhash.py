import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starkiln.llm.queries import simhash_components
from starkiln.llm.simhash import drop_near_duplicates, near_duplicate_components
from starkiln.llm.vantage_points import (
    find_close_components,
    find_close_pairs,
    build_overlapping_shards,
    search,
)
from starkiln.sources.extracts import create_local_dataframe
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def brute_force_components(values, max_distance):
    components = {value: {value} for value in values}
    for left, right in brute_force_pairs(components, max_distance):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {value: min(component) for value, component in components.items()}


@pytest.fixture(scope="module")
def values():
    """Return unrelated fingerprints, a dense cluster, and a long random-walk chain of near-duplicates."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(700)] + [0, UINT64_MASK, 1 << 63]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(11) << 53 for _ in range(400)]
    for _ in range(400):
        fingerprints.append(
            fingerprints[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 12])
def test_vp_tree_finds_each_pair_within_distance_once(values, distance):
    actual = [
        tuple(sorted(pair))
        for edges in search(values, distance)
        for pair in values[edges].T.tolist()
    ]
    assert sorted(actual) == brute_force_pairs(values.tolist(), distance)


def test_overlapping_shards_respect_size_limit_and_preserve_all_edges(spark, values):
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in values.tolist()], "fingerprint bigint"
    )
    shard_sizes = [
        size
        for _, size in build_overlapping_shards(fingerprints_df, 2, 600)
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(shard_sizes) > 2 and max(shard_sizes) <= 600
    assert sorted(
        map(tuple, find_close_pairs(fingerprints_df, 2, 600).collect())
    ) == brute_force_pairs(values.tolist(), 2)
    assert dict(
        find_close_components(fingerprints_df, 2, 600).collect()
    ) == brute_force_components(values.tolist(), 2)


def test_components_and_deduplication_match_brute_force_on_edge_cases(
    spark, either_route
):
    near_duplicates = [
        (n, f"{generate_prose(n % 3, 1500)} {generate_prose(n, n % 7)}")
        for n in range(1, 30)
    ]
    rows = [
        *near_duplicates,
        (None, generate_prose(0, 1500).upper()),
        *[(n, generate_prose(50)) for n in range(100, 140)],
        *make_edge_case_rows(),
    ]
    fingerprints = [(doc_id, plain_fingerprint(text)) for doc_id, text, *_ in rows]
    roots = brute_force_components({value for _, value in fingerprints}, 2)
    assert len(set(roots.values())) < len(roots)
    ids_by_root = {
        root: [n for n, value in fingerprints if roots[value] == root and n is not None]
        for root in roots.values()
    }

    docs = with_clashing_columns(create_documents_df(spark, rows))
    actual = [
        (n, value & UINT64_MASK, component)
        for n, value, component in near_duplicate_components(docs).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (n, value, min(ids_by_root[roots[value]], default=None))
        for n, value in fingerprints
    )
    deduplicated_rows = to_multiset(drop_near_duplicates(docs))
    assert deduplicated_rows <= to_multiset(docs)
    assert to_multiset(row[:1] for row in deduplicated_rows.elements()) == to_multiset(
        (min(doc_ids, default=None),) for doc_ids in ids_by_root.values()
    )


def test_query_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    create_documents_df(spark, [(1, None), (2, "A b  C")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark_hash = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    expected = [(1, "0" * 16, 1), (2, f"{spark_hash & UINT64_MASK:016x}", 2)]
    assert to_multiset(simhash_components(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_handles_empty_table(spark):
    assert near_duplicate_components(create_documents_df(spark, [])).collect() == []
