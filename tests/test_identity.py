"""Identity resolution tests. All customer records are synthetic."""

import random
from datetime import date, timedelta

from starkiln.identity.duplicates import build_identity_clusters
from starkiln.identity.linkage import compute_match_scores
from starkiln.identity.queries import customer_match_scores
from starkiln.sources.extracts import create_local_dataframe
from tests.support import to_multiset, expected

CUSTOMER_MASTER_SCHEMA = (
    "customer_id bigint, customer_number string, first_name string, last_name string, birthdate date, "
    "new_gen string, country string"
)


def test_unsupervised_matching_detects_injected_duplicates(spark):
    rng = random.Random(7)
    names = ["".join(rng.choices("abcdefghik", k=6)) for _ in range(140)]
    birthdates = [date(1950, 1, 1) + timedelta(days) for days in range(20_000)]
    value_pools = names[:40], names[40:], birthdates, ["Female", "Male"], "UVWXYZ"
    customers = [(n, f"C{n}", *map(rng.choice, value_pools)) for n in range(1500)]
    duplicates = []
    for n, number, first, last, birthdate, gender, country in customers[:150]:
        new_number = f"D{n}"
        variants = [
            (number, first, last, None),
            (new_number, first.upper(), last, birthdate),
            (new_number, first, last + "x", birthdate),
        ]
        duplicates.append(
            (n + 5000, *variants[n % 3], rng.choice([gender, "n/a"]), country)
        )
    reused_number_rows = [
        (n + 7000, f"C{n}", *map(rng.choice, value_pools)) for n in range(200, 400)
    ]

    scores = compute_match_scores(
        create_local_dataframe(
            spark,
            [*customers, *duplicates, *reused_number_rows, (9999, *[None] * 6)],
            CUSTOMER_MASTER_SCHEMA,
        )
    ).collect()
    predicted_pairs = {
        (row.customer_id_a, row.customer_id_b)
        for row in scores
        if row.match_probability > 0.5
    }
    true_pairs = {(n, n + 5000) for n in range(150)}
    assert len(scores) > 2 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.97 * max(
        len(true_pairs), len(predicted_pairs)
    )


def test_earlier_non_match_in_block_does_not_suppress_candidate_pairs(
    spark, either_route
):
    last_names = ["Zubrowski", "Miller", "Miler", "Millers"]
    customers = [
        (n, f"C{n}", "Anna", name, date(1990, 1, 1), "Female", "Peru")
        for n, name in enumerate(last_names, start=1)
    ]
    customers += [
        (n, "c9 ", f"First{n}", f"Last{n}", None, None, None) for n in (5, 6, 7)
    ]
    pairs_df = compute_match_scores(
        create_local_dataframe(spark, customers, CUSTOMER_MASTER_SCHEMA)
    ).select("customer_id_a", "customer_id_b")
    assert to_multiset(pairs_df) == to_multiset(
        [(2, 3), (2, 4), (5, 6), (5, 7), (6, 7)]
    )


def test_large_identity_cluster_scales_linearly(spark):
    customers_df = spark.range(30_000).selectExpr(
        "id AS cst_id",
        "if(id < 15000, 'SHARED', string(id)) AS cst_key",
        "'A' AS cst_firstname",
        "'B' AS cst_lastname",
    )
    birthdates_df = customers_df.selectExpr(
        "cst_key AS cid", "DATE '1990-01-01' AS bdate"
    )
    assert to_multiset(
        build_identity_clusters(customers_df, birthdates_df).drop("customer_id")
    ) == {(0, 30_000): 30_000}

    master_df = create_local_dataframe(
        spark,
        [(n, "SHARED", "A", "B", None, None, None) for n in range(5_000)],
        CUSTOMER_MASTER_SCHEMA,
    )
    assert compute_match_scores(master_df).count() == 4_999


def test_empty_input_returns_no_scores(spark, empty_folder):
    assert customer_match_scores(spark, empty_folder).collect() == []
