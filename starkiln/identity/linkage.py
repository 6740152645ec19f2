"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969), fitted by expectation maximization.

Each field of a record pair has an agreement level. The u probabilities (level rates among non-matches) are estimated
from value frequencies; the m probabilities (level rates among matches) are learned from the candidate pairs.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.codes import UNKNOWN
from starkiln.operators.checks import find_duplicate_keys
from starkiln.operators.joins import stage_distinct_keys, lookup_join, semi_join_keys
from starkiln.operators.shaping import drop_null_keys, explode_rows, project_rename
from starkiln.operators.similarity import (
    count_one_edit_pairs,
    expand_member_pairs,
    find_one_edit_pairs,
)
from starkiln.session import run_concurrently
from starkiln.sources.scratch import stage

# Comparison field -> SQL that normalizes it from the customer master. Blanks, unknowns and the placeholder
# birth date become null, so they count neither for nor against a match.
COMPARISON_FIELDS = {
    "number": "nullif(upper(rtrim(customer_number)), '')",
    "first_name": r"nullif(upper(regexp_replace(first_name, '^\\h+|\\h+$', '')), '')",
    "last_name": r"nullif(upper(regexp_replace(last_name, '^\\h+|\\h+$', '')), '')",
    "birthdate": "nullif(CAST(birthdate AS string), '1900-01-01')",
    "gender": f"nullif(new_gen, '{UNKNOWN}')",
    "country": f"upper(nullif(country, '{UNKNOWN}'))",
}
NAME_FIELDS = ("first_name", "last_name")
AGREEMENT_LEVELS = ("different", "similar", "same")

_EM_ITERATIONS = 100


def compute_match_scores(customer_master: DataFrame) -> DataFrame:
    """Return candidate customer ID pairs with their per-field agreement levels and estimated match probability.

    ``match_weight`` is the log2 likelihood ratio of the agreement pattern for a match versus a non-match.
    """
    records = stage(
        project_rename(
            customer_master, {"id": "customer_id", **COMPARISON_FIELDS}
        ).distinct()
    )
    pairs, u_probs, n_records = run_concurrently(
        customer_master.sparkSession,
        lambda: stage(_compare_fields(generate_candidate_pairs(records))),
        lambda: _estimate_chance_agreement_rates(records),
        records.count,
    )
    # Safe to collect: each of the six fields has at most four values, regardless of data size.
    patterns = pairs.groupBy(*COMPARISON_FIELDS).count().collect()
    m_probs, prior = fit_match_rates(
        patterns, u_probs, max(n_records * (n_records - 1) / 2, 1)
    )

    weight = F.lit(0.0)
    for name in COMPARISON_FIELDS:
        level_weights = F.lit(np.log2(m_probs[name] / u_probs[name]).tolist())
        weight += F.coalesce(F.get(level_weights, name), F.lit(0.0))
    best_scores = pairs.groupBy("id_a", "id_b").agg(
        F.max(F.struct(weight.alias("weight"), *COMPARISON_FIELDS)).alias("best")
    )
    odds_against = F.pow(2.0, -F.col("best.weight")) * ((1 - prior) / prior)
    return best_scores.select(
        F.col("id_a").alias("customer_id_a"),
        F.col("id_b").alias("customer_id_b"),
        *[
            F.get(F.lit(list(AGREEMENT_LEVELS)), F.col("best")[name]).alias(
                f"{name}_agreement"
            )
            for name in COMPARISON_FIELDS
        ],
        F.col("best.weight").alias("match_weight"),
        (1 / (1 + odds_against)).alias("match_probability"),
    )


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Pair records ``a`` and ``b`` with the same number, or the same birth date and names within edit distance 1.

    Records that agree on all fields are deduplicated to their minimum ID, and each duplicate is paired only with that
    canonical record. This keeps the work linear in the number of exact duplicates without missing distinct candidates.
    """
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    has_blocking_key = F.col("number").isNotNull() | (
        F.col("birthdate").isNotNull() & full_name.isNotNull()
    )
    record_structs = records.filter(has_blocking_key).select(
        "id", F.struct(*COMPARISON_FIELDS).alias("fields")
    )
    min_ids = stage(record_structs.groupBy("fields").agg(F.min("id").alias("first")))
    canonical_record, source_record = (
        F.col("fields").withField("id", F.col(name)) for name in ("first", "id")
    )
    duplicate_pairs = lookup_join(record_structs, min_ids, "fields", "inner").select(
        canonical_record.alias("a"), source_record.alias("b")
    )

    deduplicated = min_ids.select(
        "fields.*", canonical_record.alias("member")
    ).withColumn("name", full_name)
    with_number = drop_null_keys(deduplicated, "number")
    with_birthdate_and_name = drop_null_keys(deduplicated, "birthdate", "name")
    members = with_number.select(F.array("number").alias("group"), "member").union(
        with_birthdate_and_name.select(F.array("birthdate", "name"), "member")
    )
    similar_names = find_one_edit_pairs(
        with_birthdate_and_name.select("birthdate", "name").distinct(),
        ["birthdate"],
        "name",
    )
    exact_links = find_duplicate_keys(members, ["group"]).selectExpr(
        "group AS group_a", "group AS group_b"
    )
    links = stage(
        exact_links.union(
            similar_names.select(
                *[F.array("birthdate", f"name_{side}") for side in "ab"]
            )
        )
    )
    linked_members = semi_join_keys(
        members,
        F.col("group"),
        stage_distinct_keys(links, F.explode(F.array("group_a", "group_b"))),
    )

    is_ordered = "member_a.id < member_b.id"
    pair_exprs = (
        f"if({is_ordered}, member_a, member_b)",
        f"if({is_ordered}, member_b, member_a)",
    )
    return duplicate_pairs.union(
        expand_member_pairs(links, linked_members).selectExpr(*pair_exprs).distinct()
    ).filter("a.id < b.id")


def fit_match_rates(
    patterns: Sequence[Mapping], u_probs: Mapping[str, np.ndarray], n_all_pairs: float
) -> tuple[dict[str, np.ndarray], float]:
    """Fit per-field m probabilities and the prior match probability over all pairs from agreement pattern counts."""
    counts = np.array([pattern["count"] for pattern in patterns], dtype=float)
    levels = np.arange(len(AGREEMENT_LEVELS))
    observed = {
        name: np.array(
            [-1 if pattern[name] is None else pattern[name] for pattern in patterns]
        )[:, None]
        == levels
        for name in u_probs
    }
    initial_m_probs = np.array([0.1, 0.1, 0.8])
    m_probs, expected_matches = dict.fromkeys(u_probs, initial_m_probs), counts / 2
    for _ in range(_EM_ITERATIONS):
        prior = (expected_matches.sum() + 0.5) / (n_all_pairs + 1)
        log_odds = np.log(prior / (1 - prior)) + sum(
            observed[f] @ np.log(m_probs[f] / u_probs[f]) for f in u_probs
        )
        expected_matches = counts / (1 + np.exp(-log_odds))
        level_counts = {
            name: expected_matches @ one_hot + initial_m_probs
            for name, one_hot in observed.items()
        }
        m_probs = {
            name: weights / weights.sum() for name, weights in level_counts.items()
        }
    return m_probs, float(prior)


def _compare_fields(pairs: DataFrame) -> DataFrame:
    def agreement_level(name: str) -> Column:
        a, b = F.col("a")[name], F.col("b")[name]
        is_similar = (
            F.levenshtein(a, b, 1) == 1 if name in NAME_FIELDS else F.lit(False)
        )
        return F.when(a == b, 2).when(is_similar, 1).when(a != b, 0).alias(name)

    return pairs.select(
        F.col("a.id").alias("id_a"),
        F.col("b.id").alias("id_b"),
        *map(agreement_level, COMPARISON_FIELDS),
    )


def _estimate_chance_agreement_rates(records: DataFrame) -> dict[str, np.ndarray]:
    """Estimate per-field u probabilities over all record pairs, using value frequencies to avoid a cross join."""
    values = records.select(
        explode_rows(
            *[
                {"field": F.lit(name), "value": F.col(name)}
                for name in COMPARISON_FIELDS
            ]
        )
    )
    frequency = F.count("*").cast("double").alias("n")
    value_counts = stage(
        values.filter("value IS NOT NULL").groupBy("field", "value").agg(frequency)
    )
    name_counts = value_counts.filter(F.col("field").isin(*NAME_FIELDS))
    similar_counts = dict(
        count_one_edit_pairs(name_counts, ["field"], "value", "n").collect()
    )
    totals = (
        value_counts.groupBy("field")
        .agg(F.expr("sum(n) * (sum(n) - 1) / 2"), F.expr("sum(n * (n - 1) / 2)"))
        .collect()
    )

    level_counts = {
        name: np.full(len(AGREEMENT_LEVELS), 0.5) for name in COMPARISON_FIELDS
    }
    for name, n_pairs, n_same in totals:
        n_similar = similar_counts.get(name, 0.0)
        level_counts[name] += [
            max(n_pairs - n_similar - n_same, 0.0),
            n_similar,
            n_same,
        ]
    return {name: counts / counts.sum() for name, counts in level_counts.items()}
