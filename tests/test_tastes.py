"""Test that the tiled mixture model matches a NumPy reference and shuffles far fewer rows per iteration than there are purchases."""

from datetime import date

import numpy as np
import pytest

from starkiln.models import tastes
from starkiln.models.recommendations import (
    CONVERGENCE_TOLERANCE,
    get_top_unpurchased_products,
    recommend_products,
)
from starkiln.session import settings
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.scratch import stage
from tests.support import to_multiset, shuffle_meter


def sales(spark, n_lines, n_customers, n_products):
    return spark.range(n_lines).selectExpr(
        f"id % {n_customers} - 5 AS sls_cust_id",
        f"concat('é', pmod(xxhash64(id), {n_products} DIV (1 + id % 3))) AS sls_prd_key",
        "DATE '2024-01-01' AS sls_order_dt",
    )


def reference_fit(purchase_matrix, responsibilities):
    def estimate_product_probs(responsibilities):
        counts = purchase_matrix.T @ (
            responsibilities + tastes.SMOOTHING / responsibilities.shape[1]
        )
        return counts / counts.sum(axis=0)

    log_likelihoods = []
    while len(log_likelihoods) < 3 or log_likelihoods[-1] - log_likelihoods[-2] > min(
        CONVERGENCE_TOLERANCE, max(log_likelihoods[-2] - log_likelihoods[-3], 0)
    ):
        log_probs = purchase_matrix @ np.log(estimate_product_probs(responsibilities))
        log_normalizer = np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        responsibilities = np.exp(log_probs - log_normalizer)
        log_likelihoods.append(log_normalizer.sum() / purchase_matrix.sum())
    return responsibilities.argmax(axis=1), estimate_product_probs(responsibilities)


def test_fit_on_many_sparse_tiles_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(tastes, "PURCHASES_PER_BLOCK", 70)
    monkeypatch.setattr(tastes, "PURCHASES_PER_SHELF", 25)
    pairs = sales(spark, 400, 45, 60).selectExpr(
        "sls_cust_id AS customer_id", "sls_prd_key AS product_number"
    )
    purchases = stage(pairs.distinct())
    purchases_pdf = purchases.selectExpr(
        "*", "pmod(xxhash64(customer_id), 3) AS taste"
    ).toPandas()
    purchase_matrix = (
        purchases_pdf.groupby(["customer_id", "product_number"])
        .size()
        .unstack(fill_value=0)
    )
    assignments, product_probs = reference_fit(
        purchase_matrix.to_numpy(),
        np.eye(3)[purchases_pdf.groupby("customer_id").taste.first()],
    )

    customers, scores = tastes.fit_mixture_model(purchases, 3, CONVERGENCE_TOLERANCE)
    assert to_multiset(customers) == to_multiset(
        zip(purchase_matrix.index, assignments, purchase_matrix.sum(axis=1))
    )
    expected_scores = {
        (purchase_matrix.columns[product], component): prob
        for (product, component), prob in np.ndenumerate(product_probs)
    }
    assert {
        (product, component): score for product, component, score in scores.collect()
    } == pytest.approx(expected_scores, rel=1e-9)


def test_recommendations_are_complete_on_both_sides_of_broadcast_rank_limit(spark):
    scores = spark.range(2400).selectExpr(
        "string(id % 1200) AS product_number", "id DIV 1200 AS taste", "-id AS score"
    )
    rows = [(n, n, n % 2) for n in (1, 996, 997, 998, 999, 1199)]
    customers = create_local_dataframe(
        spark, rows, "customer_id int, n_bought bigint, taste int"
    )
    purchases = customers.selectExpr(
        "customer_id", "explode(CAST(sequence(0, n_bought - 1) AS array<string>))"
    )
    actual_df = get_top_unpurchased_products(
        customers, scores, purchases.toDF("customer_id", "product_number"), top=3
    )
    expected_rows = [
        (n, k - n + 1, str(k), -k - 1200 * component)
        for n, _, component in rows
        for k in range(n, min(n + 3, 1200))
    ]
    assert to_multiset(actual_df) == to_multiset(expected_rows)


def test_iterations_do_not_shuffle_one_row_per_purchase(spark):
    n_lines = 30_000
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffle_meter(
        spark
    ) as count_shuffled_rows:
        assert (
            recommend_products(sales(spark, n_lines, 1500, 300), date(2024, 7, 1))
            .toArrow()
            .num_rows
            == 15_000
        )
    assert n_lines / 2 < count_shuffled_rows() < 4 * n_lines
