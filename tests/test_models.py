"""Test that models beat simple baselines on held-out data, avoid data leakage and handle minimal training data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starkiln.catalog import QUERIES
from starkiln.models import buyers, demand, queries, shipping
from starkiln.models.categories import suggest_categories
from starkiln.models.recommendations import get_top_unpurchased_products
from starkiln.plans.derived import DerivedWarehouse
from starkiln.reports.queries import order_summary
from starkiln.sources.extracts import create_local_dataframe
from tests.support import to_multiset, get_data_dir, expected

MODEL_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]


@pytest.fixture
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture
def observed_orders(spark):
    """Return orders in a session that has used an Observation, as any session that loads a warehouse has."""
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    return session.range(400).selectExpr(
        "string(id) AS order_number",
        "id % 150 AS customer_id",
        "date_add(DATE '2022-10-01', int(id * 2)) AS order_date",
        "date_add(order_date, 5) AS due_date",
        "date_add(order_date, int(id % 9)) AS shipping_date",
        "shipping_date > due_date AS is_late",
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.astype(bool)
    return (
        scores.rank()[positives].sum() - positives.sum() * (positives.sum() + 1) / 2
    ) / (positives.sum() * (~positives).sum())


def test_identical_customers_share_a_segment(spark):
    identical_customers = spark.range(7).selectExpr(
        "id", "3 AS recency_days", "1 AS n_orders", "-5 AS sales_amount"
    )
    assert to_multiset(
        buyers.segment_customers(identical_customers).select("segment")
    ) == {(0,): 7}


def test_repeat_purchase_scores_ignore_orders_on_or_after_cutoff(spark):
    orders = order_summary(spark, get_data_dir("sf0.001"))
    cutoff = queries.LAST_HALF_YEAR
    with_future, without_future = (
        dict(
            buyers.predict_repeat_purchases(input_df, cutoff)
            .select("customer_id", "probability")
            .collect()
        )
        for input_df in (orders, orders.where(F.col("order_date") < cutoff))
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def test_repeat_purchase_scoring_works_in_session_with_observed_metrics(
    observed_orders,
):
    probabilities = {
        row.probability
        for row in buyers.predict_repeat_purchases(
            observed_orders, queries.LAST_HALF_YEAR
        ).collect()
    }
    assert len(probabilities) > 1 and all(
        0 <= probability <= 1 for probability in probabilities
    )


def test_forecast_extrapolates_trend_and_seasonality_from_pre_cutoff_data(spark):
    def monthly_quantity(month):
        return (1000 + 10 * month) * (2 if month % 12 == 1 else 1)

    rows = [
        (
            "X",
            "A",
            date(2021 + n // 12, n % 12 + 1, 9),
            monthly_quantity(n) if n < 36 else 10**6,
        )
        for n in range(38)
    ]
    rows += [
        ("Returns", "A", date(2019, 1, 1), -5),
        ("New", "A", date(2024, 1, 1), 5),
        ("X", "A", None, 5),
    ]
    star_df = create_local_dataframe(
        spark, rows, "country string, category string, order_date date, quantity int"
    )
    actual_forecast = {
        (row[0], row[2].month): row[4]
        for row in demand.forecast(star_df, date(2024, 1, 1), horizon=2).collect()
    }
    expected_forecast = {
        ("X", 1): monthly_quantity(36),
        ("X", 2): monthly_quantity(37),
        ("Returns", 1): 0,
        ("Returns", 2): 0,
    }
    assert actual_forecast == pytest.approx(expected_forecast, rel=0.03)


@pytest.mark.parametrize("stray", [-14, -42, -600, -12_000])
def test_flat_forecast_is_robust_to_single_old_outlier(stray):
    flat_history = dict.fromkeys(range(-12, 0), 1000)
    assert demand.forecast_seasonal_trend(
        {**flat_history, stray: 1}, 6
    ) == pytest.approx([1000] * 6, rel=0.02)


def test_forecast_allocates_all_demand_across_markets_with_long_history(spark):
    rows = [
        (country, "A", date(2014 + n // 12, n % 12 + 1, 9), 500)
        for n in range(120)
        for country in "XY"
    ]
    star_df = create_local_dataframe(
        spark, rows, "country string, category string, order_date date, quantity int"
    )
    assert [
        row[4] for row in demand.forecast(star_df, date(2024, 1, 1), 1).collect()
    ] == pytest.approx([500, 500])


def test_late_shipment_risk_ignores_shipments_on_or_after_cutoff(spark):
    data_dir = get_data_dir("sf0.001")
    cutoff = queries.LAST_YEAR
    orders = order_summary(spark, data_dir)
    customers = DerivedWarehouse(spark, data_dir).customer_master()
    masked_columns = {
        name: F.when(F.col("shipping_date") < cutoff, F.col(name))
        for name in ("shipping_date", "is_late")
    }
    with_future, without_future = (
        dict(
            shipping.predict_late_shipment_risk(input_df, customers, cutoff)
            .select("order_number", "risk")
            .collect()
        )
        for input_df in (orders, orders.withColumns(masked_columns))
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def test_late_shipment_scoring_works_in_session_with_observed_metrics(observed_orders):
    customers = observed_orders.selectExpr(
        "customer_id", "string(customer_id % 3) AS country"
    )
    risks = {
        row.risk
        for row in shipping.predict_late_shipment_risk(
            observed_orders, customers, queries.LAST_YEAR
        ).collect()
    }
    assert len(risks) > 1 and all(0 <= risk <= 1 for risk in risks)


def test_category_suggestions_use_full_vocabulary_of_large_catalog(spark):
    products = spark.range(400_000).selectExpr(
        "id AS product_key",
        "concat('Model ', id DIV 2) AS product_name",
        "'Road' AS product_line",
        "string(id DIV 2 % 7) AS category",
        "make_date(2023 + int(id % 2), 1, 1) AS start_date",
    )
    assert (
        suggest_categories(products, date(2024, 1, 1))
        .where("suggested_category = category")
        .count()
        == 200_000
    )


@pytest.mark.parametrize(
    ("examples", "suggestion"),
    [([], (None, None)), ([(2, None, None, "", date.min)], ("", 1.0))],
)
def test_category_suggestions_with_zero_or_one_training_example(
    spark, examples, suggestion
):
    schema = "product_key bigint, product_name string, product_line string, category string, start_date date"
    products = create_local_dataframe(
        spark, [(1, "Tent", "Road", "Shelter", None), *examples], schema
    )
    assert to_multiset(suggest_categories(products, date(2024, 1, 1))) == to_multiset(
        [(1, "Tent", "Shelter", *suggestion)]
    )


def test_recommends_top_n_unless_too_few_unpurchased_products_remain(spark):
    n_products = 25_000
    purchase_counts = {1: 24_998, 2: 25_000, 3: 1}
    scores = spark.range(n_products).selectExpr(
        "string(id) AS product_number", "0 AS taste", "double(-id) AS score"
    )
    customers = create_local_dataframe(
        spark, purchase_counts.items(), "customer_id int, n_bought bigint"
    ).withColumn("taste", F.lit(0))
    top_products_expr = (
        "explode(CAST(sequence(0, n_bought - 1) AS array<string>)) AS product_number"
    )
    purchases = customers.selectExpr("customer_id", top_products_expr)
    actual_df = get_top_unpurchased_products(customers, scores, purchases, top=3).drop(
        "score"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1, 1, "24998"), (1, 2, "24999"), (3, 1, "1"), (3, 2, "2"), (3, 3, "3")]
    )


@pytest.mark.parametrize("name", MODEL_QUERY_NAMES)
def test_results_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, awkward_folder, empty_folder, name
):
    edge_case_df = QUERIES[name](spark, awkward_folder)
    empty_df = QUERIES[name](spark, empty_folder)
    values = np.array([row[-1] for row in edge_case_df.collect()], dtype=float)
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.collect() == []
