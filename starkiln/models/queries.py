"""Queries that run the models on a folder of extracts. The default cutoffs hold out the last six or twelve months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starkiln.models import buyers, categories, demand, recommendations, shipping
from starkiln.plans.derived import DerivedWarehouse
from starkiln.reports.customers import compute_rfm_measures
from starkiln.reports.queries import REPORTING_DATE, order_summary

LAST_HALF_YEAR = date(2024, 7, 1)
LAST_YEAR = date(2024, 1, 1)


def customer_segments(
    spark: SparkSession, folder: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return buyers.segment_customers(
        compute_rfm_measures(order_summary(spark, folder), reporting_date)
    )


def repeat_purchase_scores(
    spark: SparkSession, folder: str, cutoff: date = LAST_HALF_YEAR
) -> DataFrame:
    """Return each buyer's probability of ordering again within six months of the cutoff, and the actual outcome."""
    return buyers.predict_repeat_purchases(order_summary(spark, folder), cutoff)


def demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = LAST_HALF_YEAR
) -> DataFrame:
    """Forecast six months of unit demand per country and category, alongside the actual quantities."""
    return demand.forecast(
        DerivedWarehouse(spark, folder).star("country", "category"), cutoff
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = LAST_HALF_YEAR
) -> DataFrame:
    """Recommend ten unpurchased products per buyer, based on the purchase history of all buyers."""
    return recommendations.recommend_products(
        DerivedWarehouse(spark, folder).sales(), cutoff
    )


def late_shipment_risk(
    spark: SparkSession, folder: str, cutoff: date = LAST_YEAR
) -> DataFrame:
    """Predict the risk, as of order time, that an order will ship after its due date."""
    warehouse = DerivedWarehouse(spark, folder)
    customer_locations = warehouse.customers_with("silver_locations")
    customers = customer_locations.selectExpr(
        "cst_id AS customer_id", "cntry AS country"
    )
    return shipping.predict_late_shipment_risk(
        order_summary(spark, folder), customers, cutoff
    )


def product_category_suggestions(
    spark: SparkSession, folder: str, cutoff: date = LAST_YEAR
) -> DataFrame:
    """Suggest categories for new and uncategorized products, based on the names of categorized products."""
    return categories.suggest_categories(
        DerivedWarehouse(spark, folder).dim_products(), cutoff
    )
