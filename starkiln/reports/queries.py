"""Report queries over a folder of extracts. Each query derives only the dimension columns that it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators import baskets
from starkiln.plans.derived import DerivedWarehouse
from starkiln.plans.gold import build_wide_sales
from starkiln.reports import customers, orders, products, sales, sketches
from starkiln.sources.extracts import LOAD_TIME, read_extract
from starkiln.sources.warehouse import Warehouse

REPORTING_DATE = LOAD_TIME.date()


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by year, country and category, with all subtotals."""
    return sales.cube(DerivedWarehouse(spark, folder).star("country", "category"))


def category_margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue, cost and margin by category, subcategory and product, with a grand total."""
    return sales.compute_margin_rollup(
        DerivedWarehouse(spark, folder).star("category", "subcategory", "product_cost")
    )


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales per category with year-to-date totals, a moving average and year-over-year growth."""
    return sales.compute_monthly_trend(DerivedWarehouse(spark, folder).star("category"))


def demographic_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product line's sales by the buyer's age at purchase, gender and marital status."""
    return sales.aggregate_by_demographics(
        DerivedWarehouse(spark, folder).star(
            "product_line", "birthdate", "new_gen", "marital_status"
        )
    )


def top_products_by_market(
    spark: SparkSession, folder: str, top: int = 10
) -> DataFrame:
    """Return the best-selling products per country and year."""
    return products.rank_best_sellers(
        DerivedWarehouse(spark, folder).star("country", "product_key", "product_name"),
        top,
    )


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and buyer metrics for each current product, including products with no sales."""
    lines, dim_customers, dim_products = DerivedWarehouse(spark, folder).star_parts(
        "product_key", "category"
    )
    return products.build_product_mart(
        build_wide_sales(lines, dim_customers, dim_products), dim_products
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share."""
    return products.assign_abc_classes(
        DerivedWarehouse(spark, folder).star("product_key")
    )


def product_pair_affinity(
    spark: SparkSession, folder: str, min_orders: int = 5
) -> DataFrame:
    """Return pairs of products bought in the same order, with confidence and lift."""
    items = products.get_basket_items(read_extract(spark, folder, "crm_sales_details"))
    return baskets.compute_pair_affinity(items, min_orders).withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    )


def frequent_product_sets(
    spark: SparkSession, folder: str, min_orders: int = 10, min_share: float = 0.001
) -> DataFrame:
    """Return frequent itemsets, of any size, of products ordered together."""
    items = products.get_basket_items(read_extract(spark, folder, "crm_sales_details"))
    return baskets.find_frequent_itemsets(items, min_orders, min_share).select(
        F.array_join("items", "|").alias("products"),
        F.size("items").alias("set_size"),
        F.col("n_baskets").alias("n_orders"),
        "support",
    )


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime purchase metrics for each customer, including customers with no orders."""
    lines, dim_customers, dim_products = DerivedWarehouse(spark, folder).star_parts(
        "customer_key", "country", "product_key", "category"
    )
    return customers.build_customer_mart(
        build_wide_sales(lines, dim_customers, dim_products), dim_customers
    )


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's buyers, first-time buyers, and distinct buyers over the trailing 30 and 365 days."""
    return customers.count_active_buyers(DerivedWarehouse(spark, folder).sales())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and sales for monthly cohorts of first-time buyers."""
    return customers.compute_cohort_retention(DerivedWarehouse(spark, folder).sales())


def customer_rfm(
    spark: SparkSession, folder: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_measures(order_summary(spark, folder), reporting_date)
    )


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order lines to one row per order, with milestone dates and totals."""
    return orders.build_order_facts(DerivedWarehouse(spark, folder).sales())


def shipping_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipping time and lateness per country and order month."""
    return orders.compute_shipping_times(
        DerivedWarehouse(spark, folder).star("country")
    )


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily snapshot of the lines that are ordered but not yet shipped."""
    return orders.compute_daily_backlog(DerivedWarehouse(spark, folder).sales())


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per country by month, year and overall from stored monthly sketches."""
    table = Warehouse.scratch(spark).table("gold", "monthly_buyer_sketches")
    table.replace(
        sketches.build_monthly_buyer_sketches(
            DerivedWarehouse(spark, folder).star("country")
        )
    )
    return sketches.estimate_buyers_per_period(table.read())


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles for each year."""
    return sketches.estimate_order_value_quantiles(order_summary(spark, folder))


def approx_heavy_keys(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Return the customers and products that account for at least ``share`` of all order lines."""
    return sketches.find_heavy_hitters(
        read_extract(spark, folder, "crm_sales_details"), share
    )
