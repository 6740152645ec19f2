"""Product reports: sales metrics, best sellers, ABC classification and market basket inputs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.dates import month_start
from starkiln.functions.measures import zero_if_null, total
from starkiln.functions.text import first_matching_label, match_key
from starkiln.operators.grouping import aggregate_in_small_tasks
from starkiln.operators.ordering import add_running_total
from starkiln.operators.shaping import drop_null_keys

# A product gets the first class for which higher-ranked products account for less than this percentage of all sales.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def build_product_mart(star: DataFrame, products: DataFrame) -> DataFrame:
    """Return order, buyer and sales metrics for every product dimension row, including unsold products.

    A single scan finds each product's distinct orders, (buyer, order) pairs and months, which are then counted.
    """
    by_order = ["order_number"]
    by_buyer = ["customer_id", "order_number"]
    by_month = ["order_month"]
    grouping_sets = [
        ["product_key", *columns] for columns in (by_order, by_buyer, by_month)
    ]
    sums = [
        total("quantity").alias("quantity"),
        total("sales_amount").alias("sales_amount"),
    ]
    distinct_values = (
        star.withColumn("order_month", month_start("order_date"))
        .groupingSets(grouping_sets, "product_key", *by_buyer, *by_month)
        .agg(
            (F.grouping("customer_id") == 0).alias("of_buyer"),
            (F.grouping("order_month") == 0).alias("of_month"),
            *sums,
            F.max("order_date").alias("last_order_date"),
        )
    )
    per_buyer = distinct_values.groupBy(
        "product_key", "of_buyer", "of_month", "customer_id"
    ).agg(
        F.count("order_number").alias("n_orders"),
        F.count("order_month").alias("n_months"),
        *sums,
        F.max("last_order_date").alias("last_order_date"),
    )
    measures = {
        "n_orders": F.sum(F.when(~F.col("of_buyer"), F.col("n_orders"))),
        "n_customers": F.count("customer_id"),
        "n_repeat_customers": F.count(
            F.when(F.col("n_orders") > 1, F.col("customer_id"))
        ),
        "n_months": F.sum("n_months"),
        "quantity": F.sum(F.when(F.col("of_month"), F.col("quantity"))),
        "sales_amount": F.sum(F.when(F.col("of_month"), F.col("sales_amount"))),
    }
    per_product = per_buyer.groupBy("product_key").agg(
        *[value.alias(name) for name, value in measures.items()],
        F.max("last_order_date").alias("last_order_date"),
    )
    mart = products.join(per_product, "product_key", "left").select(
        "product_key",
        "product_number",
        "category",
        *[zero_if_null(name).alias(name) for name in measures],
        "last_order_date",
        F.when(F.col("quantity") > 0, F.col("sales_amount") / F.col("quantity")).alias(
            "avg_selling_price"
        ),
    )
    return aggregate_in_small_tasks(mart)


def rank_best_sellers(star: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales per country and year. Spark pushes the limit below the ranking shuffle."""
    totals = (
        drop_null_keys(star, "product_key", "order_date")
        .groupBy(
            "country",
            F.year("order_date").alias("order_year"),
            "product_key",
            "product_number",
            "product_name",
        )
        .agg(
            total("quantity").alias("quantity"),
            total("sales_amount").alias("sales_amount"),
        )
    )
    window = Window.partitionBy("country", "order_year")
    rank = F.row_number().over(window.orderBy(F.desc("sales_amount"), "product_key"))
    columns = (
        "product_key",
        "product_number",
        "product_name",
        "quantity",
        "sales_amount",
    )
    return totals.select(
        "country", "order_year", rank.alias("sales_rank"), *columns
    ).filter(F.col("sales_rank") <= top_n)


def assign_abc_classes(fact: DataFrame) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by the sales share of higher-ranked products."""
    amount = F.col("sales_amount")
    totals = (
        drop_null_keys(fact, "product_key")
        .groupBy("product_key")
        .agg(total(amount).alias("sales_amount"))
    )
    ranked = add_running_total(
        totals.filter(amount > 0),
        [amount.desc(), "product_key"],
        amount,
        "up_to",
        number="sales_rank",
    )
    grand_total = F.lit(ranked.agg(total(amount)).first()[0])
    preceding_sales = (F.col("up_to") - amount).cast("decimal(20, 0)")
    conditions = {
        name: preceding_sales * 100 < grand_total.cast("decimal(20, 0)") * pct
        for name, pct in ABC_THRESHOLDS.items()
    }
    return ranked.select(
        "product_key",
        "sales_amount",
        "sales_rank",
        F.try_divide("up_to", grand_total).alias("cumulative_share"),
        first_matching_label(conditions).alias("abc_class"),
    )


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Return the distinct products (``item``) of each order (``basket``) from raw or silver lines."""
    lines = drop_null_keys(sales, "sls_ord_num", "sls_prd_key")
    return lines.select(
        F.col("sls_ord_num").alias("basket"), match_key("sls_prd_key").alias("item")
    ).distinct()
