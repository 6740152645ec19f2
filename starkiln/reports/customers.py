"""Customer reports: lifetime metrics, active buyers, cohort retention and RFM scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.dates import date_literal, month_index, month_start
from starkiln.functions.measures import zero_if_null, integer_divide, safe_divide, total
from starkiln.operators.intervals import compute_daily_totals
from starkiln.operators.ordering import add_running_total_by_key
from starkiln.operators.shaping import drop_null_keys, explode_rows
from starkiln.sources.scratch import stage

RFM_LEVELS = 5


def build_customer_mart(star: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime orders, sales and top category for every customer dimension row, including non-buyers.

    A single scan finds each customer's distinct orders and products, which are aggregated by category, then customer.
    """

    def build_aggregates(first_col: str, last_col: str) -> list[Column]:
        sums = [total(name).alias(name) for name in ("quantity", "sales_amount")]
        return [
            *sums,
            F.min(first_col).alias("first_order_date"),
            F.max(last_col).alias("last_order_date"),
        ]

    is_order_grain = F.grouping("order_number") == 0
    by_product = ["customer_key", "category", "product_key"]
    by_order = ["customer_key", "order_number"]
    distinct_values = (
        star.groupingSets([by_product, by_order], *by_product, "order_number")
        .agg(
            is_order_grain.alias("of_order"),
            *build_aggregates("order_date", "order_date"),
        )
        .withColumns(
            {
                name: F.when(~F.col("of_order"), F.col(name))
                for name in ("quantity", "sales_amount")
            }
        )
    )
    per_category = distinct_values.groupBy("customer_key", "category").agg(
        F.count("order_number").alias("n_orders"),
        F.count("product_key").alias("n_products"),
        *build_aggregates("first_order_date", "last_order_date"),
    )
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("sales_amount"), "category")
    )
    per_customer = per_category.groupBy("customer_key").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_products").alias("n_products"),
        *build_aggregates("first_order_date", "last_order_date"),
        F.min(category_sort_key)["category"].alias("top_category"),
    )
    return customers.join(per_customer, "customer_key", "left").select(
        "customer_key",
        "customer_id",
        "country",
        *[
            zero_if_null(name).alias(name)
            for name in ("n_orders", "n_products", "quantity", "sales_amount")
        ],
        "first_order_date",
        "last_order_date",
        safe_divide("sales_amount", "n_orders").alias("avg_order_value"),
        "top_category",
    )


def count_active_buyers(
    sales: DataFrame, windows: tuple[int, ...] = (30, 365)
) -> DataFrame:
    """Count buyers, first-time buyers and distinct buyers per trailing window for each day with sales.

    A purchase marks its buyer as active for the length of the window. Clipping each interval to start no earlier than
    the end of the buyer's previous one makes the intervals disjoint, so an exact distinct count reduces to a sum.
    """
    day = F.col("sls_order_dt")
    buyer_days = _aggregate_purchases_by_period(sales, day).select(
        "sls_cust_id", F.col("period").alias("sls_order_dt")
    )
    previous_date = F.lag(day).over(Window.partitionBy("sls_cust_id").orderBy(day))
    buyer_counts = (
        buyer_days.select(day, previous_date.alias("previous"))
        .groupBy(day, "previous")
        .count()
    )

    window_days = {
        "n_customers": 1,
        "n_new": 1,
        **{f"active_{days}": days for days in windows},
    }
    weights = dict.fromkeys(window_days, F.col("count")) | {
        "n_new": F.when(F.col("previous").isNull(), F.col("count"))
    }
    intervals = [
        {
            "start": F.greatest(day, F.date_add("previous", days)),
            "until": F.date_add(day, days),
            **{
                measure: weights[name] if measure == name else F.lit(0).cast("long")
                for measure in window_days
            },
        }
        for name, days in window_days.items()
    ]
    daily = compute_daily_totals(
        buyer_counts.select(explode_rows(*intervals)),
        "start",
        "until",
        list(window_days),
        "order_date",
    )
    return daily.filter(F.col("n_customers") > 0)


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for each cohort of buyers, defined by month of first purchase."""
    activity = _aggregate_purchases_by_period(sales, month_start("sls_order_dt"))
    activity = activity.withColumn(
        "cohort_month", F.min("period").over(Window.partitionBy("sls_cust_id"))
    )
    months_since = (month_index("period") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_totals = activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("n_active"), F.sum("sales_amount").alias("sales_amount")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("n_active").over(cohort_window)
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "n_active",
        (F.col("n_active") / cohort_size).alias("retention"),
        "sales_amount",
        F.sum("sales_amount").over(cohort_window).alias("cumulative_sales"),
    )


def compute_rfm_measures(orders: DataFrame, reporting_date: date) -> DataFrame:
    """Compute each buyer's days since last order, order count and total spend before the reporting date."""
    as_of_date = date_literal(reporting_date)
    return (
        orders.filter(
            F.col("customer_id").isNotNull() & (F.col("order_date") < as_of_date)
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(as_of_date, F.max("order_date")).alias("recency_days"),
            F.count("*").alias("n_orders"),
            F.sum("sales_amount").alias("sales_amount"),
        )
    )


def compute_rfm_scores(measures: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the share of buyers who rank strictly lower.

    Scores are monotonic in the value, so only each score's lower bound is needed. These fifteen exact cut points are
    computed from counts per distinct value, which avoids sorting the buyers.
    """
    measures = stage(measures)
    rank_keys = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("n_orders"),
        "m_score": F.col("sales_amount"),
    }
    stacked = explode_rows(
        *[
            {"score": F.lit(name), "merit": key.cast("long")}
            for name, key in rank_keys.items()
        ]
    )
    counts = measures.select(stacked).groupBy("score", "merit").count()
    ranked = add_running_total_by_key(
        counts, "score", ["merit"], F.col("count"), "up_to", "n_buyers"
    )
    level = 1 + integer_divide(
        RFM_LEVELS * (F.col("up_to") - F.col("count")), F.col("n_buyers")
    )
    scores = dict.fromkeys(rank_keys, F.lit(1))
    for name, level, lower_bound in sorted(
        ranked.groupBy("score", level).agg(F.min("merit")).collect()
    ):
        scores[name] = F.when(rank_keys[name] >= lower_bound, level).otherwise(
            scores[name]
        )
    return measures.withColumns(scores)


def _aggregate_purchases_by_period(sales: DataFrame, period: Column) -> DataFrame:
    """Aggregate sales to one row per buyer and period, so the number of periods bounds downstream skew."""
    return (
        drop_null_keys(sales, "sls_cust_id", "sls_order_dt")
        .groupBy("sls_cust_id", period.alias("period"))
        .agg(total("sls_sales").alias("sales_amount"))
    )
