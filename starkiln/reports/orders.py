"""Order and fulfilment reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.dates import month_start
from starkiln.functions.measures import total
from starkiln.functions.text import match_key
from starkiln.operators.intervals import compute_daily_totals
from starkiln.operators.shaping import drop_null_keys, explode_rows


def build_order_facts(sales: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order number. The shipping date is null until all lines have shipped."""
    return (
        drop_null_keys(sales, "sls_ord_num")
        .groupBy(F.col("sls_ord_num").alias("order_number"))
        .agg(
            F.min("sls_cust_id").alias("customer_id"),
            F.min("sls_order_dt").alias("order_date"),
            F.when(F.count("sls_ship_dt") == F.count("*"), F.max("sls_ship_dt")).alias(
                "shipping_date"
            ),
            F.max("sls_due_dt").alias("due_date"),
            F.count("*").alias("n_lines"),
            F.count_distinct(match_key("sls_prd_key")).alias("n_products"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
        .withColumn("is_late", F.col("shipping_date") > F.col("due_date"))
    )


def compute_shipping_times(
    star: DataFrame, percentiles: tuple[int, ...] = (50, 95)
) -> DataFrame:
    """Compute lateness and days to ship per country and order month, with exact percentiles from a histogram."""
    days, n = F.col("days"), F.col("n")
    # Count valid lines conditionally; a filter would make Spark parse all three dates repeatedly.
    is_valid = (days >= 0) & F.col("due_date").isNotNull()
    counts = (
        star.withColumn("days", F.datediff("shipping_date", "order_date"))
        .groupBy("country", month_start("order_date").alias("order_month"), days)
        .agg(
            F.count_if(is_valid).alias("n"),
            F.count_if(F.col("shipping_date") > F.col("due_date")).alias("n_late"),
        )
        .filter(n > 0)
    )
    window = Window.partitionBy("country", "order_month")
    ranked = counts.withColumns(
        {"up_to": F.sum(n).over(window.orderBy(days)), "of": F.sum(n).over(window)}
    )
    return ranked.groupBy("country", "order_month").agg(
        F.sum(n).alias("n_lines"),
        F.sum("n_late").alias("n_late"),
        (F.sum("n_late") / F.sum(n)).alias("late_share"),
        (F.sum(days * n) / F.sum(n)).alias("avg_days"),
        *[
            F.min(F.when(F.col("up_to") * 100 >= F.col("of") * pct, days)).alias(
                f"p{pct}_days"
            )
            for pct in percentiles
        ],
    )


def compute_daily_backlog(sales: DataFrame) -> DataFrame:
    """Compute the count, amount and overdue count of open (ordered but unshipped) lines for each day that has any."""
    order_date = F.col("sls_order_dt")
    ship_date = F.col("sls_ship_dt")
    due_date = F.col("sls_due_dt")
    grouped = sales.groupBy(order_date, ship_date, due_date).agg(
        F.count("*").alias("n"), total("sls_sales").alias("amount")
    )
    n, zero = F.col("n"), F.lit(0).cast("long")
    overdue_from = F.when(due_date >= order_date, F.date_add(due_date, 1)).when(
        due_date < order_date, order_date
    )
    intervals = explode_rows(
        {
            "start": order_date,
            "open_lines": n,
            "open_amount": F.col("amount"),
            "overdue_lines": zero,
        },
        {
            "start": overdue_from,
            "open_lines": zero,
            "open_amount": zero,
            "overdue_lines": n,
        },
    )
    measures = ["open_lines", "open_amount", "overdue_lines"]
    return compute_daily_totals(
        grouped.select(ship_date, intervals),
        "start",
        "sls_ship_dt",
        measures,
        "snapshot_date",
    )
