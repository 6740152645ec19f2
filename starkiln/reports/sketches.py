"""Approximate aggregations that use fixed-size sketches where an exact result would shuffle every key."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import month_start
from starkiln.functions.text import match_key
from starkiln.operators.profiling import SKETCH_BITS
from starkiln.operators.shaping import drop_null_keys, explode_rows
from starkiln.session import run_concurrently

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 5_000


def build_monthly_buyer_sketches(star: DataFrame) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of the buyers per country and month."""
    return (
        drop_null_keys(star, "customer_id", "order_date")
        .groupBy("country", month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per country by month, by year and overall by merging the monthly sketches."""
    starts = {
        "month": F.col("order_month"),
        "year": F.trunc("order_month", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = explode_rows(
        *[
            {"grain": F.lit(grain), "period_start": start}
            for grain, start in starts.items()
        ]
    )
    return (
        sketches.select("*", periods)
        .groupBy("grain", "period_start", "country")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per year. Each estimate is an actual order value, not an interpolation."""
    quantiles = F.percentile_approx(
        "sales_amount", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        drop_null_keys(orders, "order_date")
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("n_orders"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("values"),
        )
        .select(
            "order_year", "n_orders", F.explode("values").alias("pct", "order_value")
        )
        .select("order_year", "pct", "n_orders", "order_value")
    )


def find_heavy_hitters(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the customers and products that account for at least ``min_share`` of all order lines.

    A frequent-items sketch with 2 / ``min_share`` counters finds candidate keys with no false negatives. Only the
    candidates are then counted, so the long tail of keys is never shuffled.
    """
    keys = sales.select(
        F.col("sls_cust_id").alias("customer"),
        match_key("sls_prd_key").alias("product"),
    )
    n_lines, frequent_items = run_concurrently(
        sales.sparkSession,
        keys.count,
        keys.freqItems(keys.columns, min_share / 2).first,
    )
    candidates = [
        {
            "key_name": F.lit(name),
            "key_value": F.when(F.col(name).isin(values), F.col(name).cast("string")),
        }
        for name, values in zip(keys.columns, frequent_items)
    ]
    return (
        drop_null_keys(keys.select(explode_rows(*candidates)), "key_value")
        .groupBy("key_name", "key_value")
        .agg(
            F.count("*").alias("approx_lines"),
            F.lit(n_lines).cast("long").alias("total_lines"),
        )
        .filter(F.col("approx_lines") >= math.ceil(Fraction(str(min_share)) * n_lines))
    )
