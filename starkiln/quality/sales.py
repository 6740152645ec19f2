"""Data quality checks on order lines and their impact on sales totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import month_start
from starkiln.functions.measures import zero_if_null, repair_sales, total
from starkiln.functions.text import all_matching_labels, match_key
from starkiln.operators.checks import find_duplicate_keys
from starkiln.operators.grouping import aggregate_in_small_tasks
from starkiln.operators.joins import lookup_join
from starkiln.operators.ordering import add_running_total_by_key
from starkiln.plans.silver import clean_sales
from starkiln.session import run_concurrently
from starkiln.sources.scratch import stage

# Rule name -> SQL predicate that is true when a cleaned line violates the rule.
SALES_RULES = {
    "missing_key": "sls_ord_num IS NULL OR sls_prd_key IS NULL OR sls_cust_id IS NULL",
    "missing_date": "sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL",
    "date_order": "least(sls_ship_dt, sls_due_dt) < sls_order_dt",
    "bad_measure": "(sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0) IS NOT TRUE",
    "amount_mismatch": "sls_sales != sls_quantity * sls_price",
}


def find_rule_violations(sales: DataFrame) -> DataFrame:
    """Return the silver lines that violate any rule, with the names of all violated rules."""
    violations = all_matching_labels(
        {name: F.expr(condition) for name, condition in SALES_RULES.items()}
    )
    # Filter with a generator: predicate pushdown would repeat the cleaning expressions for every column reference.
    return sales.withColumn("rules", F.explode(F.array_remove(F.array(violations), "")))


def find_duplicate_lines(raw_sales: DataFrame) -> DataFrame:
    """Return duplicated raw lines and the excess revenue that the duplicates add to silver."""
    duplicates = find_duplicate_keys(raw_sales, raw_sales.columns).withColumnRenamed(
        "n_rows", "n_copies"
    )
    amount = repair_sales(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))
    return aggregate_in_small_tasks(
        duplicates.withColumn(
            "excess_sales", (F.col("n_copies") - 1) * zero_if_null(amount)
        )
    )


def find_price_outliers(sales: DataFrame, factor: float = 3) -> DataFrame:
    """Return the lines priced more than ``factor`` times above or below their product's exact median.

    The median is computed from counts per distinct price, which avoids shuffling all lines of a hot key to one task.
    """
    price = F.col("sls_price")
    lines = sales.filter(F.col("sls_prd_key").isNotNull() & (price > 0)).select(
        "sls_ord_num",
        match_key("sls_prd_key").alias("product_number"),
        "sls_order_dt",
        "sls_price",
    )
    counts = lines.groupBy("product_number", "sls_price").count()
    ranked = add_running_total_by_key(
        counts, "product_number", ["sls_price"], F.col("count"), "up_to", "n_lines"
    )
    midpoint = F.col("n_lines") / 2
    median_rows = ranked.filter(
        (F.col("up_to") >= midpoint) & (F.col("up_to") - F.col("count") <= midpoint)
    )
    medians = stage(
        median_rows.groupBy("product_number").agg(F.avg(price).alias("median_price"))
    )

    median = F.col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    return lookup_join(
        lines, medians, "product_number", "inner", where=is_outlier
    ).withColumn("price_ratio", price / median)


def reconcile_layers(
    raw_sales: DataFrame, customer_fanout: DataFrame, product_fanout: DataFrame
) -> DataFrame:
    """Reconcile sales per order month: repairs from bronze to silver, and join fan-out from silver to gold.

    A line appears in gold once for each combination of its matching customer and product rows, so only the
    duplicate keys and their row counts are needed, not the full dimensions.
    """
    customers, products = run_concurrently(
        raw_sales.sparkSession,
        lambda: stage(customer_fanout.toDF("sls_cust_id", "customer_rows")),
        lambda: stage(product_fanout.toDF("product", "product_rows")),
    )
    lines = clean_sales(
        raw_sales.withColumns(
            {"raw_sales": F.col("sls_sales"), "product": match_key("sls_prd_key")}
        )
    )
    joined = lookup_join(
        lookup_join(lines, customers, "sls_cust_id"), products, "product", like=lines
    )
    fanout = F.coalesce("customer_rows", F.lit(1)) * F.coalesce(
        "product_rows", F.lit(1)
    )
    amount = F.col("sls_sales")
    is_repaired = zero_if_null("raw_sales") == 0
    return joined.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count("*").alias("n_lines"),
        total("raw_sales").alias("bronze_amount"),
        F.count_if(is_repaired).alias("n_repaired"),
        total(F.when(is_repaired, amount)).alias("repaired_amount"),
        total(amount).alias("silver_amount"),
        total(fanout).alias("gold_rows"),
        total((fanout - 1) * amount).alias("fanout_amount"),
        total(fanout * amount).alias("gold_amount"),
    )
