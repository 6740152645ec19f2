"""Sales reports by time, market, category and customer demographics."""

from itertools import compress, product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starkiln.functions.dates import completed_years, month_index, month_start
from starkiln.functions.measures import safe_divide, total
from starkiln.operators.grouping import aggregate_in_small_tasks
from starkiln.operators.joins import lookup_join
from starkiln.operators.shaping import drop_null_keys
from starkiln.sources.scratch import stage


def cube(star: DataFrame) -> DataFrame:
    """Cube lines, distinct orders and customers, quantity and sales by year, country and category.

    A plain cube with two distinct counts would shuffle each line 24 times. Instead, lines are pre-aggregated to one
    row per cell and order or customer, flagged if it is that ID's first occurrence within a subtotal.
    The flags are additive like any other measure, so only the small table of cells is cubed.
    """
    dimensions = ["order_year", "country", "category"]
    ids = {"n_orders": "order_number", "n_customers": "customer_id"}
    sums = {
        "n_lines": F.count("*"),
        "quantity": F.sum("quantity"),
        "sales_amount": F.sum("sales_amount"),
    }
    preaggregated = (
        star.withColumn("order_year", F.year("order_date"))
        .groupingSets(
            [[*dimensions, name] for name in ids.values()], *dimensions, *ids.values()
        )
        .agg(
            *[
                F.when(F.grouping("customer_id") == 0, value).alias(name)
                for name, value in sums.items()
            ]
        )
    )
    # An order or customer has at most one row per cell here, so the cube's size bounds each window partition.
    flag_exprs = _first_occurrence_flags(Window.partitionBy(*ids.values()), dimensions)
    flags = {
        f"first_{grouping_id}": is_first
        for grouping_id, is_first in enumerate(flag_exprs)
    }
    counts = [
        F.count(F.when(F.col(flag), F.col(ids[name]))).alias(f"{name}_{flag}")
        for name in ids
        for flag in flags
    ]
    totals = [total(name).alias(name) for name in sums]
    cells = preaggregated.withColumns(flags).groupBy(*dimensions).agg(*totals, *counts)

    grouping_id = F.grouping_id().cast("int")
    distinct_counts = [
        F.get(F.array(*[F.sum(f"{name}_{flag}") for flag in flags]), grouping_id).alias(
            name
        )
        for name in ids
    ]
    cubed = cells.cube(*dimensions).agg(
        grouping_id.alias("rolled_up"), *totals, *distinct_counts
    )
    return aggregate_in_small_tasks(
        cubed.select(
            "rolled_up", *dimensions, "n_lines", *ids, "quantity", "sales_amount"
        )
    )


def compute_margin_rollup(star: DataFrame) -> DataFrame:
    """Roll up revenue, current cost and margin from product to grand total, with each row's share of parent revenue."""
    levels = ["category", "subcategory", "product_number"]
    per_product = (
        drop_null_keys(star, "product_number", "sales_amount", "quantity")
        .groupBy(*levels)
        .agg(
            F.sum("sales_amount").alias("sales_amount"),
            F.sum(F.col("quantity").cast("long") * F.col("product_cost")).alias("cost"),
        )
    )
    totals = stage(
        per_product.rollup(*levels).agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("sales_amount").alias("sales_amount"),
            F.sum("cost").alias("cost"),
        )
    )

    def build_join_key(depth: Column) -> Column:
        fields = [
            F.when(depth > index, F.col(name)).alias(name)
            for index, name in enumerate(levels[:-1])
        ]
        return F.struct(depth.alias("depth"), *fields).alias("parent")

    depth = F.col("depth")
    amount = F.col("sales_amount")
    parents = totals.filter(depth < len(levels)).select(
        build_join_key(depth), amount.alias("parent_amount")
    )
    return lookup_join(
        totals.select("*", build_join_key(depth - 1)), stage(parents), "parent"
    ).select(
        "depth",
        *levels,
        "sales_amount",
        "cost",
        (amount - F.col("cost")).alias("margin"),
        safe_divide(amount, "parent_amount").alias("share_of_parent"),
    )


def compute_monthly_trend(star: DataFrame) -> DataFrame:
    """Compute gap-filled monthly sales per category, with YTD totals, a 3-month moving average and YoY growth."""
    month_window = Window.partitionBy("category").orderBy("order_month")
    months_to_next = month_index(
        F.lead("order_month").over(month_window)
    ) - month_index("order_month")
    monthly_sales = (
        drop_null_keys(star, "order_date")
        .groupBy("category", month_start("order_date").alias("order_month"))
        .agg(total("sales_amount").alias("sales_amount"))
        .withColumn("span", F.coalesce(months_to_next, F.lit(1)))
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "category",
            F.add_months("order_month", F.col("later")).alias("order_month"),
            F.when(F.col("later") == 0, F.col("sales_amount"))
            .otherwise(0)
            .alias("sales_amount"),
        )
    )
    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy(
        "order_month"
    )
    amount = F.col("sales_amount")
    previous_year = F.col("previous_year")
    return monthly_sales.withColumns(
        {
            "year_to_date": F.sum(amount).over(ytd_window),
            "moving_avg_3": F.avg(amount).over(month_window.rowsBetween(-2, 0)),
            "previous_year": F.lag(amount, 12).over(month_window),
        }
    ).withColumn(
        "growth", F.when(previous_year > 0, (amount - previous_year) / previous_year)
    )


def aggregate_by_demographics(star: DataFrame) -> DataFrame:
    """Aggregate each product line's sales by the buyer's 10-year age band at purchase, gender and marital status."""
    age = completed_years(F.col("birthdate"), F.col("order_date"))
    segments = (
        star.withColumn("age", age)
        .groupBy(
            "product_line",
            (F.col("age") - F.col("age") % 10).alias("age_band"),
            "new_gen",
            "marital_status",
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("customer_id").alias("n_customers"),
            total("sales_amount").alias("sales_amount"),
        )
    )
    product_line_total = F.sum("sales_amount").over(Window.partitionBy("product_line"))
    return segments.withColumn(
        "share_of_line", safe_divide("sales_amount", product_line_total)
    )


def _first_occurrence_flags(
    id_window: WindowSpec, dimensions: list[str]
) -> list[Column]:
    """Flag the first row with each value combination, for each subset of three dimensions in ``grouping_id`` order.

    Every subset is a prefix of one of the three rotations of the dimensions, so three sort orders are enough.
    """
    flags = {frozenset(dimensions): F.lit(True)}
    for offset in range(len(dimensions)):
        sort_cols = (dimensions[offset:] + dimensions[:offset])[:-1]
        window = id_window.orderBy(*sort_cols)
        is_first = flags[frozenset()] = F.row_number().over(window) == 1
        for length, name in enumerate(sort_cols, start=1):
            is_first = flags[frozenset(sort_cols[:length])] = is_first | ~F.lag(
                name
            ).over(window).eqNullSafe(F.col(name))
    return [
        flags[frozenset(compress(dimensions, mask))]
        for mask in product([True, False], repeat=len(dimensions))
    ]
