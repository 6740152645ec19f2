"""The star schema as SQL views, which always reflect the current silver tables.

Views cannot stage data or collect statistics, so they handle skew differently. Duplicate rows are collapsed into one
row with a count until row numbers are assigned. Skewed sales keys are detected when the views are published and
salted across many tasks; keys that become skewed later are left to adaptive query execution.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.text import match_key_sql
from starkiln.operators.shaping import select_list
from starkiln.plans import gold
from starkiln.session import run_concurrently
from starkiln.sources.ledger import Version
from starkiln.sources.publishing import OWN_NAME, publish_together
from starkiln.sources.warehouse import STAR_TABLES, Warehouse, commit_atomically

# Views assign row numbers in up to 2 ** SLICE_BITS slices (range partitions).
SLICE_BITS = 10

# A key with more than HEAVY_SHARE of the sales rows is treated as skewed and spread over NUM_SALTS salt values.
HEAVY_SHARE = 0.02
NUM_SALTS = 128

_COPIES_PER_CHUNK = 10_000


def publish_views(warehouse: Warehouse, slice_bits: int = SLICE_BITS) -> None:
    """Publish the ``dim_customers`` and ``dim_products`` views, and the ``fact_sales`` view that depends on them.

    The view definitions replace the materialized star schema in the warehouse, so they persist across sessions.
    """
    sales = warehouse.table("silver", "silver_sales").read()
    queries = (
        _build_customers_query(slice_bits),
        _build_products_query(slice_bits),
        _build_fact_query(sales),
    )
    tables = [warehouse.table("gold", name) for name in STAR_TABLES]
    commit_atomically(
        [
            (table, Version(view=query))
            for table, query in zip(tables, queries, strict=True)
        ]
    )
    publish_together(tables)


def build_row_number_query(
    query: str,
    order_by: Sequence[str],
    name: str,
    slice_bits: int = SLICE_BITS,
    slice_by: Sequence[str] = (),
    bounds_query: str | None = None,
    sizes_query: str | None = None,
) -> str:
    """Build SQL that repeats each row of ``query`` ``copies`` times and prepends a row number column ``name``.

    Rows are numbered 1 to N by ``order_by``. A fixed-size, hash-based sample of sort keys defines the bounds of the
    slices (range partitions), and each row is assigned to a slice by binary search. Each slice is numbered in its own
    task and offset by the total size of the preceding slices.

    To evaluate ``query`` only once, set ``slice_by`` to a prefix of ``order_by``. Slice bounds can then come from any
    cheaper ``bounds_query`` that supports those expressions, and slice sizes from a ``sizes_query`` with the same
    total ``copies`` for each value.
    """

    def build_sort_key(exprs: Sequence[str]) -> str:
        return f"struct({', '.join(f'{expr} AS term_{index}' for index, expr in enumerate(exprs))})"

    def assign_slices(source: str) -> str:
        search_query = f"SELECT *, {slice_key} AS _key, (SELECT * FROM bounds) AS _bounds, 0 AS _slice FROM ({source})"
        for step in (2**bit for bit in reversed(range(slice_bits))):
            slice_expr = (
                f"_slice + if(get(_bounds, _slice + {step - 1}) < _key, {step}, 0)"
            )
            search_query = f"SELECT * EXCEPT (_slice), {slice_expr} AS _slice FROM ({search_query})"
        return f"SELECT * EXCEPT (_key, _bounds) FROM ({search_query})"

    slice_key = build_sort_key(slice_by or order_by)
    return f"""
        WITH bounds AS (
            SELECT sort_array(collect_set(_key)) FROM (
                SELECT {slice_key} AS _key FROM ({bounds_query or query})
                ORDER BY xxhash64(_key), _key LIMIT {2**slice_bits - 1}
            )
        ),
        sizes AS (
            SELECT _slice, copies FROM ({assign_slices(sizes_query or query)})
            UNION ALL SELECT explode(sequence(0, {2**slice_bits - 1})), 0
        ),
        offsets AS (
            SELECT aggregate(
                sort_array(collect_list(struct(_slice, size))),
                array(0L),
                (totals, slice) -> array_append(totals, element_at(totals, -1) + slice.size)
            )
            FROM (SELECT _slice, sum(copies) AS size FROM sizes GROUP BY _slice)
        ),
        placed AS (
            SELECT * EXCEPT (_slice), (SELECT * FROM offsets)[_slice]
                + sum(copies) OVER (PARTITION BY _slice ORDER BY {build_sort_key(order_by)} ROWS UNBOUNDED PRECEDING) AS _last
            FROM ({assign_slices(query)})
        ),
        runs AS (
            SELECT /*+ REPARTITION(_start) */ * EXCEPT (copies),
                explode(sequence(_last - copies + 1, _last, {_COPIES_PER_CHUNK})) AS _start
            FROM placed
        )
        SELECT explode(sequence(_start, least(_start + {_COPIES_PER_CHUNK - 1}, _last))) AS {name},
            * EXCEPT (_start, _last)
        FROM runs"""


def _build_customers_query(slice_bits: int) -> str:
    def build_erp_join(
        columns: Sequence[str], demographic_cols: str, location_cols: str
    ) -> str:
        return f"""
            SELECT {", ".join(columns)}, coalesce(demographics.n, 1) * coalesce(locations.n, 1) AS copies
            FROM {_silver("customers")}
            {_build_preaggregated_join("demographics", "cid", demographic_cols, "cst_key")}
            {_build_preaggregated_join("locations", "cid", location_cols, "cst_key")}"""

    master_query = build_erp_join(
        select_list(gold.CUSTOMER_COLUMNS), "bdate, gen,", "cntry,"
    )
    id_expr = "cst_id AS customer_id"
    slice_queries = f"SELECT {id_expr} FROM {_silver('customers')}", build_erp_join(
        [id_expr], "", ""
    )
    return build_row_number_query(
        master_query,
        gold.CUSTOMER_KEY_ORDER,
        "customer_key",
        slice_bits,
        ["customer_id"],
        *slice_queries,
    )


def _build_products_query(slice_bits: int) -> str:
    current_products = f"(SELECT * FROM {_silver('products')} WHERE prd_end_dt IS NULL)"
    catalog_query = f"""
        SELECT {", ".join(select_list(gold.PRODUCT_COLUMNS))}, count(*) AS copies
        FROM {current_products} LEFT JOIN {_silver("categories")} ON {match_key_sql("cat_id")} = {match_key_sql("id")}
        GROUP BY ALL"""
    slice_cols = (
        "prd_start_dt AS start_date, prd_key AS product_number, prd_id AS product_id"
    )
    order_by = gold.PRODUCT_KEY_ORDER
    category_join = _build_preaggregated_join("categories", "id", "", "cat_id")
    slice_queries = (
        f"SELECT {slice_cols} FROM {current_products}",
        f"SELECT {slice_cols}, coalesce(n, 1) AS copies FROM {current_products} {category_join}",
    )
    return build_row_number_query(
        catalog_query, order_by, "product_key", slice_bits, order_by[:3], *slice_queries
    )


def _build_fact_query(sales: DataFrame) -> str:
    skew_threshold = HEAVY_SHARE * sales.count()

    def build_salted_join(dimension: str, sales_key: str, dimension_key: str) -> str:
        counts_df = sales.groupBy(F.xxhash64(F.expr(sales_key))).count()
        skewed_hashes = (
            ", ".join(
                f"{key_hash}L"
                for key_hash, _ in counts_df.filter(
                    F.col("count") > skew_threshold
                ).collect()
            )
            or "NULL"
        )
        dimension_salts = f"explode(sequence(0, if(xxhash64({dimension_key}) IN ({skewed_hashes}), {NUM_SALTS - 1}, 0)))"
        sales_salt = f"pmod(hash(sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt), {NUM_SALTS})"
        return f"""
            LEFT JOIN (SELECT *, {dimension_salts} AS salt FROM {OWN_NAME}_gold.{dimension}) AS {dimension}
            ON {sales_key} = {dimension_key} AND if(xxhash64({sales_key}) IN ({skewed_hashes}), {sales_salt}, 0) = {dimension}.salt"""

    joins = run_concurrently(
        sales.sparkSession,
        partial(
            build_salted_join,
            "dim_products",
            match_key_sql("sls_prd_key"),
            match_key_sql("product_number"),
        ),
        partial(build_salted_join, "dim_customers", "sls_cust_id", "customer_id"),
    )
    return f"SELECT {', '.join(select_list(gold.FACT_COLUMNS))} FROM {_silver('sales')} {''.join(joins)}"


def _build_preaggregated_join(name: str, key: str, columns: str, left_key: str) -> str:
    """Build a LEFT JOIN clause to a silver table grouped by ``key`` and ``columns``, with the row count in ``n``."""
    counts_query = f"SELECT {match_key_sql(key)} AS matched, {columns} count(*) AS n FROM {_silver(name)} GROUP BY ALL"
    return f"LEFT JOIN ({counts_query}) AS {name} ON {name}.matched = {match_key_sql(left_key)}"


def _silver(name: str) -> str:
    return f"{OWN_NAME}_silver.silver_{name}"
