"""The star schema: two dimensions and the sales fact.

All joins preserve unmatched rows, and duplicate keys fan out rather than being deduplicated arbitrarily; the
quality checks report both. Surrogate keys are consecutive and valid for one build only, so the three tables must
come from the same build.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.codes import UNKNOWN
from starkiln.functions.text import match_key
from starkiln.operators.joins import lookup_join, lookup_join_all
from starkiln.operators.ordering import add_row_number
from starkiln.operators.shaping import project_rename
from starkiln.operators.versions import filter_current_versions
from starkiln.sources.layouts import Layout

# The CRM is the system of record for gender; fall back to the ERP only when the CRM value is unknown.
RESOLVED_GENDER = f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}')"

# Column mappings (business name -> silver column) and surrogate key sort orders, shared by stored tables and views.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "new_gen": RESOLVED_GENDER,
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "product_cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "sls_price": "sls_price",
}
CUSTOMER_KEY_ORDER = ("customer_id", "country", "new_gen", "birthdate")
PRODUCT_KEY_ORDER = (
    "start_date",
    "upper(rtrim(product_number))",
    *(name for name in PRODUCT_COLUMNS if name != "start_date"),
)


def join_erp(customers: DataFrame, *erp_dfs: DataFrame) -> DataFrame:
    """Left join customers to each ERP table, matching the customer number to ``cid``."""
    joined_df = keyed_df = customers.withColumn("_number", match_key("cst_key"))
    for erp_df in erp_dfs:
        joined_df = lookup_join(
            joined_df,
            erp_df.withColumn("_number", match_key("cid")).drop("cid"),
            "_number",
            like=keyed_df,
        )
    return joined_df.drop("_number")


def join_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join each product version to its category attributes."""
    lookup_df = categories.select(
        match_key("id").alias("_category"), "cat", "subcat", "maintenance"
    )
    return lookup_join(
        products.withColumn("_category", match_key("cat_id")), lookup_df, "_category"
    ).drop("_category")


def customer_master(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with their ERP birth date, gender and country."""
    joined_df = join_erp(
        customers,
        demographics.select("cid", "bdate", "gen"),
        locations.select("cid", "cntry"),
    )
    return project_rename(joined_df, CUSTOMER_COLUMNS)


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the current product versions joined to their categories."""
    return project_rename(
        join_category(filter_current_versions(products, "prd_end_dt"), categories),
        PRODUCT_COLUMNS,
    )


def dim_customers(master_df: DataFrame) -> DataFrame:
    """Assign surrogate keys 1 to N to the customer master, ordered by customer id."""
    return add_row_number(
        master_df, [F.expr(expr) for expr in CUSTOMER_KEY_ORDER], "customer_key"
    )


def dim_products(catalog_df: DataFrame) -> DataFrame:
    """Assign surrogate keys 1 to N to the product catalog, ordered by start date and product number."""
    return add_row_number(
        catalog_df, [F.expr(expr) for expr in PRODUCT_KEY_ORDER], "product_key"
    )


def join_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Left join each silver order line to the current version of its product, regardless of order date."""
    keyed_df = _add_product_join_key(products, "product_number")
    return lookup_join(
        _add_product_join_key(sales, "sls_prd_key"), keyed_df, "_product"
    ).drop("_product")


def join_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join each silver order line to its customer."""
    return lookup_join(sales, _add_customer_join_key(customers), "sls_cust_id")


def build_wide_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    layout: Layout | None = None,
) -> DataFrame:
    """Denormalize silver sales with the supplied dimension columns and apply the business column names.

    Given complete dimensions, this is equivalent to ``star_join`` on the fact, but uses two joins instead of four.
    If the silver sales ``layout`` is given, the result is partitioned according to it.
    """
    dimensions = {
        "_product": _add_product_join_key(products, "product_number"),
        "sls_cust_id": _add_customer_join_key(customers),
    }
    joined_df = lookup_join_all(
        _add_product_join_key(sales, "sls_prd_key"), dimensions, layout
    )
    available_cols = set(joined_df.columns)
    column_map = {
        **FACT_COLUMNS,
        **{name: name for name in (*CUSTOMER_COLUMNS, *PRODUCT_COLUMNS)},
    }
    return project_rename(
        joined_df,
        {
            name: source
            for name, source in column_map.items()
            if source in available_cols
        },
    )


def fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    layout: Layout | None = None,
) -> DataFrame:
    """Build the sales fact by replacing natural keys with surrogate keys, which are null for unmatched rows."""
    customer_keys = customers.select("customer_key", "customer_id")
    product_keys = products.select("product_key", "product_number")
    return build_wide_sales(sales, customer_keys, product_keys, layout).select(
        *FACT_COLUMNS
    )


def star_join(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Join a fact table to its dimensions on the surrogate keys."""
    joined_df = lookup_join(
        lookup_join(fact, customers, "customer_key"), products, "product_key", like=fact
    )
    return joined_df.select(
        *dict.fromkeys([*fact.columns, *customers.columns, *products.columns])
    )


def _add_product_join_key(df: DataFrame, product_number_col: str) -> DataFrame:
    return df.withColumn("_product", match_key(product_number_col))


def _add_customer_join_key(customers: DataFrame) -> DataFrame:
    return customers.withColumn("sls_cust_id", F.col("customer_id"))
