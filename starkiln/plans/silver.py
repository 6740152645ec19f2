"""The cleaning rules that turn each bronze feed into its silver table.

Columns outside a feed's schema pass through unchanged, so callers can retain a file name or the raw values.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln import schemas
from starkiln.functions import codes, text
from starkiln.functions.dates import date_from_int, null_if_after
from starkiln.functions.measures import zero_if_null, repair_price, repair_sales
from starkiln.operators.shaping import (
    add_load_timestamp,
    conform_to_schema,
    drop_null_keys,
)
from starkiln.operators.versions import latest_per_key, add_validity_ranges

ERP_NUMBER_PREFIX = "NAS"
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)

# Total orderings on the raw values keep results deterministic regardless of input order or partitioning.
CUSTOMER_RECENCY_ORDER = ("cst_create_date", *CUSTOMER_ATTRIBUTES)
PRODUCT_TIEBREAKERS = (
    "prd_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_end_dt",
)


def get_latest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer. Nulls are not filled from older records."""
    return latest_per_key(
        drop_null_keys(raw, "cst_id"), ["cst_id"], CUSTOMER_RECENCY_ORDER
    )


def clean_customer_records(raw: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender, without deduplicating."""
    return raw.withColumns(
        {
            "cst_firstname": F.trim("cst_firstname"),
            "cst_lastname": F.trim("cst_lastname"),
            "cst_marital_status": codes.decode(
                "cst_marital_status", codes.MARITAL_STATUSES
            ),
            "cst_gndr": codes.decode("cst_gndr", codes.CRM_GENDERS),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return one cleaned record per customer id. This is the only silver table that drops rows."""
    return clean_customer_records(get_latest_customer_records(raw))


def product_business_key(raw_key: Column | str = "prd_key") -> Column:
    """Return the key shared by a product's versions: the full raw key, so a category change starts a new history."""
    return text.match_key(raw_key)


def clean_products(raw: DataFrame) -> DataFrame:
    """Split the key, default null costs to zero, decode the product line and recompute the unreliable end dates."""
    return add_validity_ranges(
        raw, product_business_key(), "prd_start_dt", PRODUCT_TIEBREAKERS, "prd_end_dt"
    ).withColumns(
        {
            "cat_id": text.category_id("prd_key"),
            "prd_key": text.product_number("prd_key"),
            "prd_cost": zero_if_null("prd_cost"),
            "prd_line": codes.decode("prd_line", codes.PRODUCT_LINES),
            "prd_start_dt": F.col("prd_start_dt").cast("date"),
        }
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse the integer dates and repair amounts and prices. Both repairs are computed from the raw values."""
    measures = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    dates = {name: date_from_int(F.col(name)) for name in SALES_DATES}
    return raw.withColumns(
        {
            **dates,
            "sls_sales": repair_sales(*measures),
            "sls_price": repair_price(*measures),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Normalize customer numbers to the CRM format and expand country codes."""
    return raw.withColumns(
        {"cid": text.strip_separators("cid"), "cntry": codes.normalize_country("cntry")}
    )


def clean_demographics(raw: DataFrame, load_date: date) -> DataFrame:
    """Normalize customer numbers to the CRM format, null out birth dates after the load date and decode gender."""
    return raw.withColumns(
        {
            "cid": text.strip_prefix(F.col("cid"), ERP_NUMBER_PREFIX),
            "bdate": null_if_after(F.col("bdate"), load_date),
            "gen": codes.decode("gen", codes.ERP_GENDERS),
        }
    )


@dataclass(frozen=True)
class SilverTableSpec:
    """A silver table's source feed and its cleaning function, which takes the raw data and the load date."""

    feed: str
    clean: Callable[[DataFrame, date], DataFrame]


# The silver tables in load order.
TABLE_SPECS = {
    "silver_customers": SilverTableSpec(
        "crm_customer_info", lambda raw, _: clean_customers(raw)
    ),
    "silver_products": SilverTableSpec(
        "crm_product_info", lambda raw, _: clean_products(raw)
    ),
    "silver_sales": SilverTableSpec(
        "crm_sales_details", lambda raw, _: clean_sales(raw)
    ),
    "silver_locations": SilverTableSpec(
        "erp_customer_location", lambda raw, _: clean_locations(raw)
    ),
    "silver_demographics": SilverTableSpec("erp_customer_data", clean_demographics),
    "silver_categories": SilverTableSpec("erp_product_categories", lambda raw, _: raw),
}


def build_silver_table(name: str, raw: DataFrame, load_time: datetime) -> DataFrame:
    """Build the silver table ``name``: clean the feed, add the load timestamp and conform to the declared schema."""
    return conform_to_schema(
        add_load_timestamp(TABLE_SPECS[name].clean(raw, load_time.date()), load_time),
        schemas.SILVER[name],
    )
