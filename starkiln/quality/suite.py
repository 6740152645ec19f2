"""Data quality checks for every silver load, and the quality gates that can fail the load."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import functions as F

from starkiln.functions import codes
from starkiln.functions.dates import is_impossible_date
from starkiln.operators.checks import (
    Check,
    Metric,
    expect_in_domain,
    expect_not_null,
    expect_equal_row_count,
    expect_equal_sum,
)
from starkiln.plans.silver import SALES_DATES

CHECKED_TABLES = ("silver_customers", "silver_sales", "silver_locations")


@dataclass(frozen=True)
class QualityGates:
    """Conditions that fail a load with a ``QualityError`` before gold is modified. All are disabled by default.

    ``required_checks`` names checks that the newly written silver tables must pass. ``strict_dates`` fails the load
    if an order line has an invalid calendar date, before any silver table is replaced.
    """

    required_checks: Collection[str] = ()
    strict_dates: bool = False


def expect_valid_dates() -> Check:
    """Build a check that no raw order line has an invalid calendar date, such as 20230230."""
    has_invalid_date = F.greatest(
        *[is_impossible_date(F.col(name)) for name in SALES_DATES]
    )
    return Check(
        "impossible_date", Metric("crm_sales_details", F.count_if(has_invalid_date))
    )


def get_checks_by_name(names: Collection[str]) -> list[Check]:
    """Return the named checks from ``get_silver_checks``. Raise ``ValueError`` if a name is unknown."""
    checks = [check for check in get_silver_checks() if check.name in names]
    if unknown := set(names) - {check.name for check in checks}:
        raise ValueError(f"unknown checks: {', '.join(sorted(unknown))}")
    return checks


def get_silver_checks() -> list[Check]:
    """Return the silver checks in reporting order.

    The last check compares raw and repaired amounts, so it fails whenever repairs changed the total. This is
    intentional: it reports how much revenue the cleaning added, and ``layer_reconciliation`` gives the breakdown.
    """
    marital_statuses = [*codes.MARITAL_STATUSES.values(), codes.UNKNOWN]
    genders = [*codes.CRM_GENDERS.values(), codes.UNKNOWN]
    return [
        expect_equal_row_count("sales_row_parity", "crm_sales_details", "silver_sales"),
        expect_equal_row_count(
            "location_row_parity", "erp_customer_location", "silver_locations"
        ),
        expect_not_null("customer_id_not_null", "silver_customers", "cst_id"),
        expect_not_null("order_number_not_null", "silver_sales", "sls_ord_num"),
        expect_in_domain(
            "marital_domain", "silver_customers", "cst_marital_status", marital_statuses
        ),
        expect_in_domain("gender_domain", "silver_customers", "cst_gndr", genders),
        expect_equal_sum(
            "sales_reconciliation", "crm_sales_details", "silver_sales", "sls_sales"
        ),
    ]
