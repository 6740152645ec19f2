"""Reports on the customer and product data that cleaning discards, overrides or cannot map."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions import codes
from starkiln.functions.text import first_matching_label
from starkiln.operators.checks import find_duplicate_keys, get_sorted_combinations
from starkiln.operators.joins import lookup_join, stage_for_lookup
from starkiln.operators.shaping import drop_null_keys, union_all
from starkiln.operators.versions import add_next_start_date
from starkiln.plans import gold
from starkiln.plans.silver import (
    CUSTOMER_RECENCY_ORDER,
    PRODUCT_TIEBREAKERS,
    product_business_key,
)
from starkiln.sources.scratch import stage

# Coded column -> (source feed, decoding function).
CODED_COLUMNS = {
    "cst_marital_status": (
        "crm_customer_info",
        partial(codes.decode, labels=codes.MARITAL_STATUSES),
    ),
    "cst_gndr": ("crm_customer_info", partial(codes.decode, labels=codes.CRM_GENDERS)),
    "prd_line": ("crm_product_info", partial(codes.decode, labels=codes.PRODUCT_LINES)),
    "cntry": ("erp_customer_location", codes.normalize_country),
    "gen": ("erp_customer_data", partial(codes.decode, labels=codes.ERP_GENDERS)),
}

# Issue -> condition on a product version's source dates. Only the first match is reported.
HISTORY_ISSUES = {
    "no_start": "start_date IS NULL",
    "same_day": "next_start_date = start_date",
    "end_before_start": "feed_end_date < start_date",
    "overlap": "coalesce(feed_end_date, next_start_date) >= next_start_date",
    "gap": "datediff(next_start_date, feed_end_date) > 1",
    "retired_but_current": "next_start_date IS NULL AND feed_end_date IS NOT NULL",
}


def profile_code_mappings(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw value in the coded columns with its mapped label and row count."""
    return union_all(
        bronze[feed]
        .groupBy(F.lit(column).alias("column_name"), F.col(column).alias("raw_value"))
        .agg(decode(column).alias("label"), F.count("*").alias("n_rows"))
        for column, (feed, decode) in CODED_COLUMNS.items()
    )


def profile_gender_sources(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return the distinct combinations of CRM and ERP gender with the resolved gender, in sorted order."""
    genders_df = demographics.select("cid", "gen").distinct()
    joined_df = gold.join_erp(
        stage_for_lookup(customers.select("cst_key", "cst_gndr"), genders_df),
        genders_df,
    )
    return get_sorted_combinations(joined_df, "cst_gndr", "gen").withColumn(
        "new_gen", F.expr(gold.RESOLVED_GENDER)
    )


def find_history_issues(raw_df: DataFrame) -> DataFrame:
    """Find raw product versions whose source dates are inconsistent with each other or with the next version."""
    versions_df = add_next_start_date(
        raw_df,
        product_business_key(),
        "prd_start_dt",
        PRODUCT_TIEBREAKERS,
        "next_start_date",
    ).select(
        "prd_id",
        "prd_key",
        F.col("prd_start_dt").cast("date").alias("start_date"),
        F.col("prd_end_dt").cast("date").alias("feed_end_date"),
        "next_start_date",
    )
    issue = first_matching_label(
        {name: F.expr(condition) for name, condition in HISTORY_ISSUES.items()}
    )
    return versions_df.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def find_discarded_records(raw_df: DataFrame) -> DataFrame:
    """Return the raw customer records dropped by the silver load, with the reason for each."""
    # A staged row id distinguishes exact duplicates, so the one retained row can be excluded without
    # shuffling all its duplicates to one task.
    records_df = stage(raw_df.withColumn("_row", F.monotonically_increasing_id()))
    record = F.struct(*CUSTOMER_RECENCY_ORDER)
    latest_record = F.max(F.struct(record.alias("record"), "_row")).alias("_kept")
    duplicate_keys_df = stage(
        find_duplicate_keys(
            drop_null_keys(records_df, "cst_id"), ["cst_id"], latest_record
        ).drop("n_rows")
    )
    latest_create_date = F.col("_kept.record.cst_create_date")
    reason = first_matching_label(
        {
            "null_id": F.col("cst_id").isNull(),
            "exact_copy": record == F.col("_kept.record"),
            "lost_tie": latest_create_date.eqNullSafe(F.col("cst_create_date")),
            "superseded": F.lit(True),
        }
    )
    return (
        lookup_join(records_df, duplicate_keys_df, "cst_id")
        .filter(F.col("cst_id").isNull() | (F.col("_row") != F.col("_kept._row")))
        .select(
            *raw_df.columns,
            reason.alias("reason"),
            latest_create_date.alias("kept_create_date")
        )
    )
