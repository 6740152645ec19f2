"""Key uniqueness and referential integrity checks. An empty result means the check passed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.measures import total
from starkiln.functions.text import match_key
from starkiln.operators.checks import find_duplicate_keys
from starkiln.operators.grouping import aggregate_in_small_tasks
from starkiln.operators.joins import stage_distinct_keys, lookup_join, anti_join_keys
from starkiln.operators.shaping import union_all
from starkiln.operators.versions import filter_current_versions
from starkiln.plans import gold
from starkiln.sources.scratch import stage

DIMENSION_KEYS = {"products": "product_key", "customers": "customer_key"}


def find_customer_fanout(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find silver customers that would fan out in the ERP joins, using key counts to avoid producing the rows."""
    counts_df = _count_by_customer_number(
        n_demographics=demographics.select("cid"), n_locations=locations.select("cid")
    )
    n_rows = F.greatest("n_demographics", F.lit(1)) * F.greatest(
        "n_locations", F.lit(1)
    )
    fanout_df = stage(
        counts_df.select("customer_number", n_rows.alias("n_rows")).filter(
            F.col("n_rows") > 1
        )
    )
    keyed_df = customers.select("cst_id", match_key("cst_key").alias("customer_number"))
    return lookup_join(keyed_df, fanout_df, "customer_number", "inner").select(
        "cst_id", "n_rows"
    )


def repeated_customers(dimension: DataFrame) -> DataFrame:
    """Find duplicate customer ids in the customer dimension."""
    return find_duplicate_keys(dimension, [F.col("customer_id").alias("cst_id")])


def repeated_product_numbers(catalog: DataFrame) -> DataFrame:
    """Find product numbers with multiple current rows, which duplicate the product's sales when joined."""
    return find_duplicate_keys(catalog, [match_key("product_number").alias("prd_key")])


def orphans_of_fact(
    fact: DataFrame, customers: DataFrame, products: DataFrame, of: str = "products"
) -> DataFrame:
    """Return stored fact rows with no match in the dimension ``of``, including the columns of both dimensions."""
    key = DIMENSION_KEYS[of]
    dimensions = {"customers": customers, "products": products}
    orphans_df = stage(lookup_join(fact, dimensions[of].select(key), key, "left_anti"))
    return gold.star_join(orphans_df, **dimensions | {of: dimensions[of].limit(0)})


def find_sales_orphans(
    sales: DataFrame, customers: DataFrame, products: DataFrame, of: str = "products"
) -> DataFrame:
    """Compute the result of ``orphans_of_fact`` from silver sales. Only orphans are joined to the other dimension."""
    sales_key, dimension_key = {
        "products": (match_key("sls_prd_key"), match_key("product_number")),
        "customers": (F.col("sls_cust_id"), F.col("customer_id")),
    }[of]
    dimensions = {"customers": customers, "products": products}
    orphans_df = stage(
        anti_join_keys(
            sales, sales_key, stage_distinct_keys(dimensions[of], dimension_key)
        )
    )
    return gold.build_wide_sales(
        orphans_df, **dimensions | {of: dimensions[of].limit(0)}
    )


def find_missing_references(
    sales: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find unmatched customer, product and category foreign keys in silver, with row counts and sales amounts."""

    def find_missing_keys(
        relation: str,
        df: DataFrame,
        foreign_key: Column,
        parent_keys: DataFrame,
        amount: Column,
    ) -> DataFrame:
        referenced_df = df.groupBy(foreign_key.alias("key")).agg(
            F.count("*").alias("n_rows"), amount.alias("sales_amount")
        )
        unmatched_df = referenced_df.join(
            parent_keys.toDF("key").distinct(), "key", "left_anti"
        )
        return unmatched_df.selectExpr(
            f"'{relation}' AS relation",
            "string(key) AS missing_key",
            "n_rows",
            "sales_amount",
        )

    product_numbers = filter_current_versions(products, "prd_end_dt").select(
        match_key("prd_key")
    )
    category_ids = categories.select(match_key("id"))
    null_amount = F.lit(None).cast("long")
    missing_key_dfs = [
        find_missing_keys(
            "sales_customer",
            sales,
            F.col("sls_cust_id"),
            customers.select("cst_id"),
            total("sls_sales"),
        ),
        find_missing_keys(
            "sales_product",
            sales,
            match_key("sls_prd_key"),
            product_numbers,
            total("sls_sales"),
        ),
        find_missing_keys(
            "product_category", products, match_key("cat_id"), category_ids, null_amount
        ),
    ]
    return aggregate_in_small_tasks(union_all(missing_key_dfs))


def find_conflicting_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Find a table's duplicate keys and count the distinct rows for each."""
    normalized_key = match_key(key) if dict(df.dtypes)[key] == "string" else F.col(key)
    n_variants = F.count_distinct(F.struct(*df.drop(key).columns)).alias("n_variants")
    return find_duplicate_keys(
        df, [normalized_key.alias("key_value")], n_variants
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("key_value").cast("string"),
        "n_rows",
        "n_variants",
    )


def find_unmatched_customer_numbers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find customer numbers that are missing from at least one of the three silver tables."""
    counts_df = _count_by_customer_number(
        n_crm=customers.select("cst_key"),
        n_demographics=demographics.select("cid"),
        n_locations=locations.select("cid"),
    )
    return counts_df.filter(F.least("n_crm", "n_demographics", "n_locations") == 0)


def _count_by_customer_number(**source_dfs: DataFrame) -> DataFrame:
    """Count each non-null customer number in several single-column DataFrames, using one shuffle."""
    tagged_df = union_all(
        df.select(
            match_key(df.columns[0]).alias("customer_number"),
            F.lit(index).alias("source"),
        )
        for index, df in enumerate(source_dfs.values())
    )
    count_exprs = [
        F.count_if(F.col("source") == index).alias(name)
        for index, name in enumerate(source_dfs)
    ]
    return (
        tagged_df.filter(F.col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(*count_exprs)
    )
