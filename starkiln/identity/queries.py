"""Customer matching queries over a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.identity import duplicates, linkage
from starkiln.plans.derived import DerivedWarehouse


def duplicate_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer ID pairs with the same birth date and names within edit distance 1."""
    warehouse = DerivedWarehouse(spark, folder)
    return duplicates.find_likely_duplicates(
        warehouse.silver("silver_customers"), warehouse.silver("silver_demographics")
    )


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer a master ID by transitive matching on customer number, or on name and birth date."""
    warehouse = DerivedWarehouse(spark, folder)
    return duplicates.build_identity_clusters(
        warehouse.silver("silver_customers"), warehouse.silver("silver_demographics")
    )


def customer_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate match probabilities for customer pairs using unsupervised record linkage."""
    return linkage.compute_match_scores(
        DerivedWarehouse(spark, folder).customer_master()
    )
