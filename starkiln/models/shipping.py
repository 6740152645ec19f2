"""Late shipment risk prediction, using only features available at order time."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import date_literal
from starkiln.models.classifier import add_probability
from starkiln.operators.joins import lookup_join, stage_for_lookup
from starkiln.operators.shaping import drop_null_keys
from starkiln.sources.scratch import stage

_FEATURE_COLUMNS = ("country", "order_month", "promised_days")


def predict_late_shipment_risk(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Train on pre-cutoff shipments, then score orders from the cutoff on by country, month and promised lead time."""
    countries = stage(
        customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    )
    projected = orders.select(
        "order_number",
        "customer_id",
        "order_date",
        "due_date",
        "shipping_date",
        "is_late",
    )
    valid_orders = stage_for_lookup(
        drop_null_keys(projected, "order_date", "due_date"), countries
    )
    ordered_before_cutoff = F.col("order_date") < date_literal(cutoff)
    enriched_orders = stage(
        lookup_join(valid_orders, countries, "customer_id").select(
            "order_number",
            "country",
            F.month("order_date").cast("string").alias("order_month"),
            F.datediff("due_date", "order_date").alias("promised_days"),
            "is_late",
            (~ordered_before_cutoff).alias("to_score"),
            (
                ordered_before_cutoff & (F.col("shipping_date") < date_literal(cutoff))
            ).alias("to_learn"),
        )
    )
    # Aggregate identical training rows into one weighted row, so the cost of fitting does not grow with order volume.
    train_groups = enriched_orders.filter("to_learn").groupBy(
        *_FEATURE_COLUMNS, F.col("is_late").alias("label")
    )
    train_df = _add_features(train_groups.agg(F.count("*").alias("weight")))
    scored = add_probability(
        train_df, _add_features(enriched_orders.filter("to_score")), "risk"
    )
    return scored.select("order_number", "country", "promised_days", "is_late", "risk")


def _add_features(orders: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Hashing needs no country list, and the log transform dampens mistyped due dates."""
    hasher = FeatureHasher(
        numFeatures=4096,
        inputCols=["country", "order_month", "slack"],
        outputCol="features",
    )
    return hasher.transform(
        orders.withColumn("slack", F.log1p(F.greatest("promised_days", F.lit(0))))
    )
