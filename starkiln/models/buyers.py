"""Customer segmentation and repeat purchase prediction."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import date_literal
from starkiln.models.classifier import add_probability
from starkiln.operators.shaping import drop_null_keys
from starkiln.sources.scratch import stage

_RFM_COLUMNS = ("recency_days", "n_orders", "sales_amount")


def segment_customers(measures: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``compute_rfm_measures``.

    Features are log-transformed and standardized so that high spenders do not dominate.
    """
    measures = stage(measures)
    log_features = [_clipped_log1p(F.col(name)) for name in _RFM_COLUMNS]
    n_buyers, *moments = measures.agg(
        F.count("*"), *[F.array(F.avg(x), F.stddev_pop(x)) for x in log_features]
    ).first()
    if not n_buyers:
        return measures.withColumn("segment", F.lit(0))
    scaled = [
        (x - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = measures.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Return each existing buyer's probability of ordering within ``months`` of the cutoff, and the actual outcome.

    Training uses snapshots from one and two periods earlier, whose labels are known before the cutoff. With six-month
    periods these cover both seasons, and a season indicator tells the model which one matches the prediction period.
    """
    order_date = F.col("order_date")
    as_of = F.add_months(date_literal(cutoff), -months * F.col("periods_ago"))
    is_prior = order_date < as_of
    snapshots = stage(
        drop_null_keys(orders, "customer_id", "order_date")
        .withColumn("periods_ago", F.explode(F.lit([0, 1, 2])))
        .groupBy("customer_id", "periods_ago")
        .agg(
            F.count_if(is_prior).alias("n_orders"),
            F.count_if(is_prior & (order_date >= F.add_months(as_of, -months))).alias(
                "n_last_period"
            ),
            F.count_if(
                is_prior & (order_date >= F.add_months(as_of, -2 * months))
            ).alias("n_last_two_periods"),
            F.min(F.when(is_prior, order_date)).alias("first_order_date"),
            F.max(F.when(is_prior, order_date)).alias("last_order_date"),
            F.bool_or(~is_prior & (order_date < F.add_months(as_of, months))).alias(
                "label"
            ),
        )
        .filter(F.col("n_orders") > 0)
    )
    recency = F.datediff(as_of, "last_order_date")
    tenure = F.datediff(as_of, "first_order_date")
    base_features = [
        recency,
        tenure,
        F.col("n_orders"),
        F.col("n_last_period"),
        F.col("n_last_two_periods"),
    ]
    missed_order_cycles = recency * F.col("n_orders") / tenure
    is_other_season = (F.col("periods_ago") == 1).cast("double")
    features = F.array(
        *map(_clipped_log1p, [*base_features, missed_order_cycles]),
        recency / 365,
        is_other_season
    )
    features_df = snapshots.withColumns(
        {"features": array_to_vector(features), "weight": F.lit(1)}
    )
    scored = add_probability(
        features_df.filter("periods_ago > 0"),
        features_df.filter("periods_ago = 0"),
        "probability",
    )
    return scored.selectExpr(
        "customer_id",
        "n_orders",
        "last_order_date",
        "label AS bought_again",
        "probability",
    )


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))
