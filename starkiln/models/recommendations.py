"""Product recommendations from a mixture model fitted by expectation maximization.

Each cluster (``taste``) is a distribution over products. Every step is a pass over the purchases, and buyers in the
same cluster share one ranking, so no buyer-product or product-product cross join is needed.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.dates import date_literal
from starkiln.functions.text import match_key
from starkiln.models.tastes import fit_mixture_model
from starkiln.operators.joins import lookup_join
from starkiln.operators.ordering import add_row_number
from starkiln.operators.shaping import drop_null_keys
from starkiln.sources.scratch import stage

# The fit has converged once the log-likelihood gain per purchase stops growing and is within this tolerance.
CONVERGENCE_TOLERANCE = 0.03

# Each ranking is broadcast up to this rank. Buyers who may need more candidates are joined to the full ranking.
_MAX_CANDIDATE_RANK = 1_000

_RANKS_PER_CHUNK = 10_000


def recommend_products(
    sales: DataFrame,
    cutoff: date,
    top: int = 10,
    n_clusters: int = 12,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Return the ``top`` most probable products in each buyer's cluster, excluding their pre-cutoff purchases."""
    purchases = stage(
        drop_null_keys(sales, "sls_cust_id", "sls_prd_key")
        .filter(F.col("sls_order_dt") < date_literal(cutoff))
        .select(
            F.col("sls_cust_id").alias("customer_id"),
            match_key("sls_prd_key").alias("product_number"),
        )
        .distinct(),
        "zstd",
    )
    return get_top_unpurchased_products(
        *fit_mixture_model(purchases, n_clusters, tolerance), purchases, top
    )


def get_top_unpurchased_products(
    buyers: DataFrame, scores: DataFrame, purchases: DataFrame, top: int
) -> DataFrame:
    """Return each buyer's ``top`` unpurchased products by their cluster's ``scores``, which must cover all products.

    The results always fall within the cluster's first ``n_bought + top`` ranks, so only those are considered.
    """
    ranking = add_row_number(
        scores, ["taste", F.desc("score"), "product_number"], "place"
    )
    n_products = ranking.filter(F.col("taste") == 0).count()
    top_candidates = ranking.filter(
        F.col("place") - F.col("taste").cast("long") * n_products <= _MAX_CANDIDATE_RANK
    )
    fits_broadcast = F.col("n_bought") + top <= _MAX_CANDIDATE_RANK
    recommendations = _recommend_from_top_candidates(
        buyers.filter(fits_broadcast), stage(top_candidates), purchases, top
    )
    if buyers.filter(~fits_broadcast).isEmpty():
        return recommendations
    return recommendations.unionByName(
        _recommend_from_full_ranking(
            stage(buyers.filter(~fits_broadcast)), ranking, n_products, purchases, top
        )
    )


def _recommend_from_top_candidates(
    buyers: DataFrame, top_candidates: DataFrame, purchases: DataFrame, top: int
) -> DataFrame:
    """Recommend unpurchased products from each cluster's candidate list. Only purchases of candidates are shuffled."""
    ranked_products = F.sort_array(F.collect_list(F.struct("place", "product_number")))[
        "product_number"
    ]
    candidate_lists = top_candidates.groupBy("taste").agg(
        ranked_products.alias("listed")
    )
    purchased = (
        purchases.join(F.broadcast(top_candidates), "product_number", "left_semi")
        .groupBy("customer_id")
        .agg(F.collect_list("product_number").alias("owned"))
    )
    candidates = F.slice("listed", 1, (F.col("n_bought") + top).cast("int"))
    top_unpurchased = F.slice(
        F.array_except(candidates, F.coalesce("owned", F.array())), 1, top
    )
    return (
        buyers.join(purchased, "customer_id", "left")
        .join(F.broadcast(candidate_lists), "taste")
        .select(
            "customer_id",
            "taste",
            F.posexplode(top_unpurchased).alias("position", "product_number"),
        )
        .join(F.broadcast(top_candidates), ["taste", "product_number"])
        .select(
            "customer_id",
            (F.col("position") + 1).alias("rec_rank"),
            "product_number",
            "score",
        )
    )


def _recommend_from_full_ranking(
    buyers: DataFrame,
    ranking: DataFrame,
    n_products: int,
    purchases: DataFrame,
    top: int,
) -> DataFrame:
    purchases = lookup_join(
        purchases, buyers.select("customer_id"), "customer_id", "left_semi"
    )
    first_rank = F.col("taste").cast("long") * n_products + 1
    last_rank = first_rank + F.least(F.col("n_bought") + top, F.lit(n_products)) - 1
    # Buyers with many purchases have long rank ranges. Explode them in chunks across tasks to avoid skew.
    chunk_starts = F.explode(
        F.sequence(first_rank, last_rank, F.lit(_RANKS_PER_CHUNK))
    ).alias("start")
    chunk_ranks = F.sequence(
        "start", F.least(F.col("start") + (_RANKS_PER_CHUNK - 1), "last")
    )
    candidates = (
        buyers.select("customer_id", chunk_starts, last_rank.alias("last"))
        .repartition(
            buyers.sparkSession.sparkContext.defaultParallelism, "customer_id", "start"
        )
        .select("customer_id", F.explode(chunk_ranks).alias("place"))
    )
    unpurchased = lookup_join(candidates, ranking, "place", "inner").join(
        purchases, ["customer_id", "product_number"], "left_anti"
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("customer_id").orderBy("place"))
        .alias("rec_rank")
    )
    return unpurchased.select("customer_id", rank, "product_number", "score").filter(
        F.col("rec_rank") <= top
    )
