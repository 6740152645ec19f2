"""Category suggestions for products missing from the ERP lookup, using naive Bayes on the words in product names.

The model is a table of word counts per category that is joined to the products, so vocabulary size is not limited.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import date_literal
from starkiln.functions.measures import zero_if_null
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import stage

# Additive smoothing: the pseudocount added for every vocabulary word in every category.
SMOOTHING = 0.1


def suggest_categories(products: DataFrame, cutoff: date) -> DataFrame:
    """Train on categorized products that started before the cutoff, and suggest a category for all others."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    line_token = F.concat_ws(":", F.lit("line"), "product_line")
    tokenized = products.withColumn(
        "words", F.array_append(F.array_distinct(words), line_token)
    )
    is_training = (
        F.col("category").isNotNull() & (F.col("start_date") < date_literal(cutoff))
    ).eqNullSafe(True)
    train_df = tokenized.filter(is_training)
    inference_df = tokenized.filter(~is_training)
    output_columns = ("product_key", "product_name", "category")
    # Collects only one row per category in the ERP lookup.
    category_stats = sorted(
        train_df.groupBy("category").agg(F.count("*"), F.sum(F.size("words"))).collect()
    )
    if not category_stats:
        return inference_df.selectExpr(
            *output_columns,
            "string(NULL) AS suggested_category",
            "double(NULL) AS confidence"
        )

    vocabulary = _word_lifts(train_df)
    total_pseudocount = SMOOTHING * vocabulary.count()

    def compute_log_score(category: str, n_products: int, n_words: int) -> Column:
        baseline_log_likelihood = zero_if_null("n_known") * math.log(
            SMOOTHING / (n_words + total_pseudocount)
        )
        return (
            math.log(n_products)
            + baseline_log_likelihood
            + zero_if_null(F.col("lifts")[category])
        )

    scored = inference_df.join(
        _sum_lifts_by_category(inference_df, vocabulary), "product_key", "left"
    )
    scored = scored.select(
        *output_columns,
        F.array(*[compute_log_score(*row) for row in category_stats]).alias("scores")
    )
    max_score = F.array_max("scores")
    category_names = F.lit([name for name, _, _ in category_stats])
    normalizer = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    suggested = category_names[F.array_position("scores", max_score) - 1].alias(
        "suggested_category"
    )
    return scored.select(
        *output_columns, suggested, (1 / normalizer).alias("confidence")
    )


def _word_lifts(train_df: DataFrame) -> DataFrame:
    """Return each word's lift (increase in log score) for every category in which it occurs."""
    counts = (
        train_df.select("category", F.explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    lift = F.struct("category", F.log1p(F.col("count") / SMOOTHING).alias("lift"))
    return stage(counts.groupBy("word").agg(F.collect_list(lift).alias("lifts")))


def _sum_lifts_by_category(products: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count each product's in-vocabulary words and sum their lifts by category. Products with none are omitted."""
    matched = lookup_join(
        products.select("product_key", F.explode("words").alias("word")),
        vocabulary,
        "word",
        "inner",
    )
    lifts = F.map_from_entries(F.collect_list(F.struct("category", "lift"))).alias(
        "lifts"
    )
    return (
        matched.select("product_key", F.posexplode("lifts").alias("position", "entry"))
        .groupBy("product_key", "entry.category")
        .agg(
            F.sum("entry.lift").alias("lift"),
            F.count_if(F.col("position") == 0).alias("n_known"),
        )
        .groupBy("product_key")
        .agg(lifts, F.sum("n_known").alias("n_known"))
    )
