"""Pipeline stages that turn a raw corpus into packed training sequences. Each takes (spark, docs, corpus folder).

Every stage except the last preserves all input columns, regardless of their names. See each stage's underlying
operator for how it handles null ids, null and empty texts, duplicate rows and empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm.decontamination import drop_contaminated
from starkiln.llm.documents import in_fold, read_table, unique_column_name
from starkiln.llm.line_dedup import remove_boilerplate
from starkiln.llm.packing import pack_documents
from starkiln.llm.quality_classifier import QualityClassifier, fit_quality_classifier
from starkiln.llm.simhash import drop_near_duplicates
from starkiln.llm.tokens import token_count

MIN_QUALITY_SCORE = 0.3

# Fold whose labels are held out from quality classifier training, as (fold index, number of folds).
QUALITY_HOLDOUT = (0, 5)


def fit_corpus_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityClassifier:
    """Fit the quality classifier on the corpus labels, excluding the held-out fold."""
    return fit_quality_classifier(
        docs, read_table(spark, folder, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter documents by quality score. Null and empty texts are always dropped; without labels, the rest are kept."""
    return docs.filter(
        fit_corpus_classifier(spark, docs, folder).score(F.col("text"))
        >= MIN_QUALITY_SCORE
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove cross-site boilerplate lines, drop documents left blank, and recompute ``n_chars`` for modified texts.

    An article mirrored across many sites keeps its body, since the next stage deduplicates it to one copy. A long
    notice shared by otherwise different pages is retained in at most one of their texts.
    """
    removed_col = unique_column_name(docs, "n_removed_lines")
    is_modified = F.col(removed_col) > 0
    cleaned = remove_boilerplate(docs, removed=removed_col, spare_mirrors=True).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_modified, length).otherwise(F.col("n_chars"))
        )
    return cleaned.drop(removed_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark table."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack each document's tokens plus an end-of-document token into sequences with no repeated source or text.

    Near-duplicate detection is skipped because ``keep_one_of_each`` has already deduplicated the input.
    """
    return pack_documents(docs.select(*packing_columns(spark)))


def packing_columns(spark: SparkSession) -> list[Column]:
    """Return the input columns for ``pack_documents``. Texts equal up to case and whitespace share a cluster."""
    n_tokens = token_count(spark, F.col("text")) + 1
    cluster = F.xxhash64(F.lower(F.regexp_replace("text", r"\s+", "")))
    return [
        F.col("doc_id"),
        F.col("source"),
        n_tokens.alias("n_tokens"),
        cluster.alias("cluster"),
    ]
