"""Helpers for document tables. All operators expect nullable ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents`` or ``labels``, from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a join key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("digest"))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a ``key`` and nest the input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it differs from every existing column, ignoring case."""
    existing_names = {column.lower() for column in docs.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression to block predicate pushdown.

    A pushed-down filter would inline the array expressions its column derives from into every lambda that references
    them, re-splitting the text once per word.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def mean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Average the non-null labels of each doc_id into a single ``label`` between 0 and 1."""
    non_null_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
