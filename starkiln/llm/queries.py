"""Queries that run each operator with its default parameters on the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm.decontamination import contamination_report
from starkiln.llm.documents import in_fold, read_table
from starkiln.llm.language_id import fit_language_model
from starkiln.llm.license_notices import BASE_NOTICES, NOTICES
from starkiln.llm.license_scan import scan_licenses
from starkiln.llm.line_dedup import MIN_SITES, remove_boilerplate
from starkiln.llm.packing import pack_documents
from starkiln.llm.quality_rules import apply_quality_rules
from starkiln.llm.simhash import (
    fingerprint,
    merge_close_clusters,
    near_duplicate_components,
)
from starkiln.llm.stages import (
    MIN_QUALITY_SCORE,
    QUALITY_HOLDOUT,
    fit_corpus_classifier,
    packing_columns,
)
from starkiln.llm.token_files import read_token_files, write_token_files
from starkiln.llm.tokens import ID_TYPE, token_ids
from starkiln.sources.scratch import scratch_path, stage

END_OF_DOCUMENT = 0

# Fold held out from language model training, as (fold index, number of folds).
LANGUAGE_HOLDOUT = (2, 4)

# Reference implementation of texts_without_boilerplate in DuckDB SQL. Not designed to scale.
TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text, string_split(text, chr(10)) AS lines FROM documents
),
lines AS (
    SELECT row_no, source, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM numbered
),
judged AS (
    SELECT *, content != '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= {MIN_SITES} AS unwanted
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
)
SELECT doc_id, numbered.source,
    if(text IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT unwanted), '')) AS text,
    count(*) FILTER (unwanted) AS n_removed_lines
FROM numbered LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id, numbered.source, text
"""


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction, and whether its label was held out from training."""
    docs = read_table(spark, corpus_dir, "documents")
    score = fit_corpus_classifier(spark, docs, corpus_dir).score(F.col("text"))
    scored = docs.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def texts_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text without the lines shared by many sources, and the number of lines removed."""
    return remove_boilerplate(
        read_table(spark, corpus_dir, "documents").select("doc_id", "source", "text")
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages, and which benchmark items they match."""
    return contamination_report(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def license_summary(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license labels, its top match score, and the count and span of its base notices."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches", lambda match: match["notice"].isin(*map(NOTICES.index, BASE_NOTICES))
    )
    scanned = scan_licenses(read_table(spark, corpus_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum doc_id in its near-duplicate component."""
    components = near_duplicate_components(read_table(spark, corpus_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and whether the document was held out from training."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = fit_language_model(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence and a position within it.

    A source or cluster appears at most once per sequence. Texts share a cluster if they are SimHash near-duplicates or
    differ only in case and whitespace.
    """
    docs = read_table(spark, corpus_dir, "documents")
    packing_input = stage(
        docs.select(
            *packing_columns(spark), fingerprint(F.col("text")).alias("fingerprint")
        )
    )
    return pack_documents(merge_close_clusters(packing_input))


def token_file_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each one's start offset, token count and checksum."""
    ids = F.concat(
        token_ids(spark, F.col("text")),
        F.lit(END_OF_DOCUMENT.to_bytes(ID_TYPE.itemsize, "little")),
    )
    path = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, corpus_dir, "documents").select("doc_id", ids.alias("ids")),
        path,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the base and per-language calibrated rules."""
    results = apply_quality_rules(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reasons = F.array_join("failed_rules", ",").alias("reasons")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", reasons)
