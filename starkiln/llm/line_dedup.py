"""Remove boilerplate: lines that occur on many distinct sites, regardless of their frequency within one site.

Each line's distinct site count is estimated with a HyperLogLog sketch. Sketches merge before the shuffle, so a line
that appears in every document costs one row per task. Only lines whose estimate is close to the threshold are counted
exactly. Texts are cleaned without a shuffle, unless there are too many boilerplate lines to broadcast.

Lines are split on line feeds and compared by a 64-bit hash after trimming whitespace. Blank lines are never
boilerplate. All documents with a null site count as one site.

An article copied by many sites is as frequent as their footers, so removing its lines would delete every copy. It is
also hard to distinguish from a short page with a long notice. ``spare_mirrors`` therefore keeps such a passage in one
text, its original, and in that text's mirrors, which add almost nothing to it. It is removed from all other documents.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.llm.documents import with_row_key, row_key
from starkiln.llm.hash_sets import HashSet
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import stage

# Lines on fewer sites mostly come from copies of one document, which near-duplicate removal handles.
MIN_SITES = 4
SKETCH_BITS = 12

# Skip the exact count when the estimate is more than this many standard errors from the threshold.
_STANDARD_ERRORS = 6

# A mirror shares at least this fraction of its bytes with its original, and adds no more than a byline or a date would.
# Without the byte limit, any page with a long enough notice would count as a mirror.
_MIRROR_SHARE = 0.9
_MIRROR_ADDED_BYTES = 32


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    removed: str = "n_removed_lines",
    sketch_bits: int = SKETCH_BITS,
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each text in ``docs``.

    The column named by ``removed`` is added or replaced with the number of lines removed. Other columns, null ids, null
    and empty texts, and duplicate rows are preserved. Texts are never truncated, and empty input produces empty output.

    With ``spare_mirrors``, lines from ``find_exempt_lines`` are kept, so that near-duplicate removal can choose one
    complete copy of a mirrored article. Other boilerplate is still removed from those copies.
    """
    lines = stage(hashed_lines(docs, site_col))
    frequent_lines = stage(find_frequent_lines(lines, min_sites, sketch_bits))
    hashes = F.transform(_document_lines(), _line_hash)
    flagged_docs = _with_line_flags(
        with_row_key(docs), "unwanted", lines, frequent_lines, hashes
    )
    if spare_mirrors:
        flagged_docs = _unflag_exempt_lines(
            flagged_docs, lines, stage(find_exempt_lines(lines, frequent_lines)), hashes
        )

    n_removed = F.coalesce(
        F.array_size(F.array_remove("unwanted", False)), F.lit(0)
    ).cast("long")
    retained_lines = F.zip_with(
        _document_lines(),
        "unwanted",
        lambda line, flag: F.when(~flag.eqNullSafe(True), line),
    )
    cleaned_text = F.when(n_removed > 0, F.array_join(retained_lines, "\n")).otherwise(
        F.col("row.text")
    )
    return flagged_docs.select(
        F.inline(
            F.array(
                F.col("row")
                .withField("text", cleaned_text)
                .withField(removed, n_removed)
            )
        )
    )


def hashed_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line, with hashes of the ``line`` and its ``site``.

    Each row also has the line's ``position`` and ``size`` in bytes, and its document's ``key``, ``text_size`` and
    ``net_size`` (the size excluding line feeds).
    """
    doc_columns = {
        "key": row_key(),
        "site": F.xxhash64(site_col),
        "text_size": F.octet_length("text"),
    }
    doc_columns["net_size"] = F.octet_length(F.replace("text", F.lit("\n")))
    texts = docs.select(
        *[column.alias(name) for name, column in doc_columns.items()], "text"
    )
    lines = texts.select(
        *doc_columns, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    line = F.col("line")
    return lines.filter(_trim_line(line) != "").withColumns(
        {"size": F.octet_length(line), "line": _line_hash(line)}
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the distinct ``line`` values that occur with at least ``min_sites`` distinct ``site`` values."""
    margin = math.ceil(_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = lines.groupBy("line").agg(estimate.alias("n_sites"))
    candidates = stage(estimates.filter(F.col("n_sites") >= min_sites - margin))
    is_clearly_frequent = F.col("n_sites") >= min_sites + margin

    borderline_lines = lookup_join(
        lines,
        candidates.filter(~is_clearly_frequent).select("line"),
        "line",
        "left_semi",
    )
    exact_counts = borderline_lines.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites")
    )
    return (
        candidates.filter(is_clearly_frequent)
        .union(exact_counts.filter(F.col("n_sites") >= min_sites))
        .select("line")
    )


def find_body_lines(lines: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Return the body lines of copied texts, meaning texts with over half their bytes in ``frequent_lines``.

    A body line is a frequent line that occurs more often in copied texts than elsewhere. Identical texts count once.
    Each row has the ``line``, its ``size``, its text's ``digest``, and that text's total bytes in body lines
    (``body_size``) and in lines that are not frequent (``own_size``).
    """
    occurrences = lookup_join(lines, frequent_lines, "line", "left_semi")
    occurrences = stage(
        occurrences.select(
            "key.digest", "text_size", "net_size", "position", "line", "size"
        ).distinct()
    )
    is_copied = _is_majority(F.sum("size"), F.max("text_size")).alias("borrowed")
    text_stats = occurrences.groupBy("digest").agg(
        is_copied, (F.max("net_size") - F.sum("size")).alias("own_size")
    )
    occurrences = stage(
        lookup_join(
            occurrences.select("digest", "line", "size"),
            stage(text_stats.filter("borrowed")),
            "digest",
        )
    )
    line_stats = occurrences.groupBy("line").agg(
        _is_majority(F.count("borrowed"), F.count("*")).alias("body")
    )
    body_lines = lookup_join(
        occurrences.filter("borrowed"),
        stage(line_stats.filter("body").select("line")),
        "line",
        "left_semi",
    )
    return body_lines.drop("borrowed").withColumn(
        "body_size", F.sum("size").over(Window.partitionBy("digest"))
    )


def find_exempt_lines(lines: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Return a hash of (``digest``, ``line``) for each body line in its original text and in that text's mirrors.

    Body lines come from ``find_body_lines``. Of the texts containing a line, the original is the one with the largest
    ``body_size``, with ties broken by the smallest ``own_size``.
    """
    body_lines = stage(find_body_lines(lines, frequent_lines))
    original = F.min_by(
        "digest", F.struct(-F.col("body_size"), "own_size", "digest")
    ).alias("original")
    with_original = lookup_join(
        body_lines, stage(body_lines.groupBy("line").agg(original)), "line"
    )
    with_original = with_original.withColumn(
        "shared", F.sum("size").over(Window.partitionBy("digest", "original"))
    )
    shared_size = F.col("shared")
    total_size = F.col("body_size") + F.col("own_size")
    is_mirror = (shared_size >= _MIRROR_SHARE * total_size) & (
        total_size - shared_size <= _MIRROR_ADDED_BYTES
    )
    exempt_lines = with_original.filter(
        (F.col("digest") == F.col("original")) | is_mirror
    )
    return exempt_lines.select(F.xxhash64("digest", "line").alias("line")).distinct()


def _with_line_flags(
    docs: DataFrame,
    flag_col: str,
    lines: DataFrame,
    lines_to_flag: DataFrame,
    hashes: Column,
) -> DataFrame:
    """Add an array column flagging which lines of each document are in ``lines_to_flag``. A missing flag means false.

    ``docs`` must come from ``with_row_key``. ``hashes`` holds a document's line hashes, computed in the same way as in
    ``lines`` and ``lines_to_flag``.
    """
    if hash_set := HashSet.if_small(lines_to_flag):
        return docs.withColumn(flag_col, hash_set.holds(hashes))
    return lookup_join(
        docs,
        stage(
            _flags_by_document(
                lookup_join(lines, lines_to_flag, "line", "left_semi"), flag_col
            )
        ),
        "key",
    )


def _unflag_exempt_lines(
    flagged_docs: DataFrame, lines: DataFrame, exempt_lines: DataFrame, hashes: Column
) -> DataFrame:
    """Clear the ``unwanted`` flag of every line that is exempt in its text."""
    # Referencing the digest inside a lambda could recompute it for every line.
    digests = F.array_repeat("key.digest", F.array_size(_document_lines()))
    text_scoped_lines = lines.withColumn("line", F.xxhash64("key.digest", "line"))
    hashes = F.zip_with(digests, hashes, lambda digest, line: F.xxhash64(digest, line))
    updated_flags = F.zip_with(
        "unwanted", "spared", lambda flag, is_exempt: flag & ~is_exempt.eqNullSafe(True)
    )
    with_exemptions = _with_line_flags(
        flagged_docs, "spared", text_scoped_lines, exempt_lines, hashes
    )
    return with_exemptions.withColumn("unwanted", F.coalesce(updated_flags, "unwanted"))


def _flags_by_document(matched_lines: DataFrame, flag_col: str) -> DataFrame:
    """Build a boolean array per ``key`` that marks its matched lines and ends at the last match."""

    def build_flags_up_to(position: Column, index: Column) -> Column:
        previous_position = F.coalesce(F.get("positions", index - 1), F.lit(-1))
        return F.array_append(
            F.array_repeat(F.lit(False), position - previous_position - 1), True
        )

    positions_by_doc = matched_lines.groupBy("key").agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )
    return positions_by_doc.select(
        "key", F.flatten(F.transform("positions", build_flags_up_to)).alias(flag_col)
    )


def _is_majority(part: Column, total: Column) -> Column:
    return part > total / 2


def _document_lines() -> Column:
    return F.split("row.text", "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))
