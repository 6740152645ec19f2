"""Detect benchmark passages in documents, including edited or reformatted copies.

The benchmark is indexed and broadcast in shards of bounded size, and each shard requires one scan of the documents.
Only the matches are shuffled. See ``qgrams`` for the matching criteria.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkiln.llm.batches import iter_slices
from starkiln.llm.documents import row_key
from starkiln.llm.hash_sets import drop_rows
from starkiln.llm.qgrams import PassageIndex, MatchTolerance, index_items
from starkiln.operators.joins import lookup_join
from starkiln.operators.ordering import add_running_total
from starkiln.sources.scratch import stage

SHARD_CHARS = 4_000_000

_LEAK_SCHEMA = "n_passages bigint, edits bigint, start bigint, end bigint"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return one row per pair of ``docs`` row and benchmark item (item_id, text) with a matching passage.

    Each row has the document's ``key``, the ``item_id``, the number of matched passages, the minimum ``edits`` across
    them, and the ``start`` and ``end`` of the span covering all matches, as zero-based code point offsets.

    A shard holds at most ``shard_chars`` characters plus one item. Null and empty texts never match, on either side.
    Null ids are preserved, benchmark items are deduplicated, and other columns are ignored. Texts are searched without
    truncation, tied items are all reported, and the result is empty if either input is empty.
    """
    items = benchmark.select("item_id", "text").filter(F.col("text") != "").distinct()
    cumulative_df = add_running_total(
        items, ["item_id", "text"], F.length("text"), "chars_so_far"
    )
    items = stage(
        cumulative_df.withColumn(
            "shard", F.floor((F.col("chars_so_far") - 1) / shard_chars)
        )
    )
    shards = [shard for (shard,) in items.select("shard").distinct().collect()] or [0]
    texts = docs.select(row_key().alias("key"), "text")
    return reduce(
        DataFrame.union,
        [
            _search_passages(texts, items.filter(F.col("shard") == shard), tolerance)
            for shard in shards
        ],
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return doc_id, ``contaminated``, sorted ``item_ids`` and minimum ``edits`` (null if unmatched) per ``docs`` row."""
    leaks_by_doc = (
        find_leaks(docs, benchmark, tolerance)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("edits").alias("edits"),
        )
    )
    report = lookup_join(
        stage(docs.select(row_key().alias("key"))), stage(leaks_by_doc), "key"
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return report.select(
        "key.doc_id",
        F.col("edits").isNotNull().alias("contaminated"),
        item_ids,
        "edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_leaks``, leaving the rest unchanged."""
    return drop_rows(
        docs, stage(find_leaks(docs, benchmark, tolerance).select("key").distinct())
    )


def _search_passages(
    texts: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    shard = items.select("item_id", "text").toArrow()
    index_tables = index_items(
        shard["text"].combine_chunks().cast(pa.large_binary()), tolerance
    )
    index_broadcast = texts.sparkSession.sparkContext.broadcast(
        (shard["item_id"].combine_chunks(), index_tables)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index_tables = index_broadcast.value
        index = PassageIndex(tolerance, **index_tables)
        for batch in batches:
            row_offset = 0
            for text_slice in iter_slices(batch["text"]):
                row_indices, item_indices, match_columns = index.search(text_slice)
                key_columns = {
                    "key": batch["key"].take(row_indices + row_offset),
                    "item_id": item_ids.take(item_indices),
                }
                yield pa.record_batch(key_columns | match_columns)
                row_offset += len(text_slice)

    schema = StructType(
        [
            texts.schema["key"],
            items.schema["item_id"],
            *StructType.fromDDL(_LEAK_SCHEMA),
        ]
    )
    leaks = stage(texts.mapInArrow(search_partition, schema))
    index_broadcast.destroy()
    return leaks
