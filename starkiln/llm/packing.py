"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024), separating related documents.

Only documents longer than a sequence are split. Each full-length piece fills its own bin. The remaining pieces are
sorted by source and cluster and assigned round-robin to shards of bounded size, which spreads dominant sources and
large duplicate clusters evenly. Each shard is packed by one task. Only sizes are shuffled, never texts.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkiln.llm.tokens import ID_TYPE
from starkiln.operators.ordering import add_row_number
from starkiln.sources.scratch import stage

CAPACITY = 2048
SHARD_PIECES = 4096

_PLACEMENT_SCHEMA = "bin_id bigint, bin_offset bigint"
_OUTPUT_COLUMNS = (
    "doc_id",
    "doc_offset",
    "n_tokens",
    "bin_id",
    "bin_offset",
    "source",
    "cluster",
)


def pack_documents(
    doc_sizes: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Pack the documents in ``doc_sizes`` (doc_id, n_tokens, source, cluster) into bins of ``capacity`` tokens.

    Each output row is a piece: ``n_tokens`` from ``doc_offset`` in its document, at ``bin_offset`` in bin ``bin_id``.
    No bin holds two pieces with the same source or the same duplicate cluster; nulls never conflict. Bin ids are unique
    but not consecutive, and do not depend on how the input is partitioned.

    A document with a zero or null token count yields one empty piece with no bin. Null ids and duplicate rows are
    packed normally, ties are broken by value, other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    doc_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity)
    )
    pieces = (
        stage(doc_sizes.select("doc_id", "source", "cluster", length.alias("length")))
        .withColumn("doc_offset", F.explode(doc_offsets))
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("doc_offset"), F.lit(capacity))
        )
        .drop("length")
    )
    is_partial = F.col("n_tokens").between(1, capacity - 1)
    pieces = add_row_number(
        pieces,
        [is_partial, "source", "cluster", "doc_id", "doc_offset", "n_tokens"],
        "number",
    )

    has_tokens = F.col("n_tokens") > 0
    standalone_placement = {
        "bin_id": F.when(has_tokens, F.col("number")),
        "bin_offset": F.when(has_tokens, F.lit(0)),
    }
    standalone_pieces = pieces.filter(~is_partial).withColumns(standalone_placement)
    partial_pieces = pieces.filter(is_partial)
    shard_id = F.col("number") % max(
        math.ceil(partial_pieces.count() / shard_pieces), 1
    )
    packed_pieces = partial_pieces.groupBy(shard_id).applyInArrow(
        lambda shard: _pack_shard(shard, capacity),
        StructType(
            [
                *partial_pieces.schema.toNullable(),
                *StructType.fromDDL(_PLACEMENT_SCHEMA),
            ]
        ),
    )
    return packed_pieces.unionByName(standalone_pieces).select(*_OUTPUT_COLUMNS)


def assemble_sequences(pieces: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build each bin's token sequence from packed ``pieces`` and ``tokens`` (doc_id, ids), produced by ``token_ids``.

    Each bin has its unpadded ``ids`` and the ``starts`` of its pieces, which mark the attention boundaries. Pieces are
    joined to ``tokens`` on doc_id alone, so an id that is null, missing or duplicated there raises ``ValueError``.
    """
    bytes_per_token = ID_TYPE.itemsize
    spans = F.collect_list(
        F.struct("doc_offset", "n_tokens", "bin_id", "bin_offset")
    ).alias("cuts")
    spans_by_doc = stage(
        pieces.filter(F.col("bin_id").isNotNull()).groupBy("doc_id").agg(spans)
    )
    unique_doc_ids = tokens.groupBy("doc_id").count().filter(F.col("count") == 1)
    if (
        invalid_row := spans_by_doc.select("doc_id")
        .join(unique_doc_ids, "doc_id", "left_anti")
        .first()
    ):
        raise ValueError(
            f"doc_id {invalid_row.doc_id} does not name exactly one row of tokens"
        )

    def slice_tokens(span: Column) -> Column:
        return span.withField(
            "ids",
            F.substring(
                "ids",
                span["doc_offset"] * bytes_per_token + 1,
                span["n_tokens"] * bytes_per_token,
            ),
        )

    parts = (
        tokens.select("doc_id", "ids")
        .join(spans_by_doc, "doc_id")
        .select(F.inline(F.transform("cuts", slice_tokens)))
    )
    bins = parts.groupBy("bin_id").agg(
        F.sort_array(F.collect_list(F.struct("bin_offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return bins.select(
        "bin_id", ids.alias("ids"), F.col("parts.bin_offset").alias("starts")
    )


def best_fit(
    sizes: Sequence[int], bitmaps: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Assign each item, in order, to the fullest bin with enough room and no bitmap conflict, or else to a new bin.

    Return (bin id, offset) for each item. A bin's id is the index of its first item. Ties go to the oldest bin.
    """
    bins: list[tuple[int, int, int]] = []
    placements = []
    for item_index, (size, bitmap) in enumerate(zip(sizes, bitmaps, strict=True)):
        for bin_index in range(bisect_left(bins, (size,)), len(bins)):
            if not bins[bin_index][2] & bitmap:
                free_space, bin_id, bin_bitmap = bins.pop(bin_index)
                break
        else:
            free_space = capacity
            bin_id = item_index
            bin_bitmap = 0
        placements.append((bin_id, capacity - free_space))
        insort(bins, (free_space - size, bin_id, bin_bitmap | bitmap))
    return placements


def conflict_bitmaps(*label_columns: Sequence[Hashable]) -> list[int]:
    """Return a bitmap per item with one bit per label. Null and unique labels cannot conflict, so they get no bit."""
    item_labels = [
        [
            (column_index, label)
            for column_index, label in enumerate(row)
            if label is not None
        ]
        for row in zip(*label_columns)
    ]
    shared_labels = [
        label
        for label, count in Counter(
            label for row in item_labels for label in row
        ).most_common()
        if count > 1
    ]
    bit_by_label = {
        label: 1 << position for position, label in enumerate(shared_labels)
    }
    return [sum(bit_by_label.get(label, 0) for label in row) for row in item_labels]


def _pack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by([("n_tokens", "descending"), ("number", "ascending")])
    bitmaps = conflict_bitmaps(
        pieces["source"].to_pylist(), pieces["cluster"].to_pylist()
    )
    first_piece_indices, offsets = np.array(
        best_fit(pieces["n_tokens"].to_pylist(), bitmaps, capacity), np.int64
    ).T
    with_bins = pieces.append_column(
        "bin_id", pieces["number"].take(first_piece_indices)
    )
    return with_bins.append_column("bin_offset", pa.array(offsets))
