"""Compact storage for token ids, Huffman-encoded by corpus-wide frequency and sorted by ascending doc_id.

The output directory contains ``shards`` and ``manifest.json``. Shards are Parquet files, so Spark commits them safely
on any storage backend and a filter on doc_id skips non-matching shards. Each row is one document: doc_id, n_tokens,
its token ``offset`` within the shard, the encoded ``bits`` and their ``checkpoints``. The manifest is written last and
stores the code length of each token id, the block size and each shard's starting token offset.
"""

import json
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkiln.llm.batches import slice_by_size, sizes_to_offsets, flatten, iter_slices
from starkiln.llm.huffman import Codec, code_lengths
from starkiln.llm.tokens import ID_TYPE
from starkiln.operators.joins import lookup_join
from starkiln.operators.sizing import is_small
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.files import Location
from starkiln.sources.scratch import scratch_scope, stage

MAX_BITS = 20
BLOCK_IDS = 256

# Token ids are capped because they index the frequency and code tables, which are collected and distributed in full.
MAX_ID = 2**22 - 1

# Using the input partition id as the last range key spreads even heavily duplicated rows across shards.
_RANGE_KEY = ("doc_id", "tie", "origin")
_ENCODED_SCHEMA = "n_tokens bigint, checkpoints array<bigint>, bits binary, shard int"
_IDS_PER_DECODE = 1 << 20


def write_token_files(
    tokens: DataFrame, path: str, max_bits: int = MAX_BITS, block_ids: int = BLOCK_IDS
) -> None:
    """Write (doc_id, ids) rows to a new directory at ``path``. ``ids`` uses the binary format of ``token_ids``.

    Null ``ids`` are stored as empty sequences. Null doc_ids sort first. Rows with the same doc_id are all preserved,
    ordered by a hash of their token ids. Each document is one row regardless of length. Empty input produces empty
    files. Other columns are ignored.
    """
    spark = tokens.sparkSession
    ids = F.coalesce(F.col("ids"), F.lit(b""))
    with scratch_scope():
        keyed = tokens.select("doc_id", ids.alias("ids")).withColumn(
            "tie", F.xxhash64("ids")
        )
        staged = stage(
            keyed.withColumn("origin", F.spark_partition_id()), compression="zstd"
        )
        codec = Codec(_code_lengths(staged, max_bits), block_ids)
        bounds = _shard_bounds(staged)

        def build_schema(last_col: str) -> StructType:
            return StructType(
                [
                    staged.schema["doc_id"],
                    *StructType.fromDDL(f"{_ENCODED_SCHEMA}, {last_col} bigint"),
                ]
            )

        encoded = staged.mapInArrow(
            partial(_encode_batches, codec, bounds), build_schema("tie")
        )
        sorted_shards = encoded.repartitionById(
            len(bounds) + 1, "shard"
        ).sortWithinPartitions("doc_id", "tie")
        shards_with_offsets = sorted_shards.drop("tie").mapInArrow(
            _with_offsets, build_schema("offset")
        )
        shards_with_offsets.write.parquet(f"{path}/shards", compression="none")

    shard_sizes = dict(
        sorted(
            spark.read.parquet(f"{path}/shards")
            .groupBy("shard")
            .sum("n_tokens")
            .collect()
        )
    )
    shard_starts = list(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    manifest = {
        "block_ids": block_ids,
        "shard_starts": shard_starts,
        "code_lengths": codec.lengths.tolist(),
    }
    Location(spark, f"{path}/manifest.json").write_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's doc_id, global token offset (``start``), ``n_tokens`` and decoded ``ids``."""
    manifest = json.loads(Location(spark, f"{path}/manifest.json").read_text())
    lengths = np.array(manifest["code_lengths"], np.uint8)
    block_ids = manifest["block_ids"]

    @F.arrow_udf("binary")
    def decode(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        codec = Codec(lengths, block_ids)
        for n_tokens, checkpoints, bits in batches:
            for rows in slice_by_size(n_tokens.to_numpy() + block_ids, _IDS_PER_DECODE):
                yield codec.decode(
                    n_tokens[rows].to_numpy(), checkpoints[rows], bits[rows]
                ).cast(pa.binary())

    shard_starts = create_local_dataframe(
        spark, manifest["shard_starts"], "shard int, shard_start bigint"
    )
    return lookup_join(
        spark.read.parquet(f"{path}/shards"), shard_starts, "shard"
    ).select(
        "doc_id",
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "n_tokens",
        decode("n_tokens", "checkpoints", "bits").alias("ids"),
    )


def _code_lengths(tokens: DataFrame, max_bits: int) -> np.ndarray:
    partition_counts = tokens.select("ids").mapInArrow(
        _count_ids, "id bigint, count bigint"
    )
    total_counts = (
        partition_counts.groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("id")
    )
    ids = total_counts["id"].to_numpy()
    lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
    lengths[ids] = code_lengths(total_counts["count"].to_numpy(), max_bits)
    return lengths


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch["ids"])):
        ids = flatten(chunk)[0].view(ID_TYPE)
        if ids.max(initial=0) > MAX_ID:
            raise ValueError(f"id {ids.max()} is above {MAX_ID}")
        previous_counts = counts
        counts = np.bincount(ids, minlength=len(counts))
        counts[: len(previous_counts)] += previous_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _shard_bounds(tokens: DataFrame) -> list[tuple]:
    """Return the lower-bound key of every shard except the first.

    Range-partitioning the encoded rows instead would encode every row twice.
    """
    if is_small(tokens):
        return []
    n_shards = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_keys = tokens.select(*_RANGE_KEY).repartitionByRange(
        n_shards, *_RANGE_KEY
    )
    min_keys = partitioned_keys.groupBy(F.spark_partition_id()).agg(
        F.min(F.struct(*_RANGE_KEY)).alias("first")
    )
    return sorted(_sort_key(*row.first) for row in min_keys.collect())[1:]


def _sort_key(doc_id: object, tie: int, origin: int) -> tuple:
    return doc_id is not None, doc_id, tie, origin


def _encode_batches(
    codec: Codec, bounds: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end = 0
        for ids in iter_slices(batch["ids"]):
            rows = batch[end : (end := end + len(ids))]
            keys = map(_sort_key, *(rows[name].to_pylist() for name in _RANGE_KEY))
            checkpoints, bits = codec.encode(ids).flatten()
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": np.diff(flatten(ids)[1]) // ID_TYPE.itemsize,
                    "checkpoints": checkpoints,
                    "bits": bits,
                    "shard": pa.array(
                        [bisect_right(bounds, key) for key in keys], pa.int32()
                    ),
                    "tie": rows["tie"],
                }
            )


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        offsets = base_offset + sizes_to_offsets(batch["n_tokens"].to_numpy())
        base_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))
