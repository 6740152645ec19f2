"""A multinomial mixture model of purchases, fitted by block-partitioned expectation maximization (EM).

Each cluster (``taste``) is a distribution over products. Buyers are hash-partitioned into blocks and products into
shards (``shelf``); a tile holds the purchases of one block in one shard. In each iteration, a block receives the counts
for the products it purchased and returns its contribution to the next counts. Product counts are therefore shuffled
once per block rather than once per purchase, and buyers' cluster responsibilities are never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.sources.scratch import stage

# Pseudocount per purchase, spread evenly across clusters so that sparse data never gives a product zero probability.
SMOOTHING = 0.1

# Each task holds its block in memory: 4 bytes per purchase and 8 per buyer per cluster. Fewer blocks shuffle less data.
PURCHASES_PER_BLOCK = 32_000_000
BUYERS_PER_BLOCK = 4_000_000
MIN_BLOCKS = 4
PURCHASES_PER_SHELF = 1_000_000

_CELL_SCHEMA = "block int, shelf int, products array<string>, sizes binary, customers binary, sums binary, fit double"
_TILE_SCHEMA = "block int, shelf int, sizes binary, buyers binary, n_buyers bigint, customers binary"
_SHARD_SCHEMA = "shelf int, products array<string>, blocks array<int>, bought array<binary>, sizes binary"
_MODEL_SCHEMA = "shelf int, blocks array<int>, bought array<binary>, counts binary, totals array<double>, fit double"

Batches = Iterator[pa.RecordBatch]


def fit_mixture_model(
    purchases: DataFrame, n_clusters: int, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return each buyer's most likely cluster and each product's score per cluster.

    ``purchases`` must be deduplicated and materialized.
    """
    n_purchases, n_buyers = purchases.agg(
        F.count("*"), F.approx_count_distinct("customer_id")
    ).first()
    n_blocks = max(
        MIN_BLOCKS,
        n_purchases // PURCHASES_PER_BLOCK + 1,
        n_buyers // BUYERS_PER_BLOCK + 1,
    )
    n_shards = max(
        purchases.sparkSession.sparkContext.defaultParallelism,
        n_purchases // PURCHASES_PER_SHELF + 1,
    )
    partitioned = purchases.selectExpr(
        "*",
        f"int(pmod(xxhash64(customer_id), {n_blocks})) AS block",
        f"int(pmod(xxhash64(product_number), {n_shards})) AS shelf",
    ).repartition(n_shards, "block", "shelf")
    initialized = partitioned.withColumn(
        "taste", F.pmod(F.xxhash64("customer_id"), F.lit(n_clusters))
    )
    cells = stage(
        initialized.groupBy("block", "shelf").applyInArrow(
            lambda rows: _cell(rows, n_clusters), _CELL_SCHEMA
        ),
        "zstd",
    )
    unindexed_tiles = _repartition_by_block(
        cells.select("block", "shelf", "sizes", "customers"), n_blocks
    )
    tiles = stage(unindexed_tiles.mapInArrow(_index_buyers, _TILE_SCHEMA))
    shards = stage(
        cells.select("block", "shelf", "products", "sizes")
        .groupBy("shelf")
        .applyInArrow(_build_product_shard, _SHARD_SCHEMA)
    )

    def run_m_step(partial_counts: DataFrame) -> tuple[DataFrame, np.ndarray, float]:
        by_shard = partial_counts.groupBy("shelf").cogroup(
            shards.drop("products").groupBy("shelf")
        )
        model = stage(
            by_shard.applyInArrow(
                lambda parts, shelf: _aggregate_shard_counts(parts, shelf, n_clusters),
                _MODEL_SCHEMA,
            )
        )
        shard_stats = sorted(model.select("shelf", "totals", "fit").collect())
        totals = sum((row.totals for row in shard_stats), np.zeros(n_clusters))
        return (
            model,
            totals[:, None],
            sum(row.fit for row in shard_stats) / max(n_purchases, 1),
        )

    def colocate_counts(tiles: DataFrame, model: DataFrame) -> DataFrame:
        counts = model.mapInArrow(
            _split_counts_by_block, "block int, shelf int, counts binary"
        )
        return _repartition_by_block(
            tiles.unionByName(counts, allowMissingColumns=True), n_blocks
        )

    model, totals, _ = run_m_step(cells.select("block", "shelf", "sums", "fit"))
    log_likelihoods = []
    while not _has_converged(log_likelihoods, tolerance):
        prev_model, prev_totals = model, totals
        blocks = colocate_counts(tiles.drop("customers"), model)
        partial_counts = blocks.mapInArrow(
            partial(_compute_expected_counts, totals),
            "block int, shelf int, sums binary, fit double",
        )
        model, totals, log_likelihood = run_m_step(partial_counts)
        log_likelihoods.append(log_likelihood)

    assign_clusters = partial(_assign_clusters, prev_totals)
    buyers = colocate_counts(tiles, prev_model).mapInArrow(
        assign_clusters, "customer_id bigint, taste bigint, n_bought bigint"
    )
    product_counts = model.select("shelf", "counts").join(
        shards.select("shelf", "products").hint("merge"), "shelf"
    )
    scores = product_counts.mapInArrow(
        partial(_score_products, totals),
        "product_number string, taste bigint, score double",
    )
    return stage(buyers, "zstd"), scores


def _has_converged(history: list[float], tolerance: float) -> bool:
    """Check that the log-likelihood gain is within ``tolerance`` and no longer growing.

    Gains are also small just after random initialization, but at that stage they grow with each iteration.
    """
    return len(history) > 2 and history[-1] - history[-2] <= min(
        tolerance, max(history[-2] - history[-3], 0)
    )


def _repartition_by_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Create one partition per block, sorted by shard so that each tile directly follows its counts row."""
    return rows.repartitionById(n_blocks, "block").sortWithinPartitions(
        "shelf", F.col("sizes").isNotNull()
    )


def _cell(purchases: pa.Table, n_clusters: int) -> pa.Table:
    """Encode a tile as one row: products, buyer count per product (``sizes``), buyer IDs and initial cluster counts."""
    product_numbers = pc.unique(purchases["product_number"]).sort()
    product_indices = pc.index_in(
        purchases["product_number"], product_numbers
    ).to_numpy()
    customer_ids = purchases["customer_id"].to_numpy().astype(np.int64)
    counts = np.bincount(
        purchases["taste"].to_numpy() * len(product_numbers) + product_indices,
        minlength=n_clusters * len(product_numbers),
    )
    cell = _row(
        purchases.select(["block", "shelf"]),
        products=pa.ListArray.from_arrays([0, len(product_numbers)], product_numbers)[
            0
        ],
        sizes=_compress_array(np.bincount(product_indices), np.int32),
        customers=_compress_array(
            customer_ids[np.lexsort([customer_ids, product_indices])], np.int64
        ),
        sums=_compress_array(counts, np.float64),
        fit=0.0,
    )
    return pa.table(cell)


def _index_buyers(batches: Batches) -> Batches:
    """Dictionary-encode a block's buyers as zero-based indices. Each tile stores one chunk of the ID dictionary."""
    if not (cells := list(_iter_rows(batches))):
        return
    encoded = pa.chunked_array(
        [_decompress_array(cell["customers"][0], np.int64) for cell in cells]
    ).dictionary_encode()
    customer_ids = encoded.chunks[-1].dictionary.to_numpy()
    for cell, buyers, id_chunk in zip(
        cells, encoded.chunks, np.array_split(customer_ids, len(cells)), strict=True
    ):
        yield _row(
            cell.select(["block", "shelf", "sizes"]),
            buyers=_compress_array(buyers.indices.to_numpy(), np.int32),
            n_buyers=len(customer_ids),
            customers=_compress_array(id_chunk, np.int64),
        )


def _build_product_shard(cells: pa.Table) -> pa.Table:
    """Build a shard row: its products, the product indices each block ``bought``, and the buyer count per product."""
    cells = cells.sort_by("block")
    product_numbers = pc.unique(pc.list_flatten(cells["products"])).sort()
    indices_by_block = [
        pc.index_in(products.values, product_numbers).to_numpy()
        for products in cells["products"]
    ]
    buyer_counts = np.zeros(len(product_numbers), np.int64)
    for indices, block_counts in zip(indices_by_block, cells["sizes"]):
        buyer_counts[indices] += _decompress_array(block_counts, np.int32)
    shard = _row(
        cells.select(["shelf"]),
        products=pa.ListArray.from_arrays([0, len(product_numbers)], product_numbers)[
            0
        ],
        blocks=cells["block"].to_numpy(),
        bought=[_compress_array(indices, np.int32) for indices in indices_by_block],
        sizes=_compress_array(buyer_counts, np.int64),
    )
    return pa.table(shard)


def _aggregate_shard_counts(
    parts: pa.Table, shelf: pa.Table, n_clusters: int
) -> pa.Table:
    """Sum the partial counts from all blocks into a shard's smoothed purchase counts per cluster and product."""
    parts = parts.sort_by("block")
    buyer_counts = _decompress_array(shelf["sizes"][0], np.int64)
    counts = np.zeros((n_clusters, len(buyer_counts)))
    for indices, block_counts in zip(shelf["bought"][0], parts["sums"], strict=True):
        counts[:, _decompress_array(indices, np.int32)] += _decompress_array(
            block_counts, np.float64
        ).reshape(n_clusters, -1)
    counts += buyer_counts * (SMOOTHING / n_clusters)
    routing_table = shelf.select(["shelf", "blocks", "bought"])
    log_likelihood = parts["fit"].to_numpy().sum()
    return pa.table(
        _row(
            routing_table,
            counts=_compress_array(counts, np.float64),
            totals=counts.sum(axis=1),
            fit=log_likelihood,
        )
    )


def _split_counts_by_block(batches: Batches) -> Batches:
    for shard in _iter_rows(batches):
        counts = _decompress_array(shard["counts"][0], np.float64).reshape(
            len(shard["totals"][0]), -1
        )
        for block, indices in zip(shard["blocks"][0], shard["bought"][0]):
            block_counts = _compress_array(
                counts.take(_decompress_array(indices, np.int32), axis=1), np.float64
            )
            yield pa.record_batch(
                {"block": [block], "shelf": shard["shelf"], "counts": [block_counts]}
            )


def _compute_responsibilities(
    totals: np.ndarray, batches: Batches
) -> tuple[list[pa.RecordBatch], np.ndarray, float]:
    """Run the E-step for a block. Return its tiles, each buyer's cluster responsibilities and the log-likelihood."""
    tiles, log_probs = [], np.zeros((len(totals), 0))
    for products, tile in batched(_iter_rows(batches), 2):
        if not tiles:
            log_probs = np.zeros((len(totals), tile["n_buyers"][0].as_py()))
        # Copy the tile so that the batch holding the counts can be freed.
        tiles.append(_row(tile.drop_columns("counts")))
        buyer_indices, buyer_counts = _decode_purchases(tile)
        for buyer_log_probs, product_log_probs in zip(
            log_probs, np.log(_chances(totals, products))
        ):
            np.add.at(
                buyer_log_probs, buyer_indices, product_log_probs.repeat(buyer_counts)
            )
    max_log_probs = log_probs.max(axis=0)
    weights = np.exp(
        np.subtract(log_probs, max_log_probs, out=log_probs), out=log_probs
    )
    normalizer = weights.sum(axis=0)
    return (
        tiles,
        np.divide(weights, normalizer, out=weights),
        (max_log_probs + np.log(normalizer)).sum(),
    )


def _compute_expected_counts(totals: np.ndarray, batches: Batches) -> Batches:
    tiles, responsibilities, log_likelihood = _compute_responsibilities(totals, batches)
    for tile in tiles:
        buyer_indices, buyer_counts = _decode_purchases(tile)
        offsets = buyer_counts.cumsum() - buyer_counts
        counts = [
            np.add.reduceat(weights.take(buyer_indices), offsets)
            for weights in responsibilities
        ]
        yield _row(
            tile.select(["block", "shelf"]),
            sums=_compress_array(counts, np.float64),
            fit=log_likelihood / len(tiles),
        )


def _assign_clusters(totals: np.ndarray, batches: Batches) -> Batches:
    tiles, responsibilities, _ = _compute_responsibilities(totals, batches)
    n_bought = np.zeros(responsibilities.shape[1], np.int64)
    end = 0
    for tile in tiles:
        np.add.at(n_bought, _decode_purchases(tile)[0], 1)
    for tile in tiles:
        customer_ids = _decompress_array(tile["customers"][0], np.int64)
        buyer_slice = slice(end, end := end + len(customer_ids))
        clusters = responsibilities[:, buyer_slice].argmax(axis=0)
        yield pa.record_batch(
            {
                "customer_id": customer_ids,
                "taste": clusters,
                "n_bought": n_bought[buyer_slice],
            }
        )


def _score_products(totals: np.ndarray, batches: Batches) -> Batches:
    for shard in _iter_rows(batches):
        product_numbers = shard["products"][0].values
        for cluster, probs in enumerate(_chances(totals, shard)):
            yield pa.record_batch(
                {
                    "product_number": product_numbers,
                    "taste": np.full(len(product_numbers), cluster),
                    "score": probs,
                }
            )


def _chances(totals: np.ndarray, products: pa.RecordBatch) -> np.ndarray:
    return (
        _decompress_array(products["counts"][0], np.float64).reshape(len(totals), -1)
        / totals
    )


def _decode_purchases(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's buyer indices, grouped by product, and the buyer count per product."""
    return _decompress_array(tile["buyers"][0], np.int32).astype(
        np.intp
    ), _decompress_array(tile["sizes"][0], np.int32)


def _iter_rows(batches: Batches) -> Batches:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _row(source: pa.Table | pa.RecordBatch, **extra_columns: object) -> pa.RecordBatch:
    """Return the first row of ``source`` with ``extra_columns`` added."""
    values = {name: source[name][0] for name in source.column_names} | extra_columns
    return pa.record_batch({name: [value] for name, value in values.items()})


def _compress_array(values: Iterable, dtype: type) -> bytes:
    """Compress losslessly with zstd. Byte-shuffle first, since bytes of equal significance tend to be similar."""
    byte_planes = (
        np.ascontiguousarray(values, dtype)
        .view(np.uint8)
        .reshape(-1, dtype().itemsize)
        .T.copy()
    )
    return byte_planes.size.to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_array(value: pa.BinaryScalar, dtype: type) -> np.ndarray:
    data = value.as_buffer()
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(dtype().itemsize, -1), axis=1).ravel().view(dtype)
    )
