import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starkiln.llm.packing import (
    assemble_sequences,
    best_fit,
    conflict_bitmaps,
    pack_documents,
)
from starkiln.llm.tokens import ID_TYPE
from starkiln.sources.extracts import create_local_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import to_multiset

DOC_SIZES_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"
LABEL_STRATEGY = st.none() | st.integers(0, 5)


def brute_force_packing(items, capacity):
    bins = {}
    for item_idx, (size, *labels) in enumerate(items):
        candidate_bins = [
            (-sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in bins.items()
            if sum(item[0] for item in bin_items) + size <= capacity
            and not any(
                label is not None and label == other
                for item in bin_items
                for label, other in zip(labels, item[1:])
            )
        ]
        negated_load, bin_id = min(candidate_bins, default=(0, item_idx))
        bins.setdefault(bin_id, []).append((size, *labels))
        yield bin_id, -negated_load


@given(
    st.lists(
        st.tuples(st.integers(1, 20), LABEL_STRATEGY, LABEL_STRATEGY),
        min_size=1,
        max_size=60,
    )
)
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(items):
    sizes, sources, clusters = zip(*items)
    assert best_fit(sizes, conflict_bitmaps(sources, clusters), 20) == list(
        brute_force_packing(items, 20)
    )


def test_packs_every_token_once_with_no_conflicts_and_low_padding(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.randint(1, 250),
            rng.choice("aaaabcdefghi"),
            rng.choice([0, n, n, None]),
        )
        for n in range(1500)
    ]
    rows += [
        (None, 7, None, None),
        *[(2000, 10, "b", 5)] * 3,
        (2001, 30_001, "a", 0),
        (2002, 200, "a", 0),
    ]
    sizes = with_clashing_columns(
        create_local_dataframe(
            spark, [*rows, (3000, 0, "a", 1), (3001, None, "a", 1)], DOC_SIZES_SCHEMA
        )
    )
    pieces = pack_documents(sizes, capacity=100, shard_pieces=400).collect()

    expected = [
        (n, start, min(100, size - start))
        for n, size, *_ in rows
        for start in range(0, size, 100)
    ]
    assert to_multiset(piece[:3] for piece in pieces) == to_multiset(
        [*expected, (3000, 0, 0), (3001, 0, 0)]
    )
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.bin_offset or 0):
        bins[piece.bin_id].append(piece)
    assert {piece.doc_id for piece in bins.pop(None)} == {3000, 3001}
    for bin_pieces in bins.values():
        *offsets, total_tokens = accumulate(
            (piece.n_tokens for piece in bin_pieces), initial=0
        )
        assert [
            piece.bin_offset for piece in bin_pieces
        ] == offsets and total_tokens <= 100
        for column in ("source", "cluster"):
            labels = [
                piece[column] for piece in bin_pieces if piece[column] is not None
            ]
            assert len(set(labels)) == len(labels)
    assert len(bins) * 100 < 1.03 * sum(size for _, size, *_ in rows)
    assert to_multiset(
        pack_documents(sizes.repartition(5), capacity=100, shard_pieces=400)
    ) == to_multiset(pieces)


def test_sequences_concatenate_token_ids_in_piece_order(spark):
    token_ids = {1: range(10, 17), 2: range(20, 23), 3: range(30, 31), 4: range(0)}
    tokens = create_local_dataframe(
        spark,
        [(n, np.array(token_ids[n], ID_TYPE).tobytes()) for n in token_ids],
        "doc_id bigint, ids binary",
    )
    pieces = pack_documents(
        create_local_dataframe(
            spark,
            [(n, len(token_ids[n]), None, None) for n in token_ids],
            DOC_SIZES_SCHEMA,
        ),
        capacity=5,
    )
    sequences = assemble_sequences(pieces, tokens).collect()
    actual = sorted(
        (np.frombuffer(sequence.ids, ID_TYPE).tolist(), sequence.starts)
        for sequence in sequences
    )
    assert actual == [
        ([10, 11, 12, 13, 14], [0]),
        ([20, 21, 22, 15, 16], [0, 3]),
        ([30], [0]),
    ]
    with pytest.raises(ValueError, match="doc_id 2 does not name exactly one row"):
        assemble_sequences(pieces, tokens.union(tokens.filter("doc_id = 2")))


def test_empty_table_produces_no_bins(spark):
    assert (
        pack_documents(create_local_dataframe(spark, [], DOC_SIZES_SCHEMA)).collect()
        == []
    )
