import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starkiln.llm import token_files
from starkiln.llm.huffman import Codec, code_lengths
from starkiln.llm.queries import token_file_index
from starkiln.llm.token_files import read_token_files, write_token_files
from starkiln.llm.tokens import DEFAULT_TOKENIZER, ID_TYPE, vocabulary_path
from starkiln.sources.extracts import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset

TOKENS_SCHEMA = "doc_id bigint, ids binary"


def packed(ids):
    return np.array(ids, ID_TYPE).tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert 1 <= lengths.min() <= lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical():
    (encoded,) = (
        Codec(np.array([2, 1, 0, 3, 3], np.uint8), 2)
        .encode(to_binary_array([packed([0, 1, 3, 4, 1])]))
        .to_pylist()
    )
    assert encoded == {
        "checkpoints": [0, 3, 9],
        "bits": bytes([0b10_0_110_11, 0b1_0_000000]),
    }


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.lists(st.integers(0, 29)), min_size=1),
    st.integers(1, 9),
    st.sampled_from([5, 12, 24]),
)
def test_encode_decode_round_trip(sequences, ids_per_block, max_bits):
    codec = Codec(code_lengths(2 ** np.arange(30), max_bits), ids_per_block)
    original = to_binary_array(map(packed, sequences))
    assert (
        codec.decode(
            np.array(list(map(len, sequences))), *codec.encode(original).flatten()
        )
        == original
    )


def test_corruption_is_isolated_to_one_block():
    codec = Codec(code_lengths(np.arange(1, 31), 8), 10)
    ids = list(range(30))
    checkpoints, bits = codec.encode(to_binary_array([packed(ids)])).flatten()
    # The first two bytes are corrupted on purpose.
    decoded = codec.decode(
        np.array([30]), checkpoints, to_binary_array([b"\0\0" + bits[0].as_py()[2:]])
    )[0].as_py()
    assert decoded[:40] != packed(ids[:10]) and decoded[40:] == packed(ids[10:])


def test_code_lengths_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="5 ids"):
        code_lengths(np.ones(5, int), 2)


def test_token_files_store_edge_case_rows_sorted_by_doc_id(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)
    rows = [
        (n, packed([int(rng.paretovariate(1)) for _ in range(n % 40)]))
        for n in rng.sample(range(5000), 300)
    ]
    rows += [
        (None, packed([1, 2])),
        (-1, None),
        *[(7, packed([3]))] * 2,
        (7, packed([70_000] * 1000)),
    ]
    write_token_files(
        with_clashing_columns(
            create_local_dataframe(spark, rows, TOKENS_SCHEMA)
        ).repartition(3),
        f"{tmp_path}/out",
        12,
        16,
    )

    actual = sorted(
        read_token_files(spark, f"{tmp_path}/out").collect(),
        key=lambda row: (row.start, row.n_tokens),
    )
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in actual) == to_multiset(
        (n, ids or b"") for n, ids in rows
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    files = sorted((tmp_path / "out/shards").glob("*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]


def test_documents_are_encoded_once_and_duplicates_span_shards(
    spark, tmp_path, as_if_large, monkeypatch
):
    n_encoded = spark.sparkContext.accumulator(0)

    class CountingCodec(Codec):
        def encode(self, sequences):
            n_encoded.add(len(sequences))
            return super().encode(sequences)

    monkeypatch.setattr(token_files, "Codec", CountingCodec)
    write_token_files(
        spark.range(0, 400, 1, 4).selectExpr("7L AS doc_id", "X'01000000' AS ids"),
        f"{tmp_path}/out",
    )
    assert n_encoded.value == 400
    assert len(set(pq.read_table(tmp_path / "out/shards")["shard"].to_pylist())) > 1
    assert sorted(
        row.start for row in read_token_files(spark, f"{tmp_path}/out").collect()
    ) == list(range(400))


def test_empty_files_can_be_read_and_are_not_overwritten(spark, tmp_path):
    write_token_files(
        create_local_dataframe(spark, [], TOKENS_SCHEMA), f"{tmp_path}/out"
    )
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            create_local_dataframe(spark, [], TOKENS_SCHEMA), f"{tmp_path}/out"
        )


def test_token_file_index_matches_tokenizer_output(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 200_000)]
    tokenizer = Tokenizer.from_file(vocabulary_path(DEFAULT_TOKENIZER))
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    starts = accumulate(map(len, sequences), initial=0)
    expected_rows = [
        (n, start, len(ids), zlib.crc32(packed(ids)))
        for n, (ids, start) in enumerate(zip(sequences, starts))
    ]
    assert to_multiset(token_file_index(spark, str(tmp_path))) == to_multiset(
        expected_rows
    )
