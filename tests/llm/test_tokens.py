from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starkiln.llm import tokens
from starkiln.llm.batches import slice_by_size
from starkiln.llm.tokens import DEFAULT_TOKENIZER, ID_TYPE, encoder, vocabulary_path
from starkiln.llm.words import WordCache
from tests.llm.support import to_binary_array

FRAGMENTS = [
    *" \n\t\r.,' \u0085 　éß😀1",
    "  ",
    "\n\n",
    "word",
    "Ab",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(vocabulary_path(request.param)).read_text()
    return Tokenizer.from_str(tokenizer_json), encoder(tokenizer_json)


@settings(max_examples=500, deadline=None)
@given(TEXTS_STRATEGY)
def test_token_ids_match_reference_tokenizer_on_full_texts(tokenizers, texts):
    reference, encode = tokenizers
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in encode(to_binary_array(texts)).to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_invalid_utf8_bytes_are_replaced_with_question_marks(tokenizers):
    _, encode = tokenizers
    assert encode(to_binary_array([b"ab \xff\xfe cd\xc3"])) == encode(
        to_binary_array([b"ab ?? cd?"])
    )


def test_full_cache_recomputes_uncached_words_with_same_result():
    computed = []

    def to_upper(words):
        computed.extend(words.to_pylist())
        return to_binary_array(word.upper() for word in words.to_pylist())

    cache = WordCache(lambda data, starts: starts.fill(True), to_upper, capacity=40)
    assert [
        cache(to_binary_array([b"abca", b"", b"d"])).to_pylist() for _ in range(2)
    ] == [[b"ABCA", b"", b"D"]] * 2
    assert b"".join(computed) == b"abcdcd"


def test_cache_distinguishes_words_differing_by_one_byte():
    def to_upper(words):
        return to_binary_array(word.upper() for word in words.to_pylist())

    words = [
        b"x" * offset + letter + b"x" * (40 - offset)
        for offset in range(41)
        for letter in (b"a", b"b")
    ]
    cache = WordCache(lambda data, starts: None, to_upper)
    for batch in (words[::2], [b""], words, [b"x", b"x\0", *words[::-1]]):
        assert cache(to_binary_array(batch)).to_pylist() == [
            word.upper() for word in batch
        ]


def test_worker_tasks_share_one_encoder_per_column(spark, monkeypatch):
    encoder_calls = []
    monkeypatch.setattr(tokens, "encoder", encoder_calls.append)
    monkeypatch.setattr(
        tokens, "map_slices", lambda text, prepare, *_: [prepare() for _ in range(3)]
    )
    for _ in range(2):
        tokens.token_ids(spark, F.col("text"))
    assert len(encoder_calls) == 2


def test_oversized_element_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
