"""Tokenization using a tokenizer file from the ``tokenizers`` library.

A text's token ids are packed into one binary value of little-endian uint32s, which Spark transfers much faster than an
array.
"""

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from starkiln.llm.batches import (
    Kernel,
    sizes_to_offsets,
    flatten,
    map_slices,
    iter_slices,
    unflatten,
)
from starkiln.llm.words import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 64


def vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer_definition(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors do not need access to it."""
    path = Path(tokenizer_path or vocabulary_path(DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def token_ids(
    spark: SparkSession, text: Column, tokenizer_path: str | None = None
) -> Column:
    """Encode text as token ids without truncating or adding special tokens. Null and empty texts produce no tokens."""
    definition = broadcast_tokenizer_definition(spark, tokenizer_path)

    def make_kernel() -> Kernel:
        encode = _get_worker_encoder(definition)
        return lambda texts: encode(texts).cast(pa.binary())

    return map_slices(text, make_kernel, "binary", _SLICE_BYTES)


def token_count(
    spark: SparkSession, text: Column, tokenizer_path: str | None = None
) -> Column:
    """Return the number of tokens that ``token_ids`` produces."""
    definition = broadcast_tokenizer_definition(spark, tokenizer_path)

    def make_kernel() -> Kernel:
        encode = encoder(definition.value)
        return lambda texts: pa.array(_sequence_lengths(encode(texts)))

    return map_slices(text, make_kernel, "bigint", _SLICE_BYTES)


def encoder(definition: str) -> Kernel:
    """Build a kernel that maps texts to token ids, caching per word if the tokenizer encodes words independently."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _encodes_word_by_word(json.loads(definition)):
        return lambda texts: unflatten(*_encode(tokenizer, *flatten(texts)))
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return WordCache(_cut_after_words, partial(_encode_words, tokenizer, token_bytes))


def make_token_counter(definition: str) -> Callable[[Sequence[str]], list[int]]:
    """Build a function that counts the tokens in each text, for use inside a Spark task."""
    encode = encoder(definition)
    return lambda texts: [
        n
        for chunk in iter_slices(pa.array(texts), _SLICE_BYTES)
        for n in _sequence_lengths(encode(chunk)).tolist()
    ]


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: Broadcast) -> Kernel:
    """Return a cached encoder so that all tasks for a column on one Python worker share its word cache."""
    return encoder(definition.value)


def _sequence_lengths(ids: pa.LargeBinaryArray) -> np.ndarray:
    return np.diff(flatten(ids)[1]) // ID_TYPE.itemsize


def _encodes_word_by_word(definition: dict) -> bool:
    """Return True for plain byte-level BPE, whose pre-tokenizer splits at every ``_cut_after_words`` boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer.get("add_prefix_space")
    )
    may_cross_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or not token["content"].isascii()
        or set(token["content"]) & set(" \n.,")
        for token in definition["added_tokens"]
    )
    return (
        bool(is_plain_byte_level)
        and not may_cross_boundary
        and definition["normalizer"] is None
    )


def _cut_after_words(data: np.ndarray, starts: np.ndarray) -> None:
    """Mark boundaries between a visible character and a space or newline, or a letter and a comma or period."""
    next_bytes = data[1:]
    is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    starts[1:-1] |= _is_visible_char_end(data)[:-1] & _is_space_or_newline(next_bytes)
    starts[1:-1] |= is_letter & ((next_bytes == ord(".")) | (next_bytes == ord(",")))


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _is_visible_char_end(data: np.ndarray) -> np.ndarray:
    """Flag the last byte of each character in visible ASCII or U+00C0 to U+07FF. Neither range contains whitespace."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & (data[1:] >= 0x80)
    return is_visible


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.LargeBinaryArray
) -> pa.LargeBinaryArray:
    """Encode words in batches, then split the token ids back into words by byte offset.

    Words are concatenated only where the tokenizer would split them again.
    """
    data, bounds = flatten(words)
    is_batch_boundary = np.ones(len(bounds), bool)
    is_batch_boundary[1:-1] = ~(
        _is_visible_char_end(data)[bounds[1:-1] - 1]
        & _is_space_or_newline(data[bounds[1:-1]])
    )
    is_batch_boundary[::_WORDS_PER_CALL] = True
    ids, _ = _encode(tokenizer, data, bounds[is_batch_boundary])
    return unflatten(ids, np.searchsorted(sizes_to_offsets(token_bytes[ids]), bounds))


def _encode(
    tokenizer: Tokenizer, data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    raw = data.tobytes()
    texts = (_decode_utf8(raw[start:end]) for start, end in pairwise(bounds.tolist()))
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(
        np.fromiter(map(len, ids), np.int64)
    )


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with a question mark to preserve the byte length."""
    return raw.decode(errors="surrogateescape").encode(errors="replace").decode()
