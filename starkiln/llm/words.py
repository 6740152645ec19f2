"""Per-task memoization of expensive text functions that can be computed word by word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starkiln.llm.batches import Kernel, flatten, unflatten

CACHE_BYTES = 48 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Marks the first byte of each word in a mask, in place. The first byte of each text is already marked.
WordSplitter = Callable[[np.ndarray, np.ndarray], None]


def split_words(
    texts: pa.LargeBinaryArray, splitter: WordSplitter
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into words without dropping any bytes. Return the flat word array and each text's offsets into it."""
    data, offsets = flatten(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[offsets] = True
    splitter(data, is_word_start)
    word_offsets = np.flatnonzero(is_word_start)
    return unflatten(data, word_offsets), np.searchsorted(word_offsets, offsets)


class WordCache:
    """A kernel that applies ``compute`` to each word and concatenates the resulting bytes per text.

    Words are cached in first-seen order up to ``capacity`` bytes, which covers nearly all frequent words.
    """

    def __init__(
        self, splitter: WordSplitter, compute: Kernel, capacity: int = CACHE_BYTES
    ):
        self._cut = splitter
        self._compute = compute
        self._capacity = capacity
        self._words = self._results = pa.array([], pa.large_binary())
        self._sorted_hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def __call__(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        words, text_offsets = split_words(texts, self._cut)
        encoded = words.dictionary_encode()
        indices = self._find(encoded.dictionary)
        results = self._results
        if len(misses := np.flatnonzero(indices < 0)):
            indices[misses] = len(results) + np.arange(len(misses))
            new_words = encoded.dictionary.take(misses)
            results = pa.concat_arrays([results, self._compute(new_words)])
            self._remember(new_words, results)
        data, offsets = flatten(results.take(indices).take(encoded.indices))
        return unflatten(data, offsets[text_offsets])

    def _find(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. A hash collision is treated as a miss."""
        indices = np.full(len(words), -1)
        if not len(self._words):
            return indices
        hashes = _hash_words(words)
        order = np.argsort(hashes)
        indices[order] = self._places.take(
            np.searchsorted(self._sorted_hashes, hashes[order]), mode="clip"
        )
        return np.where(
            pc.equal(self._words.take(indices), words).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )

    def _remember(
        self, new_words: pa.LargeBinaryArray, results: pa.LargeBinaryArray
    ) -> None:
        n_cached = len(self._words)
        offset_bytes = 16 * np.arange(n_cached, len(results) + 1)
        used_bytes = (
            len(flatten(self._words)[0])
            + flatten(new_words)[1]
            + flatten(results)[1][n_cached:]
            + offset_bytes
        )
        n_to_add = int(np.searchsorted(used_bytes, self._capacity, "right")) - 1
        if not n_to_add:
            return
        self._words, self._results = (
            pa.concat_arrays([self._words, new_words[:n_to_add]]),
            results[: n_cached + n_to_add],
        )
        hashes = _hash_words(new_words[:n_to_add])
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[order]
        )
        self._places = np.insert(self._places, insert_positions, n_cached + order)


def _hash_words(words: pa.LargeBinaryArray) -> np.ndarray:
    """Hash each word from its length and its first, middle and last eight bytes."""
    data, offsets = flatten(words)
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(offsets)
    last_offset = np.maximum(lengths - 8, 0)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for offset in (0, last_offset // 2, last_offset):
        hashes = (
            hashes
            ^ (hashes >> 32)
            ^ (byte_windows[offsets[:-1] + offset] << excess_bits)
        ) * _HASH_MULTIPLIER
    return hashes
