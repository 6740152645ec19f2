"""Length-limited canonical Huffman coding, vectorized over batches of id sequences.

Each sequence is byte-aligned and written most significant bit first. A checkpoint stores the bit offset of each block
of ids within its sequence. Blocks are independent, so they are decoded in parallel with one table lookup per id.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from starkiln.llm.batches import sizes_to_offsets, flatten, expand_ranges, unflatten
from starkiln.llm.tokens import ID_TYPE

# A codeword must fit in a 32-bit read from its first byte, regardless of its bit offset within that byte.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from positive symbol counts using package-merge."""
    if not 0 < max_bits <= MAX_CODE_LENGTH or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} ids cannot have codes of up to {max_bits} bits, of at most {MAX_CODE_LENGTH}"
        )
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        merge_order = np.argsort(weights, kind="stable")
        leaf_masks.append(merge_order < len(leaves))
        packages = (
            weights[merge_order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        )
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(counts) - 2, len(counts))
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[order[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


@dataclass(frozen=True)
class Codec:
    """Canonical Huffman codec with ``block_ids`` ids per block. Id i uses ``lengths[i]`` bits, or 0 if unused."""

    lengths: np.ndarray
    block_ids: int

    def encode(self, sequences: pa.LargeBinaryArray) -> pa.StructArray:
        """Encode each sequence as a struct of ``checkpoints`` and ``bits``."""
        data, sequence_offsets = flatten(sequences)
        ids = data.view(ID_TYPE).astype(np.intp)
        sequence_offsets = sequence_offsets // ID_TYPE.itemsize
        sizes = np.diff(sequence_offsets)
        unpadded_offsets = sizes_to_offsets(self.lengths.take(ids))
        byte_offsets = sizes_to_offsets(
            (np.diff(unpadded_offsets[sequence_offsets]) + 7) // 8
        )
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[sequence_offsets[:-1]], sizes
        )

        # Add each code to a 64-bit buffer aligned with its 32-bit word; the low half carries over to the next word.
        bit_buffers = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            bit_buffers,
            bit_offsets >> 5,
            self._left_aligned_codes.take(ids) >> (bit_offsets & 31).view(np.uint64),
        )
        words = (bit_buffers >> 32).astype(np.uint32)
        words[1:] |= bit_buffers[:-1].astype(np.uint32)

        sequence_indices, block_starts, block_offsets = self._blocks(sizes)
        checkpoints = (
            bit_offsets[sequence_offsets[sequence_indices] + block_starts]
            - 8 * byte_offsets[sequence_indices]
        )
        bits = unflatten(words.astype(">u4").view(np.uint8), byte_offsets).cast(
            pa.binary()
        )
        checkpoint_lists = pa.ListArray.from_arrays(
            block_offsets.astype(np.int32), checkpoints
        )
        return pa.StructArray.from_arrays(
            [checkpoint_lists, bits], ["checkpoints", "bits"]
        )

    def decode(
        self, sizes: np.ndarray, checkpoints: pa.ListArray, bits: pa.Array
    ) -> pa.LargeBinaryArray:
        """Decode the output of ``encode``. ``sizes`` gives the number of ids in each sequence."""
        data, byte_offsets = flatten(bits.cast(pa.large_binary()))
        padded = np.append(data, np.zeros(4, np.uint8))
        word_at_byte = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(
            np.int64
        )
        sequence_indices, block_starts, _ = self._blocks(sizes)
        bit_offsets = (
            checkpoints.flatten().to_numpy() + 8 * byte_offsets[sequence_indices]
        )
        block_sizes = np.minimum(sizes[sequence_indices] - block_starts, self.block_ids)

        ids = np.empty((block_sizes.max(initial=0), len(bit_offsets)), ID_TYPE)
        for step_ids in ids:
            # Short blocks read past their end; the extra ids are masked out below.
            lookahead = word_at_byte.take(bit_offsets >> 3, mode="clip") >> (
                32 - self._longest - (bit_offsets & 7)
            )
            self._table.take(
                lookahead & (len(self._table) - 1), out=step_ids, mode="clip"
            )
            bit_offsets += self.lengths.take(step_ids)
        return unflatten(
            ids.T[np.arange(len(ids)) < block_sizes[:, None]], sizes_to_offsets(sizes)
        )

    def _blocks(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's sequence index and start within that sequence, plus the per-sequence block offsets."""
        block_counts = -(-sizes // self.block_ids)
        sequence_indices, block_indices = expand_ranges(
            np.zeros_like(block_counts), block_counts
        )
        return (
            sequence_indices,
            block_indices * self.block_ids,
            sizes_to_offsets(block_counts),
        )

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Used ids sorted by code length, then value, and the number of decoding table entries for each."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        ids, slot_counts = self._slots
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = sizes_to_offsets(slot_counts)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each ``_longest``-bit pattern to the id whose code is its prefix."""
        return np.resize(np.repeat(*self._slots).astype(ID_TYPE), 1 << self._longest)
