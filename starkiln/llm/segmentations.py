"""Vectorized forward-backward algorithm over all segmentations of words into subword pieces."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starkiln.llm.batches import sizes_to_offsets, flatten, expand_ranges

# Caps word length: byte runs with no natural piece boundary are split at this interval.
MAX_WORD_BYTES = 512

# Maps (piece ids, word indices) to the log probability of each piece in the corresponding word.
WeightFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte strings. Nodes are numbered breadth-first, so a child's id is the rank of its incoming edge."""

    size: int
    edge_bits: np.ndarray
    edges_before: np.ndarray
    piece_at: np.ndarray
    joins: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Vocabulary":
        """Build a vocabulary, assigning ids to the distinct pieces in order and then to any missing single bytes."""
        pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix],
            np.uint64,
        )
        edge_bits = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(edge_bits, edges >> 6, 1 << (edges & 63))
        piece_at = np.full(len(nodes), -1, np.int32)
        piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        bigram_mask = np.zeros(1 << 16, bool)
        bigram_mask[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True
        return cls(
            len(pieces),
            edge_bits,
            sizes_to_offsets(np.bitwise_count(edge_bits)).astype(np.int32),
            piece_at,
            bigram_mask,
        )

    def cut(self, data: np.ndarray, starts: np.ndarray) -> None:
        """Mark word boundaries in ``starts`` at byte pairs found in no piece, since every segmentation splits there."""
        starts[1:-1] |= ~self.joins.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        offsets = np.flatnonzero(starts)
        long_runs = np.flatnonzero(np.diff(offsets) > MAX_WORD_BYTES)
        run_indices, multiples = expand_ranges(
            np.ones_like(long_runs),
            (offsets[long_runs + 1] - offsets[long_runs] - 1) // MAX_WORD_BYTES,
        )
        starts[offsets[long_runs][run_indices] + multiples * MAX_WORD_BYTES] = True

    def descend(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the nodes that have a child for their next byte, and the ids of those children."""
        blocks = nodes << 2 | next_bytes >> 6
        prefix_bits = self.edge_bits.take(blocks) << (63 - (next_bytes & 63))
        matched = np.flatnonzero(prefix_bits >= 1 << 63)
        return matched, self.edges_before.take(blocks[matched]) + np.bitwise_count(
            prefix_bits[matched]
        )


class Lattice:
    """Segmentation lattice for a batch of non-empty words. States are byte boundaries; arcs are piece occurrences."""

    def __init__(self, vocabulary: Vocabulary, words: pa.LargeBinaryArray):
        data, offsets = flatten(words)
        lengths = np.diff(offsets)
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + lengths
        # Arcs are grouped by (start, end), so no two in a group share a state. Groups are ordered by start.
        self._arcs = []
        remaining = np.arange(len(words))
        for start in range(lengths.max()):
            active = remaining = remaining[lengths[remaining] > start]
            nodes = np.zeros(len(active), np.int32)
            end = start
            while len(active):
                matched, nodes = vocabulary.descend(nodes, data[offsets[active] + end])
                active = active[matched]
                piece_ids = vocabulary.piece_at.take(nodes)
                end = end + 1
                self._arcs.append(
                    (start, end, active[piece_ids >= 0], piece_ids[piece_ids >= 0])
                )
                has_more_bytes = lengths[active] > end
                active = active[has_more_bytes]
                nodes = nodes[has_more_bytes]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return log likelihoods per word and model, marginalized over segmentations, from a piece-by-model matrix."""
        forward = self._forward(
            lambda piece_ids, _: log_probabilities.take(piece_ids, axis=0),
            log_probabilities.shape[1:],
        )
        return forward[self._last]

    def expected_uses(
        self, weight_fn: WeightFunction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield piece ids, word indices and the posterior probability of each piece occurrence."""
        forward = self._forward(weight_fn, ())
        log_likelihoods = forward[self._last]
        backward = np.full_like(forward, -np.inf)
        backward[self._last] = 0
        for start, end, word_indices, piece_ids in reversed(self._arcs):
            states = self._first[word_indices] + start
            suffix_scores = (
                weight_fn(piece_ids, word_indices) + backward[states + (end - start)]
            )
            backward[states] = np.logaddexp(backward[states], suffix_scores)
            yield piece_ids, word_indices, np.exp(
                forward[states] + suffix_scores - log_likelihoods[word_indices]
            )

    def _forward(
        self, weight_fn: WeightFunction, model_shape: tuple[int, ...]
    ) -> np.ndarray:
        forward = np.full((self._last[-1] + 1, *model_shape), -np.inf)
        forward[self._first] = 0
        for start, end, word_indices, piece_ids in self._arcs:
            states = self._first[word_indices] + end
            prefix_scores = forward.take(states - (end - start), axis=0) + weight_fn(
                piece_ids, word_indices
            )
            forward[states] = np.logaddexp(forward.take(states, axis=0), prefix_scores)
        return forward
