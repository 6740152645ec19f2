"""Approximate passage search over a slice of texts, using q-gram filtering (Rasmussen, Stoye and Myers, 2006).

Texts are lower-cased, and each run of whitespace and punctuation is collapsed to one space. Items are split into
overlapping passages. If a passage of n characters occurs with at most e edits, then at least n + 1 - q(e + 1) of its
q-grams are preserved, on e + 1 adjacent diagonals. Shared q-grams are therefore counted in bands of diagonals that
overlap by e, and only bands that reach this threshold are aligned. The filter has no false negatives, and the alignment
has no false positives. Items too short to allow edits are matched exactly, starting at each word boundary.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from starkiln.llm.batches import slice_by_size, expand_ranges

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Limit memory per step when texts and items are highly repetitive; larger workloads take more steps.
_HITS_PER_STEP = 200_000
_BANDS_PER_STEP = 4096


@dataclass(frozen=True)
class MatchTolerance:
    """Contamination criteria: a passage of ``length`` characters that matches with at most ``edits`` edits.

    A passage starts every ``stride`` characters; only a stride of 1 covers every such substring of an item. A shorter
    item is a single passage with proportionally fewer edits, capped to leave one q-gram intact. An item under
    ``min_length`` characters would produce spurious fuzzy matches, so it must match exactly and on word boundaries.
    """

    length: int = 64
    edits: int = 5
    stride: int = 1
    q: int = 10
    min_length: int = 24

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_length <= self.length
            and self.q * (self.edits + 1) <= self.length
        ):
            raise ValueError(
                "a passage must be long enough for one q-gram to survive all edits"
            )
        if not 0 < self.stride <= self.length:
            raise ValueError("passages must cover their item")

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths * self.edits // self.length, lengths // self.q - 1)

    def surviving_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.budget(lengths) + 1)

    @property
    def passages_per_gram(self) -> int:
        return (self.length - self.q) // self.stride + 1

    @property
    def band_step(self) -> int:
        return self.edits + 1

    @property
    def band_width(self) -> int:
        return self.band_step + self.edits


def index_items(
    items: pa.LargeBinaryArray, tolerance: MatchTolerance
) -> dict[str, np.ndarray]:
    """Build the arrays of a ``PassageIndex``. They use under 75 bytes per character or 5 MB, whichever is larger."""
    folding = np.array(
        [_fold_char(chr(code_point)) for code_point in range(0x10000)], np.uint32
    )
    chars, item_starts, lengths, _ = _normalise(items, folding, tolerance)
    max_offsets = np.maximum(lengths - tolerance.length, 0)
    passage_counts = (1 - (-max_offsets // tolerance.stride)) * (
        lengths >= tolerance.min_length
    )
    item_ids, passage_numbers = expand_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    starts = item_starts[item_ids] + np.minimum(
        passage_numbers * tolerance.stride, max_offsets[item_ids]
    )

    _, gram_positions = expand_ranges(
        item_starts, (lengths - tolerance.q + 1) * (passage_counts > 0)
    )
    gram_hashes = _qgram_hashes(chars, tolerance.q)[gram_positions]
    order = np.argsort(gram_hashes)
    hash_filter = np.zeros(
        1 << min(max(len(gram_hashes).bit_length() + 4, 22), 30), bool
    )
    hash_filter[gram_hashes // np.uint32(2**32 // len(hash_filter))] = True

    short_ids = np.flatnonzero((lengths > 0) & (lengths < tolerance.min_length))
    short_hashes = np.zeros(len(short_ids), np.uint32)
    for length, hashes in _prefix_hashes(
        chars, item_starts[short_ids], lengths[short_ids]
    ):
        np.copyto(short_hashes, hashes, where=lengths[short_ids] == length)
    short_ids = short_ids[np.argsort(short_hashes)]
    return {
        "folding": folding,
        "chars": chars,
        "item_of": np.append(item_ids, short_ids),
        "starts": starts,
        "ends": starts + np.minimum(lengths[item_ids], tolerance.length),
        "grams": gram_hashes[order],
        "places": gram_positions[order],
        "present": hash_filter,
        "short_starts": item_starts[short_ids],
        "short_lengths": lengths[short_ids],
        "short_hashes": np.sort(short_hashes),
    }


@dataclass(frozen=True)
class PassageIndex:
    """A q-gram index of passages, which span ``starts`` to ``ends`` in the items' ``chars``.

    ``grams`` holds the sorted q-gram hashes and ``places`` their positions. Items that require an exact match are
    sorted by ``short_hashes`` and follow the passages in ``item_of``.
    """

    tolerance: MatchTolerance
    folding: np.ndarray
    chars: np.ndarray
    item_of: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    grams: np.ndarray
    places: np.ndarray
    present: np.ndarray
    short_starts: np.ndarray
    short_lengths: np.ndarray
    short_hashes: np.ndarray

    def search(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Return text indices, item indices and match statistics for all (text, item) pairs with a matching passage."""
        chars, text_starts, lengths, source_offsets = _normalise(
            texts, self.folding, self.tolerance
        )
        # Columns: text, passage, edits, start and negated end, so that a column-wise minimum merges matches.
        matches = [np.empty((0, 5), np.int64)]
        alignments = (
            self._align(chars, *bands) for bands in self._promising_bands(chars)
        )
        for passages, edits, starts, ends in chain(
            alignments, self._short_items(chars)
        ):
            rows = np.searchsorted(text_starts, (starts + ends) // 2, "right") - 1
            first = np.maximum(starts, text_starts[rows])
            last = np.minimum(ends, text_starts[rows] + lengths[rows]) - 1
            matches.append(
                _min_and_count_by_pair(
                    np.column_stack(
                        [
                            rows,
                            passages,
                            edits,
                            source_offsets[first],
                            -source_offsets[last] - 1,
                        ]
                    )
                )[0]
            )
        by_passage, _ = _min_and_count_by_pair(np.concatenate(matches))
        by_passage[:, 1] = self.item_of[by_passage[:, 1]]
        by_item, counts = _min_and_count_by_pair(by_passage)
        rows, items, edits, starts, ends = by_item.T.copy()
        return (
            rows,
            items,
            {"n_passages": counts, "edits": edits, "start": starts, "end": -ends},
        )

    def _short_items(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield exact whole-word matches of short items, in the same format as ``_align``."""
        if not len(self.short_starts):
            return
        in_word = chars > _SPACE
        word_starts = np.flatnonzero(in_word & ~np.roll(in_word, 1))
        for length, hashes in _prefix_hashes(chars, word_starts, self.short_lengths):
            items = np.flatnonzero(self.short_lengths == length)
            ends_at_boundary = ~in_word[word_starts + length]
            positions = word_starts[ends_at_boundary]
            offsets = np.arange(length)[:, None]
            posting_starts = np.searchsorted(
                self.short_hashes[items], hashes[ends_at_boundary], "left"
            )
            counts = (
                np.searchsorted(
                    self.short_hashes[items], hashes[ends_at_boundary], "right"
                )
                - posting_starts
            )
            for batch in slice_by_size(counts * length, _HITS_PER_STEP):
                query_indices, postings = expand_ranges(
                    posting_starts[batch], counts[batch]
                )
                starts = positions[batch][query_indices]
                candidates = items[postings]
                is_match = (
                    chars[starts + offsets]
                    == self.chars[self.short_starts[candidates] + offsets]
                ).all(axis=0)
                starts = starts[is_match]
                yield len(self.starts) + candidates[is_match], np.zeros_like(
                    starts
                ), starts, starts + length

    def _promising_bands(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        gram_hashes = _qgram_hashes(chars, self.tolerance.q)
        positions = np.flatnonzero(
            self.present.take(gram_hashes // np.uint32(2**32 // len(self.present)))
        )
        posting_starts = np.searchsorted(self.grams, gram_hashes[positions], "left")
        counts = (
            np.searchsorted(self.grams, gram_hashes[positions], "right")
            - posting_starts
        )
        lookahead = self.tolerance.length + self.tolerance.band_width
        for batch in slice_by_size(
            counts * self.tolerance.passages_per_gram, _HITS_PER_STEP
        ):
            # Extend each batch far enough to complete the bands that start in it.
            extended_batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + lookahead),
            )
            query_indices, postings = expand_ranges(
                posting_starts[extended_batch], counts[extended_batch]
            )
            passages, diagonals = self._count_in_bands(
                positions[extended_batch][query_indices], self.places[postings]
            )
            for offset in range(0, len(passages), _BANDS_PER_STEP):
                yield passages[offset : offset + _BANDS_PER_STEP], diagonals[
                    offset : offset + _BANDS_PER_STEP
                ]

    def _count_in_bands(
        self, positions: np.ndarray, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and lowest diagonal of each band that meets the q-gram lemma threshold."""
        q = self.tolerance.q
        step = self.tolerance.band_step
        n_passages = len(self.starts)
        first_passages = np.searchsorted(self.ends, places + q, "left")
        # Most hits are spurious: nearby diagonals have too few hits for any passage of their item to match.
        diagonals = positions - places
        max_edits = self.tolerance.edits
        low, high = np.searchsorted(
            np.sort(diagonals), [diagonals - max_edits, diagonals + max_edits + 1]
        )
        is_candidate = high - low >= self.tolerance.surviving_grams(
            self.ends[first_passages] - self.starts[first_passages]
        )
        hits, passages = expand_ranges(
            first_passages,
            (np.searchsorted(self.starts, places, "right") - first_passages).clip(0)
            * is_candidate,
        )
        bands, band_offsets = np.divmod(diagonals[hits] + self.starts[passages], step)
        keys = bands * n_passages + passages
        keys, hit_counts = np.unique(
            np.append(keys, keys[band_offsets < self.tolerance.edits] - n_passages),
            return_counts=True,
        )
        bands, passages = np.divmod(keys, n_passages)
        meets_threshold = hit_counts >= self.tolerance.surviving_grams(
            self.ends[passages] - self.starts[passages]
        )
        return passages[meets_threshold], bands[meets_threshold] * step

    def _align(
        self, chars: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a banded alignment. Return passages within the edit budget, with their edit distances, starts and ends.

        Each cell encodes its edit distance times the band width, plus the diagonal on which its alignment started.
        """
        width = self.tolerance.band_width
        starts = self.starts[passages]
        lengths = self.ends[passages] - starts
        offsets = np.arange(width, dtype=np.int32)[:, None]
        window = chars[diagonals + np.arange(self.tolerance.length + width)[:, None]]
        cells = np.repeat(offsets, len(passages), axis=1)
        for row in range(lengths.max()):
            next_cells = cells + (
                window[row : row + width] != self.chars[starts + row]
            ) * np.int32(width)
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            for offset in range(1, width):
                np.minimum(
                    next_cells[offset],
                    next_cells[offset - 1] + width,
                    out=next_cells[offset],
                )
            cells = np.where(row < lengths, next_cells, cells)
            # Edit distance never decreases, so prune over-budget bands once they are the majority.
            is_active = cells.min(axis=0) // width <= self.tolerance.edits
            if 2 * is_active.sum() < len(is_active):
                state = passages, diagonals, starts, lengths, window, cells
                passages, diagonals, starts, lengths, window, cells = (
                    array.compress(is_active, -1) for array in state
                )
            if not len(passages):
                break
        edits, start_offsets = np.divmod(cells.min(axis=0), width)
        within_budget = edits <= self.tolerance.budget(lengths)
        alignments = (
            passages,
            edits,
            diagonals + start_offsets,
            diagonals + cells.argmin(axis=0) + lengths,
        )
        return tuple(array[within_budget] for array in alignments)


def _fold_char(char: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SPACE


def _normalise(
    texts: pa.LargeBinaryArray, folding: np.ndarray, tolerance: MatchTolerance
) -> tuple[np.ndarray, ...]:
    """Return the normalised code points of all texts, each text's start and length, and each character's source offset.

    Every text is zero-padded on both sides, widely enough that no band can span two texts.
    """
    pad_width = tolerance.length + 2 * tolerance.band_width
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    bounds = np.cumsum([pad_width, *(len(text) + pad_width for text in decoded)])
    code_points = np.frombuffer(
        (" " * pad_width).join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
    )
    folded = np.where(
        code_points < len(folding), folding.take(code_points, mode="clip"), code_points
    )

    in_word = folded != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    _, pad_positions = expand_ranges(
        bounds - pad_width, np.full(len(bounds), pad_width)
    )
    folded[pad_positions], keep_mask[pad_positions] = 0, True
    source_offsets = np.flatnonzero(keep_mask)
    chars = folded[keep_mask]
    text_starts = np.searchsorted(source_offsets, bounds)
    lengths = np.diff(text_starts) - pad_width
    has_trailing_space = chars[text_starts[:-1] + lengths - 1] == _SPACE
    chars[(text_starts[:-1] + lengths - 1)[has_trailing_space]] = 0
    source_offsets[pad_width:] -= np.repeat(bounds[:-1], np.diff(text_starts))
    return chars, text_starts[:-1], lengths - has_trailing_space, source_offsets


def _qgram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(len(chars) - q + 1, np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _prefix_hashes(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct length in ``lengths`` with the hashes of the substrings of that length at ``starts``."""
    hashes = np.zeros(len(starts), np.uint32)
    for length in range(1, lengths.max(initial=0) + 1):
        hashes = (hashes + chars[starts + length - 1]) * _HASH_MULTIPLIER
        if length in lengths:
            yield length, hashes


def _min_and_count_by_pair(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group ``rows`` by the first two columns and return each group's column-wise minima and row count."""
    keys = rows[:, 0] << 32 | rows[:, 1]
    order = np.argsort(keys)
    _, group_starts, counts = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    return np.minimum.reduceat(rows[order], group_starts), counts
