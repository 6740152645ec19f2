"""A k-nearest-neighbours document quality classifier based on latent semantic analysis.

A text's terms are its hashed words, character-class trigrams and repetition features. They are weighted by their
inverse document frequency in the whole corpus and projected onto the leading singular vectors of the labelled
examples. The example vectors are broadcast, and documents are compared with all of them in blocks.
Scoring takes one pass and no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.batches import flatten, map_slices, iter_slices, unflatten
from starkiln.llm.documents import mean_labels
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import scratch_scope, stage

MAX_EXAMPLES = 8192
DIMENSIONS = 32
NEIGHBOURS = 15
NEUTRAL_SCORE = 0.5

# Neighbours are weighted by cosine similarity to this power, so that a few close ones outweigh many distant ones.
_SHARPNESS = 32
# Small enough for a block of cosine similarities to fit in the CPU cache.
_BLOCK_ROWS = 32

# Byte classes used in character-class trigrams. Class 0 is everything else: lower-case letters and non-ASCII text.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r\f\v",
    "\n",
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(
            n * (chr(byte) in char_class)
            for n, char_class in enumerate(_CHAR_CLASSES, 1)
        )
        for byte in range(256)
    ],
    "u2",
)
_NUM_CLASS_TRIGRAMS = (len(_CHAR_CLASSES) + 1) ** 3
_REPEATED_NGRAM_SIZES = (2, 3, 5, 8)
# Consecutive duplicate words are only one term among hundreds, so upweight them by this factor.
_REPEATED_WORD_WEIGHT = 16
_NUM_TERMS = 1024
_WORD_BUCKETS = _NUM_TERMS - _NUM_CLASS_TRIGRAMS - len(_REPEATED_NGRAM_SIZES) - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted k-NN classifier. ``space`` holds the term projection, the examples' unit vectors and their labels."""

    space: Broadcast
    neighbours: int

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1 as the weighted mean label of its nearest examples, including ties.

        A null or empty text scores 0. Any other text scores 0.5 if there is no example with positive similarity.
        """
        space, neighbours = self.space, self.neighbours
        return map_slices(
            text, lambda: partial(_score_texts, *space.value, neighbours), "double"
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityClassifier:
    """Fit a classifier on the documents that have a 0 or 1 label in ``labels``, joined on doc_id.

    Training uses up to ``max_examples`` distinct texts, chosen by lowest hash, which bounds the data collected (4 kB
    each) and broadcast. Duplicate texts form one example with their mean label. Null ids, null labels and null or empty
    texts are skipped, and empty input produces a classifier with no examples. Texts are never truncated. Columns other
    than doc_id, text and ``label_col`` are ignored.
    """
    with scratch_scope():
        examples = (
            _sample_training_examples(
                docs, stage(mean_labels(labels, label_col)), max_examples
            )
            .toArrow()
            .sort_by("digest")
        )
    idf = _inverse_document_frequencies(docs)
    term_freqs = flatten(examples["terms"].combine_chunks().cast(pa.large_binary()))[
        0
    ].view(np.float32)
    tfidf = _normalize_rows(term_freqs.reshape(-1, _NUM_TERMS) * idf)
    basis = (
        np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:].astype(np.float64)
    )
    space = (
        idf[:, None] * basis,
        _normalize_rows(tfidf @ basis.astype(np.float32)),
        examples["label"].to_numpy(),
    )
    return QualityClassifier(
        docs.sparkSession.sparkContext.broadcast(space), neighbours
    )


def term_counts(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return the document-term count matrix for ``texts``."""
    data, offsets = flatten(texts)
    text_starts = offsets[:-1][np.diff(offsets) > 0]

    def lag(values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = fill_value
        return shifted

    def count_by_row(
        rows: np.ndarray, terms: np.ndarray | int, n_terms: int
    ) -> np.ndarray:
        return np.bincount(
            rows * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)

    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    classes = _CHAR_CLASS_BY_BYTE.take(data)
    class_trigrams = classes + 8 * lag(
        classes + 8 * lag(classes, _CHAR_CLASS_BY_BYTE[10]), 9 * _CHAR_CLASS_BY_BYTE[10]
    )

    folded, in_word = data | 0x20, data > 0x20
    bigram_hashes = (
        lag(folded * in_word, 0).astype(np.uint64) << 8 | folded
    ) * _HASH_MULTIPLIER
    word_starts = np.flatnonzero(in_word & ~lag(in_word, False))
    word_hashes = (
        np.add.reduceat((bigram_hashes ^ bigram_hashes >> 29) * in_word, word_starts)
        * _HASH_MULTIPLIER
    )
    word_rows = rows[word_starts]
    buckets = (word_hashes >> 40).astype(np.int64) % _WORD_BUCKETS
    ngram_repeats = [
        count_by_row(repeat_rows, 0, 1)
        for repeat_rows in _repeated_ngram_rows(word_hashes, word_rows)
    ]
    is_repeated_word = (word_hashes[1:] == word_hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    word_repeats = _REPEATED_WORD_WEIGHT * count_by_row(
        word_rows[1:][is_repeated_word], 0, 1
    )
    return np.hstack(
        [
            count_by_row(rows, class_trigrams, _NUM_CLASS_TRIGRAMS),
            count_by_row(word_rows, buckets, _WORD_BUCKETS),
            *ngram_repeats,
            word_repeats,
        ]
    )


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of the nearest examples for each unit vector."""
    scores = np.full(len(vectors), NEUTRAL_SCORE)
    examples_t = np.ascontiguousarray(examples.T, np.float64)
    cutoff_index = max(len(labels) - neighbours, 0)
    for start in range(0, len(vectors) if len(labels) else 0, _BLOCK_ROWS):
        similarities = vectors[start : start + _BLOCK_ROWS] @ examples_t
        nearest = np.flatnonzero(
            similarities
            >= np.partition(similarities, cutoff_index)[:, [cutoff_index]] - 1e-12
        )
        rows, neighbour_indices = np.divmod(nearest, len(labels))
        weights = similarities[rows, neighbour_indices].clip(0) ** _SHARPNESS
        total_weights = np.bincount(rows, weights)
        weighted_label_sums = np.bincount(rows, weights * labels[neighbour_indices])
        np.divide(
            weighted_label_sums,
            total_weights,
            out=scores[start : start + _BLOCK_ROWS],
            where=total_weights > 0,
        )
    return scores


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = docs.filter(F.col("text") != "").select(
        "doc_id", "text", F.xxhash64("text").alias("digest")
    )
    labelled = lookup_join(
        texts.drop("text"), labels, "doc_id", "inner", like=docs.select("doc_id")
    )
    sampled_labels = (
        labelled.groupBy("digest")
        .agg(F.avg("label").alias("label"))
        .orderBy("digest")
        .limit(max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "digest").drop("doc_id").distinct()
    )
    return examples.select(
        "digest",
        "label",
        map_slices(F.col("text"), lambda: _packed_terms, "binary").alias("terms"),
    )


def _packed_terms(texts: pa.LargeBinaryArray) -> pa.Array:
    sqrt_counts = np.sqrt(term_counts(texts), dtype=np.float32)
    return unflatten(sqrt_counts.ravel(), np.arange(len(texts) + 1) * _NUM_TERMS).cast(
        pa.binary()
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count a partition's documents containing each term. An extra sentinel term holds the total document count."""
        counts = np.zeros(_NUM_TERMS + 1, np.int64)
        for texts in (
            texts for batch in batches for texts in iter_slices(batch["text"])
        ):
            counts += np.append(
                np.count_nonzero(term_counts(texts), axis=0), len(texts)
            )
        yield pa.record_batch({"term": np.arange(_NUM_TERMS + 1), "n_docs": counts})

    doc_freqs = np.zeros(_NUM_TERMS + 1)
    partition_counts = docs.select("text").mapInArrow(
        count_docs_per_term, "term bigint, n_docs bigint"
    )
    for term, total in partition_counts.groupBy("term").sum("n_docs").collect():
        doc_freqs[term] = total
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _repeated_ngram_rows(
    word_hashes: np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the row index of every word n-gram that already occurred in the same text."""
    ngram_hashes = word_hashes * _HASH_MULTIPLIER
    for n in range(2, max(_REPEATED_NGRAM_SIZES) + 1):
        ngram_hashes = (
            ngram_hashes[:-1] ^ ngram_hashes[:-1] >> 29 ^ word_hashes[n - 1 :]
        ) * _HASH_MULTIPLIER
        if n in _REPEATED_NGRAM_SIZES:
            ngram_rows = rows[: len(ngram_hashes)]
            keys = np.sort(
                (ngram_rows << 44 | (ngram_hashes >> 20).view(np.int64))[
                    ngram_rows == rows[n - 1 :]
                ]
            )
            yield keys[1:][keys[1:] == keys[:-1]] >> 44


def _score_texts(
    projection: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
    texts: pa.LargeBinaryArray,
) -> pa.Array:
    counts = term_counts(texts)
    has_terms = counts.any(axis=1)
    scores = np.zeros(len(texts))
    scores[has_terms] = predict_knn(
        _normalize_rows(np.sqrt(counts[has_terms]) @ projection),
        examples,
        labels,
        neighbours,
    )
    # Round for reproducibility: the floating-point error of a matrix product depends on the block shape.
    return pa.array(scores.round(9))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix)).clip(1e-30)[:, None]
    return matrix
