"""Language identification with one unigram model per language over a fixed subword vocabulary (Kudo, 2018).

A text's likelihood is the sum over all its segmentations into pieces, computed with the forward algorithm. The sum
factorizes over words, so training aggregates the corpus into word counts once and runs expectation maximisation (EM)
on those counts. Prediction scores each distinct word once per task.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.llm.batches import (
    Kernel,
    slice_by_size,
    flatten,
    map_slices,
    iter_slices,
    unflatten,
)
from starkiln.llm.segmentations import Lattice, Vocabulary
from starkiln.llm.tokens import vocabulary_path
from starkiln.llm.words import WordCache, split_words
from starkiln.sources.scratch import scratch_scope, stage

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
EM_ITERATIONS = 3

# The model stores one parameter per language and piece. Exceeding this limit likely means the wrong column was used.
MAX_LANGUAGES = 512

# Probability mass that each language distributes uniformly over all pieces, including unseen ones.
_SMOOTHING = 0.01
_SLICE_BYTES = 4 << 20
_LATTICE_CELLS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with a uniform prior. ``log_probabilities`` is a broadcast (pieces, languages) matrix."""

    languages: Sequence[str]
    vocabulary: Vocabulary
    log_probabilities: Broadcast

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, most likely language (``lang_pred``) and posterior probability (``score``).

        Ties resolve to the first language in sorted order. Null texts and texts without letters get ``und`` with score
        0, as do all texts if the model has no languages. Null ids and duplicate rows are preserved; other columns are
        ignored. Empty input gives empty output. Texts are scored in full, but see ``segmentations.MAX_WORD_BYTES``.
        """
        if not self.languages:
            return docs.select(
                "doc_id",
                F.lit(UNDETERMINED).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        vocabulary = self.vocabulary
        log_probs_broadcast = self.log_probabilities
        slice_bytes = _SLICE_BYTES * 4 // max(len(self.languages), 4)
        return_type = "struct<language: bigint, posterior: double>"
        prediction = map_slices(
            F.col("text"),
            lambda: _make_predictor(vocabulary, log_probs_broadcast.value),
            return_type,
            slice_bytes,
        )
        scored_df = docs.select(
            "doc_id",
            F.col("text").rlike(r"\p{L}").alias("has_letter"),
            prediction.alias("best"),
        )
        language = F.lit(list(self.languages))[F.col("best.language")]
        return scored_df.select(
            "doc_id",
            F.when(F.col("has_letter"), language)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(F.col("has_letter"), F.col("best.posterior"))
            .otherwise(0.0)
            .alias("score"),
        )


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read the subword pieces from a ``.tiktoken`` rank file."""
    lines = Path(path or vocabulary_path(DEFAULT_VOCABULARY)).read_bytes().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line]


def fit_language_model(
    docs: DataFrame, pieces: Sequence[bytes] | None = None, passes: int = EM_ITERATIONS
) -> LanguageModel:
    """Train on the full text of every row with a non-null ``lang`` and ``text``. Rows are not deduplicated."""
    sc = docs.sparkSession.sparkContext
    vocabulary = Vocabulary.of(read_pieces() if pieces is None else pieces)
    with scratch_scope():
        word_counts = stage(_word_counts(docs, vocabulary))
        languages = sorted(
            lang
            for (lang,) in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
        log_probs_broadcast = sc.broadcast(
            np.full(
                (vocabulary.size, len(languages)), -np.log(vocabulary.size), np.float32
            )
        )
        for _ in range(passes if languages else 0):
            expected_counts = _expected_piece_counts(
                word_counts, languages, vocabulary, log_probs_broadcast
            )
            probabilities = (1 - _SMOOTHING) * expected_counts / expected_counts.sum(
                axis=0
            ) + _SMOOTHING / vocabulary.size
            log_probs_broadcast.destroy()
            log_probs_broadcast = sc.broadcast(np.log(probabilities).astype(np.float32))
    return LanguageModel(languages, vocabulary, log_probs_broadcast)


def _word_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    2 * _SLICE_BYTES,
                ):
                    words, counts = (
                        split_words(texts, vocabulary.cut)[0].value_counts().flatten()
                    )
                    columns = [
                        pa.repeat(lang, len(words)),
                        words.cast(pa.binary()),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "word", "count"])

    labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = labelled_df.mapInArrow(
        count_words, "lang string, word binary, count bigint"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _expected_piece_counts(
    words: DataFrame,
    languages: Sequence[str],
    vocabulary: Vocabulary,
    log_probs_broadcast: Broadcast,
) -> np.ndarray:
    """Compute the expected count of each piece per language over all word segmentations (the E-step)."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_probabilities = log_probs_broadcast.value.ravel()
        n_languages = len(languages)
        expected_counts = np.zeros(len(log_probabilities))
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["word"]).to_numpy(), _LATTICE_CELLS
            ):
                lang_indices = pc.index_in(
                    batch["lang"][rows], pa.array(languages)
                ).to_numpy()
                word_counts = batch["count"][rows].to_numpy()
                lattice = Lattice(
                    vocabulary, batch["word"][rows].cast(pa.large_binary())
                )
                arcs = lattice.expected_uses(
                    lambda piece_ids, word_indices: log_probabilities[
                        piece_ids * n_languages + lang_indices[word_indices]
                    ]
                )
                for piece_ids, word_indices, posteriors in arcs:
                    np.add.at(
                        expected_counts,
                        piece_ids * n_languages + lang_indices[word_indices],
                        posteriors * word_counts[word_indices],
                    )
        yield pa.record_batch(
            {
                "entry": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }
        )

    partial_counts = words.mapInArrow(run_e_step, "entry bigint, uses double")
    totals = partial_counts.groupBy("entry").agg(F.sum("uses").alias("uses")).toArrow()
    expected_counts = np.zeros((vocabulary.size, len(languages)))
    expected_counts.flat[totals["entry"].to_numpy()] = totals["uses"].to_numpy()
    return expected_counts


def _make_predictor(vocabulary: Vocabulary, log_probabilities: np.ndarray) -> Kernel:
    n_languages = log_probabilities.shape[1]
    word_cache = WordCache(
        vocabulary.cut, partial(_word_likelihoods, vocabulary, log_probabilities)
    )

    def predict(texts: pa.LargeBinaryArray) -> pa.Array:
        data, offsets = flatten(word_cache(texts))
        word_scores = data.view(np.float32).reshape(-1, n_languages)
        has_words = np.diff(offsets) > 0
        text_scores = np.zeros((len(texts), n_languages))
        text_scores[has_words] = np.add.reduceat(
            word_scores,
            offsets[:-1][has_words] // (word_scores.itemsize * n_languages),
            dtype=np.float64,
        )
        posteriors = 1 / np.exp(
            text_scores - text_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [text_scores.argmax(axis=1), posteriors.round(6)], ["language", "posterior"]
        )

    return predict


def _word_likelihoods(
    vocabulary: Vocabulary, log_probabilities: np.ndarray, words: pa.LargeBinaryArray
) -> pa.Array:
    n_languages = log_probabilities.shape[1]
    slices = slice_by_size(np.diff(flatten(words)[1]) * n_languages, _LATTICE_CELLS)
    log_likelihoods = np.vstack(
        [
            Lattice(vocabulary, words[rows]).log_likelihoods(log_probabilities)
            for rows in slices
        ]
    )
    return unflatten(
        log_likelihoods.astype(np.float32).ravel(),
        np.arange(len(words) + 1) * n_languages,
    )
