import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkiln.llm.language_id import fit_language_model
from starkiln.llm.queries import predicted_languages
from starkiln.llm.segmentations import MAX_WORD_BYTES, Lattice, Vocabulary
from starkiln.llm.words import split_words
from tests.llm.support import (
    SYLLABLES,
    to_binary_array,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset, get_data_dir

PIECES = [b"a", b"b", b"c", b" ", b"ab", b"ba", b"aa", b"abab", b" ab", b"abcab"]
WORDS = [b"a", b"abab", b" ababaab", b"abcabcab", b"aaaaaaa", b"cc"]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def chances():
    return np.random.default_rng(1).random((Vocabulary.of(PIECES).size, 2))


def test_forward_likelihood_equals_sum_over_all_segmentations(chances):
    log_likelihoods = Lattice(
        Vocabulary.of(PIECES), to_binary_array(WORDS)
    ).log_likelihoods(np.log(chances))
    expected = [
        sum(chances[pieces].prod(axis=0) for pieces in enumerate_segmentations(word))
        for word in WORDS
    ]
    assert np.exp(log_likelihoods) == pytest.approx(np.array(expected))


def test_expected_piece_counts_match_brute_force(chances):
    actual, expected = Counter(), Counter()
    lattice = Lattice(Vocabulary.of(PIECES), to_binary_array(WORDS))
    for pieces, words, posteriors in lattice.expected_uses(
        lambda pieces, _: np.log(chances[pieces, 0])
    ):
        actual.update(dict(zip(zip(pieces.tolist(), words.tolist()), posteriors)))
    for word_idx, word in enumerate(WORDS):
        total_likelihood = sum(
            chances[pieces, 0].prod() for pieces in enumerate_segmentations(word)
        )
        for pieces in enumerate_segmentations(word):
            for piece in pieces:
                expected[piece, word_idx] += (
                    chances[pieces, 0].prod() / total_likelihood
                )
    assert actual == pytest.approx(expected)


def test_words_split_only_where_no_piece_spans_or_at_max_length():
    words, _ = split_words(
        to_binary_array([b"ab abcc", b"", b"a" * (2 * MAX_WORD_BYTES + 1)]),
        Vocabulary.of(PIECES).cut,
    )
    assert words.to_pylist() == [
        b"ab",
        b" abc",
        b"c",
        *[b"a" * MAX_WORD_BYTES] * 2,
        b"a",
    ]


def test_score_is_language_posterior_given_full_text(spark):
    model = fit_language_model(
        create_documents_df(spark, [(1, "abab ab aac", "x"), (2, "baba abc aa", "y")]),
        PIECES,
    )
    probabilities = np.exp(model.log_probabilities.value.astype(float))
    assert probabilities.sum(axis=0) == pytest.approx([1, 1], abs=1e-5)
    likelihoods = sum(
        probabilities[pieces].prod(axis=0)
        for pieces in enumerate_segmentations(b"aa ab c")
    )
    prediction = model.predict(create_documents_df(spark, [(3, "aa ab c")])).first()
    assert prediction.lang_pred == "xy"[likelihoods.argmax()]
    assert math.isclose(
        prediction.score, likelihoods.max() / likelihoods.sum(), abs_tol=1e-4
    )


def test_predicts_language_of_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    predictions_df = predicted_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg(F.expr("int(lang = lang_pred)")))
        .first()[0]
        >= 0.98
    )


def test_handles_edge_cases(spark):
    labeled_rows = [
        (n, generate_prose(n, lang=lang), lang, "site")
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    mostly_spanish = (
        100,
        f"{generate_prose(1, 300)} {generate_prose(2, 3000, 'es')}",
        None,
        None,
    )
    rows = [
        *labeled_rows,
        mostly_spanish,
        (101, "12 + 3 😀"),
        (102, "sch" * 100_000, None),
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    predictions = fit_language_model(docs).predict(docs).collect()
    predictions_by_id = {row.doc_id: row[1:] for row in predictions}
    assert to_multiset(row[:1] for row in predictions) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all(
        predictions_by_id[doc_id][0] == lang for doc_id, _, lang, _ in labeled_rows
    )
    assert [predictions_by_id[doc_id][0] for doc_id in (100, 102, 9100)] == [
        "es",
        "de",
        "en",
    ]
    assert {predictions_by_id[doc_id] for doc_id in (101, 9000, 9001, 9002)} == {
        ("und", 0.0)
    }


def test_breaks_ties_by_language_sort_order(spark):
    docs = create_documents_df(spark, [(1, "ab", "y"), (2, "ab", "x")])
    assert to_multiset(
        fit_language_model(docs, PIECES, passes=1).predict(docs)
    ) == to_multiset([(1, "x", 0.5), (2, "x", 0.5)])


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(create_documents_df(spark, []), PIECES)
    assert model.predict(create_documents_df(spark, [])).collect() == []
    assert to_multiset(
        model.predict(create_documents_df(spark, [(1, "text")]))
    ) == to_multiset([(1, "und", 0.0)])
