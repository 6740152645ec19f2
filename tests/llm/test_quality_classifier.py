import numpy as np
import pytest
from pyspark.sql import functions as F

from starkiln.llm.quality_classifier import (
    NEUTRAL_SCORE,
    fit_quality_classifier,
    term_counts,
    predict_knn,
)
from starkiln.llm.queries import quality_scores
from starkiln.sources.extracts import create_local_dataframe
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_binary_array,
    create_documents_df,
    generate_junk_text,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import get_data_dir


def collect_scores(classifier, docs):
    return [
        tuple(row)
        for row in docs.select(
            "doc_id", "text", classifier.score(F.col("text"))
        ).collect()
    ]


def test_knn_predictions_match_brute_force():
    rng = np.random.default_rng(1)
    vectors, examples = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in rng.random((2, 600, 6))
    )
    labels = rng.integers(0, 2, 600).astype(float)
    for vector, score in zip(vectors, predict_knn(vectors, examples, labels, 5)):
        neighbors = sorted(zip(examples @ vector, labels))[-5:]
        assert score == pytest.approx(
            sum(sim**32 * label for sim, label in neighbors)
            / sum(sim**32 for sim, _ in neighbors)
        )


def test_knn_includes_all_ties_for_kth_neighbor():
    assert predict_knn(
        np.array([[1.0, 0]]), np.array([[1.0, 0]] * 4), np.array([1.0, 0, 0, 0]), 1
    ) == [0.25]


def test_term_counts_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_prose(1),
        generate_prose(1),
        "x y " * 50,
    ]
    assert (
        term_counts(to_binary_array(texts))
        == np.vstack([term_counts(to_binary_array([text])) for text in texts])
    ).all()


def test_classifies_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    scored_df = quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.98
    assert positive_rate_by_label[0] <= 0.2


def test_scores_edge_cases_with_capped_training_set(spark):
    rows = [
        (n, generate_prose(n) if n % 2 else generate_junk_text(n, n // 2))
        for n in range(120)
    ] + make_edge_case_rows()
    labels = [(n, n % 2) for n in range(100)] + [
        (None, 0),
        (1, None),
        (1, 1),
        (9000, 1),
        (9103, 1),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    classifier = fit_quality_classifier(
        docs,
        with_clashing_columns(create_local_dataframe(spark, labels, LABELS_SCHEMA)),
        max_examples=60,
    )
    assert len(classifier.space.value[1]) == 60
    scored_rows = collect_scores(classifier, docs)
    assert len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for _, _, score in scored_rows)
    assert {score for _, text, score in scored_rows if not text} == {0}
    assert all(
        round(score) == doc_id % 2
        for doc_id, _, score in scored_rows
        if doc_id in range(120)
    )
    assert all(
        score > 0.9
        for doc_id, text, score in scored_rows
        if doc_id in (None, 9100, 9102, 9103) and text
    )


def test_averages_conflicting_labels_of_duplicate_texts(spark):
    docs = create_documents_df(spark, [(n, generate_prose(1)) for n in range(4)])
    classifier = fit_quality_classifier(
        docs,
        create_local_dataframe(spark, [(0, 1), (1, 1), (2, 1), (3, 0)], LABELS_SCHEMA),
    )
    assert {score for *_, score in collect_scores(classifier, docs)} == {0.75}


def test_classifier_fit_on_empty_tables_returns_neutral_score(spark):
    classifier = fit_quality_classifier(
        create_documents_df(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_scores(classifier, create_documents_df(spark, [])) == []
    assert collect_scores(classifier, create_documents_df(spark, [(1, "text")])) == [
        (1, "text", NEUTRAL_SCORE)
    ]
