import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest

from starkiln.llm.quality_rules import (
    apply_quality_rules,
    binomial_limits,
    compute_text_metrics,
)
from starkiln.sources.extracts import create_local_dataframe
from tests.llm.support import (
    LABELS_SCHEMA,
    create_documents_df,
    generate_junk_text,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\f\v")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_binomial_threshold(trials, rate, significance):
    def binomial_pmf(count):
        log_coefficient = (
            math.lgamma(trials + 1)
            - math.lgamma(count + 1)
            - math.lgamma(trials - count + 1)
        )
        return math.exp(
            log_coefficient
            + count * math.log(rate)
            + (trials - count) * math.log1p(-rate)
        )

    return (
        sum(
            cdf <= significance
            for cdf in accumulate(map(binomial_pmf, range(int(trials * rate) + 1)))
        )
        - 1
    )


def make_text_with_symbols(seed, percent):
    """Return text with 400 non-space characters, the given percentage of which are symbols."""
    chars = "#" * (4 * percent) + re.sub(r"\W", "", generate_prose(seed, 200).lower())
    return " ".join(chars[start:400:20] for start in range(20))


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    tokens = ["a ", "b ", "é#\t", "<|>\n", "\n", " \n", "a a a "]
    rows = (
        [(n, "".join(rng.choices(tokens, k=n))) for n in range(80)]
        + make_edge_case_rows()
        + [(100, "x " * 100_000)]
    )
    docs = with_clashing_columns(create_documents_df(spark, rows))
    labels = create_local_dataframe(
        spark, [(None, 1), (1, None), (9103, 1), (9103, 0), (9102, 0)], LABELS_SCHEMA
    )
    actual = (
        apply_quality_rules(docs, with_clashing_columns(labels))
        .select(*METRIC_COLUMNS, "kept")
        .collect()
    )
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        reference_metrics(*row[:2]) for row in rows
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert not re.search(
        "Python|InArrow", get_executed_plan(compute_text_metrics(docs))
    )


def test_filtering_on_metrics_does_not_retokenize(spark):
    metrics_df = compute_text_metrics(create_documents_df(spark, [(1, "text")]))
    assert get_executed_plan(metrics_df.filter("base_failed")).count(
        "regexp_extract"
    ) == get_executed_plan(metrics_df).count("regexp_extract")


@pytest.mark.parametrize(("rate", "significance"), [(0.0125, 0.003), (0.3, 1e-9)])
def test_limits_match_exact_binomial_distribution(spark, rate, significance):
    sample_sizes = [0, 1, 50, 461, 462, 5000, 1_000_000]
    limits = dict(
        binomial_limits(
            create_local_dataframe(spark, zip(sample_sizes), "trials bigint"),
            rate,
            significance,
        ).collect()
    )
    assert [limits.get(trials, -1) for trials in sample_sizes] == [
        reference_binomial_threshold(trials, rate, significance)
        for trials in sample_sizes
    ]


def test_calibrates_threshold_per_stratum_from_labels(spark, either_route):
    """Symbols indicate low quality in prose but are normal in code; the rare language has too few labels to reject anything."""
    groups = [
        ("prose", 1, 0, 200),
        ("prose", 0, 20, 20),
        (None, 1, 20, 200),
        (None, 0, 60, 20),
    ]
    groups += [("rare", 1, 0, 20), ("rare", 0, 60, 20)]
    cases = [
        (lang, label, percent)
        for lang, label, percent, count in groups
        for _ in range(count)
    ]
    docs = create_documents_df(
        spark,
        [
            (n, make_text_with_symbols(n, percent), lang)
            for n, (lang, _, percent) in enumerate(cases)
        ],
    )
    labels = create_local_dataframe(
        spark,
        [(n, label) for n, (_, label, _) in enumerate(cases) if n % 10],
        LABELS_SCHEMA,
    )
    passed_by_id = dict(
        apply_quality_rules(docs, labels, max_false_rejection=0.2)
        .select("doc_id", "kept")
        .collect()
    )
    assert [passed_by_id[n] for n in range(len(cases))] == [
        label == 1 or lang == "rare" for lang, label, _ in cases
    ]


def test_bounds_false_rejection_rate_at_the_cost_of_recall(spark):
    rng = random.Random(1)
    cases = [(1, rng.randrange(50)) for _ in range(3000)] + [
        (0, rng.randrange(25, 60)) for _ in range(6000)
    ]
    docs = create_documents_df(
        spark,
        [
            (n, make_text_with_symbols(n % 50, percent))
            for n, (_, percent) in enumerate(cases)
        ],
    )
    labels = create_local_dataframe(
        spark,
        [(n, label) for n, (label, _) in enumerate(cases) if n % 2],
        LABELS_SCHEMA,
    )
    result = apply_quality_rules(docs, labels, max_false_rejection=0.4)
    rejected_ids = {
        row.doc_id for row in result.filter("NOT kept AND doc_id % 2 = 0").collect()
    }
    assert 0.03 < len(rejected_ids & set(range(3000))) / 1500 <= 0.1
    assert len(rejected_ids - set(range(3000))) > 1000


def test_handles_empty_tables(spark):
    empty_labels = create_local_dataframe(spark, [], LABELS_SCHEMA)
    assert (
        apply_quality_rules(create_documents_df(spark, []), empty_labels).collect()
        == []
    )
    assert (
        apply_quality_rules(
            create_documents_df(spark, [(1, generate_junk_text(1, 0))]), empty_labels
        )
        .first()
        .kept
    )
