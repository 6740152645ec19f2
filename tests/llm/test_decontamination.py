import random
import re

import numpy as np
import pytest

from starkiln.llm import qgrams
from starkiln.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from starkiln.llm.qgrams import PassageIndex, MatchTolerance, index_items
from starkiln.llm.queries import benchmark_contamination
from starkiln.sources.extracts import create_local_dataframe
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    to_binary_array,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset, get_data_dir

SMALL_TOLERANCE = MatchTolerance(length=16, edits=3, stride=5, q=4, min_length=8)


def search(items, texts, tolerance):
    index = PassageIndex(tolerance, **index_items(to_binary_array(items), tolerance))
    row_indices, item_indices, match_stats = index.search(to_binary_array(texts))
    return {
        (row, item): tuple(stats)
        for row, item, *stats in zip(row_indices, item_indices, *match_stats.values())
    }


def min_substring_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (passage_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def brute_force_matches(items, texts, tolerance):
    items, texts = (
        [re.sub(r"\W+", " ", text.lower()).strip() for text in strings]
        for strings in (items, texts)
    )
    for item_idx, item in enumerate(items):
        if 0 < len(item) < tolerance.min_length:
            yield from (
                ((row, item_idx), (1, 0))
                for row, text in enumerate(texts)
                if f" {item} " in f" {text} "
            )
        last_start = max(len(item) - tolerance.length, 0)
        passages = [
            item[start : start + tolerance.length]
            for start in {*range(0, last_start, tolerance.stride), last_start}
        ]
        for row, text in enumerate(texts if len(item) >= tolerance.min_length else []):
            distances = [
                min_substring_edit_distance(passage, text) for passage in passages
            ]
            if within_budget := [
                dist
                for dist in distances
                if dist <= tolerance.budget(np.array(len(passages[0])))
            ]:
                yield (row, item_idx), (len(within_budget), min(within_budget))


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "b"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("hits_per_step", [7, 200_000])
@pytest.mark.parametrize("alphabet", ["ab", "abcD ,"])
def test_qgram_filter_and_banded_alignment_match_brute_force(
    monkeypatch, alphabet, hits_per_step
):
    monkeypatch.setattr(qgrams, "_HITS_PER_STEP", hits_per_step)
    rng = random.Random(alphabet)

    def generate_random_text(length_limit):
        return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))

    items = [generate_random_text(45) for _ in range(12)]
    texts = [
        generate_random_text(15)
        + apply_random_edits(rng.choice(items), rng.randrange(8), rng)
        + generate_random_text(15)
        for _ in range(40)
    ]
    expected = dict(brute_force_matches(items, texts, SMALL_TOLERANCE))
    assert {
        pair: stats[:2] for pair, stats in search(items, texts, SMALL_TOLERANCE).items()
    } == expected
    assert 10 < len(expected) < len(items) * len(texts)


@pytest.mark.parametrize("edits", [0, 5])
def test_finds_passage_at_any_offset_in_item(edits):
    item = "".join(random.Random(1).choices("abcdefghijklm", k=200))
    excerpts = [item[start : start + 64] for start in range(len(item) - 63)]
    texts = [
        "".join(
            "z" if i in range(9, 10 * edits, 10) else c for i, c in enumerate(excerpt)
        )
        for excerpt in excerpts
    ]
    matches = search(
        [item], [f"xxxxxxxx{text}xxxxxxxx" for text in texts], MatchTolerance()
    )
    assert len(matches) == len(texts)
    assert {stats[1] for stats in matches.values()} == {edits}


def test_short_item_requires_exact_whole_word_match():
    texts = [
        "So: RED,  fox!",
        "bored fox",
        "red foxes",
        "red fix",
        "red",
        "fox",
        "42",
        "1420",
        "red fox 42",
    ]
    matches = search(["Red fox", "42", "?!", "red fox."], texts, MatchTolerance())
    assert set(matches) == {(0, 0), (0, 3), (6, 1), (8, 0), (8, 1), (8, 3)}
    assert matches[0, 0] == (1, 0, 4, 13)


def test_span_offsets_refer_to_original_text():
    item = generate_prose(1, 30).rstrip(".")
    reformatted = item.upper().replace(" ", " -\n ")
    matches = search([item], ["", f"😀 é ... {reformatted}!!! more"], MatchTolerance())
    assert matches[1, 0][1:] == (0, 8, 8 + len(reformatted))


def test_passage_does_not_match_across_text_boundaries():
    item = generate_prose(1, 30)[:64]
    assert search([item], [item[:32], item[32:]], MatchTolerance()) == {}


def test_rejects_tolerance_too_loose_for_qgram_filter():
    with pytest.raises(ValueError, match="q-gram"):
        MatchTolerance(edits=6)


def test_handles_edge_cases_in_documents_and_benchmark(spark, either_route):
    items = [
        (1, generate_prose(-1, 40)),
        (1, generate_prose(-1, 40)),
        (None, generate_prose(-2, 40)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    contaminated_rows = [
        (
            1,
            f"{generate_prose(1)} {apply_random_edits(generate_prose(-1, 40), 8, random.Random(1))} {generate_prose(2)}",
        ),
        (None, generate_prose(3, 200_000) + generate_prose(-1, 40)[50:140]),
        *[(9103, generate_prose(-2, 40))] * 2,
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, contaminated_rows + make_edge_case_rows())
    )
    benchmark = with_clashing_columns(
        create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    )
    report = contamination_report(docs, benchmark).collect()
    assert len(report) == docs.count()
    flagged = [(row.doc_id, *row.item_ids) for row in report if row.contaminated]
    assert to_multiset(flagged) == to_multiset(
        [(1, 1), (None, 1), (9103,), (9103,), (9003, 5)]
    )
    clean_rows = [row for row in make_edge_case_rows() if row[1] != "one"]
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        with_clashing_columns(create_documents_df(spark, clean_rows))
    )


def test_sharded_benchmark_finds_all_leaks(spark):
    benchmark = create_local_dataframe(
        spark, [(n, generate_prose(-n, 30)) for n in range(1, 7)], BENCHMARK_SCHEMA
    )
    docs = create_documents_df(
        spark,
        [(n, f"{generate_prose(n)} {generate_prose(-n, 30)}") for n in range(1, 9)],
    )
    assert to_multiset(
        find_leaks(docs, benchmark, shard_chars=500).select("key.doc_id", "item_id")
    ) == to_multiset((n, n) for n in range(1, 7))


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, generate_prose(1))]),
            create_local_dataframe(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )
    assert (
        contamination_report(
            create_documents_df(spark, []),
            create_local_dataframe(spark, [(1, generate_prose(1))], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_text(spark):
    data_dir = get_data_dir("sf0.01")
    items = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, data_dir)
        .filter("contaminated")
        .collect()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(item[:30] in texts[doc_id] or item[-30:] in texts[doc_id] for item in items)
        for doc_id in flagged_ids
    )
