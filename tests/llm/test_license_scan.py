import math
import random
import re

import pytest

from starkiln.llm.license_notices import NOTICES, Notice
from starkiln.llm.license_scan import rare_word_postings, scan_licenses
from starkiln.llm.queries import license_summary
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_license_scan(text):
    words, matches = tokenize_words(text), []
    for notice_idx, notice in enumerate(NOTICES):
        notice_words = tokenize_words(notice.text)
        hits = [(pos, word) for pos, word in enumerate(words) if word in notice_words]
        starts = [
            pos - offset
            for pos, word in hits
            for offset, notice_word in enumerate(notice_words)
            if word == notice_word
        ]
        min_matched = max(
            math.ceil(0.75 * len(notice_words)), min(len(notice_words), 8)
        )
        shifts, candidates = (
            range(-4, 5) if min_matched < len(notice_words) else [0]
        ), []
        for start in {start + shift for start in starts for shift in shifts}:
            region = (
                f" {' '.join(words[max(start - 4, 0) :][: len(notice_words) + 8])} "
            )
            n_matched = sum(
                any((pos + shift, word) in hits for shift in shifts)
                for pos, word in enumerate(notice_words, start)
            )
            if n_matched >= min_matched and all(
                f" {' '.join(tokenize_words(phrase))} " in region
                for phrase in notice.key_phrases
            ):
                candidates.append(start)
        for start in candidates:
            best_start = max(
                sorted(other for other in candidates if abs(other - start) <= 8),
                key=starts.count,
            )
            if starts.count(start) >= min_matched or start == best_start:
                matches.append((start, notice_idx))
    return len(words), tuple(sorted(matches))


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(1)

    def corrupt_notice(notice):
        return " ".join(
            word if rng.random() > 0.1 else "xx" for word in notice.text.split()
        )

    rows = [
        (
            n,
            f"{generate_prose(n, n % 3)} {corrupt_notice(notice)}\n{corrupt_notice(notice)}",
        )
        for n, notice in enumerate(NOTICES * 4)
    ]
    rows += [row for row in make_edge_case_rows() if row[0] != 9100] + [
        (500, NOTICES[3].text.partition(" ")[2])
    ]
    scanned_df = scan_licenses(with_clashing_columns(create_documents_df(spark, rows)))
    actual = [
        (row.doc_id, row.n_words, tuple((m.start, m.notice) for m in row.matches))
        for row in scanned_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], *brute_force_license_scan(row[1])) for row in rows
    )
    assert sum(bool(matches) for *_, matches in actual) > len(NOTICES)


def test_only_long_notices_tolerate_word_insertions_and_deletions(spark):
    notice_text = next(notice.text for notice in NOTICES if notice.label == "isc")
    cases = [
        (notice_text.replace("and/or", "and"), ["isc"]),
        (notice_text.replace("this software", "this free software"), ["isc"]),
        (
            notice_text.replace("and/or", "and").replace(
                "any purpose", "any lawful and peaceful purpose"
            ),
            ["isc"],
        ),
        (
            f"{notice_text} {notice_text.replace('this ', '')} CC BY-NC",
            ["isc", "isc", "cc-by-nc"],
        ),
        (notice_text.replace("and/or", "and").replace("or without", "a"), []),
        ("under the new MIT License", []),
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert dict(scanned_df.select("doc_id", "matches.label").collect()) == {
        n: case[1] for n, case in enumerate(cases)
    }


def test_rejects_match_with_missing_key_phrase(spark):
    notice_text = NOTICES[3].text
    rows = [
        (1, notice_text),
        (2, notice_text.replace("person", "firm")),
        (3, notice_text.replace("without restr", "with restr")),
    ]
    scores = dict(
        scan_licenses(create_documents_df(spark, rows))
        .select("doc_id", "matches.score")
        .collect()
    )
    assert scores[1] == [1.0] and 0.9 < scores[2][0] < 1 and scores[3] == []


def test_summary_counts_all_base_matches_without_python_udf_or_shuffle(spark, tmp_path):
    rows = [
        (
            1,
            "CC BY-NC, cc_by_nc; released UNDER the MIT\nLicense. All rights reserved.",
        ),
        (2, "under the MİT license, Apache License Version 2x, écc by nc"),
        (3, None),
        (4, generate_prose(4, 200_000) + " cc by nc" * 20_000),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    summary = license_summary(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(summary))
    assert sorted(map(tuple, summary.collect())) == [
        (1, 14, 3, 0, 7, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
        (2, 11, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
        (4, 260_000, 20_000, 200_000, 259_997, "cc-by-nc", "cc-by-nc", 1.0),
    ]


def test_filtering_on_matches_does_not_retokenize(spark):
    scanned_df = scan_licenses(create_documents_df(spark, [(1, "text")]))
    assert (
        get_executed_plan(
            scanned_df.filter("size(matches) > 0").select("doc_id")
        ).count("regexp_extract_all")
        == 1
    )


def test_indexes_notice_by_rarest_words():
    idf = {"under": 2.0, "the": 1.0, "mit": 1.5, "license": 3.0}
    assert rare_word_postings([list(idf)], [4], idf) == {
        "license": [(0, 3)],
        "under": [(0, 0)],
    }


def test_handles_empty_table_and_rejects_single_word_notice(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(create_documents_df(spark, []), [Notice("mit", "MIT")])
