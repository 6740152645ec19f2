import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starkiln.llm.line_dedup import remove_boilerplate, find_frequent_lines
from starkiln.llm.queries import (
    TEXTS_WITHOUT_BOILERPLATE_SQL,
    texts_without_boilerplate,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_table, to_multiset, get_data_dir, run_duckdb_query


def brute_force_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r\f\v")].add(source)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    for doc_id, text, _, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if line.strip(" \t\r\f\v") not in boilerplate
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ) - len(retained_lines)


def test_matches_brute_force_on_edge_cases(spark, either_route):
    rng = random.Random(1)
    line_pool = [generate_prose(n, 5) for n in range(150)] + [
        "",
        "  ",
        f" {generate_prose(0, 5)}\r",
    ]
    rows = [
        (
            n,
            "\n".join(rng.choices(line_pool, k=8)),
            "en",
            rng.choice([*"aaaabcdefg", None]),
        )
        for n in range(100)
    ]
    rows += [
        *make_edge_case_rows(),
        (200, "\n".join(line_pool * 300), "en", "a"),
        (None, "\n".join(line_pool), None, "b"),
    ]
    cleaned_df = remove_boilerplate(
        with_clashing_columns(create_documents_df(spark, rows)), min_sites=5
    )
    actual = cleaned_df.select(
        "doc_id", "text", "n_removed_lines", "line", "row"
    ).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        brute_force_line_dedup(rows, 5)
    )
    assert {row[3:] for row in actual} == {("own line", "own row")}
    assert (
        0 < sum(row.n_removed_lines for row in actual if row.doc_id in range(100)) < 800
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.1")
    expected = run_duckdb_query(
        data_dir,
        TEXTS_WITHOUT_BOILERPLATE_SQL,
        documents=pq.read_table(f"{data_dir}/documents.parquet"),
    )
    assert_same_table(texts_without_boilerplate(spark, data_dir), expected)


def test_line_repeated_on_single_site_is_not_boilerplate(spark):
    rows = [(n, "menu\nfooter", "en", "hot") for n in range(50)] + [
        (50, "footer", "en", "other")
    ]
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows), min_sites=2)
    assert to_multiset(cleaned_df.select("text")) == to_multiset(
        [("menu",)] * 50 + [("",)]
    )


def test_default_boilerplate_threshold_is_four_sites(spark):
    rows = [
        (n, f"{generate_prose(n)}\nfooter" + "\nquote" * (n < 3), "en", f"site{n}")
        for n in range(4)
    ]
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows))
    assert to_multiset(cleaned_df.select("text")) == to_multiset(
        (generate_prose(n) + "\nquote" * (n < 3),) for n in range(4)
    )


def test_preserves_body_and_removes_footer_of_mirrored_documents(spark, either_route):
    first = generate_prose(1, 30)
    second = generate_prose(2, 30)
    third = generate_prose(3, 10)
    footer = "a footer"
    article = f"{first}\n\n{second}\n{third}"
    edited = f"{first}\n{second}\nedited"
    filler_line = "x" * (len(third) - 1)
    # Each case is (input text, expected cleaned text, source sites).
    cases = [
        (f"{article}\n{footer}", article, "abc" * 20),
        (f"{footer}\n{edited}", edited, "d"),
        (f"{third}\n{first}", f"{third}\n{first}", "d"),
        (f"{third}\n{filler_line}", filler_line, "d"),
        (f"{generate_prose(4)}\n{first}", generate_prose(4), "d"),
        *[
            (f"{generate_prose(n)}\n{footer}", generate_prose(n), "a")
            for n in range(10, 15)
        ],
        (f"hi\n{footer}", "hi", "a"),
        (footer, "", "a"),
        ("", "", "a"),
        (None, None, "a"),
    ]
    rows = [
        (n, text, "en", site)
        for n, (text, _, sites) in enumerate(cases)
        for site in sites
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    cleaned_df = remove_boilerplate(docs, min_sites=3, spare_mirrors=True).select(
        "doc_id", "text", "body"
    )
    assert get_executed_plan(cleaned_df).count("ArrowEvalPython") <= 1
    assert to_multiset(cleaned_df) == to_multiset(
        (n, cases[n][1], "own body") for n, *_ in rows
    )


def test_long_notice_shared_by_short_unrelated_pages_is_retained_once(
    spark, either_route
):
    notices = [
        generate_prose(-1, 80),
        generate_prose(-2, 300),
        f"{generate_prose(-3, 1500)}\n{generate_prose(-4, 1500)}",
    ]
    pages = {n: generate_prose(n, 20 + n % 35) for n in range(600)}
    rows = [
        (n, f"{page}\n{notices[n % 3]}", "en", f"site{n % 20}")
        for n, page in pages.items()
    ]
    cleaned_texts = dict(
        remove_boilerplate(create_documents_df(spark, rows), spare_mirrors=True)
        .select("doc_id", "text")
        .collect()
    )
    assert [
        sum(notice in text for text in cleaned_texts.values()) for notice in notices
    ] == [1, 1, 1]
    assert sum(cleaned_texts[n] == page for n, page in pages.items()) == len(
        pages
    ) - len(notices)


def test_only_one_mirrored_article_retains_shared_notice(spark):
    notice = generate_prose(-1, 300)
    articles = [generate_prose(n, 20 * n) for n in (1, 2, 3)]
    rows = [
        (n, f"{article}\n{notice}", "en", site)
        for n, article in enumerate(articles)
        for site in "abc"
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=3, spare_mirrors=True
    )
    assert to_multiset(cleaned_df.select("text")) == to_multiset(
        [(articles[0],), (articles[1],), (f"{articles[2]}\n{notice}",)] * 3
    )


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    cardinalities_df = (
        spark.range(990, 1010).union(spark.range(10, 4000, 1000)).toDF("line")
    )
    exploded_df = cardinalities_df.select(
        "line", F.explode(F.sequence(F.lit(1), "line")).alias("n")
    )
    lines = exploded_df.select("line", F.xxhash64("line", "n").alias("site"))
    estimates = (
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 7)))
        .collect()
    )
    assert any((line >= 1000) != (estimate >= 1000) for line, estimate in estimates)
    assert to_multiset(find_frequent_lines(lines, 1000, sketch_bits=7)) == to_multiset(
        cardinalities_df.filter("line >= 1000")
    )


def test_handles_empty_table(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).collect() == []
