import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starkiln.llm.tokens import DEFAULT_TOKENIZER, vocabulary_path
from starkiln.session import settings
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.scratch import stage
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    create_documents_df,
    generate_junk_text,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset

FOOTER = generate_prose(-1, 6)
ITEM = generate_prose(-2, 40)
CLEAN = set(range(60))
JUNK = set(range(100, 130))
ONLY_FOOTER = 200
COPY = 201
LEAK = 202
MIRROR_DOC_IDS = set(range(300, 312))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (n, f"{generate_prose(n)}\n{FOOTER}", "en", f"site{n % 12}") for n in CLEAN
    ] + [(n, generate_junk_text(n, n)) for n in JUNK]
    rows += [
        (ONLY_FOOTER, FOOTER),
        (COPY, generate_prose(5)),
        (LEAK, f"{generate_prose(LEAK)} {ITEM}"),
    ]
    rows += [
        (n, f"{generate_prose(7)}\n{FOOTER}", "en", f"site{n % 12}")
        for n in MIRROR_DOC_IDS
    ]
    path = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    create_local_dataframe(
        spark, [(n, int(n in CLEAN)) for n in CLEAN | JUNK], LABELS_SCHEMA
    ).write.parquet(f"{path}/labels.parquet")
    create_local_dataframe(spark, [(1, ITEM)], BENCHMARK_SCHEMA).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage_fn), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK, {ONLY_FOOTER}, {COPY, *MIRROR_DOC_IDS}, {LEAK}]
    ):
        input_docs, docs = docs, stage(stage_fn(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        assert {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        } == expected_dropped_ids
    assert to_multiset(docs.select("doc_id", "text", "n_chars")) == to_multiset(
        (n, generate_prose(n), len(generate_prose(n))) for n in CLEAN
    )


def test_pipeline_packs_cleaned_texts(spark, folder):
    tokenizer = Tokenizer.from_file(vocabulary_path(DEFAULT_TOKENIZER))
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "n_tokens")
    assert to_multiset(pieces) == to_multiset(
        (n, len(tokenizer.encode(generate_prose(n)).ids) + 1) for n in CLEAN
    )


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, function):
    docs = with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
    result = function(spark, docs, folder)
    result_rows = result.collect()
    assert {None, 9100, 9102, 9103} <= {row.doc_id for row in result_rows}
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes and to_multiset(result_rows) <= to_multiset(
            docs
        )
    assert function(spark, create_documents_df(spark, []), folder).collect() == []


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES[:-1])
def test_filtering_stages_do_not_shuffle_texts(spark, folder, name, function):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_executed_plan(
            function(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
        )
