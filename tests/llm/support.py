"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.sources.extracts import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

SYLLABLES = {
    "en": "th er an ing tion ou ea wh sh ly ed".split(),
    "de": "sch ung keit ber zu pf ä ü ß ich en".split(),
    "es": "ción ñ rr ll ado que os as ja í ó".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two Words",
    "ÄÖÜ İ K ǅ ß no-break　wide\u0085next",
    "日本語のテキスト、😀 \U0001d49c\x00nul",
    "a  b\n\n\nc \n d's e'll 12,5.  <|endoftext|> f., g.\n",
]

# Intermediate and output column names used by the operators, which may collide with input columns.
CLASHING_COLUMNS = (
    "key row line lines position words score label fingerprint n_tokens cluster n_removed_lines count shard stratum "
    "unwanted body size text_size matches ids best number segment _key _position"
).split()


def generate_prose(seed: int, n_words: int = 80, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def generate_junk_text(seed: int, variant: int) -> str:
    words = generate_prose(seed).split()
    return ["### ".join(words), " ".join(words).upper(), " | ".join(words)][variant % 3]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with unusual and very long text, nulls in every column, and duplicate rows and IDs. IDs start at 9000."""
    return [
        *[
            (9000 + index, text, "en", "site")
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ],
        (9100, generate_prose(9100, 200_000), "en", "site"),
        (None, generate_prose(9101), "en", "site"),
        (None, None, None, None),
        (9102, generate_prose(9102), None, None),
        *[(9103, generate_prose(9103), "en", "site")] * 2,
        (9103, generate_prose(9104), "en", "site"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CLASHING_COLUMNS
            if name not in df.columns
        }
    )


def to_binary_array(texts: Iterable[str | bytes]) -> pa.Array:
    return pa.array(list(texts), pa.large_binary())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
