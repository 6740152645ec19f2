"""CSV feed validation tests. All malformed lines are synthetic."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from starkiln import schemas
from starkiln.session import settings
from starkiln.sources.csv_feed import validate_lines, read_lines
from starkiln.sources.line_archive import restore_files
from tests.support import to_multiset, feed

LOCATION_SCHEMA = schemas.BRONZE["erp_customer_location"]


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("n int, name string, day date, moment timestamp_ntz")


def validate_csv_files(spark, data_dir, schema, max_errors=10, **files):
    for name, lines in files.items():
        (data_dir / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    return validate_lines(read_lines(spark, str(data_dir)), schema, max_errors)


def test_valid_lines_are_cast_without_trimming_or_unquoting(spark, tmp_path, schema):
    max_length_name = "😀" * 50
    cases = {
        '+7, "a" ,2024-02-29,2024-03-10 02:30:00': (
            7,
            ' "a" ',
            date(2024, 2, 29),
            datetime(2024, 3, 10, 2, 30),
        ),
        f"-2147483648,{max_length_name},0001-01-01,2024-03-10": (
            -(2**31),
            max_length_name,
            date(1, 1, 1),
            datetime(2024, 3, 10),
        ),
        "0000000000000000000001,\\,,": (1, "\\", None, None),
        ",,,": (None, None, None, None),
    }
    result = validate_csv_files(spark, tmp_path, schema, a=["header", "", "  ", *cases])
    assert to_multiset(result.accepted()) == to_multiset(cases.values())
    assert to_multiset(result.files()) == to_multiset([("a.csv", False, 4, 0)])


def test_invalid_lines_report_first_validation_error(spark, tmp_path, schema):
    expected_errors = {
        "1,a,": ("field_count", None),
        'x,"a,b",,': ("field_count", None),
        "\t": ("field_count", None),
        "n,name,day,moment": ("bad_value", "n"),
        f"1,{'x' * 50} ,,": ("too_long", "name"),
        f"1,{'x' * 5000},soon,": ("bad_value", "day"),
        **{
            f"{n},,,": ("bad_value", "n")
            for n in ["1.0", " 1", "1 ", "1e3", "-", "2147483648", "١", "1\u2028"]
        },
        **{
            f",,{d},": ("bad_value", "day")
            for d in ["2023-02-29", "2023-1-01", "0000-01-01", "2023-01-01 00:00:00"]
        },
        **{
            f",,,2023-01-01{t}": ("bad_value", "moment")
            for t in [" 24:00:00", "T10:00:00", " 10:00", " 10:00:00.5"]
        },
    }
    rejected_df = validate_csv_files(
        spark, tmp_path, schema, a=["header", *expected_errors]
    ).rejects()
    assert to_multiset(
        rejected_df.select("raw_line", "reason", "column_name")
    ) == to_multiset((k, *v) for k, v in expected_errors.items())


def test_file_is_rejected_only_above_max_errors(spark, tmp_path):
    files = {
        "at": ["bad header", "1,A", "x", "x"],
        "over": ["H,H", "2,B", "x", "x", "x"],
    }
    result = validate_csv_files(spark, tmp_path, LOCATION_SCHEMA, max_errors=2, **files)
    assert to_multiset(result.accepted("file_name")) == to_multiset(
        [("at.csv", "1", "A")]
    )
    assert to_multiset(result.files()) == to_multiset(
        [("at.csv", False, 3, 2), ("over.csv", True, 4, 3)]
    )
    assert result.first_refused_file() == "over.csv"


def test_only_first_line_is_skipped_when_file_spans_partitions(spark, tmp_path):
    lines = ["CID,CNTRY", *(f"{number},X" for number in range(300)), "CID,CNTRY"]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        result = validate_csv_files(
            spark, tmp_path, LOCATION_SCHEMA, a=lines, b=["", "b,Y"], c=["c,Z"]
        )
    assert to_multiset(result.accepted()) == to_multiset(
        line.split(",") for line in [*lines[1:], "b,Y"]
    )


def test_handles_crlf_gzip_and_special_characters_in_file_names(spark, tmp_path):
    (tmp_path / "a b+c%.csv").write_bytes(b"\xef\xbb\xbfCID,CNTRY\r\n1,DE\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"CID,CNTRY\n2,US"))
    accepted_df = validate_csv_files(spark, tmp_path, LOCATION_SCHEMA).accepted(
        "file_name"
    )
    assert to_multiset(accepted_df) == to_multiset(
        [("a b+c%.csv", "1", "DE"), ("packed.csv.gz", "2", "US")]
    )


def test_archived_files_are_restored_from_multiple_parts(spark, tmp_path):
    feed_name = "erp_customer_location"
    files = {
        "_ü/..%2F +.csv": ["H,H", *(f"{n},A" for n in range(7))],
        "": ["H", "x", "1,B", "x", "2,B", "x"],
    }
    archive_rows = [
        (feed_name, file, n, line)
        for file, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]
    restore_files(
        feed(spark, "feed_lines", [*archive_rows, (feed_name, "headless", 2, "3,C")]),
        f"{tmp_path}/out",
        [feed_name],
        3,
    )
    result = validate_lines(
        read_lines(spark, f"{tmp_path}/out/{feed_name}"), LOCATION_SCHEMA, max_errors=2
    )
    assert result.parts.count() > 4
    assert to_multiset(result.files()) == to_multiset(
        [("_ü/..%2F +.csv", False, 7, 0), ("", True, 5, 3), ("headless", False, 1, 0)]
    )
    assert to_multiset(result.accepted()) == to_multiset(
        [*((str(n), "A") for n in range(7)), ("3", "C")]
    )
