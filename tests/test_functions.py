from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkiln.functions import codes, dates, measures, text
from starkiln.sources.extracts import create_local_dataframe


def apply(spark, transform, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", transform(F.col("value"))).collect())


@pytest.mark.parametrize(
    ("labels", "cases"),
    [
        (
            codes.MARITAL_STATUSES,
            {
                " s ": "Single",
                "M": "Married",
                "Single": "n/a",
                "\tS": "n/a",
                None: "n/a",
            },
        ),
        (
            codes.CRM_GENDERS,
            {"f ": "Female", "m": "Male", "Male": "n/a", "\u00a0F": "n/a", None: "n/a"},
        ),
        (
            codes.ERP_GENDERS,
            {" female": "Female", "M ": "Male", "MALE": "Male", "": "n/a", None: "n/a"},
        ),
        (
            codes.PRODUCT_LINES,
            {
                "R ": "Road",
                "s": "Other Sales",
                "M": "Mountain",
                "T": "Touring",
                "X": "n/a",
            },
        ),
    ],
)
def test_decode_ignores_only_case_and_surrounding_spaces(spark, labels, cases):
    assert apply(spark, lambda code: codes.decode(code, labels), cases) == cases


def test_unmapped_countries_pass_through_trimmed(spark):
    cases = {
        "de": "Germany",
        " USA ": "United States",
        "us": "United States",
        " Perú ": "Perú",
    }
    cases |= {" ": "n/a", None: "n/a"}
    assert apply(spark, codes.normalize_country, cases) == cases


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (text.category_id, {"AA-BB-PR-1": "AA_BB", "A-B": "A_B", None: None}),
        (
            text.product_number,
            {"AA-BB-PR-1": "PR-1", "AA-BB-X ": "X ", "AA-BB": "", None: None},
        ),
        (text.strip_separators, {"CU-00-1": "CU001", "-": "", None: None}),
        (text.match_key, {"ab ": "AB", " ab": " AB", "é\t": "É\t", None: None}),
    ],
)
def test_key_parsing_and_normalization(spark, rule, cases):
    assert apply(spark, rule, cases) == cases


def test_only_one_leading_prefix_is_stripped(spark):
    cases = {
        "NASCU1": "CU1",
        "nasCU1": "CU1",
        "NASNAS1": "NAS1",
        "CUNAS1": "CUNAS1",
        " NAS1": " NAS1",
        "NAS": "",
    }
    assert apply(spark, lambda col: text.strip_prefix(col, "NAS"), cases) == cases


def parse_date_key(date_key):
    try:
        return (
            date(date_key // 10_000, date_key // 100 % 100, date_key % 100)
            if 10**7 <= date_key < 10**8
            else None
        )
    except ValueError:
        return None


def test_date_from_int_handles_all_month_and_day_values(spark):
    date_keys = [
        year * 10_000 + month_day
        for year in (999, 1000, 1900, 2000, 2023, 2024, 9999)
        for month_day in range(1400)
    ]
    assert apply(spark, dates.date_from_int, date_keys, "int") == {
        key: parse_date_key(key) for key in date_keys
    }


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=50))
def test_date_from_int_handles_arbitrary_integers(spark, date_keys):
    assert apply(spark, dates.date_from_int, date_keys, "int") == {
        key: parse_date_key(key) for key in date_keys
    }


def test_is_impossible_date_flags_only_invalid_eight_character_values(spark):
    cases = {
        0: False,
        2023011: False,
        20240229: False,
        -20230101: False,
        20230230: True,
        -2023011: True,
    }
    assert apply(spark, dates.is_impossible_date, list(cases), "int") == cases


def test_only_dates_after_cutoff_become_null(spark):
    cases = {
        date(2025, 1, 1): date(2025, 1, 1),
        date(2025, 1, 2): None,
        date(1900, 1, 1): date(1900, 1, 1),
    }
    assert (
        apply(
            spark, lambda day: dates.null_if_after(day, date(2025, 1, 1)), cases, "date"
        )
        == cases
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    expected_ages = {
        date(2014, 2, 28): 9,
        date(2014, 3, 1): 10,
        date(2008, 2, 29): 4,
        date(2004, 2, 28): None,
        None: None,
    }
    birthdate = dates.date_literal(date(2004, 2, 29))
    assert (
        apply(
            spark,
            lambda day: dates.completed_years(birthdate, day),
            expected_ages,
            "date",
        )
        == expected_ages
    )


def test_amounts_and_prices_are_repaired_from_raw_values(spark):
    cases = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (0, 2, 10): (20, 10),
        (99, 2, 10): (99, 10),
        (-20, 2, 10): (-20, 10),
        (20, 2, -3): (20, 10),
        (7, 2, None): (7, 3),
        (-7, 2, 0): (-7, -3),
        (0, 2, -5): (10, 0),
        (None, 2, -5): (10, None),
        (0, 2, None): (None, 0),
        (20, 0, None): (20, None),
        (None, 2, None): (None, None),
        (None, 4, -(2**31)): (2**33, None),
        (-(2**31), -1, 0): (-(2**31), 2**31),
    }
    df = create_local_dataframe(spark, cases, "sales int, quantity int, price int")
    raw_columns = [F.col(name) for name in df.columns]
    repaired_rows = df.select(
        *raw_columns,
        measures.repair_sales(*raw_columns),
        measures.repair_price(*raw_columns),
    ).collect()
    assert {row[:3]: row[3:] for row in repaired_rows} == cases
