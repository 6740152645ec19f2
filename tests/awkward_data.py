"""Small extracts sampled from a few edge-case values, to combine ties, nulls, duplicates and boundary values.

All names, numbers and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime

from starkiln import schemas

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

IDS = [None, -5, 0, *range(1, 14), 2**40, 2**62]
NUMBERS = [
    None,
    "",
    " ",
    "C1",
    "c1 ",
    " C1",
    "C2",
    "C3",
    "C4",
    "C5",
    "C6",
    "Ç7",
    "ç7",
    "NASC8",
    "C9\t",
]
FIRST_NAMES = [
    None,
    "",
    " ",
    "Ana",
    " Ana ",
    "ANA",
    "Ana",
    "Aña",
    "Anna",
    "\tAna",
    "A😀a",
]
LAST_NAMES = [None, "Orm", "Orm", "Orm ", "orm", "Orn", "Or"]
DATES = [
    None,
    date(1, 1, 1),
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2023, 5, 5),
    date(9999, 12, 31),
]
BIRTH_DATES = [
    None,
    date(1900, 1, 1),
    date(2004, 2, 29),
    date(2004, 2, 29),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
PRODUCT_KEYS = [
    None,
    "",
    "AA",
    "AA-BB",
    "AA-BB-P1",
    "aa-bb-p1 ",
    "CC-DD-P1",
    "AA-BB-P2",
    "CC-DD-P3",
    "EE-FF-P4",
]
START_TIMESTAMPS = [
    None,
    datetime(1500, 1, 1),
    datetime(2022, 12, 31),
    datetime(2023, 1, 1),
    datetime(2023, 1, 1, 12, 30),
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 3, 1),
    datetime(9999, 12, 31),
]
SALES_PRODUCT_KEYS = [None, "", "P1", "p1 ", " P1", "P2", "P2", "P3", "P4", "P9"]
ORDER_NUMBERS = [None, "", "o1", "O1 ", *[f"O{number}" for number in range(1, 40)]]
INVALID_INT_DATES = [
    None,
    0,
    -2023011,
    2023011,
    202301011,
    20230229,
    20231301,
    20230100,
    INT_MIN,
    INT_MAX,
]
VALID_INT_DATES = [
    20140228,
    20140301,
    20221231,
    20230101,
    20230130,
    20230131,
    20231231,
    20240229,
    20240301,
    20240815,
]


def extracts(seed: int) -> dict[str, list[tuple]]:
    choice = random.Random(seed).choice

    def generate_rows(n_rows: int, *value_pools: list) -> list[tuple]:
        rows = [tuple(choice(pool) for pool in value_pools) for _ in range(n_rows)]
        return rows + [choice(rows) for _ in range(n_rows // 6)]

    def generate_customers(n_rows: int, ids: list) -> list[tuple]:
        codes = [None, "", "S", " m", "Single"], [None, "f ", "M", "Male", "\tF"]
        return generate_rows(
            n_rows, ids, NUMBERS, FIRST_NAMES, LAST_NAMES, *codes, DATES
        )

    def generate_products(n_rows: int) -> list[tuple]:
        names = [None, "Tent Red", "Rope", " "]
        product_lines = [None, "M ", "r", "S", " t", "X"]
        return generate_rows(
            n_rows,
            IDS,
            PRODUCT_KEYS,
            names,
            [None, -3, 0, 7, INT_MAX],
            product_lines,
            START_TIMESTAMPS,
            START_TIMESTAMPS,
        )

    def generate_sales(n_rows: int) -> list[tuple]:
        dates = INVALID_INT_DATES + VALID_INT_DATES * 4
        amounts = [None, 0, -7, 7, 10, 10, 20, 31, 100, INT_MIN, INT_MAX]
        quantities = [None, 0, -1, 1, 2]
        return generate_rows(
            n_rows,
            ORDER_NUMBERS,
            SALES_PRODUCT_KEYS,
            [*IDS, 77, 78],
            dates,
            dates,
            dates,
            amounts,
            quantities,
            amounts,
        )

    countries = [None, " ", "de", " USA ", "US", "Perú ", "PERÚ"]
    genders = [None, "f", " male", "?"]
    tables = {
        "crm_customer_info": generate_customers(40, IDS),
        "crm_product_info": generate_products(24),
        "crm_sales_details": generate_sales(240),
        "erp_customer_location": generate_rows(
            16, [*NUMBERS, "C-1", "-C-2-"], countries
        ),
        "erp_customer_data": generate_rows(
            20, [*NUMBERS, "NASC1", "nasC2", "NAS", "NASNASC8"], BIRTH_DATES, genders
        ),
        "erp_product_categories": generate_rows(
            5,
            [None, "AA_BB", "aa_bb ", "CC_DD"],
            [None, "A", "B "],
            [None, "x"],
            ["Yes"],
        ),
        "crm_customer_next": generate_customers(30, [*IDS[:12], 77, 90, 91]),
        "crm_product_changes": generate_products(6),
        "crm_sales_changes": generate_sales(18),
    }
    return {**tables, "feed_lines": _to_feed_lines(tables, choice)}


def _to_feed_lines(tables: dict[str, list[tuple]], choice) -> list[tuple]:
    file_names = ["a.csv", "_b ü+%20.csv", "", "x/../y=z.parts"]
    edge_case_fields = [
        "1.0",
        " 1",
        "+7",
        "2147483648",
        "2023-02-30",
        "2023-1-01",
        "2023-01-01 24:00:00",
        "é" * 51,
        '"q"',
    ]
    lines = [
        ("other", "a.csv", 1, "x"),
        ("other", "a.csv", 2, "y"),
        ("erp_customer_data", "bare.csv", 1, "H"),
    ]
    for feed, schema in schemas.BRONZE.items():
        header = ",".join(schema.names)
        valid_rows = [
            ["" if value is None else str(value) for value in row]
            for row in tables[feed]
        ]
        for index, file_name in enumerate(file_names):
            file_lines = [
                choice([header, header, "", ",".join(valid_rows[0])]),
                *map(",".join, valid_rows[index :: len(file_names)]),
            ]
            for _ in range(choice([0, 4, 7, 30])):
                fields = list(choice(valid_rows))
                fields[choice(range(len(fields)))] = choice([*edge_case_fields, "a,b"])
                file_lines.append(",".join(fields))
            file_lines += ["", "   ", "\t", header]
            lines += [
                (feed, file_name, line_number, text)
                for line_number, text in enumerate(file_lines, start=1)
            ]
    return lines
