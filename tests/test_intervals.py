import random
from collections import Counter
from datetime import date, timedelta

from starkiln.operators.intervals import compute_daily_totals, join_as_of
from starkiln.sources.extracts import create_local_dataframe
from tests.support import to_multiset

DAYS = [
    date(2019, 6, 1),
    date(2022, 12, 30),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 1, 2),
    date(2024, 3, 1),
]


def test_daily_totals_match_brute_force_sum(spark):
    choice = random.Random(3).choice
    intervals = [
        (choice([None, *DAYS[1:]]), choice([None, *DAYS[1:]]), choice([None, -4, 4, 9]))
        for _ in range(40)
    ]
    intervals += [
        (date(2010, 1, 1), date(2010, 1, 3), 0),
        (date(9999, 12, 29), date(9999, 12, 31), 1),
    ]
    expected_totals = Counter()
    for start, end, amount in intervals:
        for offset in range((end - start).days if start and end else 0):
            expected_totals[start + timedelta(offset)] += amount or 0
    df = create_local_dataframe(spark, intervals, "start date, until date, amount int")
    assert to_multiset(
        compute_daily_totals(df, "start", "until", ["amount"], "day")
    ) == to_multiset(expected_totals.items())


def test_as_of_join_matches_brute_force_search(spark, either_route):
    choice = random.Random(4).choice
    keys = [None, "a", "b", "c", "d", "e"]
    versions = [
        (choice(keys), choice([None, *DAYS]), choice([None, date.max, *DAYS, *DAYS]), n)
        for n in range(40)
    ]
    days = [
        None,
        date(1000, 1, 1),
        date.max,
        *(day + timedelta(offset) for day in DAYS for offset in (-1, 0, 1, 400)),
    ]
    probes = [(key, day) for key in [*keys, "a", "unknown"] for day in days]

    def find_latest_valid_version(key, day):
        valid_versions = [
            (s, n)
            for k, s, e, n in versions
            if key and day and s and k == key and s <= day <= (e or day)
        ]
        return max(valid_versions, default=(None, None))

    joined_df = join_as_of(
        create_local_dataframe(spark, probes, "key string, day date"),
        create_local_dataframe(
            spark, versions, "key string, start date, end date, number int"
        ),
        key="key",
        day="day",
        start="start",
        end="end",
        preference=["start", "number"],
    )
    assert to_multiset(joined_df) == to_multiset(
        (*probe, *find_latest_valid_version(*probe)) for probe in probes
    )
