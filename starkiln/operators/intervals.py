"""Date interval operators: daily totals over active intervals, and point-in-time joins.

Both split intervals at year boundaries. This gives joins an equi-join key and limits windows to one year of days.
"""

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.measures import total
from starkiln.operators.joins import lookup_join
from starkiln.operators.shaping import explode_rows, union_all
from starkiln.sources.scratch import stage


def compute_daily_totals(
    intervals: DataFrame, start: str, until: str, measures: Sequence[str], day: str
) -> DataFrame:
    """For each day covered by an interval, sum the measures of all active intervals. ``until`` is exclusive.

    Intervals are not exploded into days. Each emits a positive delta at its start and a negative delta at its end.
    """
    sum_cols = [*measures, "_spans"]
    distinct_intervals = (
        intervals.filter(F.col(start) < F.col(until))
        .groupBy(start, until)
        .agg(
            *[total(name).alias(name) for name in measures],
            F.count("*").alias("_spans"),
        )
    )
    per_year = distinct_intervals.withColumn(
        "_year", F.explode(F.sequence(F.year(start), F.year(F.date_sub(until, 1))))
    )
    start_delta = {
        day: F.greatest(start, _year_start(F.col("_year"))),
        **{name: F.col(name) for name in sum_cols},
    }
    end_delta = {
        day: F.least(until, _year_start(F.col("_year") + 1)),
        **{name: -F.col(name) for name in sum_cols},
    }
    deltas = (
        per_year.select("_year", explode_rows(start_delta, end_delta))
        .groupBy("_year", day)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
    year_window = Window.partitionBy("_year").orderBy(day)
    running_totals = deltas.select(
        day,
        F.datediff(F.lead(day).over(year_window), day).alias("_days"),
        *[F.sum(name).over(year_window).alias(name) for name in sum_cols],
    )
    daily = running_totals.filter(F.col("_spans") > 0).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("_days") - 1))
    )
    return daily.select(F.date_add(day, F.col("_offset")).alias(day), *measures)


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    start: str,
    end: str,
    preference: Sequence[str],
) -> DataFrame:
    """Add the ``preference`` columns from the version of each row's key that is valid on the row's ``day``.

    Ranges are inclusive, and a null ``end`` is open-ended. Where ranges overlap, the greatest version by
    ``preference`` is used. Overlaps are resolved among the versions first, so ``df`` goes through a single join with
    no fan-out, and each row is compared with at most one year of ranges, however long its key's history is.
    """
    is_valid = F.col(key).isNotNull() & (F.col(start) <= F.coalesce(end, start))
    columns = (
        F.col(start).alias("_from"),
        F.date_add(end, 1).alias("_until"),
        F.struct(*preference).alias("_version"),
    )
    ranges = stage(versions.filter(is_valid).select(key, *columns).distinct())
    bounds = ranges.select(
        key, F.explode(F.array("_from", "_until")).alias("_edge")
    ).filter(F.col("_edge").isNotNull())
    years = sorted(
        year for (year,) in bounds.select(F.year("_edge")).distinct().collect()
    ) or [0]

    active = _join_ranges(
        bounds.distinct(), "_edge", ranges, key, years, "inner"
    ).select(key, "_edge", "_version")
    by_boundary = union_all([bounds, active]).groupBy(key, "_edge")
    timeline = by_boundary.agg(F.max("_version").alias("_version")).select(
        key,
        F.col("_edge").alias("_from"),
        F.lead("_edge").over(Window.partitionBy(key).orderBy("_edge")).alias("_until"),
        "_version",
    )
    joined = _join_ranges(
        df, day, timeline.filter(F.col("_version").isNotNull()), key, years, "left"
    )
    return joined.select(*df.columns, "_version.*")


def _join_ranges(
    df: DataFrame, day: str, ranges: DataFrame, key: str, years: Sequence[int], how: str
) -> DataFrame:
    """Range-join rows to the ranges containing their day, using the key and a date bin as the equi-join key.

    ``years`` lists the years in which a range starts or ends, and each bin runs from one of them to the next. An
    open-ended range is therefore replicated once per bin, not once per year up to some far-future date.
    """

    def date_bin(date: Column) -> Column:
        first_year, last_year = years[0], years[-1]
        bin_ids = ", ".join(
            str(bisect_right(years, year)) for year in range(first_year, last_year + 1)
        )
        return F.get(
            F.expr(f"array({bin_ids})"),
            F.least(F.year(date), F.lit(last_year)) - first_year,
        )

    last_bin = F.when(F.col("_until").isNull(), len(years)).otherwise(
        date_bin(F.date_sub("_until", 1))
    )
    binned = ranges.withColumn(
        "_era", F.explode(F.sequence(date_bin(F.col("_from")), last_bin))
    )
    lookup = stage(
        binned.select(
            F.struct(key, "_era").alias("_cell"), "_from", "_until", "_version"
        )
    )
    in_range = (F.col("_from") <= F.col(day)) & (
        F.col("_until").isNull() | (F.col(day) < F.col("_until"))
    )
    return lookup_join(
        df.withColumn("_cell", F.struct(key, date_bin(F.col(day)).alias("_era"))),
        lookup,
        "_cell",
        how,
        in_range,
    )


def _year_start(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))
