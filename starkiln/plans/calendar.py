"""The date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.operators.shaping import project_rename
from starkiln.plans.silver import SALES_DATES

DATE_COLUMNS = {
    "date_key": "year(day) * 10000 + month(day) * 100 + day(day)",
    "calendar_date": "day",
    "year": "year(day)",
    "quarter": "quarter(day)",
    "month": "month(day)",
    "month_start": "trunc(day, 'month')",
    "iso_year": "extract(YEAROFWEEK FROM day)",
    "iso_week": "weekofyear(day)",
    "iso_weekday": "weekday(day) + 1",
    "is_weekend": "weekday(day) >= 5",
}


def build_dim_date(sales: DataFrame) -> DataFrame:
    """Build one row per day for every year that has an order, ship or due date in silver sales.

    Using only the years present, rather than the full range, prevents one mistyped date from adding centuries of rows.
    """
    years_df = sales.select(
        F.explode(F.array(*map(F.year, SALES_DATES))).alias("year")
    ).distinct()
    offsets_df = years_df.selectExpr(
        "year", "explode(sequence(0, dayofyear(make_date(year, 12, 31)) - 1)) AS offset"
    )
    return project_rename(
        offsets_df.selectExpr("date_add(make_date(year, 1, 1), offset) AS day"),
        DATE_COLUMNS,
    )
