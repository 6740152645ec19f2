"""Monthly unit demand forecasts per country and category."""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import date_literal, month_index
from starkiln.functions.measures import total
from starkiln.operators.shaping import drop_null_keys, explode_rows
from starkiln.sources.scratch import stage

# Monthly exponential decay of the weights used for market share and for the trend and seasonality fit, respectively.
DECAY_FACTOR = 0.93
CURVE_DECAY_FACTOR = 0.98

# Prior standard deviations of monthly noise, annual growth and seasonal effects, relative to the level of
# demand.
_USUAL_NOISE = 0.1
_USUAL_GROWTH = 0.3
_USUAL_SWING = 0.3

_FITTING_STEPS = 200


def forecast(sales: DataFrame, cutoff: date, horizon: int = 6) -> DataFrame:
    """Return forecast and actual quantities for ``horizon`` months from ``cutoff``, the first day of a month.

    Most markets are too sparse to estimate their own seasonality, so trend and seasonality are fitted on pooled
    demand. The pooled forecast is then allocated top-down by each market's share of recent demand.
    """
    if cutoff.day != 1:
        raise ValueError("the cut-off must be the first day of a month")
    month_offset = F.col("ahead")
    quantity = F.col("quantity")
    months_ahead = (
        month_index("order_date") - month_index(date_literal(cutoff))
    ).alias("ahead")
    monthly = stage(
        drop_null_keys(sales, "country", "category")
        .groupBy("country", "category", months_ahead)
        .agg(total(quantity).alias("quantity"))
    )
    pooled_history = dict(
        monthly.filter(month_offset < 0)
        .groupBy(month_offset)
        .agg(F.sum(quantity))
        .collect()
    )
    pooled_forecast = forecast_seasonal_trend(pooled_history, horizon)
    weighted_total = max(
        sum(units * DECAY_FACTOR**-month for month, units in pooled_history.items()),
        1.0,
    )

    markets = monthly.groupBy("country", "category").agg(
        F.sum(
            F.when(
                month_offset < 0, quantity * F.pow(F.lit(DECAY_FACTOR), -month_offset)
            )
        ).alias("recent"),
        *[
            total(F.when(month_offset == month, quantity)).alias(f"actual_{month}")
            for month in range(horizon)
        ],
    )
    market_share = F.greatest(F.col("recent"), F.lit(0.0)) / weighted_total
    forecast_rows = [
        {
            "order_month": F.add_months(date_literal(cutoff), month),
            "actual_quantity": F.col(f"actual_{month}"),
            "forecast_quantity": market_share * pooled_quantity,
        }
        for month, pooled_quantity in enumerate(pooled_forecast)
    ]
    return markets.filter(F.col("recent").isNotNull()).select(
        "country", "category", explode_rows(*forecast_rows)
    )


def forecast_seasonal_trend(history: Mapping[int, int], horizon: int) -> list[float]:
    """Forecast a series keyed by month offset (-1, -2, ...) with a linear trend and multiplicative yearly seasonality.

    Months are weighted by recency and by a ramp-up factor based on cumulative demand, so the empty months after an
    early outlier date are not mistaken for growth. Trend and seasonality are regularized toward a flat line in
    proportion to the estimated noise variance.
    """
    months = np.arange(min(history, default=-1), 0)
    units = np.array([max(history.get(month, 0), 0) for month in months], dtype=float)
    if not units.any():
        return [0.0] * horizon
    recency = CURVE_DECAY_FACTOR**-months
    scale = np.average(units, weights=units)
    ramp_up = np.minimum(units.cumsum() / scale, 1) ** 2
    weights = recency * ramp_up
    demand = units / scale
    month_of_year = months % 12
    center = np.average(months, weights=weights)
    trend_terms = np.column_stack([np.ones(len(months)), (months - center) / 12])

    seasonality = np.ones(12)
    noise_var = _USUAL_NOISE**2
    residual_dof = max(ramp_up.sum() - len(seasonality) - 1, 0)
    for _ in range(_FITTING_STEPS):
        design = trend_terms * seasonality[month_of_year, None]
        trend_penalty = np.diag([0, noise_var / _USUAL_GROWTH**2])
        level, growth = np.linalg.solve(
            design.T * weights @ design + trend_penalty, design.T * weights @ demand
        )
        trend, seasonal_penalty = (
            trend_terms @ [level, growth],
            noise_var / _USUAL_SWING**2,
        )
        observed, expected = (
            np.bincount(month_of_year, weights * trend * series, 12)
            for series in (demand, trend)
        )
        seasonality = (observed + seasonal_penalty) / (expected + seasonal_penalty)
        noise_var = (
            weights @ (demand - trend * seasonality[month_of_year]) ** 2
            + _USUAL_NOISE**2
        ) / (residual_dof + 1)
    months_ahead = np.arange(horizon)
    return (
        scale
        * (level + growth * (months_ahead - center) / 12).clip(0)
        * seasonality[months_ahead % 12].clip(0)
    ).tolist()
