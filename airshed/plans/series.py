"""Monthly series of stations and provinces: level shifts, and trend, season and remainder.

Spark builds the series; numpy works on one series at a time, which holds one
number per month of the record.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHIFTS = "station_code string, shift_month date, ratio_before double, ratio_after double"
COMPONENTS = "province_id bigint, month date, value double, is_filled boolean, trend double, season double, remainder double"
PERIOD = 12
#: Costs closer than this are equal.
ROUNDING = 1e-9


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


# Level shifts


def station_ratios(placed: DataFrame) -> DataFrame:
    """How each station's month compares with the rest of its region: station_code, month, x (a logarithm).

    A month is first taken relative to the station's own mean, so stations on busy roads count like others.
    """
    known = placed.where("region_id IS NOT NULL AND station_code IS NOT NULL AND value IS NOT NULL")
    monthly = known.groupBy("region_id", "station_code", month_start("date").alias("month")).agg(F.avg("value").alias("mean"))
    # Windows rather than joins with totals, which would derive all readings again.
    usual = monthly.withColumn("_usual", F.avg("mean").over(Window.partitionBy("station_code"))).where("_usual > 0 AND month IS NOT NULL")
    relative = usual.select("region_id", "station_code", "month", (F.col("mean") / F.col("_usual")).alias("r"))
    region = Window.partitionBy("region_id", "month")
    sums = relative.withColumns({"_sum": F.sum("r").over(region), "_n": F.count("r").over(region)})
    others = (F.col("_sum") - F.col("r")) / F.nullif(F.col("_n") - 1, F.lit(0))
    ratio = F.when((F.col("r") > 0) & (others > 0), F.ln(F.col("r") / others))
    return sums.select("station_code", "month", ratio.alias("x")).where(F.col("x").isNotNull())


def best_cuts(x: np.ndarray, shortest: int, penalty: float) -> tuple[int, ...]:
    """Where to cut ``x`` so that squared deviations from the stretches' means plus ``penalty`` per cut are smallest.

    Dynamic programming over the last stretch. Among equal costs the fewest cuts win, then the earliest.
    """
    n = len(x)
    sums, squares = np.r_[0.0, np.cumsum(x - x.mean())], np.r_[0.0, np.cumsum((x - x.mean()) ** 2)]
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -penalty
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = cost[starts] + np.maximum(spread, 0.0) + penalty
        cost[end] = totals.min()
        equal = starts[totals <= cost[end] + ROUNDING]
        cuts[end] = min((cuts[s] + ((int(s),) if s else ()) for s in equal), key=lambda c: (len(c), c))
    return cuts[n]


def level_shifts(ratios: DataFrame, shortest: int = 6, weight: float = 4.0) -> DataFrame:
    """The months in which a station's level against its region jumps, with the ratio before and after."""

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        x = series["x"].to_numpy()
        noise = (np.diff(x) ** 2).mean() / 2 if len(x) > 1 else 0.0
        cuts = best_cuts(x, shortest, weight * noise * np.log(len(x))) if len(x) >= 2 * shortest else ()
        edges = [0, *cuts, len(x)]
        levels = [float(np.exp(x[a:b].mean())) for a, b in zip(edges, edges[1:])]
        rows = [(series["station_code"].iloc[0], series["month"].iloc[cut], levels[i], levels[i + 1]) for i, cut in enumerate(cuts)]
        return pd.DataFrame(rows, columns=["station_code", "shift_month", "ratio_before", "ratio_after"])

    return ratios.groupBy("station_code").applyInPandas(shifts, SHIFTS)


# Trend and season


def smoother(n: int, span: int, at: np.ndarray) -> np.ndarray:
    """The matrix that maps ``n`` values at 0, 1, ... to their local linear fits at the places ``at``."""
    places = np.arange(n)
    apart = np.abs(places[None, :] - at[:, None])
    near = min(span, n)
    width = np.partition(apart, near - 1, axis=1)[:, near - 1 : near] * max(1.0, span / n)
    share = apart / np.where(width > 0, width, 1.0)
    weights = np.where(share < 1, (1 - np.minimum(share, 1) ** 3) ** 3, 0.0)
    weights /= weights.sum(axis=1, keepdims=True)
    centre = weights @ places
    off = places[None, :] - centre[:, None]
    spread = (weights * off**2).sum(axis=1)
    slope = np.divide(at - centre, spread, out=np.zeros(len(at)), where=spread > ROUNDING)
    return weights * (1 + slope[:, None] * off)


def decompose(y: np.ndarray, season_span: int = 13, trend_span: int = 21, low_pass_span: int = 13, passes: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of a monthly series, by seasonal-trend decomposition with local regression."""
    n = len(y)
    trend = np.zeros(n)
    to_trend, to_low = (smoother(n, span, np.arange(n)) for span in (trend_span, low_pass_span))
    season = trend
    for _ in range(passes):
        cycle = np.empty(n + 2 * PERIOD)
        for month in range(PERIOD):
            own = (y - trend)[month::PERIOD]
            # Each calendar month is also fitted one year before its first and after its last value.
            cycle[month::PERIOD] = smoother(len(own), season_span, np.arange(-1, len(own) + 1)) @ own
        low = cycle
        for length in (PERIOD, PERIOD, 3):
            low = np.convolve(low, np.full(length, 1 / length), "valid")
        season = cycle[PERIOD:-PERIOD] - to_low @ low
        trend = to_trend @ (y - season)
    return trend, season


def seasonal_components(monthly: DataFrame, shortest: int = 24) -> DataFrame:
    """Each province's monthly means as trend plus season plus remainder.

    ``monthly`` has province_id, year, month and avg_value. Months without a value
    between others are filled on a straight line. Series of fewer than
    ``shortest`` months are left out.
    """
    known = monthly.where(F.col("province_id").isNotNull() & F.col("avg_value").isNotNull())

    def components(series: pd.DataFrame) -> pd.DataFrame:
        number = (series["year"] * 12 + series["month"] - 1).to_numpy()
        order = np.argsort(number)
        months = np.arange(number.min(), number.max() + 1)
        value = np.interp(months, number[order], series["avg_value"].to_numpy()[order])
        if len(months) < shortest:
            months, value = months[:0], value[:0]
        trend, season = decompose(value) if len(value) else (value, value)
        return pd.DataFrame({
            "province_id": series["province_id"].iloc[0], "month": pd.Series([dt.date(m // 12, m % 12 + 1, 1) for m in months.tolist()], dtype=object), "value": value,
            "is_filled": ~np.isin(months, number), "trend": trend, "season": season, "remainder": value - trend - season,
        })

    return known.select("province_id", "year", "month", "avg_value").groupBy("province_id").applyInPandas(components, COMPONENTS)
