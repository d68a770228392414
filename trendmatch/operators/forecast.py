"""Forecasts of each term's interest.

Interest wanders, with single days far off, so the median of a series' last weeks forecasts its next
days better than its last value.  How many weeks to look back is decided on the
data: each choice forecasts the last four weeks of the history, and the one with the least error is taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.operators.interest import SERIES

HORIZON = 28
WINDOWS = (7, 14, 28, 56, 112, 10_000)  # days


def levels(scaled: DataFrame, start: dt.date, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Per series with rows before ``start``: its median over each window before ``start`` (``w0``, ``w1``, ...).

    A window without rows takes the next longer one's value.  A series has one row a day, so no group is large.
    """
    history = scaled.where(F.col("obs_date") < F.lit(start))

    def level(days: int) -> Column:
        return F.median(F.when(F.datediff(F.lit(start), "obs_date") <= days, F.col("relative_interest")))

    found = history.groupBy(*SERIES).agg(*[level(days).alias(f"_{i}") for i, days in enumerate(windows)])
    return found.select(*SERIES, *[F.coalesce(*[f"_{k}" for k in range(i, len(windows))]).alias(f"w{i}") for i in range(len(windows))])


def best_window(scaled: DataFrame, start: dt.date) -> str:
    """The column of ``levels`` that forecasts the four weeks before ``start`` best, from the rows before them."""
    since = start - dt.timedelta(days=HORIZON)
    recent = scaled.where((F.col("obs_date") >= F.lit(since)) & (F.col("obs_date") < F.lit(start)))
    names = [f"w{i}" for i in range(len(WINDOWS))]
    # rounded, so that the order in which errors are summed up can't change the choice
    errors = recent.join(levels(scaled, since), SERIES).agg(
        *[F.round(F.avg(F.abs(F.col(n) - F.col("relative_interest"))), 6).alias(n) for n in names]).first()
    return min(names, key=lambda n: (errors[n] is None, errors[n] or 0.0, n))


def backtest(scaled: DataFrame, last_day: dt.date) -> DataFrame:
    """Forecasts of the last four weeks up to ``last_day``, made from the rows before them, beside the actual values."""
    start = last_day - dt.timedelta(days=HORIZON - 1)
    forecast = levels(scaled, start).select(*SERIES, F.col(best_window(scaled, start)).alias("forecast"))
    return (scaled.where(F.col("obs_date") >= F.lit(start)).join(forecast, SERIES)
            .select(*SERIES, "obs_date", F.col("relative_interest").alias("actual"), "forecast"))


def coming_weeks(scaled: DataFrame, last_day: dt.date) -> DataFrame:
    """Forecasts of each series for the 28 days after ``last_day``, made from all rows."""
    start = last_day + dt.timedelta(days=1)
    days = F.sequence(F.lit(start), F.lit(last_day + dt.timedelta(days=HORIZON)))
    return levels(scaled, start).select(*SERIES, F.explode(days).alias("obs_date"), F.col(best_window(scaled, start)).alias("forecast"))
