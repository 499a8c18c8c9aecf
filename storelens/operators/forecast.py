"""Forecast of daily revenue for the days after the latest loaded one.

A store's level is what it took in the last four weeks, set against what these days are worth. A
day's worth is the chain's usual revenue on that weekday times the season: how the chain did
around the same date of earlier years, compared with the four weeks before. Only levels are learnt
store by store, since four days of each weekday say little about a single store.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.star import add_months

LEVEL_DAYS = 28  # that a store's level is taken from
WEEKDAY_DAYS = 364  # that the chain's weekdays are compared over
SEASON_YEARS = 3  # before the current one


def day_factors(means: pd.Series, anchor: dt.date, ahead: int) -> list[float]:
    """Worth of the LEVEL_DAYS days up to the anchor and of the `ahead` days after it.

    `means` has the chain's mean store revenue by date. Years that don't cover the whole span are
    left out of the season; without any, and for dates on which nobody sold, it is 1."""
    past = means[means.index > anchor - dt.timedelta(days=WEEKDAY_DAYS)]
    weekdays = past.groupby([d.weekday() for d in past.index]).mean()
    weekdays = (weekdays / weekdays.mean()).to_dict() if weekdays.mean() > 0 else dict.fromkeys(range(7), 1.0)
    span = [anchor + dt.timedelta(days=i) for i in range(1 - LEVEL_DAYS, ahead + 1)]
    seasons = []
    for years in range(1, SEASON_YEARS + 1):
        days = [add_months(day, -12 * years) for day in span]
        if days[0] < means.index[0]:
            break
        usual = pd.Series([means.get(d) / weekdays[d.weekday()] if d in means.index and weekdays.get(d.weekday(), 0) > 0 else None
                           for d in days], dtype=float)
        if usual[:LEVEL_DAYS].mean() > 0:
            seasons.append(usual / usual[:LEVEL_DAYS].mean())
    season = pd.concat(seasons, axis=1).mean(axis=1).fillna(1.0) if seasons else [1.0] * len(span)
    return [round(weekdays.get(day.weekday(), 0.0) * s, 6) for day, s in zip(span, season, strict=True)]


def store_revenue_forecast(fact: DataFrame, anchor: dt.date, ahead: int = 7) -> DataFrame:
    """Expected revenue of each store that sold in the last four weeks, for `ahead` days after the anchor.

    The driver gets one row for each day of the last years."""
    history = fact.filter(F.col("date_id") >= F.lit(add_months(anchor, -12 * SEASON_YEARS) - dt.timedelta(days=LEVEL_DAYS)))
    days = history.groupBy("date_id").agg((F.sum("revenue").cast("double") / F.count("revenue")).alias("mean")).orderBy("date_id").toPandas()
    factors = day_factors(pd.Series(days["mean"].to_numpy(), index=list(days["date_id"])), anchor, ahead)

    # Factors are decimals, whose sums don't depend on the order of the rows.
    worth = F.array(*(F.lit(f).cast("decimal(12,6)") for f in factors[:LEVEL_DAYS]))
    recent = fact.filter(F.col("date_id") > F.lit(anchor - dt.timedelta(days=LEVEL_DAYS)))
    position = F.lit(LEVEL_DAYS - 1) - F.date_diff(F.lit(anchor), "date_id")
    levels = recent.groupBy("store_id").agg(F.sum("revenue").cast("double").alias("revenue"), F.sum(worth[position]).cast("double").alias("worth"))
    level = F.when(F.col("worth") > 0, F.col("revenue") / F.col("worth")).otherwise(0.0)
    coming = F.array(*(F.struct(F.lit(anchor + dt.timedelta(days=i)).alias("date_id"), F.lit(f).alias("factor"))
                       for i, f in enumerate(factors[LEVEL_DAYS:], start=1)))
    return levels.select("store_id", level.alias("level"), F.explode(coming).alias("day")).select(
        "store_id", "day.date_id", (F.col("level") * F.col("day.factor")).alias("expected_revenue"))
