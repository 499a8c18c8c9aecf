"""The anchor date, trailing windows, and the star that every mart reads."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import region_group, store_age
from storelens.schemas import WINDOW_DAYS, WINDOW_MONTHS


@dataclass(frozen=True)
class Anchor:
    """The latest loaded day and the first days of the trailing windows that end there."""

    anchor: dt.date
    window_90_start: dt.date
    window_year_start: dt.date


def window_starts(anchor: dt.date, days: int = WINDOW_DAYS, months: int = WINDOW_MONTHS) -> Anchor:
    """Window starts for an anchor: `days` back (inclusive, so days + 1 dates) and
    `months` calendar months back, with 29 February becoming 28 February."""
    year_start = add_months(anchor, -months)
    return Anchor(anchor, anchor - dt.timedelta(days=days), year_start)


def add_months(d: dt.date, months: int) -> dt.date:
    """The same day so many months later, or that month's last day if it is shorter."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = [31, 29 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 28,
            31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return dt.date(year, month, min(d.day, last))


def anchor_of(fact: DataFrame, date_col: str = "date_id") -> Anchor:
    """The anchor is the latest day in the loaded fact: not today, not per region and
    not raw sales, so dates outside the calendar cannot move it.

    One global aggregate; only the single date reaches the driver, and the windows
    then filter on a literal date that Parquet scans can push down.
    """
    latest = fact.agg(F.max(date_col)).first()[0]
    if latest is None:
        raise ValueError("the fact is empty: no anchor date")
    return window_starts(latest)


def anchor_frame(spark: SparkSession, anchor: Anchor) -> DataFrame:
    """The anchor and the window starts as a one-row table."""
    return spark.createDataFrame(
        [(anchor.anchor, anchor.window_90_start, anchor.window_year_start)],
        "anchor date, window_90_start date, window_year_start date")


def trailing_window(fact: DataFrame, start: dt.date, date_col: str = "date_id") -> DataFrame:
    """Fact rows dated on or after `start` (inclusive).

    On a stored fact partitioned by `month_start` the same bound is also applied to
    the partition column, so whole months before the window are never listed.
    """
    window = fact.filter(F.col(date_col) >= F.lit(start))
    if "month_start" in fact.columns:
        window = window.filter(F.col("month_start") >= F.lit(start.replace(day=1)))
    return window


def store_ages(dim_stores: DataFrame, anchor: Anchor) -> DataFrame:
    """Each store's age class at the anchor: 'new' when it opened on or after the start
    of the one-year window (stores opening after the anchor included), else 'old'."""
    return dim_stores.select("store_id", "opening_date",
                             store_age("opening_date", anchor.window_year_start).alias("store_age"))


def region_groups(dim_regions: DataFrame) -> DataFrame:
    """Income class of each region of the dimension."""
    return dim_regions.select("region", "avg_income", region_group("avg_income").alias("region_group"))


def sales_star(fact: DataFrame, dim_stores: DataFrame, dim_regions: DataFrame) -> DataFrame:
    """Fact rows with their store's city and opening date and their region's name,
    population and income.

    The fact streams through; each dimension join is sized by Spark (broadcast when
    the dimension is small enough, a shuffle join otherwise, with adaptive skew
    handling for hot stores).
    """
    stores = dim_stores.select("store_id", "city", "opening_date", "region_id")
    regions = dim_regions.select("region_id", "region", "population", "avg_income")
    return (fact.join(stores, "store_id").join(regions, "region_id")
            .select("store_id", "date_id", "revenue", "transactions", "city", "opening_date",
                    "region", "population", "avg_income"))
