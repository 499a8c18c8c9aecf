"""Income segments of regions, found from the incomes themselves, and the growth of new stores in each."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.reporting import store_lifecycle


def three_segments(counts: list[tuple[Decimal, int]]) -> list[Decimal]:
    """The lowest income of each segment, for (income, regions) in the order of incomes.

    The three segments have the least sum of squared distances from their means. On ties the
    lowest segment has the fewest regions, then the middle one. Fewer than three incomes are a
    segment each. The best end of the middle segment never moves down as the lowest one grows, so
    halving the range of the first end again and again leaves few second ends to try for each.
    """
    incomes, n = [income for income, _ in counts], len(counts)
    if n <= 3:
        return incomes
    regions = [0, *accumulate(k for _, k in counts)]
    sums = [0, *accumulate(int(income * 100) * k for income, k in counts)]

    def explained(a: int, b: int) -> Fraction:
        """What the mean of the incomes a to b - 1 takes off their sum of squares."""
        return Fraction((sums[b] - sums[a]) ** 2, regions[b] - regions[a])

    best, ranges = None, [(1, n - 2, 2, n - 1)]  # first and last value of either end
    while ranges:
        low, high, second_low, second_high = ranges.pop()
        if low > high:
            continue
        first = (low + high) // 2
        value, minus_second = max((explained(first, second) + explained(second, n), -second)
                                  for second in range(max(second_low, first + 1), second_high + 1))
        found = (value + explained(0, first), -first, minus_second)
        best = found if best is None else max(best, found)
        ranges += [(low, first - 1, second_low, -minus_second), (first + 1, high, -minus_second, second_high)]
    return [incomes[0], incomes[-best[1]], incomes[-best[2]]]


def income_segment_growth(dim_regions: DataFrame, star_new_stores: DataFrame, year_start: dt.date) -> DataFrame:
    """Regions and monthly growth of new stores for each income segment, the lowest income first.

    The driver gets one row for each distinct income of a region."""
    counts = dim_regions.filter("avg_income is not null").groupBy("avg_income").count().orderBy("avg_income").collect()
    lowest = three_segments([(r["avg_income"], r["count"]) for r in counts])
    segment = F.lit(1)
    for number, income in enumerate(lowest[1:], start=2):
        segment = F.when(F.col("avg_income") >= F.lit(income), number).otherwise(segment)
    growth = store_lifecycle(star_new_stores, year_start, segment).withColumnRenamed("region_group", "segment")
    regions = dim_regions.filter("avg_income is not null").groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("regions_count"), F.min("avg_income").alias("income_min"), F.max("avg_income").alias("income_max"))
    return regions.join(growth, "segment", "left").fillna(0, ["n_stores", "n_store_months"])
