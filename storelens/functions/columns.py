"""Column expressions shared by the cleaning, marts and analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.schemas import DEPRESSED_INCOME, RICH_INCOME


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing space characters only; tabs and other white space stay."""
    return F.trim(col(c))


def round_money(c: str | Column, precision: int, scale: int = 2) -> Column:
    """Round half away from zero to `scale` places and cast to decimal(precision, scale)."""
    return F.round(col(c), scale).cast(f"decimal({precision},{scale})")


def average_check(revenue: str | Column = "revenue", transactions: str | Column = "transactions") -> Column:
    """Revenue per transaction as a double; null when there are no transactions."""
    tx = col(transactions)
    return F.when(tx != 0, col(revenue).cast("double") / tx.cast("double"))


def ratio_or_null(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as doubles, null when the denominator is 0 or null."""
    den = col(denominator)
    return F.when(den != 0, col(numerator).cast("double") / den.cast("double"))


def region_group(avg_income: str | Column = "avg_income",
                 rich: object = RICH_INCOME, depressed: object = DEPRESSED_INCOME) -> Column:
    """Income class with inclusive bounds: >= rich is Rich, <= depressed is Depressed."""
    income = col(avg_income)
    return (F.when(income >= F.lit(rich), F.lit("Rich"))
            .when(income <= F.lit(depressed), F.lit("Depressed"))
            .otherwise(F.lit("Moderate")))


def store_age(opening_date: str | Column, year_start: object) -> Column:
    """'new' when the store opened on or after the start of the one-year window, else 'old'.

    A null opening date compares as unknown and falls to 'old'.
    """
    return F.when(col(opening_date) >= F.lit(year_start), F.lit("new")).otherwise(F.lit("old"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(d), "month")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from the month of `earlier` to the month of `later`."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(col(d)) + 1).cast("int")


def exceeds_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """True when a non-null value needs more integer digits or decimal places than declared."""
    value, wide = col(c), col(c).try_cast("decimal(38,18)")
    too_many_places = wide != F.round(wide, scale)
    too_large = wide.isNull() | (F.abs(wide) >= F.lit(10 ** (precision - scale)).cast("decimal(38,0)"))
    return value.isNotNull() & (too_large | too_many_places)


def longer_than(c: str | Column, limit: int) -> Column:
    """True when a non-null text has more than `limit` code points."""
    return col(c).isNotNull() & (F.char_length(col(c)) > limit)
