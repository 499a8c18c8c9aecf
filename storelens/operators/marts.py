"""The reporting marts and the inputs of the statistical models.

Each mart is one grouped aggregation over the star with partial (map-side)
aggregation, so the shuffle carries one partial row per group and task no matter
how skewed the regions are. Money is summed as exact decimals; ratios and means
are doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import average_check, month_start, ratio_or_null, region_group, store_age
from storelens.schemas import Z_95


def mean_money(c: str) -> F.Column:
    """Mean of a decimal column as a double: exact decimal sum over the count."""
    return F.sum(c).cast("double") / F.count(c).cast("double")


def sales_region_month(star: DataFrame) -> DataFrame:
    """All history by region, year and month: revenue, transactions and selling stores."""
    return (star.groupBy("region", F.year("date_id").cast("int").alias("year"),
                         F.month("date_id").cast("int").alias("month"))
            .agg(F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
                 F.sum("transactions").cast("bigint").alias("total_transactions"),
                 F.count_distinct("store_id").cast("int").alias("stores_count")))


def approx_sales_region_month(star: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Region-month totals with an approximate (HyperLogLog++) count of selling stores.

    Exact totals; the store count needs no shuffle by store, so it suits facts too
    large for exact distinct counts. Small counts are exact in practice.
    """
    return (star.groupBy("region", F.year("date_id").cast("int").alias("year"),
                         F.month("date_id").cast("int").alias("month"))
            .agg(F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
                 F.sum("transactions").cast("bigint").alias("total_transactions"),
                 F.approx_count_distinct("store_id", relative_sd).cast("bigint").alias("stores_count_approx")))


def avg_check_ci(star_window: DataFrame, z: float = Z_95) -> DataFrame:
    """Mean store-day average check per region with a normal interval.

    std_error is the sample sd of the non-null checks over the square root of all
    the region's rows, zero-transaction days included.
    """
    aov = average_check()
    stats = star_window.groupBy("region").agg(
        F.avg(aov).alias("avg_check"),
        F.stddev_samp(aov).alias("_sd"),
        F.count(F.lit(1)).alias("_n"))
    se = F.col("_sd") / F.sqrt(F.col("_n").cast("double"))
    return stats.select(
        "region", "avg_check", se.alias("std_error"),
        (F.col("avg_check") - F.lit(z) * se).alias("ci_lower"),
        (F.col("avg_check") + F.lit(z) * se).alias("ci_upper"))


def cohort_revenue(star_year: DataFrame) -> DataFrame:
    """Mean store-day revenue by region, income group, opening month and sales month."""
    return (star_year.groupBy("region", region_group("avg_income").alias("region_group"),
                              month_start("opening_date").alias("cohort_month"),
                              month_start("date_id").alias("sales_month"))
            .agg(mean_money("revenue").alias("avg_revenue")))


def revenue_decomposition(star_window: DataFrame) -> DataFrame:
    """Revenue = traffic x average check per region: totals and their ratio."""
    totals = star_window.groupBy("region", region_group("avg_income").alias("region_group")).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("transactions").cast("bigint").alias("total_transactions"))
    return totals.select("region", "region_group", F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
                         "total_transactions",
                         ratio_or_null("total_revenue", "total_transactions").alias("avg_check"))


def aov_by_store_age(star_window: DataFrame, year_start) -> DataFrame:
    """Mean store-day average check per region and store age, with income and population."""
    return (star_window.groupBy("region", store_age("opening_date", year_start).alias("store_age"),
                                "avg_income", "population")
            .agg(F.avg(average_check()).alias("avg_check"))
            .select("region", "store_age", "avg_check", "avg_income", "population"))


def revenue_observations(star_window: DataFrame, year_start, *more: str) -> DataFrame:
    """One row per store-day: revenue, regional income, store age, region and `more` columns."""
    return star_window.select("revenue", "avg_income", store_age("opening_date", year_start).alias("store_age"),
                              "region", *more)


def aov_observations(star_window: DataFrame) -> DataFrame:
    """One row per store-day: region and average check (null without transactions)."""
    return star_window.select("region", average_check().alias("aov"))


def weekday_profile(star_window: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean daily revenue, transactions and check per region and ISO weekday.

    The weekday comes from the calendar dimension (Monday 1 to Sunday 7), joined on
    the fixed-size calendar; store-days are averaged directly, and the check of a
    weekday is its revenue over its transactions (null without transactions).
    """
    days = star_window.join(F.broadcast(dim_date.select("date_id", "weekday")), "date_id")
    return (days.groupBy("region", "weekday")
            .agg(mean_money("revenue").alias("avg_revenue"),
                 F.avg("transactions").alias("avg_transactions"),
                 F.sum("revenue").alias("_rev"), F.sum("transactions").alias("_tx"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("region", "weekday", "avg_revenue", "avg_transactions",
                    ratio_or_null("_rev", "_tx").alias("avg_check"), "n_rows"))
