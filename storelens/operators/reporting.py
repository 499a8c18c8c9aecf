"""Datasets behind the management dashboard and the store-level follow-ups.

Top-k lists use a sort with a limit, which Spark runs as a per-task top k merged
on one task (k rows per task), never a full global sort. Peer comparisons are
grouped aggregates joined back, never a window that holds a whole peer group in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import (average_check, month_start, months_between_starts, ratio_or_null, region_group,
                                         store_age)
from storelens.operators.marts import mean_money
from storelens.schemas import Z_95


def kpi_totals(fact_window: DataFrame) -> DataFrame:
    """Chain-wide revenue and transactions over the given fact rows."""
    return fact_window.agg(F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
                           F.sum("transactions").cast("bigint").alias("total_transactions"))


def top_k(df: DataFrame, value: str, k: int, descending: bool, tie: str = "region") -> DataFrame:
    """The k rows with the largest (or smallest) value, ranked 1..k, ties by `tie` ascending."""
    order = [F.col(value).desc() if descending else F.col(value).asc(), F.col(tie).asc()]
    best = df.filter(F.col(value).isNotNull()).orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def aov_extremes(ci_mart: DataFrame, k: int = 10) -> DataFrame:
    """Highest and lowest k regions by average check, with their intervals."""
    cols = ["side", "rank", "region", "avg_check", "ci_lower", "ci_upper"]
    high = top_k(ci_mart, "avg_check", k, True).withColumn("side", F.lit("highest"))
    low = top_k(ci_mart, "avg_check", k, False).withColumn("side", F.lit("lowest"))
    return high.select(*cols).unionByName(low.select(*cols))


def traffic_vs_check(decomposition: DataFrame) -> DataFrame:
    """Per region: transactions, average check and revenue."""
    return decomposition.select("region", "region_group", "total_transactions", "avg_check", "total_revenue")


def cohort_curves(star_year: DataFrame) -> DataFrame:
    """Mean store-day revenue by income group, opening-month cohort and sales month,
    taken directly over store-days (not a mean of regional means)."""
    return (star_year.groupBy(region_group("avg_income").alias("region_group"),
                              month_start("opening_date").alias("cohort_month"),
                              month_start("date_id").alias("sales_month"))
            .agg(mean_money("revenue").alias("avg_revenue"), F.count(F.lit(1)).alias("n_rows")))


def cohort_growth(cohorts: DataFrame) -> DataFrame:
    """Month-over-month growth of each region and cohort's mean revenue.

    The previous calendar month is found by an equi-join on (region, cohort, month - 1),
    so a missing month gives a null growth rather than a jump over the gap. Sales before
    the opening month don't count, so that month has no growth.
    """
    current = cohorts.filter(F.col("cohort_month").isNotNull() & (F.col("sales_month") >= F.col("cohort_month")))
    previous = current.select("region", "cohort_month",
                              F.add_months("sales_month", 1).alias("sales_month"),
                              F.col("avg_revenue").alias("_prev"))
    joined = current.join(previous, ["region", "cohort_month", "sales_month"], "left")
    return joined.select(
        "region", "cohort_month", "sales_month",
        months_between_starts("sales_month", "cohort_month").alias("months_since_opening"),
        "avg_revenue",
        F.when(F.col("_prev") != 0, F.col("avg_revenue") / F.col("_prev") - 1).alias("growth"))


def underperforming_stores(star_window: DataFrame, ci_mart: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores whose mean daily average check lies below their region's ci_lower.

    `stores` has the region of each store_id. Stores take their region's bound first, so
    store-days meet it by store_id, the key by which the days below it are then counted;
    no shuffle gathers the days of a whole region.
    """
    bounds = stores.join(ci_mart, "region").select("store_id", F.col("ci_lower").alias("region_ci_lower"))
    days = star_window.select("store_id", "region", average_check().alias("aov")).join(bounds, "store_id")
    stores = days.groupBy("store_id", "region", "region_ci_lower").agg(
        F.avg("aov").alias("store_avg_check"),
        F.count("aov").alias("days_with_aov"),
        F.count_if(F.col("aov") < F.col("region_ci_lower")).alias("days_below"))
    return (stores.filter((F.col("days_with_aov") > 0) & (F.col("store_avg_check") < F.col("region_ci_lower")))
            .select("store_id", "region", "store_avg_check", "region_ci_lower", "days_with_aov", "days_below",
                    (F.col("days_below") / F.col("days_with_aov")).alias("share_below")))


def underperforming_store_audit(star_window: DataFrame, ci_mart: DataFrame, stores: DataFrame) -> DataFrame:
    """Underperforming stores of Rich regions, set against their region's traffic and check.

    The findings call for an individual audit of the stores of high-income regions
    whose check lies below the region's interval; for each such store this shows
    whether its daily traffic is also low (a footfall problem) or only its check
    (an assortment or pricing problem). `stores` has the region of each store_id; store-days
    meet their region's interval by store_id. The region's traffic is summed from the
    per-store transaction sums, so its final shuffle carries one partial row per
    region and task; both branches read the same fact scan and deduplicating shuffle.
    """
    rich = star_window.filter(region_group("avg_income") == F.lit("Rich"))
    bounds = stores.join(ci_mart, "region").select("store_id", F.col("avg_check").alias("region_avg_check"),
                                                   F.col("ci_lower").alias("region_ci_lower"))
    days = rich.select("store_id", "region", "transactions", average_check().alias("aov")).join(bounds, "store_id")
    stores = days.groupBy("store_id", "region", "region_avg_check", "region_ci_lower").agg(
        F.avg("aov").alias("store_avg_check"),
        F.count("aov").alias("days_with_aov"),
        F.count_if(F.col("aov") < F.col("region_ci_lower")).alias("days_below"),
        F.sum("transactions").alias("_tx"),
        F.count("transactions").alias("_tx_days"))
    traffic = stores.groupBy("region").agg(
        ratio_or_null(F.sum("_tx"), F.sum("_tx_days")).alias("region_avg_transactions"))
    listed = stores.filter((F.col("days_with_aov") > 0) & (F.col("store_avg_check") < F.col("region_ci_lower")))
    store_traffic = ratio_or_null("_tx", "_tx_days")
    return (listed.join(traffic, "region")
            .select("store_id", "region",
                    "store_avg_check", "region_avg_check", "region_ci_lower",
                    ratio_or_null("store_avg_check", "region_avg_check").alias("check_ratio"),
                    store_traffic.alias("store_avg_transactions"), "region_avg_transactions",
                    ratio_or_null(store_traffic, "region_avg_transactions").alias("traffic_ratio"),
                    (store_traffic < F.col("region_avg_transactions")).alias("low_traffic"),
                    "days_with_aov", "days_below",
                    (F.col("days_below") / F.col("days_with_aov")).alias("share_below")))


def new_store_months(star_all: DataFrame, year_start, group: Column | None = None) -> DataFrame:
    """Mean daily revenue of each new store by month since opening, with its income group or
    another `group` by avg_income."""
    group = region_group("avg_income") if group is None else group
    new = star_all.filter((store_age("opening_date", year_start) == "new") & F.col("opening_date").isNotNull())
    months = new.select("store_id", "revenue", "avg_income",
                        month_start("date_id").alias("sales_month"),
                        months_between_starts("date_id", "opening_date").alias("age_months"))
    return (months.filter(F.col("age_months") >= 0)
            .groupBy("store_id", "sales_month", "age_months", group.alias("region_group"))
            .agg(mean_money("revenue").alias("store_avg_revenue")))


def cohort_benchmark(star_all: DataFrame, year_start) -> DataFrame:
    """Each new store's mean daily revenue by month since opening, against the mean of
    all new stores of the same income group and age."""
    store_months = new_store_months(star_all, year_start)
    peers = store_months.groupBy("region_group", "age_months").agg(
        F.avg("store_avg_revenue").alias("peer_avg_revenue"),
        F.count(F.lit(1)).alias("peer_count"))
    joined = store_months.join(peers, ["region_group", "age_months"])
    return joined.select(
        "store_id", "sales_month", "region_group", "age_months", "store_avg_revenue", "peer_avg_revenue",
        "peer_count",
        F.when(F.col("peer_avg_revenue") != 0, F.col("store_avg_revenue") / F.col("peer_avg_revenue")).alias("ratio"))


def store_lifecycle(star_all: DataFrame, year_start, group: Column | None = None) -> DataFrame:
    """Monthly growth of new stores for each income group, or another `group` by avg_income,
    relative to established ones.

    A new store's mean daily revenue is set against that of the group's old stores in the same
    calendar month, which takes out season and trend. The logarithm of that ratio is regressed on
    months since opening, with an intercept for every store: only how a store changes counts, not
    its level. Store-months where either revenue is 0 or no old store sold are left out.
    """
    group = region_group("avg_income") if group is None else group
    old = star_all.filter(store_age("opening_date", year_start) == "old")
    base = old.groupBy(group.alias("region_group"), month_start("date_id").alias("sales_month")).agg(
        mean_money("revenue").alias("base"))
    months = new_store_months(star_all, year_start, group).join(base, ["region_group", "sales_month"])
    months = months.filter((F.col("store_avg_revenue") > 0) & (F.col("base") > 0)).select(
        "region_group", "store_id", F.col("age_months").cast("double").alias("x"),
        F.log(F.col("store_avg_revenue") / F.col("base")).alias("y"))
    n = F.count(F.lit(1))
    stores = months.groupBy("region_group", "store_id").agg(
        n.alias("n"), (n * F.var_pop("x")).alias("xx"), (n * F.covar_pop("x", "y")).alias("xy"), (n * F.var_pop("y")).alias("yy"))
    groups = stores.groupBy("region_group").agg(
        n.alias("n_stores"), F.sum("n").alias("n_store_months"), *(F.sum(c).alias(c) for c in ("xx", "xy", "yy")))
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx"))
    freedom = F.col("n_store_months") - F.col("n_stores") - 1
    residual = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return groups.select(
        "region_group", "n_stores", "n_store_months", slope.alias("slope"),
        F.when(slope.isNotNull() & (freedom > 0), F.sqrt(residual / freedom / F.col("xx"))).alias("std_err"),
        (F.exp(slope) - 1).alias("monthly_growth"))


def region_yoy_growth(region_month: DataFrame) -> DataFrame:
    """Revenue and transaction growth of each region-month over the same month a year
    earlier, from the region-month mart; null when that month has no row or a zero
    total. The earlier month is found by an equi-join on (region, year - 1, month)."""
    before = region_month.select("region", (F.col("year") + 1).alias("year"), "month",
                                 F.col("total_revenue").alias("_rev"), F.col("total_transactions").alias("_tx"))
    joined = region_month.join(before, ["region", "year", "month"], "left")
    return joined.select(
        "region", "year", "month", "total_revenue", "total_transactions",
        F.when(F.col("_rev") != 0, F.col("total_revenue").cast("double") / F.col("_rev").cast("double") - 1)
        .alias("revenue_growth"),
        F.when(F.col("_tx") != 0, F.col("total_transactions") / F.col("_tx") - 1).alias("transactions_growth"))


def region_revenue_per_capita(decomposition: DataFrame, dim_regions: DataFrame) -> DataFrame:
    """Revenue and traffic per head of each region's population, and revenue per head as a
    share of its average income, so that regions of different size and wealth compare."""
    per_head = ratio_or_null("total_revenue", "population")
    return (decomposition.select("region", "total_revenue", "total_transactions")
            .join(dim_regions.select("region", "population", "avg_income"), "region")
            .select("region", "population", "avg_income",
                    per_head.alias("revenue_per_capita"),
                    ratio_or_null("total_transactions", "population").alias("transactions_per_capita"),
                    ratio_or_null(per_head, "avg_income").alias("income_share")))


def like_for_like_growth(fact: DataFrame, stores: DataFrame, now: tuple[dt.date, dt.date],
                         before: tuple[dt.date, dt.date]) -> DataFrame:
    """Growth of mean daily store revenue per region between two periods (bounds inclusive).

    Only stores that sold in both periods and weren't opened after the first day of the earlier
    one count, each once. `stores` has the region and opening_date of each store_id. The interval
    is that of the mean change over stores; a single store has none.
    """
    in_now, in_before = (F.col("date_id").between(F.lit(first), F.lit(last)) for first, last in (now, before))
    means = fact.filter(in_now | in_before).groupBy("store_id").agg(
        mean_money(F.when(in_now, F.col("revenue"))).alias("now"),
        mean_money(F.when(in_before, F.col("revenue"))).alias("before"))
    old_enough = F.col("opening_date").isNull() | (F.col("opening_date") <= F.lit(before[0]))
    change = F.col("now") - F.col("before")
    regions = (means.filter(change.isNotNull()).join(stores.filter(old_enough), "store_id")
               .groupBy("region").agg(F.count(F.lit(1)).alias("stores_count"), F.avg("now").alias("avg_now"),
                                      F.avg("before").alias("avg_before"), F.avg(change).alias("avg_change"),
                                      F.stddev_samp(change).alias("_sd")))
    std_error = F.col("_sd") / F.sqrt(F.col("stores_count").cast("double"))
    return regions.select(
        "region", "stores_count", "avg_now", "avg_before",
        (ratio_or_null("avg_now", "avg_before") - 1).alias("growth"), "avg_change", std_error.alias("std_error"),
        (F.col("avg_change") - Z_95 * std_error).alias("ci_lower"),
        (F.col("avg_change") + Z_95 * std_error).alias("ci_upper"))


def month_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Region-months whose totals differ between two states of the region-month mart, or that
    only one of them holds."""
    keys = ["region", "year", "month"]
    names = {"total_revenue": "revenue", "total_transactions": "transactions", "stores_count": "stores"}
    old, new = (mart.select(*keys, *(F.col(c).alias(f"{name}_{side}") for c, name in names.items()))
                for mart, side in ((before, "before"), (after, "after")))
    same = [F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in names.values()]
    change = F.coalesce("revenue_after", F.lit(0)) - F.coalesce("revenue_before", F.lit(0))
    return (old.join(new, keys, "full").filter(~(same[0] & same[1] & same[2]))
            .select(*keys, "revenue_before", "revenue_after", change.cast("decimal(18,2)").alias("revenue_change"),
                    "transactions_before", "transactions_after", "stores_before", "stores_after"))
