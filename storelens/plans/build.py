"""Warehouse jobs: full build, restart, second-batch load and mart refreshes.

Order of a full build: staging and the audit of the raw inputs, which stops the build if a
clean key repeats with different values, then dimensions, fact and marts. All tables of a build
or a load take effect together at its end, so one that stops leaves the warehouse as it was, and
running it again gives what an uninterrupted run would have.

The second-batch load merges with type-1 upserts that never delete: regions keep their ids,
stores are overwritten or inserted, and the fact stores the changed rows alone.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import alerts, cleaning, loading, marts, quality, reporting, star
from storelens.operators.cleaning import DuplicateKeyError
from storelens.session import ensure_checkpoint_dir, keep, materialize
from storelens.sources.warehouse import FACT_PARTITION, MOST_SENT_ROWS, Warehouse, months_to_send

MART_NAMES = ["sales_region_month", "avg_check_ci_region_last90", "sales_cohort_region", "sales_region_last90"]


@dataclass
class MartInputs:
    """The star of the stored fact and its trailing windows at the fact's anchor."""

    anchor: star.Anchor
    star_all: DataFrame
    star_90: DataFrame
    star_year: DataFrame
    fact_90: DataFrame


def mart_inputs(wh: Warehouse) -> MartInputs:
    fact = wh.read("fact_sales")
    stores, regions = wh.read("dim_stores"), wh.read("dim_regions")
    anchor = star.anchor_of(wh.latest_month())
    fact_90 = star.trailing_window(fact, anchor.window_90_start)
    fact_year = star.trailing_window(fact, anchor.window_year_start)
    return MartInputs(anchor, star.sales_star(fact, stores, regions), star.sales_star(fact_90, stores, regions),
                      star.sales_star(fact_year, stores, regions), fact_90.select("store_id", "date_id", "revenue",
                                                                                   "transactions"))


def run_together(tasks: list) -> list:
    """Run independent Spark actions from a few threads, so that small jobs share the
    cluster's cores instead of queueing; the first error is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(4, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def refresh_marts(wh: Warehouse) -> MartInputs:
    """Recompute the four marts from the stored fact and dimensions (full refresh)."""
    with wh.together():
        refresh_sales_region_month(wh)
        return refresh_window_marts(wh)


def write_audit(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse,
                clean: dict[str, DataFrame] | None = None, sales_keys: dict[str, int] | None = None) -> DataFrame:
    """Store the audit report of the raw inputs and return it."""
    report = quality.audit_raw_inputs(spark, raw, clean, sales_keys)
    rows = report.collect()
    stored = spark.createDataFrame(rows, report.schema)
    wh.write("audit_raw_inputs", stored.coalesce(1), at_once=True)  # also if the build is rejected
    return stored


def audit_before_load(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse,
                      clean: dict[str, DataFrame] | None = None, sales_keys: dict[str, int] | None = None) -> DataFrame:
    """Write the audit report of the raw inputs and stop when a clean key repeats."""
    stored = write_audit(spark, raw, wh, clean, sales_keys)
    quality.assert_clean_keys(stored)
    return stored


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                    delivered: dict[str, DataFrame] | None = None) -> Warehouse:
    """Full build of every layer from the raw first-batch inputs into `root`.

    `delivered` are the same inputs with the types of their files: the audit then sees
    decimal places and sizes that a cast to the declared types changes. Raises
    DuplicateKeyError, with only the audit report stored, when a clean table would hold a
    key twice with different values; exact repeated rows are not an error.
    """
    ensure_checkpoint_dir(spark)
    wh = Warehouse(spark, root)
    with wh.together():
        sales, sales_keys = cleaning.clean_sales_counting_keys(raw["sales"], cleaning.by_day)
        layer = {"sales": sales, "regions": cleaning.clean_regions(raw["regions"]), "stores": cleaning.clean_stores(raw["stores"])}
        run_together([lambda t=t: wh.write("stg_" + t, layer[t]) for t in layer]
                     + [lambda: wh.write("dim_date", loading.load_dim_date(spark))])
        audit_before_load(spark, delivered or raw, wh, {t: wh.read("stg_" + t) for t in layer}, sales_keys.get)
        wh.write("dim_regions", loading.load_dim_regions(wh.read("stg_regions")))
        wh.write("dim_stores", loading.load_dim_stores(wh.read("stg_stores"), wh.read("dim_regions")))
        write_staged_fact(wh)
        refresh_marts(wh)
    return wh


def write_staged_fact(wh: Warehouse) -> None:
    """Replace the fact with the staged sales, whose keys the audit has found unique.

    They are stored by day, and stay so unless there are too many stores to send to every task."""
    stores = wh.read("dim_stores").select("store_id")
    few = stores.count() <= MOST_SENT_ROWS
    fact = loading.load_fact_sales(wh.read("stg_sales"), F.broadcast(stores) if few else stores, wh.read("dim_date"), unique=True)
    wh.write_fact(fact, by_day=few)


def restart_warehouse(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                      delivered: dict[str, DataFrame] | None = None) -> Warehouse:
    """Rerun the build over whatever an earlier run left in `root`.

    Every table is replaced in full from the raw inputs; the result equals one
    uninterrupted build, and running it again changes nothing.
    """
    return build_warehouse(spark, raw, root, delivered)


# Second batch -------------------------------------------------------------------

BATCH_KEYS = {"regions": ["region"], "stores": ["store_id"], "sales": ["store_id", "date"]}


def normalised_batch(raw_batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleaning rules of the first batch applied to a delivery (not deduplicated)."""
    return {"regions": cleaning.normalise_regions(raw_batch["regions"]),
            "stores": cleaning.normalise_stores(raw_batch["stores"]),
            "sales": cleaning.normalise_sales(raw_batch["sales"])}


def validate_batch(raw_batch: dict[str, DataFrame]) -> None:
    """Reject a delivery in which a cleaned key of any table repeats with different
    values, before anything is applied: one action over the three tables."""
    checks = []
    for table, df in normalised_batch(raw_batch).items():
        keys = BATCH_KEYS[table]
        grouped = df.groupBy(*keys).agg(cleaning.key_conflict([c for c in df.columns if c not in keys]).alias("c"))
        checks.append(grouped.agg(F.count_if("c").alias("n")).select(F.lit(table).alias("t"), "n"))
    bad = [(r["t"], r["n"]) for r in reduce(lambda a, b: a.unionByName(b), checks).collect() if r["n"]]
    if bad:
        detail = ", ".join(f"{t}: {n} keys" for t, n in bad)
        raise DuplicateKeyError(f"batch rejected: cleaned keys repeat with different values ({detail})")


def upsert_regions(wh: Warehouse, raw_regions: DataFrame) -> DataFrame:
    """Apply a regions batch: known names get the batch's population and income and keep
    their id, new names get the next ids. Returns the merged dimension."""
    batch = cleaning.normalise_regions(raw_regions)
    wh.write("dim_regions", loading.load_dim_regions(batch, wh.read("dim_regions")))
    return wh.read("dim_regions")


def upsert_stores(wh: Warehouse, raw_stores: DataFrame) -> DataFrame:
    """Apply a stores batch resolved against the current region dimension."""
    batch = cleaning.normalise_stores(raw_stores)
    wh.write("dim_stores", loading.load_dim_stores(batch, wh.read("dim_regions"), wh.read("dim_stores")))
    return wh.read("dim_stores")


def resolved_sales_batch(wh: Warehouse, raw_sales: DataFrame) -> DataFrame:
    """A sales batch cleaned, deduplicated (failing on conflicting keys) and resolved
    against the stored store dimension and calendar, in the fact's columns."""
    batch = cleaning.unique_on_key(cleaning.normalise_sales(raw_sales), ["store_id", "date"], "sales")
    return loading.resolve_sales(batch, wh.read("dim_stores"), wh.read("dim_date"))


def incremental_load(spark: SparkSession, raw_batch: dict[str, DataFrame], wh: Warehouse) -> Warehouse:
    """Apply a second delivery (regions, then stores, then sales) and bring the marts
    up to date: the all-history region-month mart by rewriting only the region-months
    the delivery affected, the three trailing-window marts by recomputing them at the
    new anchor (they read only the months of their windows).

    All of it takes effect at the end; a load that stopped is simply run again."""
    with wh.together():
        apply_second_batch(spark, raw_batch, wh)
        refresh_window_marts(wh)
    return wh


def refresh_window_marts(wh: Warehouse) -> MartInputs:
    """Recompute the interval, cohort and decomposition marts at the fact's anchor."""
    inputs = mart_inputs(wh)
    run_together([
        lambda: wh.write("avg_check_ci_region_last90", marts.avg_check_ci(inputs.star_90)),
        lambda: wh.write("sales_cohort_region", marts.cohort_revenue(inputs.star_year)),
        lambda: wh.write("sales_region_last90", marts.revenue_decomposition(inputs.star_90)),
    ])
    return inputs


# Region-month mart ---------------------------------------------------------------

def refresh_sales_region_month(wh: Warehouse) -> DataFrame:
    """Replace the stored region-month mart with a fresh computation on the stored fact."""
    fact = wh.read("fact_sales")
    mart = marts.sales_region_month(star.sales_star(fact, wh.read("dim_stores"), wh.read("dim_regions")))
    wh.write("sales_region_month", mart)
    return wh.read("sales_region_month")


def changed_fact_rows(fact: DataFrame, batch: DataFrame, months: list | None = None) -> DataFrame:
    """Batch rows that insert a key or change its revenue or transactions.

    With `months` (the batch's months) only those fact partitions are read. Up to MOST_SENT_ROWS
    the batch's keys are sent to the fact's rows, of which few are left for the comparison."""
    if months is not None and FACT_PARTITION in fact.columns:
        fact = fact.filter(F.col(FACT_PARTITION).isin(months))
    if batch.count() <= MOST_SENT_ROWS:
        fact = fact.join(F.broadcast(batch.select("store_id", "date_id")), ["store_id", "date_id"], "left_semi")
    old = fact.select("store_id", "date_id", F.col("revenue").alias("_r"), F.col("transactions").alias("_t"))
    joined = batch.join(old, ["store_id", "date_id"], "left")
    changed = (F.col("_r").isNull() | (F.col("_r") != F.col("revenue")) | (F.col("_t") != F.col("transactions")))
    return joined.filter(changed).select(*batch.columns)


def affected_region_months(changed: DataFrame, fact_after: DataFrame, stores_before: DataFrame,
                           stores_after: DataFrame, regions: DataFrame) -> DataFrame:
    """(region, year, month) keys whose mart rows can differ after a load.

    A changed or inserted fact row affects its store's region-month; a store that
    moved to another region affects every month it sold in, under both regions.
    """
    region_of = regions.select("region_id", "region")
    by_rows = (changed.join(stores_after.select("store_id", "region_id"), "store_id")
               .join(region_of, "region_id")
               .select("region", F.year("date_id").alias("year"), F.month("date_id").alias("month")))
    moved = (stores_before.select("store_id", F.col("region_id").alias("_old"))
             .join(stores_after.select("store_id", F.col("region_id").alias("_new")), "store_id")
             .filter(F.col("_old") != F.col("_new")))
    # Stored, since Spark only knows then how few they are and leaves the fact where it is.
    moved_ids = materialize(moved.select("store_id", F.explode(F.array("_old", "_new")).alias("region_id")), "moved-stores")
    moved_months = (fact_after.select("store_id", "date_id").join(moved_ids, "store_id")
                    .join(region_of, "region_id")
                    .select("region", F.year("date_id").alias("year"), F.month("date_id").alias("month")))
    return by_rows.unionByName(moved_months).distinct()


def apply_second_batch(spark: SparkSession, raw_batch: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Upsert a delivery into the dimensions and fact and rewrite the affected
    region-months of the stored region-month mart; returns the stored mart."""
    ensure_checkpoint_dir(spark)
    validate_batch(raw_batch)
    fact, stores_before = wh.read("fact_sales"), wh.read("dim_stores")
    with wh.together():
        upsert_regions(wh, raw_batch["regions"])
        stores = upsert_stores(wh, raw_batch["stores"])
        batch = keep(resolved_sales_batch(wh, raw_batch["sales"]))
        # One group of months after the other, so that only the keys of one are held by every task.
        changed = reduce(DataFrame.unionByName, [
            materialize(changed_fact_rows(fact, batch.filter(F.trunc("date_id", "month").isin(months)), months), "changed-rows")
            for months in months_to_send(batch) or [[]]])
        batch.unpersist()
        sold = fact.select("store_id", "date_id").unionByName(changed.select("store_id", "date_id"))
        affected = materialize(affected_region_months(changed, sold, stores_before, stores, wh.read("dim_regions")), "affected")
        if not changed.isEmpty():
            wh.upsert_fact(changed)
        return rewrite_region_months(wh, affected)


def incremental_region_month_refresh(spark: SparkSession, raw_batch: dict[str, DataFrame],
                                     wh: Warehouse) -> DataFrame:
    """Apply the second delivery and bring the stored region-month mart up to date by
    recomputing only the region-months the delivery affected.

    The mart holds one row for each region and month, so all others are carried over.
    """
    return apply_second_batch(spark, raw_batch, wh)


def rewrite_region_months(wh: Warehouse, affected: DataFrame) -> DataFrame:
    """Recompute the mart rows of `affected` (region, year, month) keys from the stored
    fact, of which only their months are read; returns the stored mart."""
    affected = affected.select("region", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
    months = sorted((r["year"], r["month"]) for r in affected.select("year", "month").distinct().collect())
    if months:
        fact = wh.read("fact_sales").filter(F.col(FACT_PARTITION).isin(*[dt.date(y, m, 1) for y, m in months]))
        fresh = marts.sales_region_month(star.sales_star(fact, wh.read("dim_stores"), wh.read("dim_regions")))
        keys = ["region", "year", "month"]
        kept = wh.read("sales_region_month").join(affected, keys, "left_anti")
        wh.write("sales_region_month", kept.unionByName(fresh.join(affected, keys, "left_semi")))
    return wh.read("sales_region_month")


# Alerts ------------------------------------------------------------------------------

def refresh_check_alerts(wh: Warehouse, changed: DataFrame) -> None:
    """Bring the stored alerts up to date after these fact rows have changed.

    A day counts in the baselines of those after it, so its month and the one in which the last of
    them lies are judged anew, from their fact rows and those of the baselines before."""
    judged = F.array(F.trunc("date_id", "month"), F.trunc(F.date_add("date_id", alerts.BASELINE_DAYS), "month"))
    months = [r[0] for r in changed.select(F.explode(judged)).distinct().collect()]  # the calendar's at most
    if months:
        read = {m for month in months for m in (month, star.add_months(month, -1))}
        fact = wh.read("fact_sales").filter(F.col(FACT_PARTITION).isin(*read))
        found = alerts.check_alerts(fact).filter(F.trunc("date_id", "month").isin(*months))
        # Stored first, since the table's layout reads its rows twice: few alerts instead of all baselines.
        wh.replace_months("check_alerts", materialize(found, "alerts"), months)


# Dashboard -------------------------------------------------------------------------

def dashboard_refresh(wh: Warehouse) -> DataFrame:
    """Rewrite the datasets behind the dashboard from the stored warehouse; returns the
    KPI totals row."""
    inputs = mart_inputs(wh)
    wh.write("kpi_totals", reporting.kpi_totals(inputs.fact_90).coalesce(1))
    wh.write("aov_extremes", reporting.aov_extremes(wh.read("avg_check_ci_region_last90")).coalesce(1))
    wh.write("traffic_vs_check", reporting.traffic_vs_check(wh.read("sales_region_last90")))
    wh.write("cohort_curves", reporting.cohort_curves(inputs.star_year))
    return wh.read("kpi_totals")
