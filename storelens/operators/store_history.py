"""What changed, when and how fast: revenue drivers, declines, openings, new stores' way to the norm, missing days.

All of it works on sums by store and day or month, so nothing gathers the rows of a whole region
in one task; windows run over the days of one store or the ages of one group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import month_start, months_between_starts, region_group
from storelens.operators.cleaning import unique_on_key
from storelens.session import materialize

DECLINE_STRENGTH = 1.224  # that 5 % of steady series reach by chance
SETTLED_MONTHS = 12  # since opening, from which a store counts as established
OPENING_DAYS = 90  # before and from an opening on that its neighbours are compared over


def revenue_change_drivers(star_rows: DataFrame, now: tuple[dt.date, dt.date], before: tuple[dt.date, dt.date]) -> DataFrame:
    """Each region's change of revenue between two periods, split by what drove it.

    Revenue is selling stores x transactions per store x average check. Each factor's effect is
    the logarithm of its change times the logarithmic mean of the revenues, so the effects sum to
    the change exactly. Where a total is 0 in a period, the change goes to the first of stores,
    transactions and revenue that is 0 in one period only.
    """
    periods = {"now": F.col("date_id").between(*map(F.lit, now)), "before": F.col("date_id").between(*map(F.lit, before))}
    rows = star_rows.filter(periods["now"] | periods["before"])
    stores = rows.groupBy("region", "store_id").agg(*(
        column for side, inside in periods.items() for column in (
            F.max(F.when(inside, 1).otherwise(0)).alias(f"s_{side}"),
            F.sum(F.when(inside, F.col("transactions")).otherwise(0)).alias(f"t_{side}"),
            F.sum(F.when(inside, F.col("revenue")).otherwise(0)).alias(f"r_{side}"))))
    totals = stores.groupBy("region").agg(*(F.sum(f"{c}_{side}").alias(f"{c}_{side}") for c in "str" for side in periods))

    value = lambda name: F.col(name).cast("double")
    change = value("r_now") - value("r_before")
    mean = F.when(F.col("r_now") == F.col("r_before"), value("r_now")).otherwise(change / F.log(value("r_now") / value("r_before")))
    positive = F.least(*(value(f"{c}_{side}") for c in "str" for side in periods)) > 0
    appeared = {c: (F.col(f"{c}_now") == 0) != (F.col(f"{c}_before") == 0) for c in "str"}
    whole = F.when(appeared["s"], "s").when(appeared["t"], "t").otherwise("r")

    def effect(name: str, over: str | None) -> Column:
        ratio = value(f"{name}_now") / value(f"{name}_before")
        if over:
            ratio = ratio / (value(f"{over}_now") / value(f"{over}_before"))
        return F.when(positive, mean * F.log(ratio)).when(whole == name, change).otherwise(0.0)

    return totals.select(
        "region", F.col("r_before").cast("decimal(22,2)").alias("revenue_before"), F.col("r_now").cast("decimal(22,2)").alias("revenue_now"),
        effect("s", None).alias("stores_effect"), effect("t", "s").alias("traffic_effect"), effect("r", "t").alias("check_effect"))


def store_declines(star_rows: DataFrame) -> DataFrame:
    """The day from which each store sold less than before, compared with the others of its region.

    A day counts by its revenue over the mean of the region's other stores on that day. Sums of
    these values' distances from the store's mean grow up to a lasting decline and shrink behind
    it; their peak, by standard deviation and length, is the decline's strength.
    """
    days = star_rows.groupBy("region", "date_id").agg(F.sum("revenue").alias("_sum"), F.count("revenue").alias("_n"))
    others = (F.col("_sum") - F.col("revenue")).cast("double") / (F.col("_n") - 1)
    x = F.when((F.col("_n") > 1) & (F.col("_sum") > F.col("revenue")), F.col("revenue").cast("double") / others)
    rows = star_rows.join(days, ["region", "date_id"]).select("store_id", "date_id", x.alias("x")).filter("x is not null")

    store = Window.partitionBy("store_id")
    so_far = store.orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "store_id", "x", F.count("x").over(store).alias("n"), F.sum("x").over(store).alias("total"), F.stddev_samp("x").over(store).alias("sd"),
        F.row_number().over(store.orderBy("date_id")).alias("k"), F.sum("x").over(so_far).alias("sum_k"),
        F.lead("date_id").over(store.orderBy("date_id")).alias("next_day"))
    above = F.col("sum_k") - F.col("k") * F.col("total") / F.col("n")
    peak = F.max(F.struct(above.alias("height"), (-F.col("k")).alias("minus_k"), "next_day", "sum_k"))
    stores = rows.filter("k < n").groupBy("store_id", "n", "total", "sd").agg(peak.alias("peak"))
    strength = F.when(F.col("sd") < 1e-9, 0.0).otherwise(F.col("peak.height") / (F.col("sd") * F.sqrt("n")))
    k, found = -F.col("peak.minus_k"), F.col("strength") > DECLINE_STRENGTH
    return stores.withColumn("strength", strength).select(
        "store_id", F.col("n").alias("days"), "strength", F.when(found, F.col("peak.next_day")).alias("decline_start"),
        F.when(found, F.col("peak.sum_k") / k).alias("level_before"),
        F.when(found, (F.col("total") - F.col("peak.sum_k")) / (F.col("n") - k)).alias("level_after"))


def time_to_norm(star_rows: DataFrame, first_day: dt.date) -> DataFrame:
    """Share of new stores that have reached the revenue of established ones, by income group and age.

    A new store opened on `first_day` or later. It reaches the norm in the first month since
    opening whose mean daily revenue is no less than that of the group's established stores in that
    month. Stores that aren't there yet count as long as they have sold (the Kaplan-Meier estimate).
    """
    age = months_between_starts("date_id", "opening_date")
    settled = F.col("opening_date").isNull() | (age >= SETTLED_MONTHS)
    months = star_rows.groupBy(
        "store_id", region_group("avg_income").alias("region_group"), "opening_date", month_start("date_id").alias("month"),
        settled.alias("settled"), age.alias("age")).agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n"))
    months = materialize(months, "store-months")  # for the norms and for the new stores
    mean = lambda revenue, n: revenue.cast("double") / n
    norms = months.filter("settled").groupBy("region_group", "month").agg(mean(F.sum("revenue"), F.sum("n")).alias("norm"))
    new = months.filter((F.col("opening_date") >= F.lit(first_day)) & (F.col("age") >= 0)).join(norms, ["region_group", "month"], "left")
    stores = new.groupBy("region_group", "store_id").agg(
        F.min(F.when(mean(F.col("revenue"), F.col("n")) >= F.col("norm"), F.col("age"))).alias("reached_at"), F.max("age").alias("last"))
    stops = stores.groupBy("region_group", F.coalesce("reached_at", "last").alias("age")).agg(
        F.count("reached_at").alias("reached"), F.count(F.lit(1)).alias("stops"))
    ages = stops.groupBy("region_group").agg(F.sum("stops").alias("stores"), F.explode(F.sequence(F.lit(0), F.max("age"))).alias("age"))

    so_far = Window.partitionBy("region_group").orderBy("age")
    rows = ages.join(stops, ["region_group", "age"], "left").fillna(0, ["reached", "stops"])
    rows = rows.withColumn("at_risk", F.col("stores") - F.sum("stops").over(so_far) + F.col("stops"))
    left = F.when(F.max(F.col("reached") == F.col("at_risk")).over(so_far), 0.0).otherwise(
        F.exp(F.sum(F.log1p(-F.col("reached") / F.col("at_risk"))).over(so_far)))
    return rows.select("region_group", F.col("age").alias("age_months"), "at_risk", "reached", (1 - left).alias("share_reached"))


def delivery_gaps(fact: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Runs of days on which a store should have sold but has no row in the fact.

    Weekdays on which a store never sold are its closing days; they neither count nor end a run.
    Missing days for which the raw sales hold a row were rejected by cleaning, the others were
    never delivered.
    """
    store = Window.partitionBy("store_id").orderBy("date_id")
    open_days = fact.groupBy("store_id").agg(F.collect_set(F.weekday("date_id")).alias("weekdays"))  # seven at most
    gaps = fact.select("store_id", "date_id", F.lead("date_id").over(store).alias("next_day")).filter(F.date_diff("next_day", "date_id") > 1)
    between = F.sequence(F.date_add("date_id", 1), F.date_sub("next_day", 1))
    missing = gaps.join(open_days, "store_id").select(
        "store_id", F.filter(between, lambda day: F.array_contains("weekdays", F.weekday(day))).alias("days"))
    missing = missing.filter(F.size("days") > 0).select("store_id", F.col("days")[0].alias("gap_start"), F.explode("days").alias("date"))
    delivered = raw_sales.select(F.col("store_id").cast("bigint").alias("store_id"), F.col("date").cast("date").alias("date"), F.lit(1).alias("rejected"))
    # Copies are found by sorting, as the join needs it; a hash table would hold nearly every row.
    delivered = unique_on_key(delivered.repartition("store_id", "date"), ["store_id", "date"], "sales")
    marked = missing.join(delivered, ["store_id", "date"], "left")
    return marked.groupBy("store_id", "gap_start").agg(
        F.max("date").alias("gap_end"), F.count(F.lit(1)).alias("missing_days"), F.count("rejected").alias("rejected_days"))


def opening_impact(fact: DataFrame, dim_stores: DataFrame, dim_regions: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Change of revenue in the city of each new store at its opening, against the rest of the region.

    Stores count that had opened before the earlier period and sold in both. Openings of one day
    and region share their comparison, so a store meets each day once at most, and running sums
    over its own days give what it took around them.
    """
    placed = dim_stores.filter("city is not null")
    opened = placed.filter(F.col("opening_date").between(
        F.lit(first_day + dt.timedelta(days=OPENING_DAYS)), F.lit(last_day - dt.timedelta(days=OPENING_DAYS - 1))))
    days = opened.select("region_id", F.col("opening_date").alias("opened")).distinct()
    start = F.date_sub("opened", OPENING_DAYS)
    met = placed.join(days, "region_id").filter(F.col("opening_date").isNull() | (F.col("opening_date") < start))

    # Sums up to the ends of both periods; each period is the difference of two.
    end = lambda day, before, after: F.struct(day.alias("date_id"), F.lit(before).alias("before"), F.lit(after).alias("after"))
    ends = F.array(end(start, -1, 0), end(F.col("opened"), 1, -1), end(F.date_add("opened", OPENING_DAYS), 0, 1))
    marks = met.select("store_id", "opened", F.inline(ends))
    so_far = Window.partitionBy("store_id").orderBy("date_id", F.col("opened").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = fact.select("store_id", "date_id", "revenue").unionByName(marks, allowMissingColumns=True)
    rows = rows.select("store_id", "opened", "before", "after", F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).alias("revenue"),
                       F.count("revenue").over(so_far).alias("n"))
    sums = [F.sum(F.col(side) * F.col(c)).alias(f"{c}_{side}") for side in ("before", "after") for c in ("revenue", "n")]
    stores = rows.filter("opened is not null").groupBy("store_id", "opened").agg(*sums).filter("n_before > 0 and n_after > 0")

    names = ["stores", *(f"{c}_{side}" for side in ("before", "after") for c in ("revenue", "n"))]
    stores = stores.withColumn("stores", F.lit(1)).join(placed.select("store_id", "region_id", "city"), "store_id")
    cities = stores.groupBy("region_id", "opened", "city").agg(*(F.sum(c).alias(f"city_{c}") for c in names))
    regions = stores.groupBy("region_id", "opened").agg(*(F.sum(c).alias(f"all_{c}") for c in names))
    found = (opened.withColumn("opened", F.col("opening_date")).join(cities, ["region_id", "opened", "city"], "left")
             .join(regions, ["region_id", "opened"], "left").fillna(0, [f"{of}_{c}" for of in ("city", "all") for c in names]))

    def change(value: Callable[[str], Column]) -> Column:
        mean = lambda side: value(f"revenue_{side}").cast("double") / value(f"n_{side}")
        return F.when((value("stores") > 0) & (value("revenue_before") > 0), mean("after") / mean("before") - 1)

    city = lambda c: F.col(f"city_{c}")
    others = lambda c: F.col(f"all_{c}") - F.col(f"city_{c}")
    return found.join(dim_regions.select("region_id", "region"), "region_id").select(
        "store_id", "region", "city", "opening_date", city("stores").alias("neighbours"), others("stores").alias("others"),
        change(city).alias("neighbour_change"), change(others).alias("other_change"), (change(city) - change(others)).alias("impact"))
