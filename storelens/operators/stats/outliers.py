"""Store-days with an outlying average check, and the income effect without them.

A check is outlying if it lies more than FENCE interquartile ranges outside its region's quartiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import average_check
from storelens.operators import marts
from storelens.operators.stats import regression
from storelens.session import keep

FENCE = 1.5
ACCURACY = 10_000  # of the approximate quantiles: their rank is off by 1 / ACCURACY of the rows at most


def exact_quantiles(df: DataFrame, value: str, group: str, key: str, key_groups: DataFrame,
                    probabilities: list[float]) -> DataFrame:
    """Quantiles of `value` by group, interpolated between ranks: group, quantiles (an array).

    Approximate quantiles close in on each one from both sides. Only the values between them, a
    few rows in ten thousand, are then put in order; the others are counted, so no task sorts a
    group that holds much of the table. `key_groups` has the group of each `key`, by which rows
    meet their group's bounds. Values aren't null."""
    near = 3 / ACCURACY
    tried = F.array(*(F.lit(min(max(p + d, 0.0), 1.0)) for p in probabilities for d in (-near, near)))
    bounds = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, tried, F.lit(ACCURACY)).alias("_near"))
    cases = F.array(*(F.struct(F.lit(i).alias("nth"), F.lit(p).alias("p"), F.col("_near")[2 * i].alias("low"),
                               F.col("_near")[2 * i + 1].alias("high")) for i, p in enumerate(probabilities)))
    bounds = key_groups.select(key, group).join(bounds.select(group, "_n", cases.alias("_cases")), group)
    rows = df.select(key, value).join(bounds, key).select(group, "_n", F.col(value).alias("_v"), F.explode("_cases").alias("_case"))
    place = (F.when(F.col("_v") < F.col("_case.low"), float("-inf")).when(F.col("_v") > F.col("_case.high"), float("inf"))
             .otherwise(F.col("_v")))
    rows = rows.select(group, "_n", F.col("_case.nth").alias("_nth"), F.col("_case.p").alias("_p"), place.alias("_place"), "_v")
    # In a small group, the value just outside the two may be needed too.
    nearest = F.when(F.col("_place") == float("-inf"), F.max("_v")).otherwise(F.min("_v"))
    counts = rows.groupBy(group, "_n", "_nth", "_p", "_place").agg(F.count(F.lit(1)).alias("_count"), nearest.alias("_v"))

    in_order = Window.partitionBy(group, "_nth").orderBy("_place")
    rank = F.col("_p") * (F.col("_n") - 1)
    holds = lambda k: (k < F.col("_upto")) & (k >= F.col("_upto") - F.col("_count"))
    below, above = (F.max(F.when(holds(k), F.col("_v"))) for k in (F.floor(rank), F.ceil(rank)))
    found = counts.withColumn("_upto", F.sum("_count").over(in_order)).groupBy(group, "_nth").agg(
        (below + (above - below) * F.max(rank - F.floor(rank))).alias("_quantile"))
    return found.groupBy(group).agg(F.transform(F.sort_array(F.collect_list(F.struct("_nth", "_quantile"))),
                                                lambda x: x["_quantile"]).alias("quantiles"))


def flag_outlying_checks(star_window: DataFrame, stores: DataFrame) -> DataFrame:
    """Store-days with transactions, their check `aov`, its bounds and whether it is an `outlier`.

    `stores` has the region of each store_id. A check on a bound is no outlier."""
    days = star_window.withColumn("aov", average_check()).filter(F.col("aov").isNotNull())
    quartiles = exact_quantiles(days, "aov", "region", "store_id", stores, [0.25, 0.75])
    low, high = F.col("quantiles")[0], F.col("quantiles")[1]
    bounds = stores.select("store_id", "region").join(quartiles, "region").select(
        "store_id", (low - FENCE * (high - low)).alias("lower"), (high + FENCE * (high - low)).alias("upper"))
    return days.join(bounds, "store_id").withColumn("outlier", ~F.col("aov").between(F.col("lower"), F.col("upper")))


def income_effect_by_sample(days: DataFrame, year_start) -> DataFrame:
    """The effect of 10% more income on the average check, from all store-days and without the
    outliers among them."""
    spark, found = days.sparkSession, []
    for sample, rows in (("all", days), ("without_outliers", days.filter("not outlier"))):
        cells = regression.store_age_dummies(keep(marts.aov_by_store_age(rows, year_start)))
        effect = regression.elasticity_effect(regression.loglog_aov_income(cells).coefficients(spark))
        found.append(effect.select(F.lit(sample).alias("sample"), F.lit(rows.count()).cast("long").alias("store_days"), "*"))
    return found[0].unionByName(found[1])
