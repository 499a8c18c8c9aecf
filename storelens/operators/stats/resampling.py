"""How stable differences between groups are: whole units resampled by a Poisson bootstrap."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESAMPLES = 1000
PLACES = 10  # at either end of the ranking
MOST_TIMES = 12  # that a unit can count in a resample; more has a chance below 1 in a billion


def poisson_weight(*key: str) -> Column:
    """A number drawn from the Poisson distribution with mean 1, always the same for equal keys."""
    uniform = F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0**-53)
    below = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(MOST_TIMES)]
    steps = [(uniform >= bound).cast("int") for bound in below]
    return sum(steps[1:], steps[0])


def difference_stability(rows: DataFrame, value: str = "aov", group: str = "region", unit: str = "store_id",
                         resamples: int = RESAMPLES) -> DataFrame:
    """Mean of each group with a 95 % interval, and how often it ranks among the first or last PLACES.

    In each resample every unit counts, with all its rows, a random number of times. Units are
    summed up first; the sums of all resamples then meet as one row for each group and task.
    """
    units = rows.filter(F.col(value).isNotNull()).groupBy(group, unit).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    means = units.groupBy(group).agg(F.count(F.lit(1)).alias("stores_count"), (F.sum("_sum") / F.sum("_n")).alias("avg_check"))
    drawn = units.select("*", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("_draw"))
    drawn = drawn.withColumn("_times", poisson_weight(unit, "_draw")).filter("_times > 0")
    drawn = drawn.groupBy("_draw", group).agg((F.sum(F.col("_times") * F.col("_sum")) / F.sum(F.col("_times") * F.col("_n"))).alias("_mean"))
    ranked = drawn.select(group, "_mean", *(
        (F.rank().over(Window.partitionBy("_draw").orderBy(order)) <= PLACES).cast("double").alias(name)
        for name, order in (("_top", F.desc("_mean")), ("_bottom", F.asc("_mean")))))
    spread = ranked.groupBy(group).agg(F.percentile("_mean", F.array(F.lit(0.025), F.lit(0.975))).alias("_ci"),
                                       F.avg("_top").alias("share_top10"), F.avg("_bottom").alias("share_bottom10"))
    several = F.col("stores_count") > 1
    return means.join(spread, group, "left").select(
        group, "stores_count", "avg_check", F.when(several, F.col("_ci")[0]).alias("ci_lower"), F.when(several, F.col("_ci")[1]).alias("ci_upper"),
        F.coalesce("share_top10", F.lit(0.0)).alias("share_top10"), F.coalesce("share_bottom10", F.lit(0.0)).alias("share_bottom10"))
