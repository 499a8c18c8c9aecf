"""One-way analysis of variance and Tukey's honest-significant-difference test.

Both reduce the observations to per-group moments (count, mean, sample variance)
in one grouped aggregation with map-side partial aggregation; everything after
that works on one row per group.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import distributions
from storelens.functions.distributions import f_upper_tail_col, studentized_range_quantile

# The Arrow-batched tail of the Tukey test runs in Python workers; shipping the
# small distributions module with the function keeps executors free of any
# installation of this package.
cloudpickle.register_pickle_by_value(distributions)

# Largest number of groups whose moment table is broadcast to build the pairs.
MAX_BROADCAST_GROUPS = 100_000
PAIRS_A_TASK = 50_000  # whose tail probabilities one task evaluates, about


def group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    """(group, n, mean, var) over rows with a non-null value; var is 0 for one-row groups."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(group)
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                 F.coalesce(F.var_samp(value), F.lit(0.0)).alias("var")))


def anova_from_moments(moments: DataFrame) -> DataFrame:
    """The two-row ANOVA table (factor and residual) from per-group moments.

    SSB = sum n (m - M)^2 is taken as sum n m^2 - (sum n m)^2 / N over the group
    rows, SSW = sum (n - 1) var; p is the F upper tail, evaluated in the JVM.
    """
    totals = moments.agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("n") * F.col("mean")).alias("s1"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("s2"),
        F.sum((F.col("n") - 1) * F.col("var")).alias("ssw"))
    ssb = F.greatest(F.col("s2") - F.col("s1") * F.col("s1") / F.col("N"), F.lit(0.0))
    df_b = (F.col("k") - 1).cast("bigint")
    df_w = (F.col("N") - F.col("k")).cast("bigint")
    f_value = (ssb / df_b) / (F.col("ssw") / df_w)
    checked = totals.filter(F.when((F.col("k") < 2) | (F.col("N") <= F.col("k")),
                                   F.raise_error(F.lit("analysis of variance needs k >= 2 groups and N > k rows")))
                            .otherwise(F.lit(True)))
    rows = checked.select(F.explode(F.array(
        F.struct(F.lit("region").alias("source"), ssb.alias("sum_sq"), df_b.alias("df"),
                 f_value.alias("f_value"), f_upper_tail_col(f_value, df_b, df_w).alias("p_value")),
        F.struct(F.lit("Residual").alias("source"), F.col("ssw").alias("sum_sq"), df_w.alias("df"),
                 F.lit(None).cast("double").alias("f_value"), F.lit(None).cast("double").alias("p_value")),
    )).alias("r"))
    return rows.select("r.*")


def anova(df: DataFrame, value: str = "aov", group: str = "region", factor_name: str | None = None) -> DataFrame:
    """One-way ANOVA of `value` by `group` (rows with a null value are dropped)."""
    table = anova_from_moments(group_moments(df, value, group))
    if factor_name and factor_name != "region":
        table = table.withColumn("source", F.when(F.col("source") == "region", F.lit(factor_name))
                                 .otherwise(F.col("source")))
    return table


def tukey_hsd(df: DataFrame, value: str = "aov", group: str = "region", alpha: float = 0.05,
              moments: DataFrame | None = None) -> DataFrame:
    """Tukey-Kramer comparison of every pair of groups (group1 < group2).

    The pairs come from joining the one-row-per-group moment table with itself on
    group1 < group2; the critical value is found once on the driver from k and N - k,
    and the tail probability of each pair is evaluated in Arrow batches.
    """
    moments = moments if moments is not None else group_moments(df, value, group)
    stats = moments.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
                        F.sum((F.col("n") - 1) * F.col("var")).alias("ssw")).first()
    n_total, k, ssw = int(stats["N"] or 0), int(stats["k"] or 0), float(stats["ssw"] or 0.0)
    if k < 2 or n_total <= k:
        raise ValueError("Tukey comparison needs k >= 2 groups and N > k rows")
    df_w = n_total - k
    mse = ssw / df_w
    q_crit = studentized_range_quantile(1.0 - alpha, k, float(df_w))

    a = moments.select(F.col(group).alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("m1"))
    b = moments.select(F.col(group).alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("m2"))
    if blocks := k * (k - 1) // 2 // PAIRS_A_TASK:
        a = a.repartition(blocks + 1, "group1")  # the moments of many groups lie in few partitions
    # The moment table has exactly k rows (counted above): broadcast it while that is
    # small, otherwise let Spark plan an ordinary join.
    right = F.broadcast(b) if k <= MAX_BROADCAST_GROUPS else b
    pairs = a.join(right, F.col("group1") < F.col("group2"))
    se = F.sqrt(F.lit(mse) / 2.0 * (1.0 / F.col("n1") + 1.0 / F.col("n2")))
    meandiff = F.col("m2") - F.col("m1")

    @F.pandas_udf("double")
    def upper_tail(stat: pd.Series) -> pd.Series:
        return pd.Series(distributions.studentized_range_sf(stat.to_numpy(dtype=float), k, float(df_w)))

    out = pairs.select("group1", "group2", meandiff.alias("meandiff"), se.alias("_se"))
    out = out.withColumn("p_adj", upper_tail(F.abs(F.col("meandiff")) / F.col("_se")))
    return out.select(
        "group1", "group2", "meandiff", "p_adj",
        (F.col("meandiff") - F.lit(q_crit) * F.col("_se")).alias("lower"),
        (F.col("meandiff") + F.lit(q_crit) * F.col("_se")).alias("upper"),
        (F.col("p_adj") < F.lit(alpha)).alias("reject"))
