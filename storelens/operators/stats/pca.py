"""Principal components of standardised regional traffic and average check.

For two standardised features with correlation r the components have a closed
form: loadings (s, 1)/sqrt(2) and (-s, 1)/sqrt(2) with s = sign(r), and variances
(1 +/- |r|) n / (n - 1). They are signed so that the average-check loading is
positive, which makes "high PC2" a stable statement. Means, deviations and r are
global aggregates; scores are a projection, so no row leaves its task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.reporting import top_k


def standardize(df: DataFrame, cols: list[str], key: str, prefix: str = "z_") -> DataFrame:
    """z-scores with the population standard deviation (divisor n); a constant column fails."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = [F.col(key)]
    for c in cols:
        sd = stats[f"s_{c}"]
        if sd is None or sd == 0 or math.isnan(sd):
            raise ValueError(f"cannot standardise {c}: it is constant")
        out.append(((F.col(c).cast("double") - F.lit(stats[f"m_{c}"])) / F.lit(sd)).alias(prefix + c))
    return df.select(*out)


def standardize_demand_features(decomposition: DataFrame) -> DataFrame:
    """z_transactions and z_avg_check of the regions with an average check."""
    rows = decomposition.filter(F.col("avg_check").isNotNull())
    return standardize(rows, ["total_transactions", "avg_check"], "region").select(
        "region", F.col("z_total_transactions").alias("z_transactions"), "z_avg_check")


def pca_loadings(spark: SparkSession, z: DataFrame, x: str = "z_transactions", y: str = "z_avg_check") -> DataFrame:
    """Loadings, explained variance and its ratio of the two standardised features."""
    stats = z.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(x) * F.col(y)).alias("cross"),
                  F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
                  F.avg(x).alias("mx"), F.avg(y).alias("my")).first()
    n = int(stats["n"])
    if n < 2:
        raise ValueError("principal components need at least two rows")
    r = (stats["cross"] - stats["mx"] * stats["my"]) / (stats["sx"] * stats["sy"])
    r = max(-1.0, min(1.0, r))
    s = 1.0 if r >= 0 else -1.0
    root = 1.0 / math.sqrt(2.0)
    v1 = (1.0 + abs(r)) * n / (n - 1)
    v2 = (1.0 - abs(r)) * n / (n - 1)
    total = v1 + v2
    rows = [("PC1", float(s * root), root, float(v1), float(v1 / total)),
            ("PC2", float(-s * root), root, float(v2), float(v2 / total))]
    return spark.createDataFrame(rows, "component string, loading_transactions double, loading_avg_check double, "
                                       "explained_variance double, explained_variance_ratio double")


def pca_scores(z: DataFrame, loadings: DataFrame, x: str = "z_transactions", y: str = "z_avg_check") -> DataFrame:
    """pc1 and pc2 of every row: the projection of (x, y) on each component's loadings."""
    rows = {r["component"]: r for r in loadings.collect()}
    pc1, pc2 = rows["PC1"], rows["PC2"]
    return z.select(
        "region",
        (F.lit(pc1["loading_transactions"]) * F.col(x) + F.lit(pc1["loading_avg_check"]) * F.col(y)).alias("pc1"),
        (F.lit(pc2["loading_transactions"]) * F.col(x) + F.lit(pc2["loading_avg_check"]) * F.col(y)).alias("pc2"))


def market_types(scores: DataFrame, z: DataFrame, k: int = 10, axis: str = "pc2") -> DataFrame:
    """Top and bottom k regions on a component, labelled by the sign of z_check - z_traffic."""
    labelled = scores.join(z, "region").withColumn(
        "market_type", F.when(F.col("z_avg_check") - F.col("z_transactions") > 0, F.lit("price-driven"))
        .otherwise(F.lit("volume-driven")))
    cols = ["side", "rank", "region", "pc1", "pc2", "market_type"]
    top = top_k(labelled, axis, k, True).withColumn("side", F.lit("top"))
    bottom = top_k(labelled, axis, k, False).withColumn("side", F.lit("bottom"))
    return top.select(*cols).unionByName(bottom.select(*cols))
