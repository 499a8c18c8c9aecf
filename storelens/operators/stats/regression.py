"""Ordinary least squares on a DataFrame, with fit statistics and residual tests.

A fit takes two passes over the rows. The first aggregates means and
population covariances of every pair of columns (Spark's one-pass, numerically
stable co-moment aggregates); the driver then solves the p x p normal equations,
centring the design when there is an intercept and scaling every column, so that
a design mixing incomes, populations and 0/1 indicators stays well conditioned.
The second pass evaluates the residuals as a column expression and aggregates
their moments. Only p x p matrices and a few scalars reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.distributions import chi2_2_upper_tail, f_upper_tail, t_quantile, t_two_sided
from storelens.schemas import Z_95

COEF_SCHEMA = ("term string, coef double, std_err double, t_value double, p_value double, "
               "ci_lower double, ci_upper double")
FIT_SCHEMA = ("n_obs bigint, df_model bigint, df_resid bigint, r_squared double, adj_r_squared double, "
              "f_value double, f_p_value double, log_likelihood double, aic double, bic double")
RESIDUAL_SCHEMA = ("skew double, kurtosis double, jarque_bera double, jb_p_value double, omnibus double, "
                   "omnibus_p_value double")


def plain(row: tuple) -> tuple:
    """A result row with numpy scalars turned into Python numbers (nan kept as nan)."""
    return tuple(v.item() if isinstance(v, np.generic) else v for v in row)


def dummy_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null levels of a categorical column (a small result)."""
    return sorted(r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().collect())


def encode_dummies(df: DataFrame, column: str, drop_first: bool = True, levels: list[str] | None = None) -> DataFrame:
    """0/1 indicator columns `<column>_<level>` for each level in code-point order,
    dropping the first level; the original column is removed."""
    levels = levels if levels is not None else dummy_levels(df, column)
    keep = levels[1:] if drop_first else levels
    out = df
    for level in keep:
        out = out.withColumn(f"{column}_{level}", (F.col(column) == F.lit(level)).cast("double"))
    return out.drop(column)


@dataclass
class OlsFit:
    """A fitted least-squares model: coefficients, covariance and the residual summary."""

    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    n: int
    p: int
    intercept: bool
    rss: float
    tss_centred: float
    sum_y2: float
    sum_fitted2: float
    skew: float
    kurtosis: float

    @property
    def df_resid(self) -> int:
        return self.n - self.p

    @property
    def df_model(self) -> int:
        return self.p - 1 if self.intercept else self.p

    def coefficient_rows(self) -> list[tuple]:
        t_crit = t_quantile(0.975, self.df_resid)
        rows = []
        for i, term in enumerate(self.terms):
            se = math.sqrt(max(self.cov[i, i], 0.0))
            b = float(self.coef[i])
            t = b / se if se > 0 else float("nan")
            p = t_two_sided(t, self.df_resid) if se > 0 else float("nan")
            rows.append((term, b, se, t, p, b - t_crit * se, b + t_crit * se))
        return rows

    def fit_row(self) -> tuple:
        n, k = self.n, self.df_model
        if self.intercept:
            r2 = 1.0 - self.rss / self.tss_centred
            adj = 1.0 - (n - 1) / self.df_resid * (1.0 - r2)
            f = (r2 / k) / ((1.0 - r2) / self.df_resid)
        else:
            r2 = 1.0 - self.rss / self.sum_y2
            adj = 1.0 - n / self.df_resid * (1.0 - r2)
            f = (self.sum_fitted2 / k) / (self.rss / self.df_resid)
        llf = -n / 2.0 * (math.log(2.0 * math.pi * self.rss / n) + 1.0)
        aic = -2.0 * llf + 2.0 * self.p
        bic = -2.0 * llf + self.p * math.log(n)
        return (n, k, self.df_resid, r2, adj, f, f_upper_tail(f, k, self.df_resid), llf, aic, bic)

    def residual_row(self) -> tuple:
        n, skew, kurt = self.n, self.skew, self.kurtosis
        jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
        omnibus = omnibus_statistic(skew, kurt, n) if n >= 8 else None
        return (skew, kurt, jb, chi2_2_upper_tail(jb), omnibus,
                chi2_2_upper_tail(omnibus) if omnibus is not None else None)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([plain(r) for r in self.coefficient_rows()], COEF_SCHEMA)

    def fit_statistics(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([plain(self.fit_row())], FIT_SCHEMA)

    def residual_tests(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([plain(self.residual_row())], RESIDUAL_SCHEMA)


def omnibus_statistic(skew: float, kurtosis: float, n: int) -> float:
    """D'Agostino-Pearson K^2: the squared z-scores of D'Agostino's skewness test and the
    Anscombe-Glynn kurtosis test, added. `kurtosis` is m4 / m2^2 (3 for normal data)."""
    y = skew * math.sqrt((n + 1.0) * (n + 3.0) / (6.0 * (n - 2.0)))
    beta2 = 3.0 * (n * n + 27.0 * n - 70.0) * (n + 1.0) * (n + 3.0) / ((n - 2.0) * (n + 5.0) * (n + 7.0) * (n + 9.0))
    w2 = -1.0 + math.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1.0))
    y = 1.0 if y == 0 else y
    z_skew = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1.0))

    mean_b2 = 3.0 * (n - 1.0) / (n + 1.0)
    var_b2 = 24.0 * n * (n - 2.0) * (n - 3.0) / ((n + 1.0) ** 2 * (n + 3.0) * (n + 5.0))
    x = (kurtosis - mean_b2) / math.sqrt(var_b2)
    sqrt_beta1 = (6.0 * (n * n - 5.0 * n + 2.0) / ((n + 7.0) * (n + 9.0))
                  * math.sqrt(6.0 * (n + 3.0) * (n + 5.0) / (n * (n - 2.0) * (n - 3.0))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + math.sqrt(1.0 + 4.0 / sqrt_beta1 ** 2))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * math.sqrt(2.0 / (a - 4.0))
    if denom == 0:
        return float("nan")
    term2 = math.copysign(abs((1.0 - 2.0 / a) / abs(denom)) ** (1.0 / 3.0), denom)
    z_kurt = (term1 - term2) / math.sqrt(2.0 / (9.0 * a))
    return z_skew ** 2 + z_kurt ** 2


def fit_ols(df: DataFrame, y: str, xs: list[str], intercept: bool, const_name: str = "const") -> OlsFit:
    """Least squares of y on xs over rows where all of them are non-null."""
    cols = [y] + xs
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs]
    m = data.agg(*aggs).first().asDict()
    n = int(m["n"])
    p = len(xs) + (1 if intercept else 0)
    if n <= p:
        raise ValueError(f"least squares needs more rows ({n}) than terms ({p})")
    mean = np.array([m[f"m_{c}"] for c in cols], dtype=float)
    cov = np.zeros((len(cols), len(cols)))
    for a, b in pairs:
        i, j = cols.index(a), cols.index(b)
        cov[i, j] = cov[j, i] = m[f"c_{a}_{b}"]
    x_mean, y_mean = mean[1:], mean[0]
    if intercept:
        sxx = n * cov[1:, 1:]
        sxy = n * cov[1:, 0]
    else:
        sxx = n * (cov[1:, 1:] + np.outer(x_mean, x_mean))
        sxy = n * (cov[1:, 0] + x_mean * y_mean)
    scale = np.sqrt(np.diag(sxx))
    if np.any(scale == 0):
        raise ValueError("singular design: a regressor has no variation")
    scaled = sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(scaled, tol=1e-10) < len(xs):
        raise ValueError("singular design")
    inv_scaled = np.linalg.inv(scaled)
    slopes = inv_scaled @ (sxy / scale) / scale
    inv_sxx = inv_scaled / np.outer(scale, scale)
    if intercept:
        b0 = y_mean - slopes @ x_mean
        coef = np.concatenate([[b0], slopes])
        terms = [const_name] + xs
        fitted = F.lit(float(b0))
    else:
        coef = slopes
        terms = list(xs)
        fitted = F.lit(0.0)
    for name, b in zip(xs, slopes):
        fitted = fitted + F.lit(float(b)) * F.col(name)
    resid = F.col(y) - fitted
    r = data.select(resid.alias("e"), fitted.alias("fit"), F.col(y).alias("y")).agg(
        F.sum(F.col("e") * F.col("e")).alias("rss"), F.sum(F.col("fit") * F.col("fit")).alias("fit2"),
        F.sum(F.col("y") * F.col("y")).alias("y2"), F.skewness("e").alias("skew"),
        F.kurtosis("e").alias("kurt")).first()
    rss = float(r["rss"])
    sigma2 = rss / (n - p)
    if intercept:
        cov_slopes = sigma2 * inv_sxx
        var_b0 = sigma2 / n + x_mean @ cov_slopes @ x_mean
        cross = -cov_slopes @ x_mean
        cov_b = np.zeros((p, p))
        cov_b[0, 0] = var_b0
        cov_b[0, 1:] = cov_b[1:, 0] = cross
        cov_b[1:, 1:] = cov_slopes
    else:
        cov_b = sigma2 * inv_sxx
    return OlsFit(terms=terms, coef=coef, cov=cov_b, n=n, p=p, intercept=intercept, rss=rss,
                  tss_centred=n * cov[0, 0], sum_y2=float(r["y2"]), sum_fitted2=float(r["fit2"]),
                  skew=float(r["skew"]) if r["skew"] is not None else float("nan"),
                  kurtosis=float(r["kurt"]) + 3.0 if r["kurt"] is not None else float("nan"))


# The income-effect models --------------------------------------------------------

def store_age_dummies(cells: DataFrame) -> DataFrame:
    """Region and store-age cells with store age as a 0/1 indicator (first level dropped)
    and the numeric columns as doubles."""
    levels = dummy_levels(cells, "store_age")
    base = cells.select("region", F.col("avg_check").cast("double").alias("avg_check"),
                        F.col("avg_income").cast("double").alias("avg_income"),
                        F.col("population").cast("double").alias("population"), "store_age")
    return encode_dummies(base, "store_age", levels=levels)


def _age_terms(dummies: DataFrame) -> list[str]:
    return [c for c in dummies.columns if c.startswith("store_age_")]


def ols_aov_income(dummies: DataFrame) -> OlsFit:
    """avg_check on avg_income, population and the store-age indicator, no intercept."""
    return fit_ols(dummies.filter(F.col("avg_check").isNotNull()), "avg_check",
                   ["avg_income", "population"] + _age_terms(dummies), intercept=False)


def log_log_input(dummies: DataFrame) -> DataFrame:
    """Cells with positive income and check, with ln_avg_check and ln_avg_income."""
    return (dummies.filter((F.col("avg_income") > 0) & (F.col("avg_check") > 0))
            .withColumn("ln_avg_income", F.log(F.col("avg_income")))
            .withColumn("ln_avg_check", F.log(F.col("avg_check"))))


def loglog_aov_income(dummies: DataFrame) -> OlsFit:
    """ln(avg_check) on ln(avg_income), population and the store-age indicator, with an intercept."""
    return fit_ols(log_log_input(dummies), "ln_avg_check", ["ln_avg_income", "population"] + _age_terms(dummies),
                   intercept=True)


def elasticity_effect(coefficients: DataFrame, term: str = "ln_avg_income", change: float = 0.10,
                      z: float = Z_95) -> DataFrame:
    """Percent change of the response for `change` more of the regressor, with a normal interval."""
    g, se = F.col("coef"), F.col("std_err")
    base = math.log1p(change)

    def pct(gamma):
        return (F.exp(gamma * F.lit(base)) - 1.0) * 100.0

    return (coefficients.filter(F.col("term") == term)
            .select(g.alias("elasticity"), se.alias("std_err"), pct(g).alias("pct_change"),
                    pct(g - F.lit(z) * se).alias("pct_lower"), pct(g + F.lit(z) * se).alias("pct_upper")))
