"""Random-intercept linear model fitted by restricted or full maximum likelihood.

Model: y = X b + u_group + e, u ~ N(0, tau2) per group and e ~ N(0, sigma2).
With z = [1, x..., y], group means zbar_g, pooled within-group scatter W and
lambda = tau2 / sigma2, the generalised least-squares cross products are

    A(lambda) = W + sum_g n_g / (1 + n_g lambda) * zbar_g zbar_g'

so b = A_xx^-1 A_xy and RSS = A_yy - A_yx b. The profiled REML criterion is
(N - p) ln RSS + sum_g ln(1 + n_g lambda) + ln det A_xx, and the ML criterion is
N ln RSS + sum_g ln(1 + n_g lambda); both are minimised over lambda >= 0, the
boundary lambda = 0 included.

The Spark side is one grouped aggregation to per-group counts, means and
population co-moments (one row per group), and one aggregation of those rows by
group size, so the driver only handles (number of distinct group sizes) small
matrices even when there are millions of groups.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.distributions import normal_two_sided
from storelens.operators.stats.regression import plain
from storelens.session import keep

Z_975 = 1.959963984540054

FIXED_SCHEMA = ("term string, coef double, std_err double, z_value double, p_value double, "
                "ci_lower double, ci_upper double")
VARIANCE_SCHEMA = ("group_var double, residual_var double, log_likelihood double, n_obs bigint, "
                   "n_groups bigint, min_group_size bigint, mean_group_size double, max_group_size bigint")


def design(df: DataFrame, y: str, numeric: list[str], categorical: dict[str, str], group: str,
           levels: dict[str, list[str]]) -> tuple[DataFrame, list[str], list[str]]:
    """Model frame: the group, y and the regressors as doubles.

    Each categorical column gets an indicator per non-reference level, named in the
    patsy style `col[T.level]`; a column with a single level contributes none.
    Returns (frame, term names, column names in the frame).
    """
    cols = [F.col(group).alias("_g"), F.col(y).cast("double").alias("_y")]
    terms, names = ["Intercept"], []
    for column, reference in categorical.items():
        if len(levels[column]) < 2:
            continue
        for level in levels[column]:
            if level == reference:
                continue
            name = f"_x{len(names)}"
            cols.append((F.col(column) == F.lit(level)).cast("double").alias(name))
            terms.append(f"{column}[T.{level}]")
            names.append(name)
    for column in numeric:
        name = f"_x{len(names)}"
        cols.append(F.col(column).cast("double").alias(name))
        terms.append(column)
        names.append(name)
    return df.select(*cols), terms, names


def group_moments(frame: DataFrame, names: list[str]) -> DataFrame:
    """Per group: n, means of the regressors and y, and population co-moments."""
    z = names + ["_y"]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{c}") for c in z]
    aggs += [F.covar_pop(a, b).alias(f"c{a}{b}") for i, a in enumerate(z) for b in z[i:]]
    return frame.groupBy("_g").agg(*aggs)


@dataclass
class RandomInterceptFit:
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    group_var: float
    residual_var: float
    log_likelihood: float
    n_obs: int
    n_groups: int
    min_size: int
    mean_size: float
    max_size: int
    lam: float
    method: str
    shift: np.ndarray

    def fixed_effect_rows(self) -> list[tuple]:
        rows = []
        for i, term in enumerate(self.terms):
            se = math.sqrt(max(self.cov[i, i], 0.0))
            b = float(self.coef[i])
            zv = b / se if se > 0 else float("nan")
            rows.append((term, b, se, zv, normal_two_sided(zv) if se > 0 else float("nan"),
                         b - Z_975 * se, b + Z_975 * se))
        return rows

    def fixed_effects(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([plain(r) for r in self.fixed_effect_rows()], FIXED_SCHEMA)

    def variance_components(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([plain((self.group_var, self.residual_var, self.log_likelihood, self.n_obs,
                                             self.n_groups, self.min_size, self.mean_size, self.max_size))],
                                     VARIANCE_SCHEMA)

    def parameters(self, spark: SparkSession) -> DataFrame:
        rows = [(t, float(b), math.sqrt(max(self.cov[i, i], 0.0)))
                for i, (t, b) in enumerate(zip(self.terms, self.coef))]
        rows += [("group_var", self.group_var, None), ("residual_var", self.residual_var, None)]
        return spark.createDataFrame([plain(r) for r in rows], "parameter string, estimate double, std_err double")


def _assemble(stats: list[dict], p: int) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]:
    m = p + 1
    within = np.zeros((m, m))
    between = []
    for row in stats:
        w = np.array(row["w"], dtype=float).reshape(m, m)
        within += w
        between.append((int(row["n"]), int(row["groups"]), np.array(row["b"], dtype=float).reshape(m, m)))
    return within, between


def _criterion(lam: float, within: np.ndarray, between, p: int, n_obs: int, method: str):
    a = within.copy()
    log_det_v = 0.0
    for n, count, b in between:
        a += b / (1.0 + n * lam)
        log_det_v += count * math.log1p(n * lam)
    a_xx, a_xy, a_yy = a[:p, :p], a[:p, p], a[p, p]
    sign, log_det_xx = np.linalg.slogdet(a_xx)
    if sign <= 0:
        raise ValueError("singular fixed-effects design")
    beta = np.linalg.solve(a_xx, a_xy)
    rss = float(a_yy - a_xy @ beta)
    rss = max(rss, 1e-300)
    if method == "reml":
        value = (n_obs - p) * math.log(rss) + log_det_v + log_det_xx
    else:
        value = n_obs * math.log(rss) + log_det_v
    return value, beta, rss, a_xx, log_det_v, log_det_xx


def _minimise(f, lo: float = -30.0, hi: float = 25.0, grid: int = 221) -> float:
    """Minimise f over log(lambda) by a grid scan and golden-section refinement."""
    xs = np.linspace(lo, hi, grid)
    values = [f(math.exp(x)) for x in xs]
    i = int(np.argmin(values))
    a, b = xs[max(i - 1, 0)], xs[min(i + 1, grid - 1)]
    ratio = (math.sqrt(5.0) - 1.0) / 2.0
    c, d = b - ratio * (b - a), a + ratio * (b - a)
    fc, fd = f(math.exp(c)), f(math.exp(d))
    for _ in range(200):
        if fc < fd:
            b, d, fd = d, c, fc
            c = b - ratio * (b - a)
            fc = f(math.exp(c))
        else:
            a, c, fc = c, d, fd
            d = a + ratio * (b - a)
            fd = f(math.exp(d))
        if b - a < 1e-12:
            break
    return math.exp((a + b) / 2.0)


def fit_random_intercept(df: DataFrame, y: str, numeric: list[str], categorical: dict[str, str],
                         group: str, method: str = "reml") -> tuple[RandomInterceptFit, DataFrame]:
    """Fit the model; returns the fit and the per-group moment table (for group effects).

    `categorical` maps a column to its reference level. `method` is 'reml' or 'ml'.
    """
    if method not in ("reml", "ml"):
        raise ValueError("method must be 'reml' or 'ml'")
    levels = {c: sorted(r[0] for r in df.select(c).filter(F.col(c).isNotNull()).distinct().collect())
              for c in categorical}
    frame, terms, names = design(df.dropna(subset=[y, group] + numeric + list(categorical)),
                                 y, numeric, categorical, group, levels)
    moments = keep(group_moments(frame, names))
    z = names + ["_y"]
    m = len(z)
    p = len(terms)

    # Shift every column by its overall mean: it leaves W unchanged and keeps the
    # between-group products well scaled.
    totals = moments.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
                         F.min("n").alias("lo"), F.max("n").alias("hi"),
                         *[F.sum(F.col("n") * F.col(f"m{c}")).alias(f"s{c}") for c in z]).first()
    n_obs, n_groups = int(totals["N"]), int(totals["k"])
    if n_obs <= p:
        raise ValueError("too few rows for the fixed effects")
    shift = np.array([totals[f"s{c}"] / n_obs for c in z])

    # Per distinct group size: the number of groups, sum of n * zbar zbar' (z = [1, x, y]
    # with x and y shifted) and the within-group scatter sum of n * covariance.
    full = ["_one"] + z
    centred = {c: (F.col(f"m{c}") - F.lit(float(shift[i]))) for i, c in enumerate(z)}
    centred["_one"] = F.lit(1.0)

    def comoment(a: str, b: str):
        if a == "_one" or b == "_one":
            return F.lit(0.0)
        lo, hi = (a, b) if z.index(a) <= z.index(b) else (b, a)
        return F.col(f"c{lo}{hi}")

    b_entries = [F.sum(F.col("n") * centred[a] * centred[b]) for a in full for b in full]
    w_entries = [F.sum(F.col("n") * comoment(a, b)) for a in full for b in full]
    by_size = moments.groupBy("n").agg(F.count(F.lit(1)).alias("groups"),
                                       F.array(*b_entries).alias("b"), F.array(*w_entries).alias("w")).collect()
    within, between = _assemble([r.asDict() for r in by_size], p)

    def objective(lam: float) -> float:
        return _criterion(lam, within, between, p, n_obs, method)[0]

    lam = _minimise(objective)
    if objective(0.0) <= objective(lam):
        lam = 0.0
    value, beta_c, rss, a_xx, log_det_v, log_det_xx = _criterion(lam, within, between, p, n_obs, method)
    dof = n_obs - p if method == "reml" else n_obs
    sigma2 = rss / dof
    cov_c = sigma2 * np.linalg.inv(a_xx)
    # Undo the shift: x = x_c + shift_x, y = y_c + shift_y.
    transform = np.eye(p)
    transform[0, 1:] = -shift[:p - 1]
    beta = transform @ beta_c
    beta[0] += shift[-1]
    cov = transform @ cov_c @ transform.T
    if method == "reml":
        llf = -0.5 * ((n_obs - p) * math.log(2 * math.pi) + n_obs * math.log(sigma2) + log_det_v
                      + log_det_xx - p * math.log(sigma2) + rss / sigma2)
    else:
        llf = -0.5 * (n_obs * math.log(2 * math.pi) + n_obs * math.log(sigma2) + log_det_v + rss / sigma2)
    fit = RandomInterceptFit(terms=terms, coef=beta, cov=cov, group_var=lam * sigma2, residual_var=sigma2,
                             log_likelihood=llf, n_obs=n_obs, n_groups=n_groups, min_size=int(totals["lo"]),
                             mean_size=n_obs / n_groups, max_size=int(totals["hi"]), lam=lam, method=method,
                             shift=shift)
    return fit, moments.select(F.col("_g").alias(group), "n", *[F.col(f"m{c}").alias(c) for c in z])


def group_effects(fit: RandomInterceptFit, group_means: DataFrame, group: str, names: list[str]) -> DataFrame:
    """Predicted random intercept per group: n lambda / (1 + n lambda) (ybar - xbar b)."""
    fixed = F.lit(float(fit.coef[0]))
    for name, b in zip(names, fit.coef[1:]):
        fixed = fixed + F.lit(float(b)) * F.col(name)
    lam = F.lit(float(fit.lam))
    shrink = F.col("n") * lam / (F.lit(1.0) + F.col("n") * lam)
    return group_means.select(F.col(group), F.col("n").cast("bigint").alias("n_obs"),
                              (shrink * (F.col("_y") - fixed)).alias("effect"))


def revenue_model(observations: DataFrame, method: str = "reml") -> tuple[RandomInterceptFit, DataFrame]:
    """revenue ~ avg_income + store_age ('new' the reference) + (1 | region)."""
    fit, means = fit_random_intercept(observations, "revenue", ["avg_income"], {"store_age": "new"}, "region",
                                      method)
    names = [c for c in means.columns if c.startswith("_x")]
    return fit, group_effects(fit, means, "region", names).withColumnRenamed("region", "region")
