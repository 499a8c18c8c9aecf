"""Tail probabilities and quantiles used by the statistical tests.

Two forms are offered. Column functions evaluate inside Spark plans through the
Apache Commons Math library bundled with Spark (`reflect`), so p-values of result
tables never leave the JVM. Plain-Python functions serve the driver-side algebra
of small moment matrices (critical values, interval bounds) and the Arrow-batched
studentized-range tail of the Tukey comparison.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _c(x) -> Column:
    """A column from a Column, a column name or a number."""
    if isinstance(x, Column):
        return x
    return F.col(x) if isinstance(x, str) else F.lit(float(x))


def _reg_beta_col(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"),
                     b.cast("double")).cast("double")


def f_upper_tail_col(f, d1, d2) -> Column:
    """P(F(d1, d2) > f) as a Spark column; null when f is null."""
    f, d1, d2 = _c(f), _c(d1), _c(d2)
    return F.when(f.isNotNull(), _reg_beta_col(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def t_two_sided_col(t, df) -> Column:
    """P(|T(df)| > |t|) as a Spark column."""
    t, df = _c(t), _c(df)
    return F.when(t.isNotNull(), _reg_beta_col(df / (df + t * t), df / 2.0, F.lit(0.5)))


def normal_two_sided_col(z) -> Column:
    """P(|Z| > |z|) for a standard normal, as a Spark column."""
    z = _c(z)
    return F.when(z.isNotNull(), F.reflect(F.lit(_ERF), F.lit("erfc"),
                                           (F.abs(z) / math.sqrt(2.0)).cast("double")).cast("double"))


# Plain-Python forms -------------------------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F(d1, d2) > f)."""
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def t_two_sided(t: float, df: float) -> float:
    """P(|T(df)| > |t|)."""
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def t_quantile(p: float, df: float) -> float:
    """The p quantile of Student's t with df degrees of freedom (p > 0.5), by bisection."""
    if not 0.5 < p < 1.0:
        raise ValueError("p must lie in (0.5, 1)")
    target = 2.0 * (1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def normal_two_sided(z: float) -> float:
    """P(|Z| > |z|) for a standard normal."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_2_upper_tail(x: float) -> float:
    """P(chi-square with 2 degrees of freedom > x) = exp(-x / 2)."""
    return math.exp(-x / 2.0)


# Studentized range ---------------------------------------------------------------

_PHI_STEP = 1e-4
_PHI_LIMIT = 10.0
_TOGETHER = 32  # statistics in one array operation, about 12 MB an array
_phi_table: np.ndarray | None = None


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function, interpolated from a table with step 1e-4
    (interpolation error below 1e-9); the table is built once per process."""
    global _phi_table
    if _phi_table is None:
        grid = np.arange(-_PHI_LIMIT, _PHI_LIMIT + _PHI_STEP / 2, _PHI_STEP)
        _phi_table = 0.5 * np.array([math.erfc(-v / math.sqrt(2.0)) for v in grid])
    position = (np.clip(x, -_PHI_LIMIT, _PHI_LIMIT) + _PHI_LIMIT) / _PHI_STEP
    low = np.minimum(np.floor(position).astype(np.int64), _phi_table.size - 2)
    frac = position - low
    return _phi_table[low] * (1.0 - frac) + _phi_table[low + 1] * frac


def _gauss_legendre(lo: float, hi: float, panels: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    nodes, weights = np.polynomial.legendre.leggauss(order)
    edges = np.linspace(lo, hi, panels + 1)
    half = (edges[1:] - edges[:-1]) / 2.0
    mid = (edges[1:] + edges[:-1]) / 2.0
    x = (mid[:, None] + half[:, None] * nodes[None, :]).ravel()
    w = (half[:, None] * weights[None, :]).ravel()
    return x, w


_Z_NODES, _Z_WEIGHTS = _gauss_legendre(-8.5, 8.5, 16, 16)
_PHI_Z = np.exp(-0.5 * _Z_NODES ** 2) / math.sqrt(2.0 * math.pi)


def _range_sf(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals > w) for an array of w >= 0.

    Uses P(range > w) = k * integral of phi(z) * (Phi(z)^(k-1) - (Phi(z) - Phi(z - w))^(k-1)),
    with the difference formed as -Phi(z)^(k-1) * expm1((k-1) * log1p(-Phi(z - w) / Phi(z)))
    so that small tails keep their relative accuracy.
    """
    top = _norm_cdf(_Z_NODES)[None, :]
    low = _norm_cdf(_Z_NODES[None, :] - w[:, None])
    ratio = np.clip(low / top, 0.0, 1.0)
    with np.errstate(divide="ignore"):
        diff = -(top ** (k - 1)) * np.expm1((k - 1) * np.log1p(-ratio))
    return np.clip(k * (diff * _PHI_Z[None, :] * _Z_WEIGHTS[None, :]).sum(axis=1), 0.0, 1.0)


def _scale_nodes(df: float) -> tuple[np.ndarray, np.ndarray]:
    """Quadrature nodes and weights of the density of s = sqrt(chi2(df) / df)."""
    sd = 1.0 / math.sqrt(2.0 * df)
    lo = max(1e-12, 1.0 - 14.0 * sd)
    hi = 1.0 + 14.0 * sd if df > 4 else 1.0 + 30.0 * sd
    s, w = _gauss_legendre(lo, hi, 12, 16)
    log_density = (0.5 * df * math.log(df) - math.lgamma(0.5 * df) - (0.5 * df - 1.0) * math.log(2.0)
                   + (df - 1.0) * np.log(s) - 0.5 * df * s * s)
    return s, w * np.exp(log_density)


def studentized_range_upper(q: float, k: int, df: float) -> float:
    """P(Q > q) for the studentized range of k means with df error degrees of freedom."""
    if q <= 0:
        return 1.0
    if math.isinf(df):
        return float(_range_sf(np.array([q]), k)[0])
    s, w = _scale_nodes(df)
    return float(np.clip((w * _range_sf(q * s, k)).sum(), 0.0, 1.0))


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """P(Q <= q)."""
    return 1.0 - studentized_range_upper(q, k, df)


def studentized_range_sf(q: np.ndarray, k: int, df: float) -> np.ndarray:
    """P(Q > q) for an array of statistics, evaluated _TOGETHER at a time; null for non-finite ones."""
    q = np.asarray(q, dtype=float)
    out = np.where(np.isfinite(q) & (q <= 0), 1.0, np.nan)
    s, w = (np.ones(1), np.ones(1)) if math.isinf(df) else _scale_nodes(df)
    positive = np.flatnonzero(np.isfinite(q) & (q > 0))
    for start in range(0, len(positive), _TOGETHER):
        at = positive[start : start + _TOGETHER]
        tails = _range_sf(np.outer(q[at], s).ravel(), k).reshape(len(at), len(s))
        out[at] = np.clip(tails @ w, 0.0, 1.0)
    return out


def studentized_range_quantile(p: float, k: int, df: float) -> float:
    """The p quantile of the studentized range, by bisection on the distribution function."""
    lo, hi = 0.0, 4.0
    while studentized_range_cdf(hi, k, df) < p:
        hi *= 2.0
    for _ in range(100):
        mid = 0.5 * (lo + hi)
        if studentized_range_cdf(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-10:
            break
    return 0.5 * (lo + hi)
