"""Linear model with random intercepts for groups and for units within them, fitted by
restricted maximum likelihood.

Model: y = X b + u_group + v_unit + e, all normal and independent. With z = [1, x..., y], unit
means zbar_s over n_s rows, pooled within-unit scatter W, and the ratios r = var(v) / var(e) and
q = var(u) / var(e), the generalised least-squares cross products are

    A(r, q) = W + sum_s w_s zbar_s zbar_s' - sum_g q / (1 + q S_g) m_g m_g'

where w_s = n_s / (1 + n_s r), S_g is the sum of w_s over a group's units and m_g that of
w_s zbar_s. The profiled criterion adds the log determinants of V and of A_xx.

Units with equal numbers of rows enter only through their sums, so a group is one row of a few
sums for each distinct number. Each step of the search evaluates all its ratios in one pass over
these rows, wherever they lie; the driver receives one small matrix for each pair of ratios.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.stats.mixed import design, group_moments
from storelens.operators.stats.regression import dummy_levels, plain
from storelens.session import keep

# Which ratios (unit, group) may differ from 0, the simplest model first.
MODELS = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
TIE = 1e-7  # gain in the criterion below which the simpler model is taken
STENCIL = 0.02  # distance of the points that derivatives are taken from, in log ratios


def _group_sums(df: DataFrame, y: str, numeric: list[str], categorical: dict[str, str], group: str,
                unit: str) -> tuple[DataFrame, np.ndarray, np.ndarray, int, list[str]]:
    """(one row of sums for each group, W, means of [x..., y], rows, names of the terms)."""
    levels = {c: dummy_levels(df, c) for c in categorical}
    rows = df.dropna(subset=[y, group, unit, *numeric, *categorical]).withColumn("_unit", F.struct(group, unit))
    frame, terms, names = design(rows, y, numeric, categorical, "_unit", levels)
    units, z = keep(group_moments(frame, names)), [*names, "_y"]
    pairs = [(a, b) for i, a in enumerate(z) for b in z[i:]]
    totals = units.agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(f"m{c}")).alias(f"m{c}") for c in z),
                       *(F.sum(F.col("n") * F.col(f"c{a}{b}")).alias(f"c{a}{b}") for a, b in pairs)).first()
    n_obs = totals["n"] or 0
    if n_obs <= len(terms):
        raise ValueError("too few rows for the fixed effects")
    within = np.zeros((len(z) + 1, len(z) + 1))
    for a, b in pairs:
        i, j = z.index(a) + 1, z.index(b) + 1
        within[i, j] = within[j, i] = totals[f"c{a}{b}"]
    shift = np.array([totals[f"m{c}"] / n_obs for c in z])

    centred = [F.lit(1.0), *(F.col(f"m{c}") - float(s) for c, s in zip(z, shift, strict=True))]
    sums = units.groupBy(F.col(f"_g.{group}").alias("group"), "n").agg(
        F.count(F.lit(1)).alias("units"), F.array(*map(F.sum, centred)).alias("sums"),
        F.array(*(F.sum(a * b) for a in centred for b in centred)).alias("products"))
    sizes = F.struct(F.col("n").cast("double").alias("n"), F.col("units").cast("double").alias("units"), "sums", "products")
    return keep(sums.groupBy("group").agg(F.collect_list(sizes).alias("sizes"))), within, shift, n_obs, terms


def _evaluated(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over the partition's groups for each pair of ratios: log det V, then A without W."""
    of_unit, which = np.unique(ratios[:, 0], return_inverse=True)
    q, total = ratios[:, 1], None
    for batch in batches:
        for sizes in batch.column("sizes").to_pylist():
            n, units, sums, products = (np.array([s[k] for s in sizes]) for k in ("n", "units", "sums", "products"))
            weights, width = n / (1 + np.outer(of_unit, n)), sums.shape[1]
            s, m = (weights @ units)[which], (weights @ sums)[which]
            logs = (np.log1p(np.outer(of_unit, n)) @ units)[which] + np.log1p(q * s)
            outer = m[:, :, None] * m[:, None, :] / s[:, None, None]
            inside = (weights @ products)[which].reshape(-1, width, width) - outer
            inside[:, 0, :] = inside[:, :, 0] = 0  # the constant doesn't vary within a group
            a = inside + outer / (1 + q * s)[:, None, None]
            found = np.hstack([logs[:, None], a.reshape(len(q), -1)])
            total = found if total is None else total + found
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])


def _newton_step(values: np.ndarray) -> np.ndarray:
    """Step towards the minimum from the criterion on a 5 x 5 stencil."""
    first = np.array([1, -8, 0, 8, -1]) / (12 * STENCIL)
    second = np.array([-1, 16, -30, 16, -1]) / (12 * STENCIL**2)
    mixed = first @ values @ first
    slope = np.array([first @ values[:, 2], first @ values[2]])
    size, axes = np.linalg.eigh([[second @ values[:, 2], mixed], [mixed, second @ values[2]]])
    size = np.maximum(np.abs(size), 1e-4 * np.abs(size).max() + 1e-12)
    return np.clip(-axes @ (axes.T @ slope / size), -0.25, 0.25)


def _search(criterion: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The best ratios of each of MODELS: a coarse grid, a fine one, then Newton's method."""
    square = lambda steps: np.stack(np.meshgrid(steps, steps, indexing="ij"), axis=-1).reshape(-1, 2)
    around = lambda centres, steps: centres[:, None] + square(steps)
    ratios = lambda points: np.exp(points) * MODELS[:, None]
    at = lambda points: criterion(ratios(points).reshape(-1, 2)).reshape(len(MODELS), -1)
    centres = np.zeros((len(MODELS), 2))
    for steps in (np.arange(-16.0, 17.0), np.linspace(-1, 1, 17)):
        points = around(centres, steps)
        centres = points[np.arange(len(MODELS)), at(points).argmin(axis=1)]
    for _ in range(8):
        values = at(around(centres, STENCIL * np.arange(-2, 3)))
        moves = np.array([_newton_step(v.reshape(5, 5) - v[12]) for v in values])
        centres = np.clip(centres + moves, -18, 18)
        if np.abs(moves * (centres > -12)).max() < 1e-8:
            break
    return ratios(centres[:, None])[:, 0]


def nested_intercepts(df: DataFrame, y: str, numeric: list[str], categorical: dict[str, str], group: str,
                      unit: str) -> DataFrame:
    """Estimates of the fixed effects (with standard errors), of the variances `<group>_var`,
    `<unit>_var` and `residual_var`, and of `<unit>_lr`, twice the gain in log-likelihood over
    the model without units: parameter, estimate, std_err.

    `categorical` maps a column to its reference level. Either variance may be exactly 0. If no
    group has two units, only the sum of both is determined, and the group's takes it all."""
    spark: SparkSession = df.sparkSession
    unit_name = unit.removesuffix("_id")
    groups, within, shift, n_obs, terms = _group_sums(df, y, numeric, categorical, group, unit)
    p, width = len(terms), len(within)

    def crossed(ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = groups.select("sizes").mapInArrow(lambda b: _evaluated(b, ratios), "sums array<double>").collect()
        total = np.sum([r["sums"] for r in rows], axis=0).reshape(len(ratios), -1)
        return total[:, 0], total[:, 1:].reshape(-1, width, width) + within

    def profiled(logs: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(criterion, fixed effects, residual variance) of each pair of ratios."""
        sign, log_det = np.linalg.slogdet(a[:, :p, :p])
        if (sign <= 0).any():
            raise ValueError("singular fixed-effects design")
        effects = np.linalg.solve(a[:, :p, :p], a[:, :p, p:])[:, :, 0]
        variance = np.maximum(a[:, p, p] - (a[:, :p, p] * effects).sum(axis=1), 1e-300) / (n_obs - p)
        return (n_obs - p) * np.log(variance) + logs + log_det, effects, variance

    ratios = _search(lambda points: profiled(*crossed(points))[0])
    logs, a = crossed(ratios)
    values, effects, variances = profiled(logs, a)
    best = int(np.flatnonzero(values <= values.min() + TIE)[0])
    groups.unpersist()

    # Undo the shift of x and y to their means.
    back = np.eye(p)
    back[0, 1:] = -shift[: p - 1]
    estimates = back @ effects[best]
    estimates[0] += shift[-1]
    errors = np.sqrt(np.diag(back @ np.linalg.inv(a[best, :p, :p]) @ back.T) * variances[best])
    rows = [(t, float(b), float(e)) for t, b, e in zip(terms, estimates, errors, strict=True)]
    rows += [(f"{group}_var", ratios[best, 1] * variances[best], None), (f"{unit_name}_var", ratios[best, 0] * variances[best], None),
             ("residual_var", variances[best], None),
             (f"{unit_name}_lr", max(values[MODELS[:, 0] == 0].min() - values[best], 0.0), None)]
    return spark.createDataFrame([plain(r) for r in rows], "parameter string, estimate double, std_err double")
