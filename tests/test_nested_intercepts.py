"""Random intercepts of regions and of stores within them."""

import numpy as np
import pytest

from storelens.operators.stats.nested import nested_intercepts

SCHEMA = "region string, store_id long, avg_income double, store_age string, revenue double"


def fit(spark, rows, numeric=(), categorical=None):
    found = nested_intercepts(spark.createDataFrame(rows, SCHEMA), "revenue", list(numeric), categorical or {}, "region", "store_id")
    return {r["parameter"]: (r["estimate"], r["std_err"]) for r in found.collect()}


def test_balanced_design_has_the_variances_of_its_mean_squares(spark):
    days = {("A", 1): (1, 3), ("A", 2): (5, 7), ("B", 3): (9, 11), ("B", 4): (15, 17)}
    found = fit(spark, [(r, s, 1.0, "old", float(y)) for (r, s), ys in days.items() for y in ys])
    assert found["Intercept"] == (pytest.approx(8.5), pytest.approx(4.5))
    assert [found[k][0] for k in ("region_var", "store_var", "residual_var")] == pytest.approx([34, 12, 2], rel=1e-6)
    assert found["store_lr"] == (pytest.approx(4.52673, abs=1e-5), None)


def dense_criterion(rows, variances):
    """Minus twice the restricted log-likelihood, from the full covariance matrix."""
    region, store = (np.array([r[i] for r in rows]) for i in (0, 1))
    x = np.array([[1.0, r[3] == "old", r[2] / 1000] for r in rows])
    y = np.array([r[4] for r in rows])
    v = (variances[0] * (region[:, None] == region) + variances[1] * (store[:, None] == store) + variances[2] * np.eye(len(y)))
    inverse = np.linalg.inv(v)
    a = x.T @ inverse @ x
    b = np.linalg.solve(a, x.T @ inverse @ y)
    return np.linalg.slogdet(v)[1] + np.linalg.slogdet(a)[1] + (y - x @ b) @ inverse @ (y - x @ b), b


def test_unequal_stores_minimise_the_dense_criterion(spark):
    random, rows = np.random.default_rng(3), []
    for region in range(8):
        income, shared = float(random.integers(20, 60) * 1000), random.normal(0, 20)
        for store in range(int(random.integers(1, 6))):
            age, own = ("old", "new")[int(random.integers(2))], random.normal(0, 15)
            rows += [(f"r{region}", region * 10 + store, income, age, float(100 + income / 500 + shared + own + random.normal(0, 10)))
                     for _ in range(int(random.integers(1, 9)))]
    found = fit(spark, rows, ["avg_income"], {"store_age": "new"})
    best = np.array([found[k][0] for k in ("region_var", "store_var", "residual_var")])
    least, effects = dense_criterion(rows, best)
    assert [found["Intercept"][0], found["store_age[T.old]"][0], 1000 * found["avg_income"][0]] == pytest.approx(effects, rel=1e-6)
    for k in range(3):
        for factor in (0.97, 1.03):
            other = best.copy()
            other[k] *= factor
            assert dense_criterion(rows, other)[0] > least


def test_equal_stores_have_no_variance(spark):
    rows = [(region, store, 1.0, "old", level + y) for region, level in (("A", 0.0), ("B", 50.0), ("C", 20.0))
            for store in ([1, 2, 3] if region == "A" else [4, 5] if region == "B" else [6, 7]) for y in (1.0, 2.0, 4.0)]
    found = fit(spark, rows)
    assert found["store_var"][0] == 0 and found["store_lr"][0] == 0 and found["region_var"][0] > 0
