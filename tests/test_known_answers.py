"""Statistics against textbook answers computed by hand or from published tables."""

import math

import numpy as np
import pytest

from storelens.functions import distributions as D
from storelens.operators.stats import anova, mixed, pca, regression

GROUPS = [("A", 1.0), ("A", 2.0), ("A", 3.0), ("B", 2.0), ("B", 4.0), ("B", 6.0), ("C", 7.0), ("C", 8.0), ("C", 9.0)]


@pytest.mark.parametrize("k,df,expected", [(3, 6, 4.339), (3, 10, 3.877), (5, 20, 4.232), (2, math.inf, 2.772)])
def test_studentized_range_upper_5_percent_points(k, df, expected):
    assert D.studentized_range_quantile(0.95, k, df) == pytest.approx(expected, abs=1e-3)


def test_tail_functions():
    assert D.f_upper_tail(14.0, 2, 6) == pytest.approx(0.005496, abs=1e-6)
    assert D.t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    assert D.normal_two_sided(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert D.regularized_beta(0.5, 2.0, 3.0) == pytest.approx(0.6875, abs=1e-12)


def test_tail_columns_match_python(spark):
    df = spark.createDataFrame([(14.0, 2.0, 6.0, 2.0, 1.96)], "f double, d1 double, d2 double, t double, z double")
    row = df.select(D.f_upper_tail_col("f", "d1", "d2").alias("f"), D.t_two_sided_col("t", "d2").alias("t"),
                    D.normal_two_sided_col("z").alias("z")).first()
    assert row["f"] == pytest.approx(D.f_upper_tail(14.0, 2, 6), rel=1e-9)
    assert row["t"] == pytest.approx(D.t_two_sided(2.0, 6), rel=1e-9)
    assert row["z"] == pytest.approx(D.normal_two_sided(1.96), rel=1e-9)


def test_anova_three_groups(spark):
    df = spark.createDataFrame(GROUPS + [("C", None)], "region string, aov double")
    rows = {r["source"]: r for r in anova.anova(df).collect()}
    assert rows["region"]["sum_sq"] == pytest.approx(56.0)
    assert rows["Residual"]["sum_sq"] == pytest.approx(12.0)
    assert (rows["region"]["df"], rows["Residual"]["df"]) == (2, 6)
    assert rows["region"]["f_value"] == pytest.approx(14.0)
    assert rows["region"]["p_value"] == pytest.approx(0.005496, abs=1e-6)
    assert rows["Residual"]["f_value"] is None


def test_tukey_three_groups(spark):
    df = spark.createDataFrame(GROUPS, "region string, aov double")
    rows = {(r["group1"], r["group2"]): r for r in anova.tukey_hsd(df).collect()}
    assert set(rows) == {("A", "B"), ("A", "C"), ("B", "C")}
    for pair, diff, p in [(("A", "B"), 2, 0.269), (("A", "C"), 6, 0.005), (("B", "C"), 4, 0.031)]:
        r = rows[pair]
        assert r["meandiff"] == pytest.approx(diff)
        assert r["upper"] - r["meandiff"] == pytest.approx(3.543, abs=1e-3)
        assert r["p_adj"] == pytest.approx(p, abs=1e-3)
        assert r["reject"] == (p < 0.05)


X = [1, 2, 4, 7, 8]
Z = [0, 1, 0, 1, 0]
Y = [2, 5, 6, 9, 14]


@pytest.fixture
def regression_rows(spark):
    return spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(X, Z, Y)],
                                 "x double, z double, y double")


def test_ols_with_intercept(regression_rows):
    fit = regression.fit_ols(regression_rows, "y", ["x", "z"], intercept=True)
    coef = {r[0]: r for r in fit.coefficient_rows()}
    assert coef["const"][1] == pytest.approx(1.192825, abs=1e-6)
    assert coef["x"][1] == pytest.approx(1.417040, abs=1e-6)
    assert coef["x"][2] == pytest.approx(0.328795, abs=1e-6)
    assert coef["z"][1] == pytest.approx(-0.569507, abs=1e-6)
    assert coef["z"][2] == pytest.approx(1.830651, abs=1e-6)
    assert fit.fit_row()[3] == pytest.approx(0.902948, abs=1e-6)


def test_ols_without_intercept(regression_rows):
    fit = regression.fit_ols(regression_rows, "y", ["x", "z"], intercept=False)
    coef = {r[0]: r for r in fit.coefficient_rows()}
    assert coef["x"][1] == pytest.approx(1.582888, abs=1e-6)
    assert coef["x"][2] == pytest.approx(0.186272, abs=1e-6)
    assert coef["z"][1] == pytest.approx(-0.122995, abs=1e-6)
    assert coef["z"][2] == pytest.approx(1.524705, abs=1e-6)
    assert fit.fit_row()[3] == pytest.approx(0.971542, abs=1e-6)


def test_ols_matches_dense_solution(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3)) * [1.0, 1e4, 1e6] + [0, 4e4, 2e6]
    y = 2.0 + x @ [0.5, 3e-4, -2e-7] + rng.normal(size=60)
    df = spark.createDataFrame([tuple(map(float, list(r) + [v])) for r, v in zip(x, y)], "a double, b double, c double, y double")
    fit = regression.fit_ols(df, "y", ["a", "b", "c"], intercept=True)
    design = np.column_stack([np.ones(60), x])
    dense, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(fit.coef, dense, rtol=1e-7, atol=1e-12)
    resid = y - design @ dense
    sigma2 = resid @ resid / (60 - 4)
    assert np.allclose(np.sqrt(np.diag(fit.cov)), np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design))),
                       rtol=1e-6)


def test_singular_design_is_an_error(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 8.0), (4.0, 8.0, 9.0)],
                               "a double, b double, y double")
    with pytest.raises(ValueError):
        regression.fit_ols(df, "y", ["a", "b"], intercept=False)


def test_residual_tests_formulas(regression_rows):
    fit = regression.fit_ols(regression_rows, "y", ["x", "z"], intercept=True)
    skew, kurt, jb, jb_p, omnibus, omnibus_p = fit.residual_row()
    assert jb == pytest.approx(5 / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4))
    assert jb_p == pytest.approx(math.exp(-jb / 2))
    assert omnibus is None and omnibus_p is None


def _moments(x):
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    return m3 / m2 ** 1.5, m4 / m2 ** 2


def test_omnibus_is_chi_square_2_under_normal_data():
    rng = np.random.default_rng(5)
    pvalues = [math.exp(-regression.omnibus_statistic(*_moments(rng.normal(size=100)), 100) / 2)
               for _ in range(2000)]
    assert 0.47 < float(np.mean(pvalues)) < 0.53
    assert 0.07 < float(np.mean(np.array(pvalues) < 0.1)) < 0.13


def test_omnibus_detects_skewed_data():
    rng = np.random.default_rng(6)
    assert regression.omnibus_statistic(*_moments(rng.exponential(size=200)), 200) > 30.0


def _mm_frame(spark):
    return spark.createDataFrame([(g, v, "new") for g, v in GROUPS], "region string, revenue double, store_age string")


def test_random_intercept_reml(spark):
    fit, _ = mixed.fit_random_intercept(_mm_frame(spark), "revenue", [], {"store_age": "new"}, "region", "reml")
    assert fit.terms == ["Intercept"]
    assert fit.coef[0] == pytest.approx(4.666667, abs=1e-6)
    assert fit.residual_var == pytest.approx(2.0, rel=1e-6)
    assert fit.group_var == pytest.approx(8.666667, rel=1e-6)


def test_random_intercept_ml(spark):
    fit, _ = mixed.fit_random_intercept(_mm_frame(spark), "revenue", [], {"store_age": "new"}, "region", "ml")
    assert fit.residual_var == pytest.approx(2.0, rel=1e-6)
    assert fit.group_var == pytest.approx(5.555556, rel=1e-6)


def test_random_intercept_boundary(spark):
    # Group means closer together than the noise allows: the variance estimate is 0.
    rows = [("A", 1.0), ("A", 5.0), ("B", 2.0), ("B", 4.0), ("C", 3.0), ("C", 3.1)]
    df = spark.createDataFrame([(g, v, "new") for g, v in rows], "region string, revenue double, store_age string")
    fit, effects = mixed.fit_random_intercept(df, "revenue", [], {"store_age": "new"}, "region", "reml")
    assert fit.group_var == 0.0
    assert fit.lam == 0.0


def _dense_reml(y, x, groups):
    """REML by brute force over a grid refined numerically, on the dense covariance."""
    n, p = x.shape
    labels = sorted(set(groups))
    zmat = np.array([[1.0 if g == lab else 0.0 for lab in labels] for g in groups])

    def crit(lam):
        v = np.eye(n) + lam * zmat @ zmat.T
        vi = np.linalg.inv(v)
        xtvx = x.T @ vi @ x
        b = np.linalg.solve(xtvx, x.T @ vi @ y)
        r = y - x @ b
        rss = r @ vi @ r
        return (n - p) * np.log(rss) + np.linalg.slogdet(v)[1] + np.linalg.slogdet(xtvx)[1], b, rss

    grid = np.exp(np.linspace(-12, 8, 4001))
    values = [crit(l)[0] for l in grid]
    lam = grid[int(np.argmin(values))]
    _, b, rss = crit(lam)
    return lam, b, rss / (n - p)


def test_random_intercept_matches_dense_reml(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in range(6):
        u = rng.normal(scale=3.0)
        for _ in range(int(rng.integers(3, 9))):
            inc = float(30000 + 2000 * g + rng.normal(scale=10))
            age = "old" if rng.random() < 0.5 else "new"
            rows.append((f"g{g}", 100 + 0.01 * inc + 5.0 * (age == "old") + u + rng.normal(), inc, age))
    df = spark.createDataFrame(rows, "region string, revenue double, avg_income double, store_age string")
    fit, _ = mixed.fit_random_intercept(df, "revenue", ["avg_income"], {"store_age": "new"}, "region", "reml")
    y = np.array([r[1] for r in rows])
    x = np.column_stack([np.ones(len(rows)), [1.0 if r[3] == "old" else 0.0 for r in rows], [r[2] for r in rows]])
    lam, b, sigma2 = _dense_reml(y, x, [r[0] for r in rows])
    assert fit.terms == ["Intercept", "store_age[T.old]", "avg_income"]
    assert fit.lam == pytest.approx(lam, rel=2e-2)
    assert np.allclose(fit.coef, b, rtol=1e-3, atol=1e-3)
    assert fit.residual_var == pytest.approx(sigma2, rel=1e-3)


def test_pca_known_answer(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 3.0), ("c", 3.0, 2.0)],
                               "region string, total_transactions double, avg_check double")
    z = pca.standardize_demand_features(df)
    loadings = {r["component"]: r for r in pca.pca_loadings(spark, z).collect()}
    assert loadings["PC1"]["explained_variance"] == pytest.approx(2.25)
    assert loadings["PC2"]["explained_variance"] == pytest.approx(0.75)
    scores = {r["region"]: r for r in pca.pca_scores(z, pca.pca_loadings(spark, z)).collect()}
    assert [scores[k]["pc1"] for k in "abc"] == pytest.approx([-1.732051, 0.866025, 0.866025], abs=1e-6)
    assert [scores[k]["pc2"] for k in "abc"] == pytest.approx([0.0, 0.866025, -0.866025], abs=1e-6)


@pytest.mark.parametrize("rows", [
    [("a", 1.0, 1.0), ("b", 2.0, 3.0), ("c", 3.0, 2.0), ("d", 4.0, 5.0)],   # positive correlation
    [("a", 1.0, 5.0), ("b", 2.0, 3.0), ("c", 3.0, 4.0), ("d", 4.0, 1.0)],   # negative correlation
])
def test_pca_matches_svd_and_labels_by_contrast(spark, rows):
    df = spark.createDataFrame(rows, "region string, total_transactions double, avg_check double")
    z = pca.standardize_demand_features(df)
    zl = {r["region"]: (r["z_transactions"], r["z_avg_check"]) for r in z.collect()}
    mat = np.array([zl[r[0]] for r in rows])
    _, s, vt = np.linalg.svd(mat, full_matrices=False)
    loadings = {r["component"]: r for r in pca.pca_loadings(spark, z).collect()}
    for i, comp in enumerate(["PC1", "PC2"]):
        v = vt[i] * np.sign(vt[i][1])
        assert [loadings[comp]["loading_transactions"], loadings[comp]["loading_avg_check"]] == pytest.approx(v)
        assert loadings[comp]["explained_variance"] == pytest.approx(s[i] ** 2 / (len(rows) - 1))
    types = pca.market_types(pca.pca_scores(z, pca.pca_loadings(spark, z)), z, k=2).collect()
    for r in types:
        zt, za = zl[r["region"]]
        assert r["market_type"] == ("price-driven" if za - zt > 0 else "volume-driven")


def test_constant_feature_is_an_error(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 1.0, 3.0)], "region string, total_transactions double, avg_check double")
    with pytest.raises(ValueError):
        pca.standardize_demand_features(df)


def test_calendar_spans_2015_to_2030_with_iso_weekdays(spark):
    import datetime as dt

    from storelens.operators.loading import load_dim_date
    cal = load_dim_date(spark)
    assert cal.count() == 5844
    row = cal.filter("date_id = date'2024-01-07'").first()
    assert (row["year"], row["quarter"], row["month"], row["day"], row["weekday"]) == (2024, 1, 1, 7, 7)
    assert cal.agg({"date_id": "min"}).first()[0] == dt.date(2015, 1, 1)
    assert cal.agg({"date_id": "max"}).first()[0] == dt.date(2030, 12, 31)
    assert cal.filter("date_id = date'2024-01-08'").first()["weekday"] == 1
