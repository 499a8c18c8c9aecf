"""Outlying checks and the growth of new stores, on rows made up for these tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens import jobs
from storelens.operators.reporting import store_lifecycle
from storelens.operators.stats.outliers import exact_quantiles, flag_outlying_checks


def test_quantiles_equal_those_of_sorted_values(spark):
    random = np.random.default_rng(1)
    values = {"many": random.normal(0, 1, 60_000), "ties": random.integers(0, 3, 5000).astype(float), "one": np.array([4.0])}
    values |= {f"n{n}": random.normal(0, 1, n) for n in range(2, 12)}
    rows = [(g, i, float(v)) for i, (g, found) in enumerate(values.items()) for v in found]
    df = spark.createDataFrame(rows, "g string, k long, v double")
    got = exact_quantiles(df, "v", "g", "k", df.select("g", "k").distinct(), [0.25, 0.75]).collect()
    assert {r["g"]: r["quantiles"] for r in got} == {g: pytest.approx(np.quantile(v, [0.25, 0.75]), rel=1e-12) for g, v in values.items()}


def test_a_check_on_the_bound_is_kept(spark):
    checks = [1.0, 2.0, 3.0, 4.0, 5.0, 7.0, 8.0, 13.0, 17.0]  # quartiles 3 and 8: bounds -4.5 and 15.5
    rows = [(1, "a", c * 2, 2) for c in checks] + [(1, "a", 31.0, 2), (1, "a", 5.0, 0), (2, "b", 9.0, 1)]
    star = spark.createDataFrame(rows[:9] + rows[10:], "store_id long, region string, revenue double, transactions long")
    stores = star.select("store_id", "region").distinct()
    found = flag_outlying_checks(star, stores)
    assert found.count() == 10
    assert [r["aov"] for r in found.filter("outlier").collect()] == [17.0]
    flat = spark.createDataFrame([(1, "a", 2.0, 1)] * 5, star.schema)
    assert flag_outlying_checks(flat, stores).filter("outlier").count() == 0


def test_the_effect_of_all_store_days_is_the_usual_one(spark, sample_dir):
    rows = {r["sample"]: r for r in jobs.income_effect_outlier_check(spark, sample_dir).collect()}
    usual = jobs.income_elasticity_effect(spark, sample_dir).first()
    assert rows["all"][2:] == pytest.approx(usual[:], rel=1e-9)
    assert 0 < rows["without_outliers"]["store_days"] <= rows["all"]["store_days"]


def test_growth_of_one_store(spark):
    opened, rows = dt.date(2024, 1, 10), []
    for month, ratio in ((1, 0.5), (2, 0.7), (3, 0.8)):
        day = dt.date(2024, month, 20)
        rows += [(1, day, 100.0 * month * ratio, opened, 30000.0), (2, day, 100.0 * month, None, 30000.0)]
    rows.append((3, dt.date(2024, 1, 20), 5.0, opened, 50000.0))  # no established store to compare with
    star = spark.createDataFrame(rows, "store_id long, date_id date, revenue double, opening_date date, avg_income double")
    star = star.withColumn("revenue", F.col("revenue").cast("decimal(12,2)"))
    found = store_lifecycle(star, dt.date(2024, 1, 1)).collect()
    assert len(found) == 1
    assert found[0][:3] == ("Moderate", 1, 3)
    assert found[0]["slope"] == pytest.approx(0.235002, abs=1e-6)
    assert found[0]["std_err"] == pytest.approx(0.058584, abs=1e-6)
