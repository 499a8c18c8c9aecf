"""Openings, income segments, the revenue forecast and alerts on checks, on rows made up for these tests."""

import datetime as dt
import itertools
import os
import statistics
import tempfile
from decimal import Decimal as D

import numpy as np
import pytest

from helpers import duck
from storelens import jobs
from storelens.operators.forecast import store_revenue_forecast
from storelens.operators.segments import three_segments
from storelens.operators.store_history import opening_impact
from storelens.schemas import DIM_REGIONS_SCHEMA, DIM_STORES_SCHEMA, FACT_SALES_SCHEMA

DAY = dt.date(2024, 1, 1)


def days(store, revenues, first=DAY, transactions=10):
    return [(store, first + dt.timedelta(days=i), D(str(r)), transactions) for i, r in enumerate(revenues)]


def test_an_opening_that_halves_its_neighbour(spark):
    opened = DAY + dt.timedelta(days=90)
    stores = [(1, "x", 1, None), (2, "y", 1, dt.date(2020, 1, 1)), (3, "x", 1, opened), (4, None, 1, None),
              (5, "x", 1, DAY), (6, "x", 2, opened), (7, "z", 1, opened + dt.timedelta(days=1)), (8, "x", 1, None)]
    fact = days(1, [100] * 90 + [50] * 90) + days(2, [100] * 90 + [110] * 90) + days(4, [7] * 180) + days(5, [9] * 180)
    fact += days(8, [1] * 90)  # closed before the opening
    found = opening_impact(
        spark.createDataFrame(fact, FACT_SALES_SCHEMA), spark.createDataFrame(stores, DIM_STORES_SCHEMA),
        spark.createDataFrame([(1, "a", 1, D(1)), (2, "b", 1, D(1))], DIM_REGIONS_SCHEMA), DAY, DAY + dt.timedelta(days=179))
    rows = {r["store_id"]: tuple(r)[1:] for r in found.collect()}
    assert set(rows) == {3, 6}  # the last opening's later period isn't over
    assert rows[3] == ("a", "x", opened, 1, 1, pytest.approx(-0.5), pytest.approx(0.1), pytest.approx(-0.6))
    assert rows[6] == ("b", "x", opened, 0, 0, None, None, None)


def brute_force_segments(counts):
    def cost(part):
        mean = sum(x * k for x, k in part) / sum(k for _, k in part)
        return sum(k * (x - mean) ** 2 for x, k in part)

    options = []
    for i, j in itertools.combinations(range(1, len(counts)), 2):
        parts = counts[:i], counts[i:j], counts[j:]
        options.append((round(sum(map(cost, parts)), 9), i, j))
    _, i, j = min(options)
    return [counts[0][0], counts[i][0], counts[j][0]]


def test_segments_are_the_best_of_all():
    segments = lambda *incomes: three_segments([(D(x), 1) for x in incomes])
    assert segments(1, 2, 9, 10, 30) == [1, 9, 30]
    assert segments(1, 2, 3, 4) == [1, 2, 3]  # a tie
    assert segments(5, 7) == [5, 7] and segments() == []
    random = np.random.default_rng(5)
    for size in range(4, 40):
        incomes = sorted({D(int(x)) for x in random.integers(0, 3 * size, size)})
        counts = [(x, int(random.integers(1, 4))) for x in incomes]
        if len(counts) > 3:
            assert three_segments(counts) == brute_force_segments(counts)


def test_the_forecast_follows_weekday_and_level(spark):
    weekly = [100, 100, 100, 100, 140, 160, 0]
    rows = days(1, weekly * 8) + days(2, [3 * r for r in weekly * 8]) + days(3, weekly)  # the last one has closed
    anchor = DAY + dt.timedelta(days=55)
    fact = spark.createDataFrame(rows, FACT_SALES_SCHEMA)
    found = store_revenue_forecast(fact, anchor).orderBy("store_id", "date_id").collect()
    assert [(r["store_id"], r["date_id"]) for r in found] == [(s, anchor + dt.timedelta(days=i)) for s in (1, 2) for i in range(1, 8)]
    assert [r["expected_revenue"] for r in found] == pytest.approx([*weekly, *(3 * r for r in weekly)], abs=0.01)
    again = store_revenue_forecast(spark.createDataFrame(rows[::-1], FACT_SALES_SCHEMA), anchor).orderBy("store_id", "date_id")
    assert again.collect() == found
    nothing = store_revenue_forecast(spark.createDataFrame(days(1, [0] * 9), FACT_SALES_SCHEMA), DAY + dt.timedelta(days=8))
    assert {r["expected_revenue"] for r in nothing.collect()} == {0.0}


def test_the_forecast_beats_the_mean_of_the_weekday(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    forecast = {(r[0], r[1]): r[2] for r in jobs.store_revenue_forecast(spark, folder).collect()}
    anchor = min(day for _, day in forecast) - dt.timedelta(days=1)
    plain = duck(folder).execute("""
        WITH later AS (SELECT DISTINCT store_id, date, revenue FROM sales_case_updates WHERE revenue >= 0 AND transactions >= 0),
             sold AS (SELECT DISTINCT store_id, date, revenue FROM sales_case WHERE revenue >= 0 AND transactions >= 0)
        SELECT l.store_id, l.date, any_value(l.revenue)::DOUBLE, avg(s.revenue)
        FROM later l JOIN sold s ON l.store_id = s.store_id AND dayofweek(l.date) = dayofweek(s.date)
        WHERE l.date BETWEEN $1::DATE + 1 AND $1::DATE + 7 AND s.date BETWEEN $1::DATE - 27 AND $1::DATE GROUP BY 1, 2""", [anchor]).fetchall()
    both = [(abs(forecast[s, d] - real), abs(mean - real)) for s, d, real, mean in plain if (s, d) in forecast]
    assert len(both) > 500
    assert sum(a for a, _ in both) < 0.85 * sum(b for _, b in both)


def expected_alerts(rows):
    checks = {(s, d): float(r) / t for s, d, r, t in rows if t}
    for (store, day), check in checks.items():
        before = [checks[store, d] for d in (day - dt.timedelta(days=i) for i in range(1, 29)) if (store, d) in checks]
        if len(before) >= 14 and abs(check - statistics.mean(before)) > max(3 * statistics.stdev(before), 0.01):
            yield store, day, pytest.approx(check), pytest.approx(statistics.mean(before)), pytest.approx(statistics.stdev(before), abs=1e-9)
