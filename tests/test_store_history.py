"""Revenue drivers, stability of differences, declines, new stores' way to the norm, and missing days."""

import datetime as dt
import math
from decimal import Decimal as D

import numpy as np
import pytest

from storelens.operators import store_history
from storelens.operators.stats.resampling import difference_stability

DAY = dt.date(2024, 1, 1)
STAR = "store_id long, date_id date, revenue decimal(12,2), transactions int, opening_date date, region string, avg_income decimal(10,2)"


def star(spark, rows):
    """Store-days from (store, day, revenue, transactions), with (opening, region, income) if given."""
    full = [(s, DAY + dt.timedelta(days=d), D(r), t, *(more or (None, "a", D(30000)))) for s, d, r, t, *more in rows]
    return spark.createDataFrame(full, STAR)


def test_revenue_effects_sum_to_the_change(spark):
    before, now = (DAY, DAY + dt.timedelta(days=9)), (DAY + dt.timedelta(days=10), DAY + dt.timedelta(days=19))
    only_now = (None, "new", D(1))
    without_sales = (None, "empty", D(1))
    rows = star(spark, [(1, 0, 100, 10), (1, 10, 140, 10), (2, 11, 100, 20), (1, 20, 999, 9),
                        (5, 12, 70, 7, *only_now), (6, 1, 5, 0, *without_sales), (6, 13, 9, 0, *without_sales)])
    found = {r["region"]: tuple(r)[1:] for r in store_history.revenue_change_drivers(rows, now, before).collect()}
    assert found["a"] == pytest.approx((100, 240, 110.844, 64.840, -35.684), abs=1e-3)
    assert sum(found["a"][2:]) == pytest.approx(140)
    assert found["new"] == (0, 70, 70, 0, 0)
    assert found["empty"] == (5, 9, 0, 0, 4)


def test_decline_is_found_where_it_starts(spark):
    steady = [(2, d, 10, 1) for d in range(10)]
    falling = [(1, d, 10 if d < 5 else 0, 1) for d in range(10)]
    found = {r["store_id"]: tuple(r)[1:] for r in store_history.store_declines(star(spark, steady + falling)).collect()}
    assert found[1] == pytest.approx((10, 1.5, DAY + dt.timedelta(days=5), 1.0, 0.0)) or (
        found[1][0] == 10 and found[1][1] == pytest.approx(1.5) and found[1][2:] == (DAY + dt.timedelta(days=5), 1.0, 0.0))
    assert found[2] == (5, 0.0, None, None, None)  # the other store's revenue is 0 on the last five days


def test_stores_that_are_not_there_yet_count_while_they_sell(spark):
    def months(store, opening, revenues):
        first = opening.replace(day=1)
        days = [(first + dt.timedelta(days=31 * i)).replace(day=1) for i in range(len(revenues))]
        return [(store, d, D(r), 1, opening, "a", D(30000)) for d, r in zip(days, revenues, strict=True)]

    opened = dt.date(2024, 1, 1)
    rows = months(9, dt.date(2020, 1, 1), [])
    rows += [(9, (opened + dt.timedelta(days=31 * i)).replace(day=1), D(100), 1, None, "a", D(30000)) for i in range(4)]
    rows += months(1, opened, [100]) + months(2, opened, [50, 60, 120]) + months(3, opened, [10, 10]) + months(4, opened, [1, 1, 1, 1])
    found = store_history.time_to_norm(spark.createDataFrame(rows, STAR), opened).orderBy("age_months").collect()
    assert [tuple(r)[1:4] for r in found] == [(0, 4, 1), (1, 3, 0), (2, 2, 1), (3, 1, 0)]
    assert [r["share_reached"] for r in found] == pytest.approx([0.25, 0.25, 0.625, 0.625])


def test_gaps_skip_closing_days_and_tell_rejected_rows(spark):
    monday = DAY  # the store never sells on Sundays
    sold = [d for d in range(14) if d % 7 != 6 and d not in (4, 5, 7, 9)]
    fact = star(spark, [(1, d, 10, 1) for d in sold] + [(2, 0, 10, 1)])
    raw = spark.createDataFrame([(1, monday + dt.timedelta(days=d), D(-1), 1) for d in (5, 5, 9)],
                                "store_id long, date date, revenue decimal(12,2), transactions int")
    found = sorted(tuple(r) for r in store_history.delivery_gaps(fact, raw).collect())
    day = lambda d: monday + dt.timedelta(days=d)
    assert found == [(1, day(4), day(7), 3, 1), (1, day(9), day(9), 1, 1)]


def test_intervals_agree_with_a_direct_resampling(spark):
    random = np.random.default_rng(3)
    rows = [(f"r{g:02d}", g * 100 + s, float(20 + g / 4 + random.normal() * 2 + random.normal()))
            for g in range(12) for s in range(15) for _ in range(4)]
    rows += [("single", 9999, 20.0), ("single", 9999, None)]
    found = {r["region"]: r for r in difference_stability(spark.createDataFrame(rows, "region string, store_id long, aov double")).collect()}
    again = {r["region"]: r for r in difference_stability(spark.createDataFrame(rows[::-1], "region string, store_id long, aov double")).collect()}
    assert found["single"][1:5] == (1, 20.0, None, None) and 0 < found["single"]["share_top10"] < 0.64
    for g in (0, 6, 11):
        stores = np.array([[a for r, s, a in rows if s == g * 100 + k] for k in range(15)])
        times = random.poisson(1, (20_000, 15))
        times = times[times.sum(axis=1) > 0]
        low, high = np.quantile(times @ stores.sum(axis=1) / (4 * times.sum(axis=1)), [0.025, 0.975])
        mine = found[f"r{g:02d}"]
        assert mine["avg_check"] == pytest.approx(stores.mean())
        assert (mine["ci_lower"], mine["ci_upper"]) == pytest.approx((low, high), abs=0.2 * (high - low))
        assert again[f"r{g:02d}"]["ci_lower"] == pytest.approx(mine["ci_lower"], rel=1e-12)
    assert math.isclose(sum(r["share_top10"] for r in found.values()), 10, abs_tol=0.1)
