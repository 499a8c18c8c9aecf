"""The audit list of underperforming stores in Rich regions, against a direct computation."""

import math
import statistics

import pytest

from storelens.operators import marts, reporting

# One region pattern repeated under three incomes: store 1 has a low check, a
# zero-transaction day and below-average traffic; stores 2 and 3 are above it.
PATTERN = [(1, 100.0, 10), (1, 90.0, 10), (1, 0.0, 0), (2, 200.0, 10), (2, 220.0, 10), (3, 150.0, 10), (3, 160.0, 10)]
INCOMES = {"Rich": 50000.0, "Edge": 45000.0, "Middle": 30000.0}
SCHEMA = "store_id bigint, region string, avg_income double, revenue double, transactions bigint"


def star_rows():
    rows = []
    for offset, (region, income) in enumerate(INCOMES.items()):
        rows += [(offset * 10 + s, region, income, r, t) for s, r, t in PATTERN]
    return rows


def stores_of(star):
    return star.select("store_id", "region").distinct()


def expected_for(region_rows):
    aovs = [r / t for _, _, _, r, t in region_rows if t]
    mean = statistics.fmean(aovs)
    lower = mean - 1.96 * statistics.stdev(aovs) / math.sqrt(len(region_rows))
    traffic = statistics.fmean(t for *_, t in region_rows)
    listed = {}
    for store in sorted({r[0] for r in region_rows}):
        days = [r for r in region_rows if r[0] == store]
        store_aovs = [r / t for _, _, _, r, t in days if t]
        check = statistics.fmean(store_aovs)
        if check < lower:
            store_traffic = statistics.fmean(t for *_, t in days)
            below = sum(a < lower for a in store_aovs)
            listed[store] = (check, mean, lower, store_traffic, traffic, below, len(store_aovs))
    return listed


def test_lists_low_check_stores_of_rich_regions_only(spark):
    rows = star_rows()
    star = spark.createDataFrame(rows, SCHEMA)
    got = {r["store_id"]: r for r in reporting.underperforming_store_audit(star, marts.avg_check_ci(star), stores_of(star)).collect()}
    expected = {}
    for region in ["Rich", "Edge"]:
        expected.update(expected_for([r for r in rows if r[1] == region]))
    assert set(got) == set(expected) == {1, 11}
    for store, (check, mean, lower, store_traffic, traffic, below, with_aov) in expected.items():
        row = got[store]
        assert row["store_avg_check"] == pytest.approx(check)
        assert row["region_avg_check"] == pytest.approx(mean)
        assert row["region_ci_lower"] == pytest.approx(lower)
        assert row["check_ratio"] == pytest.approx(check / mean)
        assert row["store_avg_transactions"] == pytest.approx(store_traffic)
        assert row["region_avg_transactions"] == pytest.approx(traffic)
        assert row["traffic_ratio"] == pytest.approx(store_traffic / traffic)
        assert row["low_traffic"] is True
        assert (row["days_with_aov"], row["days_below"]) == (with_aov, below)
        assert row["share_below"] == pytest.approx(below / with_aov)


def test_region_without_interval_lists_nothing(spark):
    # a single store-day gives no standard deviation, so no lower bound
    star = spark.createDataFrame([(1, "Solo", 60000.0, 10.0, 2)], SCHEMA)
    assert reporting.underperforming_store_audit(star, marts.avg_check_ci(star), stores_of(star)).count() == 0
