"""Loads that stop at any write leave the warehouse as it was; small batches stay small."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fixture_tables import write_delivery
from storelens import jobs
from storelens.plans import build
from storelens.schemas import FACT_SALES_SCHEMA
from storelens.session import scratch_folder
from storelens.sources.inputs import read_batch
from storelens.sources.warehouse import LAYERS, Warehouse


class Stopped(Exception):
    pass


def snapshot(wh):
    return {name: sorted(map(str, wh.read(name).collect())) for name in LAYERS}


def test_load_that_stops_at_any_write_can_be_rerun(spark, monkeypatch):
    folder = write_delivery(spark)
    raw = read_batch(spark, folder)
    second = {"regions": raw["regions"].withColumn("population", F.col("population") + 5), "stores": raw["stores"].withColumn("city", F.lit("moved")),
              "sales": raw["sales"].withColumn("revenue", (F.col("revenue") + 1).cast("decimal(12,2)"))}
    expected = build.build_warehouse(spark, raw, scratch_folder(spark, "test-whole"))
    before = snapshot(expected)
    after = snapshot(build.incremental_load(spark, second, expected))
    assert after != before

    wh = build.build_warehouse(spark, raw, scratch_folder(spark, "test-stopped"))
    store, done = Warehouse._store, []

    def stop_after(self, name, *rest):
        folder = store(self, name, *rest)
        if name == last:
            raise Stopped
        done.append(name)
        return folder

    monkeypatch.setattr(Warehouse, "_store", stop_after)
    for last in ("dim_regions", "dim_stores", "fact_sales", "sales_region_month", "sales_region_last90"):
        with pytest.raises(Stopped):
            build.incremental_load(spark, second, wh)
        assert snapshot(wh) == before
    last = None
    assert snapshot(build.incremental_load(spark, second, wh)) == after


def fact(spark, rows):
    return spark.createDataFrame([(s, dt.date(2024, m, d), D(r), 1) for s, m, d, r in rows], FACT_SALES_SCHEMA)


@pytest.mark.parametrize("most_delta_bytes", [0, 1 << 20])
def test_small_batches_replace_and_add_rows(spark, most_delta_bytes):
    wh = Warehouse(spark, scratch_folder(spark, "test-deltas"), most_delta_bytes)
    wh.write_fact(fact(spark, [(s, m, 1, 10) for s in (1, 2) for m in range(1, 7)]))
    months = dict(wh._table("fact_sales")["months"])
    wh.upsert_fact(fact(spark, [(1, 2, 1, 20), (1, 5, 1, 20), (3, 5, 2, 20)]))
    wh.upsert_fact(fact(spark, [(1, 5, 1, 30), (1, 7, 3, 30)]))
    found = {(r[0], r[1].month, r[1].day): int(r[2]) for r in wh.read_fact().collect()}
    assert found == {(s, m, 1): 10 for s in (1, 2) for m in range(1, 7)} | {(1, 2, 1): 20, (3, 5, 2): 20, (1, 5, 1): 30, (1, 7, 3): 30}
    table = wh._table("fact_sales")
    if most_delta_bytes:
        assert table["months"] == months and len(table["deltas"]) == 2  # nothing but the batches was written
    else:
        assert not table["deltas"] and {m for m, f in table["months"].items() if f == months.get(m)} == {"2024-01-01", "2024-03-01", "2024-04-01", "2024-06-01"}


def test_latest_day_needs_one_month(spark):
    wh = Warehouse(spark, scratch_folder(spark, "test-anchor"))
    wh.write_fact(fact(spark, [(1, m, 5, 10) for m in range(1, 7)]))
    assert [r[1] for r in wh.latest_month().collect()] == [dt.date(2024, 6, 5)]
    plan = wh.latest_month()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan and "2024-06-01" in plan
    wh.upsert_fact(fact(spark, [(1, 8, 9, 1)]))
    assert max(r[1] for r in wh.latest_month().collect()) == dt.date(2024, 8, 9)


def test_tables_kept_by_a_job_are_released_by_the_next(spark, sample_dir):
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    for name in ("kpi_totals", "avg_check_ci_region_last90", "anova_aov_region"):
        getattr(jobs, name)(spark, sample_dir).collect()
    few = cached()
    for name in ("market_types_pc2", "traffic_vs_check", "anova_aov_region"):
        getattr(jobs, name)(spark, sample_dir).collect()
    assert cached() <= few
