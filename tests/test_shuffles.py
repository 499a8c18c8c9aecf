"""Daily sales are by far the largest table: they cross the network as seldom as the work allows."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.operators import cleaning, loading, quality, store_history
from storelens.plans import build
from storelens.schemas import FACT_SALES_SCHEMA, REGIONS_SCHEMA, SALES_SCHEMA, STORES_SCHEMA
from storelens.sources import warehouse
from storelens.sources.warehouse import Warehouse

DAY = dt.date(2024, 5, 1)


def exchanges(df) -> list[str]:
    """Shuffles of a plan by store or day, before adaptive execution changes it."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((?:store_id|date)[^)]*\)", plan)


@pytest.fixture
def sales(spark):
    rows = [(s, DAY + dt.timedelta(days=d), Decimal(s + d), 1) for s in (1, 2, 3) for d in (0, 1, 5)]
    return spark.createDataFrame([*rows, rows[0]], SALES_SCHEMA)


def test_unique_sales_stay_with_their_store(spark, sales):
    stores = spark.createDataFrame([(1,), (2,)], "store_id long")
    fact = loading.load_fact_sales(sales, stores, loading.load_dim_date(spark))
    by_store = fact.groupBy("store_id").agg(F.count("date_id").alias("n"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    found = exchanges(by_store)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(found) == 2 and not any("date" in e for e in found)  # the sales and the stores, once each
    assert {r[0]: r[1] for r in by_store.collect()} == {1: 3, 2: 3}


def test_clean_sales_are_not_grouped_before_their_shuffle(sales):
    clean = cleaning.clean_sales(sales)
    assert len(exchanges(clean)) == 1 and "date" not in exchanges(clean)[0]
    assert clean.count() == 9


def test_audited_sales_need_no_shuffle_by_key(spark, sales):
    stores = spark.createDataFrame([(1,), (2,)], "store_id long")
    fact = loading.load_fact_sales(sales.distinct().localCheckpoint(), stores, loading.load_dim_date(spark), unique=True)
    assert not any("date" in e for e in exchanges(fact)) and fact.count() == 6


def test_spans_of_stores_leave_out_unknown_stores_and_days(spark, sales):
    late = spark.createDataFrame([(1, dt.date(2090, 1, 1), Decimal(1), 1)], SALES_SCHEMA)
    spans = loading.store_spans(sales.union(late), spark.createDataFrame([(1,), (9,)], "store_id long"), loading.load_dim_date(spark))
    assert [tuple(r) for r in spans.collect()] == [(1, DAY, DAY + dt.timedelta(days=5))]


def test_orphans_are_counted_by_value(spark, sales):
    parents = spark.createDataFrame([(1,)], "store_id long")
    report = quality.check_foreign_key(sales, "store_id", parents, "store_id", "sales", "stores")
    assert tuple(report.first())[3:] == (6, 2)
    none = quality.check_foreign_key(sales.limit(0), "store_id", parents, "store_id", "sales", "stores")
    assert tuple(none.first())[3:] == (0, 0)


def test_store_months_are_summed_once(spark):
    rows = [(1, DAY, Decimal(5), None, Decimal(100)), (2, DAY, Decimal(9), DAY, Decimal(100))]
    star = spark.createDataFrame(rows, "store_id long, date_id date, revenue decimal(12,2), opening_date date, avg_income decimal(10,2)")
    norm = store_history.time_to_norm(star.repartition("store_id"), DAY)
    assert "LogicalRDD" not in norm._jdf.queryExecution().optimizedPlan().toString()  # the daily rows aren't read again
    assert [(r["age_months"], r["reached"]) for r in norm.collect()] == [(0, 1)]


def test_few_delivered_rows_leave_the_fact_where_it_is(spark):
    days = spark.range(1000).select("id", F.lit(DAY).alias("date_id"), F.lit(5).cast("decimal(12,2)").alias("revenue"), F.lit(1).alias("transactions"))
    fact = days.withColumnRenamed("id", "store_id")
    batch = fact.filter("store_id < 3").withColumn("revenue", (F.col("revenue") + F.col("store_id")).cast("decimal(12,2)"))
    changed = build.changed_fact_rows(fact, batch)
    assert sorted(r["store_id"] for r in changed.collect()) == [1, 2]
    assert "BroadcastHashJoin [store_id" in changed._jdf.queryExecution().executedPlan().toString() and "LeftSemi" in str(changed._jdf.queryExecution().optimizedPlan())


def test_staged_sales_become_the_fact_without_a_shuffle(spark, sales, tmp_path, monkeypatch):
    plans, store = {}, Warehouse._store

    def noted(self, name, df, *more):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(self, name, df, *more)

    monkeypatch.setattr(Warehouse, "_store", noted)
    raw = {"regions": spark.createDataFrame([("North", 10, Decimal(5))], REGIONS_SCHEMA), "sales": sales,
           "stores": spark.createDataFrame([(1, "A", "North", DAY), (2, "B", "North", None)], STORES_SCHEMA)}
    fact = build.build_warehouse(spark, raw, str(tmp_path)).read_fact()
    assert not re.search(r"Exchange (hash|range)partitioning", plans["fact_sales"])
    assert sorted(map(tuple, fact.collect())) == sorted(set(map(tuple, sales.filter("store_id < 3").collect())))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"  # as before the build


def test_baselines_of_alerts_are_computed_once(spark, sales, tmp_path, monkeypatch):
    wh, plans, replace = Warehouse(spark, str(tmp_path)), [], Warehouse.replace_months

    def noted(self, name, rows, months):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return replace(self, name, rows, months)

    monkeypatch.setattr(Warehouse, "replace_months", noted)
    days = [(1, DAY + dt.timedelta(days=d), Decimal(900 if d == 20 else 10 + d % 2), 1) for d in range(25)]
    wh.write_fact(spark.createDataFrame(days, FACT_SALES_SCHEMA))
    build.refresh_check_alerts(wh, wh.read_fact())
    assert len(plans) == 1 and "Window" not in plans[0]  # the layout by month samples these rows before it deals them
    assert [r["date_id"] for r in wh.read("check_alerts").collect()] == [DAY + dt.timedelta(days=20)]


def test_large_deliveries_are_merged_without_a_shuffle_of_the_fact(spark, tmp_path, monkeypatch):
    plans, store = [], Warehouse._store

    def noted(self, name, df, *more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(self, name, df, *more)

    days = [dt.date(2024, month, day) for month in (5, 6, 7) for day in (1, 2, 3)]
    wh = Warehouse(spark, str(tmp_path), most_delta_bytes=0)
    wh.write_fact(spark.createDataFrame([(s, day, Decimal(s), 1) for s in (1, 2) for day in days], FACT_SALES_SCHEMA))
    monkeypatch.setattr(Warehouse, "_store", noted)
    monkeypatch.setattr(warehouse, "MOST_SENT_ROWS", 2)
    changes = [(1, days[0], Decimal(9), 2), (3, days[1], Decimal(9), 2), (1, days[3], Decimal(9), 2)]
    changes += [(s, days[6], Decimal(9), 2) for s in (1, 2, 3)]  # more than are sent to every task
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    wh.upsert_fact(spark.createDataFrame(changes, FACT_SALES_SCHEMA))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    merges = plans[1:]  # after the changes as they came
    assert ["BroadcastHashJoin" in plan and "hashpartitioning" not in plan for plan in merges] == [True, True, False]
    expected = {(s, day): (Decimal(s), 1) for s in (1, 2) for day in days} | {(s, day): (r, t) for s, day, r, t in changes}
    rows = [((r["store_id"], r["date_id"]), (r["revenue"], r["transactions"])) for r in wh.read_fact().collect()]
    assert len(rows) == len(expected) and dict(rows) == expected
