"""The build counts repeated and missing keys of sales while it writes their clean rows."""

import datetime as dt
import re
from decimal import Decimal as D

from storelens.operators import cleaning, quality, store_history
from storelens.schemas import FACT_SALES_SCHEMA, SALES_SCHEMA

DAY, NEXT = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
ROWS = [
    (1, DAY, D("5.00"), 1), (1, DAY, D("5.00"), 1), (1, NEXT, D("5.00"), 1),  # a copy
    (2, DAY, D("5.00"), 1), (2, DAY, D("6.00"), 1), (2, DAY, D("6.00"), 2),  # one key, three clean rows
    (3, DAY, D("5.00"), 1), (3, DAY, D("-5.00"), 1), (3, NEXT, None, 1),  # only one row is usable
    (None, DAY, D("5.00"), 1), (None, DAY, D("5.00"), 1), (None, DAY, D("7.00"), 1), (4, None, D("5.00"), 1),
]


def test_keys_are_counted_as_by_the_audit(spark):
    raw = spark.createDataFrame(ROWS, SALES_SCHEMA)
    clean, counts = cleaning.clean_sales_counting_keys(raw)
    rows = sorted(map(str, clean.collect()))
    assert rows == sorted(map(str, cleaning.clean_sales(raw).collect()))
    assert counts.get == {"raw_nulls": 4, "raw_duplicates": 3, "clean_nulls": 3, "clean_duplicates": 1}
    for layer, table in (("raw", raw), ("clean", cleaning.clean_sales(raw))):
        report = quality.check_key(table, "sales", layer, ["store_id", "date"]).first()
        assert (report["null_keys"], report["duplicate_keys"]) == (counts.get[f"{layer}_nulls"], counts.get[f"{layer}_duplicates"])


def test_keys_are_counted_without_a_table_of_all_keys(spark):
    clean, _ = cleaning.clean_sales_counting_keys(spark.createDataFrame(ROWS, SALES_SCHEMA))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "HashAggregate" not in plan


def test_unique_rows_are_found_by_sorting(spark):
    raw = spark.createDataFrame(ROWS[:3], SALES_SCHEMA)
    unique = cleaning.unique_on_key(cleaning.by_store(raw), ["store_id", "date"], "sales")
    plan = unique._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan
    assert sorted(map(tuple, unique.collect())) == sorted({ROWS[0], ROWS[2]})


def test_delivered_days_are_found_by_sorting(spark):
    raw = spark.createDataFrame([(1, DAY + dt.timedelta(days=1), D("-5.00"), 1)] * 2, SALES_SCHEMA)
    fact = spark.createDataFrame([(1, DAY + dt.timedelta(days=d), D("5.00"), 1) for d in (0, 2, 8)], FACT_SALES_SCHEMA)
    gaps = store_history.delivery_gaps(fact, raw)
    keyed = re.findall(r"HashAggregate\(keys=\[store_id#\d+L?, date#", gaps._jdf.queryExecution().executedPlan().toString())
    assert not keyed  # a table of all delivered days in memory
    assert sorted(tuple(r)[3:] for r in gaps.collect()) == [(1, 0), (1, 1)]
