"""Loads that repeat, stop half-way or replace a table leave the same warehouse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.operators.loading import load_dim_regions
from storelens.operators.reporting import cohort_growth
from storelens.operators.stats.mixed import design
from storelens.schemas import FACT_SALES_SCHEMA, SALES_REGION_MONTH_SCHEMA
from storelens.session import scratch_folder
from storelens.sources.warehouse import Warehouse


def test_region_ids_are_dense_on_a_large_dimension(spark):
    names = spark.range(100_000).select(F.format_string("region %06d", F.pmod(F.xxhash64("id"), F.lit(10**9)) * 100_000 + F.col("id")).alias("region"),
                                        F.col("id").alias("population"), F.lit(1).cast("decimal(10,2)").alias("avg_income"))
    first = load_dim_regions(names)
    assert first.agg(F.countDistinct("region_id"), F.min("region_id"), F.max("region_id")).first()[:] == (100_000, 1, 100_000)
    more = spark.createDataFrame([("zz new", 1, None)], "region string, population long, avg_income decimal(10,2)")
    assert load_dim_regions(more, first).where("region = 'zz new'").first()["region_id"] == 100_001


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replacing_a_partitioned_table_leaves_no_old_partition(spark, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        wh = Warehouse(spark, scratch_folder(spark, "test"))
        rows = [(1, dt.date(2024, 1, 1), None, 1), (1, dt.date(2024, 2, 1), None, 1)]
        wh.write_fact(spark.createDataFrame(rows, FACT_SALES_SCHEMA))
        wh.write_fact(spark.createDataFrame(rows[:1], FACT_SALES_SCHEMA))
        assert wh.read_fact().count() == 1
        wh.write("sales_region_month", spark.createDataFrame([], SALES_REGION_MONTH_SCHEMA))
        assert wh.read("sales_region_month").schema.fieldNames() == SALES_REGION_MONTH_SCHEMA.fieldNames()
        assert wh.read("sales_region_month").count() == 0
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_one_store_age_level_gives_no_indicator(spark):
    rows = spark.createDataFrame([("a", 1.0, "old", 2.0)], "region string, revenue double, store_age string, avg_income double")
    terms = design(rows, "revenue", ["avg_income"], {"store_age": "new"}, "region", {"store_age": ["old"]})[1]
    assert terms == ["Intercept", "avg_income"]


def test_opening_month_has_no_growth(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    rows = spark.createDataFrame([("a", months[1], m, 10.0 * i) for i, m in enumerate(months, 1)],
                                 "region string, cohort_month date, sales_month date, avg_revenue double")
    found = {r["months_since_opening"]: r["growth"] for r in cohort_growth(rows).collect()}
    assert found == {0: None, 1: 0.5}
