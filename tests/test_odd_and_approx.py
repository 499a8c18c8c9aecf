"""Approximate store counts, and behaviour on tables with nulls, copies and repeated keys."""

import os

import pytest

from helpers import duck, same_rows
from storelens import jobs
from storelens.operators.cleaning import DuplicateKeyError
from storelens.sql import reference_sql


def test_approximate_store_counts_stay_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {(r["region"], r["year"], r["month"]): r for r in jobs.approx_region_month_stores(spark, folder).collect()}
    exact = {(r["region"], r["year"], r["month"]): r for r in jobs.sales_region_month(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, row in exact.items():
        assert approx[key]["total_revenue"] == row["total_revenue"]
        assert approx[key]["total_transactions"] == row["total_transactions"]
        assert abs(approx[key]["stores_count_approx"] - row["stores_count"]) <= max(1, 0.05 * row["stores_count"])


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", ["clean_regions", "clean_stores", "clean_sales", "audit_raw_inputs",
                                  "load_dim_regions", "region_groups", "upsert_dim_regions_batch"])
def test_store_independent_jobs_run_on_odd_tables(spark, odd_dir, name):
    relation = duck(odd_dir).execute(reference_sql(name))
    assert same_rows(getattr(jobs, name)(spark, odd_dir).collect(), relation.fetchall())


def test_repeated_store_keys_stop_the_build(spark, odd_dir):
    audit = {(r["table_name"], r["rule"]): r["violations"] for r in jobs.audit_raw_inputs(spark, odd_dir).collect()}
    assert audit[("stores", "key_duplicates.clean")] > 0
    with pytest.raises(DuplicateKeyError):
        jobs.warehouse_build(spark, odd_dir)
    with pytest.raises(Exception, match="holds different rows"):
        jobs.load_dim_stores(spark, odd_dir).collect()
