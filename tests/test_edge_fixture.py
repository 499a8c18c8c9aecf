"""Warehouse and marts on the hand-made edge-case delivery."""

import datetime as dt
from decimal import Decimal as D

import pytest

from fixture_tables import REGIONS, SALES, write_delivery
from helpers import duck, same_rows
from storelens import jobs
from storelens.sql import available, reference_sql
from storelens.operators.cleaning import DuplicateKeyError


@pytest.fixture(scope="module")
def folder(spark):
    return write_delivery(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_edge_rows(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    relation = duck(folder).execute(reference_sql(name))
    assert df.columns == [c[0] for c in relation.description]
    assert same_rows(df.collect(), relation.fetchall())


def test_layers_and_anchor(spark, folder):
    assert jobs.load_dim_regions(spark, folder).count() == 3
    assert jobs.load_dim_stores(spark, folder).count() == 4
    assert jobs.load_fact_sales(spark, folder).count() == 9
    anchor = jobs.fact_anchor_date(spark, folder).first()
    assert anchor["anchor"] == dt.date(2024, 12, 31)
    assert anchor["window_90_start"] == dt.date(2024, 10, 2)
    assert anchor["window_year_start"] == dt.date(2023, 12, 31)


def test_region_ids_in_name_order(spark, folder):
    assert rows(jobs.load_dim_regions(spark, folder).select("region", "region_id")) == [
        ("Alpha", 1), ("Beta", 2), ("Gamma", 3)]


def test_sales_region_month(spark, folder):
    assert rows(jobs.sales_region_month(spark, folder)) == [
        ("Alpha", 2023, 12, D("150.00"), 15, 1), ("Alpha", 2024, 10, D("1599.00"), 31, 1),
        ("Alpha", 2024, 12, D("450.00"), 20, 2), ("Beta", 2024, 12, D("40.00"), 5, 1),
        ("Gamma", 2024, 12, D("0.00"), 0, 1)]


def test_avg_check_interval(spark, folder):
    got = {r["region"]: r for r in jobs.avg_check_ci_region_last90(spark, folder).collect()}
    assert all(got["Gamma"][c] is None for c in ["avg_check", "std_error", "ci_lower", "ci_upper"])
    assert got["Alpha"]["avg_check"] == pytest.approx(20.0)
    assert got["Alpha"]["std_error"] == pytest.approx(5.0)
    assert (got["Alpha"]["ci_lower"], got["Alpha"]["ci_upper"]) == (pytest.approx(10.2), pytest.approx(29.8))
    assert got["Beta"]["avg_check"] == pytest.approx(8.0)
    assert got["Beta"]["std_error"] is None


def test_cohort_revenue(spark, folder):
    assert rows(jobs.cohort_revenue_region(spark, folder)) == [
        ("Alpha", "Rich", dt.date(2023, 12, 1), dt.date(2023, 12, 1), 70.0),
        ("Alpha", "Rich", dt.date(2023, 12, 1), dt.date(2024, 10, 1), 799.5),
        ("Alpha", "Rich", dt.date(2023, 12, 1), dt.date(2024, 12, 1), 150.0),
        ("Beta", "Depressed", dt.date(2024, 6, 1), dt.date(2024, 12, 1), 40.0),
        ("Gamma", "Moderate", dt.date(2020, 1, 1), dt.date(2024, 12, 1), 0.0)]


def test_revenue_decomposition(spark, folder):
    assert rows(jobs.revenue_decomposition_last90(spark, folder)) == [
        ("Alpha", "Rich", D("1050.00"), 50, 21.0), ("Beta", "Depressed", D("40.00"), 5, 8.0),
        ("Gamma", "Moderate", D("0.00"), 0, None)]


def test_cells_and_observations(spark, folder):
    cells = sorted((r["region"], r["store_age"], r["avg_check"]) for r in jobs.aov_by_store_age(spark, folder).collect())
    assert cells == [("Alpha", "new", 15.0), ("Alpha", "old", 30.0), ("Beta", "new", 8.0), ("Gamma", "old", None)]
    assert jobs.revenue_observations(spark, folder).count() == 6
    aov = jobs.aov_observations(spark, folder).collect()
    assert len(aov) == 6 and sum(r["aov"] is None for r in aov) == 2


def test_rejected_rows_and_losses(spark, folder):
    rejected = rows(jobs.rejected_sales_rows(spark, folder).select("store_id", "reason"))
    assert rejected == [(1, "outside_calendar"), (5, "unknown_store")]
    losses = {(r["table_name"], r["stage"]): r["row_count"] for r in jobs.load_loss_report(spark, folder).collect()}
    assert losses[("sales", "raw")] == 11 and losses[("sales", "fact")] == 9
    assert losses[("regions", "dim")] == 3 and losses[("stores", "dim")] == 4


def test_exact_copy_of_a_region_collapses(spark):
    folder = write_delivery(spark, regions=REGIONS + [("Alpha", 1000000, D("45000.00"))])
    assert jobs.load_dim_regions(spark, folder).count() == 3
    assert rows(jobs.sales_region_month(spark, folder))[0] == ("Alpha", 2023, 12, D("150.00"), 15, 1)


def test_conflicting_region_stops_the_build(spark):
    folder = write_delivery(spark, regions=REGIONS + [("Alpha", 999, D("45000.00"))])
    audit = {(r["table_name"], r["rule"]): r["violations"] for r in jobs.audit_raw_inputs(spark, folder).collect()}
    assert audit[("regions", "key_duplicates.clean")] == 1
    with pytest.raises(DuplicateKeyError):
        jobs.warehouse_build(spark, folder)
    with pytest.raises(Exception, match="holds different rows"):
        jobs.load_dim_regions(spark, folder).collect()


def test_negative_and_unknown_sales(spark):
    folder = write_delivery(spark, sales=SALES + [(1, dt.date(2024, 11, 1), D("-1.00"), 3),
                                                  (99, dt.date(2024, 11, 2), D("5.00"), 1)])
    rules = {r["rule"]: r["violations"] for r in jobs.audit_rules(spark, folder).collect()}
    assert rules == {"revenue_nonneg": 1, "transactions_nonneg": 0}
    fks = {r["child_column"]: r["orphan_rows"] for r in jobs.audit_foreign_keys(spark, folder).collect()}
    assert fks["store_id"] == 1
    assert jobs.load_fact_sales(spark, folder).count() == 9
    assert jobs.clean_sales(spark, folder).filter("revenue < 0").count() == 0


def test_second_batch_update_and_insert(spark):
    folder = write_delivery(spark, sales2=[(1, dt.date(2024, 12, 31), D("200.00"), 10),
                                           (3, dt.date(2024, 12, 30), D("60.00"), 5)],
                            regions2=[("Aaa", 1, D("1.00"))])
    fact = {(r["store_id"], r["date_id"]): r for r in jobs.upsert_fact_batch(spark, folder).collect()}
    assert len(fact) == 10
    assert fact[(1, dt.date(2024, 12, 31))]["revenue"] == D("200.00")
    ids = rows(jobs.upsert_dim_regions_batch(spark, folder).select("region", "region_id"))
    assert ids == [("Aaa", 4), ("Alpha", 1), ("Beta", 2), ("Gamma", 3)]
    stored = rows(jobs.incremental_load(spark, folder))
    assert stored == sorted(tuple(r) for r in fact.values())


def test_upsert_is_idempotent(spark):
    from storelens.operators import loading
    folder = write_delivery(spark, sales2=[(1, dt.date(2024, 12, 31), D("200.00"), 10)])
    once = jobs.upsert_fact_batch(spark, folder)
    batch = once.filter("store_id = 1 and date_id = date'2024-12-31'")
    twice = loading.upsert(once, batch, ["store_id", "date_id"])
    assert rows(once) == rows(twice)


def test_conflicting_batch_is_rejected_before_anything_is_applied(spark):
    from storelens.plans import build
    from storelens.session import scratch_folder
    from storelens.sources.inputs import read_batch
    folder = write_delivery(spark, regions2=[("Aaa", 1, D("1.00"))],
                            sales2=[(1, dt.date(2024, 12, 31), D("200.00"), 10),
                                    (1, dt.date(2024, 12, 31), D("201.00"), 10)])
    wh = build.build_warehouse(spark, read_batch(spark, folder), scratch_folder(spark, "test-reject"))
    before = rows(wh.read("dim_regions"))
    with pytest.raises(DuplicateKeyError):
        build.incremental_load(spark, read_batch(spark, folder, "second"), wh)
    assert rows(wh.read("dim_regions")) == before
    assert wh.read_fact().count() == 9
