"""Stored warehouse: rebuild and restart give one build's tables; incremental refresh
of the region-month mart equals a full recompute."""

import os

from helpers import same_rows
from storelens.plans import build
from storelens.session import scratch_folder
from storelens.sources.inputs import read_batch
from storelens.sources.warehouse import LAYERS

TABLES = [name for name in LAYERS]


def snapshot(wh):
    return {name: sorted(tuple(r) for r in wh.read(name).collect()) for name in TABLES}


def test_restart_after_partial_run_equals_one_build(spark, sample_dir):
    raw = read_batch(spark, sample_dir)
    clean = build.build_warehouse(spark, raw, scratch_folder(spark, "test-build"))
    expected = snapshot(clean)

    root = scratch_folder(spark, "test-restart")
    wh = build.build_warehouse(spark, raw, root)
    # Leave the warehouse as a run stopped half-way would: a table replaced by a
    # fragment and another missing entirely (made-up damage for the test).
    wh.write("dim_stores", wh.read("dim_stores").limit(3))
    wh.write("sales_region_last90", wh.read("sales_region_last90").limit(0))
    wh.write("fact_sales", wh.read("fact_sales").filter("month_start = date'2025-12-01'"))
    restarted = build.restart_warehouse(spark, raw, root)
    assert snapshot(restarted) == expected
    again = build.restart_warehouse(spark, raw, root)
    assert snapshot(again) == expected


def test_incremental_mart_refresh_equals_full_recompute(spark, sample_dir):
    raw = read_batch(spark, sample_dir)
    wh = build.build_warehouse(spark, raw, scratch_folder(spark, "test-incremental"))
    before = wh.read("sales_region_month").collect()
    refreshed = build.incremental_region_month_refresh(spark, read_batch(spark, sample_dir, "second"), wh).collect()
    assert not same_rows(refreshed, before)  # the batch changed some months
    full = build.refresh_sales_region_month(wh).collect()  # a full recompute on the merged fact
    assert same_rows(refreshed, full)


def test_incremental_load_marts_equal_a_full_refresh(spark, sample_dir):
    raw = read_batch(spark, sample_dir)
    wh = build.build_warehouse(spark, raw, scratch_folder(spark, "test-load"))
    build.incremental_load(spark, read_batch(spark, sample_dir, "second"), wh)
    stored = {name: wh.read(name).collect() for name in build.MART_NAMES}
    build.refresh_marts(wh)
    for name in build.MART_NAMES:
        assert same_rows(stored[name], wh.read(name).collect()), name


def test_applying_the_second_batch_twice_changes_nothing(spark, sample_dir):
    raw = read_batch(spark, sample_dir)
    wh = build.build_warehouse(spark, raw, scratch_folder(spark, "test-twice"))
    second = read_batch(spark, sample_dir, "second")
    build.incremental_load(spark, second, wh)
    once = snapshot(wh)
    build.incremental_load(spark, second, wh)
    assert snapshot(wh) == once
    assert os.path.basename(wh.root)
