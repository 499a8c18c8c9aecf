"""Physical plans: filters reach the scan, no Python runs on fact rows, and the
uniqueness check of the fact is one grouped aggregation."""

from storelens import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_to_the_scan(spark, sample_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    wh = jobs.FirstBatch.read(spark, sample_dir)
    plan = plan_of(wh.window_90())
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters" in plan
    assert f"GreaterThanOrEqual(date,{wh.anchor.window_90_start.isoformat()})" in plan.replace(" ", "")


def test_marts_have_no_python_on_rows(spark, sample_dir):
    for job in [jobs.avg_check_ci_region_last90, jobs.sales_region_month, jobs.cohort_revenue_region,
                jobs.underperforming_stores, jobs.underperforming_store_audit,
                jobs.cohort_benchmark]:
        plan = plan_of(job(spark, sample_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sample_dir):
    plan = plan_of(jobs.kpi_totals(spark, sample_dir))
    sales_scans = [line for line in plan.splitlines() if "sales_case.parquet" in line]
    assert sales_scans and all("city" not in line for line in sales_scans)


def test_fact_uniqueness_is_a_partial_aggregation(spark, sample_dir):
    plan = plan_of(jobs.load_fact_sales(spark, sample_dir))
    assert "partial_min" in plan and "raise_error" in plan


def test_store_audit_branches_share_the_fact_shuffle(spark, sample_dir):
    df = jobs.underperforming_store_audit(spark, sample_dir)
    df.collect()
    reused = [line for line in plan_of(df).splitlines() if "ReusedExchange" in line]
    assert any("store_id" in line and "date" in line for line in reused)


def test_new_store_benchmark_reads_only_months_since_their_opening(spark, sample_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    first = jobs.FirstBatch.read(spark, sample_dir).anchor.window_year_start.replace(day=1)
    plan = plan_of(jobs.cohort_benchmark(spark, sample_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert f"GreaterThanOrEqual(date,{first.isoformat()})" in plan.replace(" ", "")


def test_store_days_are_not_shuffled_by_region(spark, sample_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = jobs.underperforming_stores(spark, sample_dir)
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert "store_id" in joins[0]
