"""Results do not depend on how the raw tables are split into files or ordered."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import RAW_TABLES, same_rows
from storelens import jobs


@pytest.fixture(scope="module")
def reshuffled(spark, sample_dir):
    folder = tempfile.mkdtemp(prefix="storelens-reshuffled-", dir="/tmp")
    for t in RAW_TABLES:
        df = spark.read.parquet(os.path.join(sample_dir, f"{t}.parquet"))
        df.orderBy(F.rand(17)).repartition(7).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["sales_region_month", "avg_check_ci_region_last90", "upsert_fact_batch",
                                  "upsert_dim_regions_batch", "anova_aov_region", "random_intercept_variance"])
def test_same_result_on_reshuffled_files(spark, sample_dir, reshuffled, name):
    job = getattr(jobs, name)
    assert same_rows(job(spark, sample_dir).collect(), job(spark, reshuffled).collect(), rel=1e-9)
