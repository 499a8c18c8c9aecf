"""Every job that has reference SQL returns the same rows as DuckDB on the sample tables."""

import os

import pytest

from helpers import duck, same_rows
from storelens import jobs
from storelens.sql import available, reference_sql


@pytest.fixture(scope="module")
def con(sample_dir):
    return duck(sample_dir)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sample_dir, con, name):
    df = getattr(jobs, name)(spark, sample_dir)
    relation = con.execute(reference_sql(name))
    assert df.columns == [c[0] for c in relation.description]
    assert same_rows(df.collect(), relation.fetchall())


def test_every_reference_statement_has_a_job():
    assert all(hasattr(jobs, name) for name in available())
    assert os.path.basename(__file__)
