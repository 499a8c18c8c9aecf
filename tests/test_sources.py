"""Raw input readers: Parquet and headed CSV with the declared schema."""

import os
import tempfile

from helpers import same_rows
from storelens.sources.inputs import read_batch, read_input


def test_parquet_inputs_equal_the_tables(spark, sample_dir):
    raw = read_batch(spark, sample_dir)
    direct = spark.read.parquet(os.path.join(sample_dir, "sales_case.parquet"))
    assert raw["sales"].count() == direct.count()
    assert raw["sales"].schema.simpleString() == "struct<store_id:bigint,date:date,revenue:decimal(12,2),transactions:int>"


def test_csv_round_trip_keeps_every_record(spark, sample_dir):
    folder = tempfile.mkdtemp(prefix="storelens-csv-", dir="/tmp")
    for table, name in [("regions", "regions_case"), ("stores", "stores_case"), ("sales", "sales_case")]:
        original = read_input(spark, os.path.join(sample_dir, f"{name}.parquet"), table)
        (original.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(folder, f"{name}.csv")))
        back = read_input(spark, os.path.join(folder, f"{name}.csv"), table, "csv")
        assert back.schema == original.schema
        # CSV writes empty strings and nulls alike, so compare with empty text as null.
        expected = [tuple(None if v == "" else v for v in r) for r in original.collect()]
        assert same_rows(back.collect(), expected)


def test_csv_bad_values_become_null(spark):
    folder = tempfile.mkdtemp(prefix="storelens-csv-", dir="/tmp")
    path = os.path.join(folder, "sales.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up rows: a good one, an unparsable number, a bad date and an extra column.
        f.write("transactions,store_id,date,revenue,note\n")
        f.write("5,1,2024-01-02,10.50,x\n")
        f.write("five,2,2024-01-03,11.00,y\n")
        f.write("3,3,2024-13-45,12.00,z\n")
        f.write(",4,2024-01-05,,w\n")
    rows = sorted(tuple(r) for r in read_input(spark, path, "sales", "csv").collect())
    assert len(rows) == 4
    assert rows[1][3] is None
    assert rows[2][1] is None
    assert rows[3][2] is None and rows[3][3] is None
    assert [r[0] for r in rows] == [1, 2, 3, 4]
