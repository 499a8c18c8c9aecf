"""Typed readers of the raw regions, stores and sales deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.schemas import INPUT_SCHEMAS

# File names of the deliveries inside an input folder: the first full batch and
# the later second batch of each table.
FIRST_BATCH = {"regions": "regions_case", "stores": "stores_case", "sales": "sales_case"}
SECOND_BATCH = {"regions": "regions_case_updates", "stores": "stores_case_updates", "sales": "sales_case_updates"}


def read_input(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input with its declared schema, keeping every record as it is.

    Columns are matched by name and extra columns are ignored. Nothing is filtered,
    deduplicated or trimmed. Values that don't fit their declared type become null, and
    further decimal places are rounded. In headed CSV an empty field, or one that does
    not parse as its declared type, becomes null and the record is kept.
    """
    schema = INPUT_SCHEMAS[table]
    if fmt == "parquet":
        df = spark.read.parquet(path)
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{path} lacks columns {missing}")
        return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt == "csv":
        # Read every field as text first, so that the header decides which column is
        # which and a bad value becomes null rather than failing the record.
        text = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
                .option("inferSchema", "false").csv(path))
        missing = [f.name for f in schema.fields if f.name not in text.columns]
        if missing:
            raise ValueError(f"{path} lacks columns {missing}")
        out = []
        for f in schema.fields:
            raw = F.col(f.name)
            if f.dataType.typeName() == "date":
                value = F.try_to_date(raw, "yyyy-MM-dd")
            elif f.dataType.typeName() == "string":
                value = raw
            else:
                value = raw.try_cast(f.dataType)
            out.append(value.alias(f.name))
        return text.select(*out)
    raise ValueError(f"unsupported input format {fmt!r}")


def read_untyped(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The first delivery's Parquet tables with the types of their files, so that an audit
    sees lengths and decimal places before a cast to the declared type changes them."""
    base = folder.rstrip("/")
    return {table: spark.read.parquet(f"{base}/{name}.parquet") for table, name in FIRST_BATCH.items()}


def read_batch(spark: SparkSession, folder: str, batch: str = "first", fmt: str = "parquet") -> dict[str, DataFrame]:
    """The three raw tables of one delivery in `folder`: {'regions', 'stores', 'sales'}."""
    names = FIRST_BATCH if batch == "first" else SECOND_BATCH
    suffix = ".parquet" if fmt == "parquet" else ".csv"
    base = folder.rstrip("/")
    return {table: read_input(spark, f"{base}/{name}{suffix}", table, fmt) for table, name in names.items()}
