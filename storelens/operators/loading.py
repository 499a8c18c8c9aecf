"""Dimensional loading: surrogate keys, type-1 upserts, the calendar and the fact.

Every loader is a pure function from DataFrames to a DataFrame; writing is left
to `storelens.sources.warehouse`. Upserts never delete a row of the target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.session import materialize
from storelens.functions.columns import iso_weekday
from storelens.operators.cleaning import by_store, normalise_regions, normalise_sales, normalise_stores, unique_on_key
from storelens.schemas import CALENDAR_END, CALENDAR_START


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Type-1 merge: source rows replace target rows of the same key (even with nulls),
    new keys are inserted, and no target row is deleted. Source keys must be unique."""
    kept = target.join(source.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert source rows whose key the target lacks; existing target rows win."""
    new = source.join(target.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return target.unionByName(new)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the values of the row that is greatest in `order`.

    A grouped max_by, which aggregates partially on the map side, so a key repeated
    many times never travels whole to one task.
    """
    values = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def dense_ids(df: DataFrame, order_by: str, id_col: str, offset: int = 0) -> DataFrame:
    """Number the rows offset + 1, offset + 2, ... in `order_by` order without one big task.

    The rows are range-partitioned and sorted; each partition numbers its own rows,
    and a small table of per-partition counts (one row per partition) supplies the
    running offsets. The sorted rows are stored with their partition number first, so
    that counts and numbering see the same partitions.
    """
    ordered = materialize(df.orderBy(order_by).withColumn("_part", F.spark_partition_id()), "numbered")
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = (counts.withColumn("_before", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("_part", "_before"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_by))
    numbered = ordered.join(F.broadcast(before), "_part").withColumn("_local", local)
    return (numbered.withColumn(id_col, (F.lit(offset) + F.col("_before") + F.col("_local")).cast("int"))
            .drop("_part", "_before", "_local"))


def assign_keys(existing: DataFrame | None, incoming: DataFrame, natural_key: str, id_col: str) -> DataFrame:
    """Surrogate ids for members of `incoming`: known members keep their id, new
    members get max(existing id) + 1, + 2, ... in natural-key order.

    Returns one row per member over both inputs: (natural_key, id_col).
    """
    names = incoming.select(natural_key).distinct()
    if existing is None:
        return dense_ids(names, natural_key, id_col).select(natural_key, id_col)
    known = existing.select(natural_key, id_col)
    new = names.join(known.select(natural_key), natural_key, "left_anti")
    top = existing.agg(F.max(id_col)).first()[0] or 0
    fresh = dense_ids(new, natural_key, id_col, offset=int(top)).select(natural_key, id_col)
    return known.unionByName(fresh)


def load_dim_regions(clean: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Region dimension: ids as `assign_keys` gives them, population and income upserted
    by name. The unique rows are numbered directly, without a join back to their names.

    `clean` must hold each region once; a name with two different rows fails the load.
    """
    cols = ["region_id", "region", "population", "avg_income"]
    source = unique_on_key(clean, ["region"], "regions")
    if existing is None:
        return dense_ids(source, "region", "region_id").select(*cols)
    known_ids = existing.select("region", "region_id")
    known = source.join(known_ids, "region").select(*cols)
    new = source.join(known_ids.select("region"), "region", "left_anti")
    top = existing.agg(F.max("region_id")).first()[0] or 0
    fresh = dense_ids(new, "region", "region_id", offset=int(top)).select(*cols)
    return upsert(existing.select(*cols), known.unionByName(fresh), ["region"])


def resolve_stores(clean: DataFrame, dim_regions: DataFrame) -> DataFrame:
    """Clean stores whose region equals a dimension region exactly, with its id."""
    return (clean.join(dim_regions.select("region", "region_id"), "region", "inner")
            .select("store_id", "city", "region_id", "opening_date"))


def load_dim_stores(clean: DataFrame, dim_regions: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Store dimension: resolve region ids; stores whose region does not resolve are left out.

    Loading into an existing dimension overwrites matched stores, even with nulls,
    and inserts the rest. A store_id with two different clean rows fails the load.
    """
    source = resolve_stores(unique_on_key(clean, ["store_id"], "stores"), dim_regions)
    if existing is None:
        return source
    return upsert(existing.select("store_id", "city", "region_id", "opening_date"), source, ["store_id"])


def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end, both included, as column `date_id`.

    The days are generated in parallel from a range of day numbers.
    """
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_id"))


def load_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                  existing: DataFrame | None = None) -> DataFrame:
    """Calendar with year, quarter, month, day and ISO weekday; existing days are kept."""
    d = F.col("date_id")
    calendar = date_series(spark, start, end).select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), iso_weekday(d).alias("weekday"))
    if existing is None:
        return calendar
    return insert_missing(existing, calendar, ["date_id"])


def load_fact_sales(clean: DataFrame, dim_stores: DataFrame, dim_date: DataFrame,
                    existing: DataFrame | None = None, unique: bool = False) -> DataFrame:
    """Daily store sales fact: clean sales whose store and date the dimensions know.

    Other rows are dropped without error. Zero-transaction days and days before a
    store's opening are kept. A (store_id, date) with two different rows fails the
    load. Loading into an existing fact overwrites matching keys and inserts the rest.
    `unique` tells that an audit has found each key once in `clean`, which spares a shuffle.
    """
    rows = clean if unique else unique_on_key(by_store(clean), ["store_id", "date"], "sales")
    source = resolve_sales(rows, dim_stores, dim_date)
    if existing is None:
        return source
    return upsert(existing.select("store_id", "date_id", "revenue", "transactions"), source, ["store_id", "date_id"])


def resolve_sales(clean: DataFrame, dim_stores: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Clean sales of known stores on calendar days, renamed to the fact's columns.

    The calendar has a fixed size (one row per day of its span), so it is broadcast;
    the store dimension grows with the chain and is left to Spark's size-checked
    join selection.
    """
    known = clean.join(dim_stores.select("store_id"), "store_id", "left_semi")
    on_calendar = known.join(F.broadcast(dim_date.select(F.col("date_id").alias("date"))), "date", "left_semi")
    return on_calendar.select("store_id", F.col("date").alias("date_id"), "revenue", "transactions")


def first_load(spark: SparkSession, raw: dict[str, DataFrame], dim_regions: DataFrame | None = None,
               dim_stores: DataFrame | None = None) -> dict[str, DataFrame]:
    """Lazy first-batch warehouse from raw inputs: dimensions, calendar and fact.

    The loaders go straight from normalised rows to key-unique rows in one grouped
    step each, failing on a key with two different rows. Already materialised
    dimensions can be passed in.
    """
    regions = normalise_regions(raw["regions"])
    stores = normalise_stores(raw["stores"])
    sales = normalise_sales(raw["sales"])
    dim_regions = dim_regions if dim_regions is not None else load_dim_regions(regions)
    dim_stores = dim_stores if dim_stores is not None else load_dim_stores(stores, dim_regions)
    dim_date = load_dim_date(spark)
    fact = load_fact_sales(sales, dim_stores, dim_date)
    return {"dim_regions": dim_regions, "dim_stores": dim_stores, "dim_date": dim_date, "fact": fact,
            "fact_spans": store_spans(sales, dim_stores, dim_date)}


def store_spans(clean: DataFrame, dim_stores: DataFrame, dim_date: DataFrame) -> DataFrame:
    """First and last day of each store in the fact, from clean sales that may still repeat.

    The days of a store become one row before the join with the dimension."""
    on_calendar = clean.join(F.broadcast(dim_date.select(F.col("date_id").alias("date"))), "date", "left_semi")
    spans = on_calendar.groupBy("store_id").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    return spans.join(dim_stores.select("store_id"), "store_id", "left_semi")
