"""Staging clean of the raw inputs.

Cleaning normalises values and removes rows that are identical after
normalisation. It never picks a winner between two different rows of one key:
such a key makes the clean table invalid, which the key audit reports and the
loaders refuse (see `unique_on_key`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from storelens.functions.columns import month_start, round_money, trim_spaces


def normalise_regions(raw: DataFrame) -> DataFrame:
    """Usable region rows, normalised but not yet deduplicated."""
    return (raw.filter(F.col("region").isNotNull() & (F.col("population") > 0) & (F.col("avg_income") >= 0))
            .select(trim_spaces("region").alias("region"),
                    F.col("population").cast("bigint").alias("population"),
                    round_money("avg_income", 10).alias("avg_income")))


def normalise_stores(raw: DataFrame) -> DataFrame:
    """Store rows with a store and a region, trimmed but not yet deduplicated."""
    return (raw.filter(F.col("store_id").isNotNull() & F.col("region").isNotNull())
            .select(F.col("store_id").cast("bigint").alias("store_id"),
                    trim_spaces("city").alias("city"),
                    trim_spaces("region").alias("region"),
                    F.col("opening_date").cast("date").alias("opening_date")))


def normalise_sales(raw: DataFrame) -> DataFrame:
    """Sales rows with non-negative revenue and transactions (a null fails), rounded."""
    return (raw.filter((F.col("revenue") >= 0) & (F.col("transactions") >= 0))
            .select(F.col("store_id").cast("bigint").alias("store_id"),
                    F.col("date").cast("date").alias("date"),
                    round_money("revenue", 12).alias("revenue"),
                    F.col("transactions").cast("int").alias("transactions")))


def clean_regions(raw: DataFrame) -> DataFrame:
    """Keep non-null region, population > 0 and avg_income >= 0; trim, round; distinct rows."""
    return normalise_regions(raw).distinct()


def clean_stores(raw: DataFrame) -> DataFrame:
    """Keep rows with store_id and region; trim city and region; distinct rows."""
    return normalise_stores(raw).distinct()


def clean_sales(raw: DataFrame) -> DataFrame:
    """Keep revenue >= 0 and transactions >= 0; round revenue; distinct rows."""
    return by_store(normalise_sales(raw)).distinct()


def by_store(sales: DataFrame) -> DataFrame:
    """Daily sales with each store's rows in one partition.

    Sales hardly repeat, so grouping them before the shuffle would only fill the memory of the
    tasks that read them. A store has a row a day, so partitions stay even, and later steps by
    store, or by store and day, need no shuffle of their own."""
    return sales.repartition("store_id")


def by_day(sales: DataFrame) -> DataFrame:
    """Daily sales in partitions of adjacent days, with the rows of a store and day in one of them.

    Files written from them hold few months each, so a table by month needs no shuffle of its own."""
    return sales.repartitionByRange("date", "store_id")


def clean_sales_counting_keys(raw: DataFrame, dealt: Callable[[DataFrame], DataFrame] = by_store) -> tuple[DataFrame, Observation]:
    """The rows of `clean_sales`, and counts of raw and clean keys that are there once the rows are written.

    The rows of a key are neighbours in a sorted partition, which tells copies and repeated keys
    without a table of all keys in memory or another shuffle. A month's rows are sorted by store, which
    stores them in the least space. Counts: `raw_nulls` and `clean_nulls`
    (rows whose key has a null), `raw_duplicates` and `clean_duplicates` (other keys with several rows)."""
    usable = F.coalesce((F.col("revenue") >= 0) & (F.col("transactions") >= 0), F.lit(False))
    rows = raw.select(F.col("store_id").cast("bigint").alias("store_id"), F.col("date").cast("date").alias("date"),
                      round_money("revenue", 12).alias("revenue"), F.col("transactions").cast("int").alias("transactions"),
                      usable.alias("_usable"))
    key = Window.partitionBy(month_start("date"), "store_id", "date").orderBy(F.desc("_usable"), "revenue", "transactions")
    ranked = dealt(rows).select("*", F.row_number().over(key).alias("_nth"), F.rank().over(key).alias("_rank"),
                                F.dense_rank().over(key).alias("_value"))
    no_key = F.col("store_id").isNull() | F.col("date").isNull()
    clean = F.col("_usable") & (F.col("_nth") == F.col("_rank"))  # copies share the rank of the first of them
    counts = Observation()
    counted = ranked.observe(
        counts, F.count_if(no_key).alias("raw_nulls"), F.count_if(~no_key & (F.col("_nth") == 2)).alias("raw_duplicates"),
        F.count_if(no_key & clean).alias("clean_nulls"),
        F.count_if(~no_key & clean & (F.col("_value") == 2)).alias("clean_duplicates"))
    return counted.filter(clean).select("store_id", "date", "revenue", "transactions"), counts


class DuplicateKeyError(ValueError):
    """A key is held by two different rows of a table that must be unique on it."""


def key_conflict(values: list[str]) -> F.Column:
    """Aggregate condition: the rows of a group disagree in one of `values`.

    Two rows disagree when their values differ or when one is null and the other is
    not; identical copies agree.
    """
    row = F.struct(*values)
    return ~F.min(row).eqNullSafe(F.max(row))


def unique_on_key(df: DataFrame, keys: list[str], table: str) -> DataFrame:
    """One row per key, in a single shuffle; the query fails if a key holds different rows.

    Equivalent to `distinct()` followed by a primary-key check, but done as one
    grouped aggregation whose partial (map-side) step already collapses repeated
    copies, so a heavily repeated row never reaches one task whole. The least and greatest
    row of a key are compared whole: Spark then sorts by key, which takes half the memory
    of a hash table where nearly every row has a key of its own.
    """
    values = [c for c in df.columns if c not in keys]
    message = F.lit(f"{table}: a key of ({', '.join(keys)}) holds different rows")
    grouped = df.groupBy(*keys).agg(F.min(F.struct(*values)).alias("_row"), key_conflict(values).alias("_conflict"))
    checked = grouped.filter(F.when(F.col("_conflict"), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])
