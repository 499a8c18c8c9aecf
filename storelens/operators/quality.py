"""Integrity audits of the raw inputs and the clean layer.

Parquet tables carry no primary-key or check constraints, so the constraints the
warehouse declares are re-aimed as audit jobs. Each audit is a single aggregate
per table (plus one grouped count for keys and one anti-join per reference), and
returns a small report table that can stop a build before anything is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import exceeds_decimal, longer_than
from storelens.operators.cleaning import DuplicateKeyError, by_store, clean_regions, clean_sales, clean_stores
from storelens.operators.loading import load_dim_date
from storelens.schemas import CALENDAR_END, CALENDAR_START, INPUT_KEYS, MAX_TEXT_LENGTH

# Columns each raw input declares NOT NULL.
REQUIRED_COLUMNS = {
    "regions": ["region", "population", "avg_income"],
    "stores": ["store_id", "city", "region", "opening_date"],
    "sales": ["store_id", "date", "revenue", "transactions"],
}
# Text columns limited to MAX_TEXT_LENGTH code points.
TEXT_LIMITS = [("regions", "region"), ("stores", "city"), ("stores", "region")]
# Decimal columns and their declared (precision, scale).
DECIMAL_LIMITS = [("regions", "avg_income", 10, 2), ("sales", "revenue", 12, 2)]
TABLE_ORDER = ["regions", "stores", "sales"]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, violations): rows in which each column is null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "violations").select(
        F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("bigint"))


def check_key(df: DataFrame, table: str, layer: str, keys: list[str]) -> DataFrame:
    """(table_name, layer, null_keys, duplicate_keys, surplus_rows) for one declared key.

    One grouped count over the key; the map-side partial count collapses repeated
    copies before the shuffle.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    duplicated = ~any_null & (F.col("_n") > 1)
    report = grouped.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count_if(duplicated).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(duplicated, F.col("_n") - 1)), F.lit(0)).alias("surplus_rows"))
    return report.select(F.lit(table).alias("table_name"), F.lit(layer).alias("layer"),
                         *[F.col(c).cast("bigint").alias(c) for c in ["null_keys", "duplicate_keys", "surplus_rows"]])


def check_foreign_key(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
                      child_table: str, parent_table: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent value exactly.

    Equal references are counted first, so that one row of each meets the parents."""
    parents = parent.select(F.col(parent_column).alias(child_column)).distinct()
    values = child.filter(F.col(child_column).isNotNull()).groupBy(child_column).agg(F.count(F.lit(1)).alias("_n"))
    orphans = values.join(parents, child_column, "left_anti")
    report = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"))
    return report.select(F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
                         F.lit(parent_table).alias("parent_table"),
                         F.col("orphan_rows").cast("bigint"), F.col("orphan_values").cast("bigint"))


def check_rule(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    """(table_name, rule, violations): rows where a rule is false; a null result passes."""
    counts = df.agg(*[F.count_if(~F.coalesce(pred, F.lit(True))).alias(name) for name, pred in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint"))


def _outside_decimal(df: DataFrame, column: str, precision: int, scale: int) -> F.Column:
    """Whether a value needs more digits than declared; no value of a type that has no more can."""
    stored = df.schema[column].dataType
    if isinstance(stored, T.DecimalType) and stored.scale <= scale and stored.precision - stored.scale <= precision - scale:
        return F.lit(False)
    return exceeds_decimal(column, precision, scale)


def check_types(df: DataFrame, table: str, text_cols: list[str], decimal_cols: list[tuple[str, int, int]],
                max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """(table_name, column_name, violations) for declared text lengths and decimal sizes."""
    exprs = [F.count_if(longer_than(c, max_length)).alias(c) for c in text_cols]
    exprs += [F.count_if(_outside_decimal(df, c, p, s)).alias(c) for c, p, s in decimal_cols]
    names = text_cols + [c for c, _, _ in decimal_cols]
    counts = df.agg(*exprs)
    return counts.unpivot([], names, "column_name", "violations").select(
        F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("bigint"))


# Audits over one delivery ------------------------------------------------------

def clean_layer(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"regions": clean_regions(raw["regions"]), "stores": clean_stores(raw["stores"]),
            "sales": clean_sales(raw["sales"])}


def audit_not_null(raw: dict[str, DataFrame]) -> DataFrame:
    return _union_all([check_not_null(raw[t], t, REQUIRED_COLUMNS[t]) for t in TABLE_ORDER])


def audit_keys(raw: dict[str, DataFrame], clean: dict[str, DataFrame] | None = None, tables: list[str] = TABLE_ORDER) -> DataFrame:
    clean = clean or clean_layer(raw)
    frames = []
    for t in tables:
        for layer, df in (("raw", raw[t]), ("clean", clean[t])):
            keys = df.select(*INPUT_KEYS[t])
            frames.append(check_key(by_store(keys) if t == "sales" else keys, t, layer, INPUT_KEYS[t]))
    return _union_all(frames)


def audit_foreign_keys(spark: SparkSession, raw: dict[str, DataFrame],
                       clean: dict[str, DataFrame] | None = None) -> DataFrame:
    clean = clean or clean_layer(raw)
    calendar = load_dim_date(spark, CALENDAR_START, CALENDAR_END)
    return _union_all([
        check_foreign_key(clean["stores"], "region", clean["regions"], "region", "stores", "regions"),
        check_foreign_key(clean["sales"], "store_id", clean["stores"], "store_id", "sales", "stores"),
        check_foreign_key(clean["sales"], "date", calendar, "date_id", "sales", "dim_date"),
    ])


def audit_rules(raw: dict[str, DataFrame]) -> DataFrame:
    return check_rule(raw["sales"], "sales", {"revenue_nonneg": F.col("revenue") >= 0,
                                              "transactions_nonneg": F.col("transactions") >= 0})


def audit_types(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for t in TABLE_ORDER:
        texts = [c for tt, c in TEXT_LIMITS if tt == t]
        decimals = [(c, p, s) for tt, c, p, s in DECIMAL_LIMITS if tt == t]
        if texts or decimals:
            frames.append(check_types(raw[t], t, texts, decimals))
    return _union_all(frames)


def value_rules(df: DataFrame, table: str) -> list[tuple[str, F.Column]]:
    """(rule, violation condition) of every per-row rule of a raw table, in report order."""
    rules = [(f"not_null.{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS[table]]
    if table == "sales":
        rules += [("revenue_nonneg", F.col("revenue") < 0), ("transactions_nonneg", F.col("transactions") < 0)]
    rules += [(f"max_length.{c}", longer_than(c, MAX_TEXT_LENGTH)) for t, c in TEXT_LIMITS if t == table]
    rules += [(f"precision.{c}", _outside_decimal(df, c, p, s)) for t, c, p, s in DECIMAL_LIMITS if t == table]
    return rules


def _value_report(df: DataFrame, table: str) -> DataFrame:
    """All per-row rules of one raw table counted in a single scan."""
    rules = value_rules(df, table)
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
                      for i, (name, _) in enumerate(rules)])
    return counts.select(F.explode(pairs).alias("x")).select(F.lit(table).alias("table_name"), "x.rule",
                                                             "x.violations")


def audit_raw_inputs(spark: SparkSession, raw: dict[str, DataFrame], clean: dict[str, DataFrame] | None = None,
                     sales_keys: dict[str, int] | None = None) -> DataFrame:
    """All audits as one (table_name, rule, violations) report.

    Each raw table is scanned once for all of its per-row rules (nulls, signs, text
    lengths, decimal sizes) and once for its key count; the clean tables once each.
    `sales_keys` are the counts of `clean_sales_counting_keys`, which spare those of the sales.
    """
    clean = clean or clean_layer(raw)
    values = [_value_report(raw[t], t) for t in TABLE_ORDER]
    if sales_keys is not None:
        counted = [("sales", f"key_{what}.{layer}", sales_keys.get(f"{layer}_{what}", 0))
                   for layer in ("raw", "clean") for what in ("nulls", "duplicates")]
        values.append(spark.createDataFrame(counted, "table_name string, rule string, violations bigint"))
    keys = audit_keys(raw, clean, [t for t in TABLE_ORDER if t != "sales" or sales_keys is None]).select("table_name", "layer", F.explode(F.array(
        F.struct(F.lit("key_nulls.").alias("p"), F.col("null_keys").alias("v")),
        F.struct(F.lit("key_duplicates.").alias("p"), F.col("duplicate_keys").alias("v")))).alias("k"))
    key_rules = keys.select("table_name", F.concat("k.p", "layer").alias("rule"), F.col("k.v").alias("violations"))
    fks = audit_foreign_keys(spark, raw, clean).select(
        F.col("child_table").alias("table_name"), F.concat(F.lit("foreign_key."), "child_column").alias("rule"),
        F.col("orphan_rows").alias("violations"))
    return _union_all(values + [key_rules, fks])


def clean_key_violations(report: DataFrame) -> list[tuple[str, int]]:
    """Tables whose clean layer holds a key twice, from an audit_raw_inputs report."""
    rows = report.filter((F.col("rule") == "key_duplicates.clean") & (F.col("violations") > 0)).collect()
    return [(r["table_name"], int(r["violations"])) for r in rows]


def assert_clean_keys(report: DataFrame) -> None:
    """Stop a build when a clean table holds a key with two different rows."""
    bad = clean_key_violations(report)
    if bad:
        detail = ", ".join(f"{t}: {n} keys" for t, n in bad)
        raise DuplicateKeyError(f"clean tables hold repeated keys with different values ({detail})")


# Reconciliation -----------------------------------------------------------------

def load_loss_report(raw: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """Rows reaching each layer, so that losses through cleaning and lookups show.

    `tables` holds dim_regions, dim_stores and fact of the same load. All counts are
    taken in one union of single-row aggregates.
    """
    clean = clean_layer(raw)
    sales = raw["sales"]
    passing = sales.filter((F.col("revenue") >= 0) & (F.col("transactions") >= 0))
    stages = [
        ("regions", "raw", raw["regions"]), ("regions", "clean", clean["regions"]),
        ("regions", "dim", tables["dim_regions"]),
        ("stores", "raw", raw["stores"]), ("stores", "clean", clean["stores"]),
        ("stores", "dim", tables["dim_stores"]),
        ("sales", "raw", sales), ("sales", "passing_rules", passing), ("sales", "fact", tables["fact"]),
    ]
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(t).alias("table_name"), F.lit(s).alias("stage"), "row_count") for t, s, df in stages]
    # Clean sales are counted by store once, for both of their stages.
    known = tables["dim_stores"].select("store_id").distinct().withColumn("_known", F.lit(1))
    stores = clean["sales"].groupBy("store_id").agg(F.count(F.lit(1)).alias("_n")).join(known, "store_id", "left")
    both = stores.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("clean"),
                      F.coalesce(F.sum(F.col("_n") * F.col("_known")), F.lit(0)).alias("known_store"))
    counts.append(both.unpivot([], ["clean", "known_store"], "stage", "row_count").select(F.lit("sales").alias("table_name"), "stage", "row_count"))
    return _union_all(counts)


def rejected_sales_rows(raw_sales: DataFrame, dim_stores: DataFrame,
                        start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Every raw sales row that does not reach the fact, with the first reason.

    Reasons in order: null_value, negative_value, unknown_store, outside_calendar.
    Repeated rejected rows are listed as many times as they occur.
    """
    stores = dim_stores.select("store_id", F.lit(True).alias("_known"))
    flagged = raw_sales.join(stores, "store_id", "left")
    reason = (F.when(F.col("revenue").isNull() | F.col("transactions").isNull(), F.lit("null_value"))
              .when((F.col("revenue") < 0) | (F.col("transactions") < 0), F.lit("negative_value"))
              .when(F.col("_known").isNull(), F.lit("unknown_store"))
              .when(~F.col("date").between(F.lit(start), F.lit(end)) | F.col("date").isNull(),
                    F.lit("outside_calendar")))
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("store_id", "date", "revenue", "transactions", "reason"))
