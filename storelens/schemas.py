"""Declared schemas of the raw inputs and warehouse tables, and the business constants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

# Raw deliveries, as the source systems declare them.
REGIONS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("avg_income", T.DecimalType(10, 2)),
])
STORES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opening_date", T.DateType()),
])
SALES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("revenue", T.DecimalType(12, 2)),
    T.StructField("transactions", T.IntegerType()),
])
INPUT_SCHEMAS = {"regions": REGIONS_SCHEMA, "stores": STORES_SCHEMA, "sales": SALES_SCHEMA}

# Warehouse layers.
DIM_REGIONS_SCHEMA = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("avg_income", T.DecimalType(10, 2)),
])
DIM_STORES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("opening_date", T.DateType()),
])
DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date_id", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])
FACT_SALES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("date_id", T.DateType()),
    T.StructField("revenue", T.DecimalType(12, 2)),
    T.StructField("transactions", T.IntegerType()),
])
SALES_REGION_MONTH_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("total_revenue", T.DecimalType(18, 2)),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("stores_count", T.IntegerType()),
])
CHECK_ALERTS_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("date_id", T.DateType()),
    T.StructField("avg_check", T.DoubleType()),
    T.StructField("expected_check", T.DoubleType()),
    T.StructField("baseline_sd", T.DoubleType()),
])

# Keys declared on each table.
INPUT_KEYS = {"regions": ["region"], "stores": ["store_id"], "sales": ["store_id", "date"]}
FACT_KEYS = ["store_id", "date_id"]

# Calendar of the warehouse: one row per day, both ends included.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Longest text a VARCHAR(255) column accepts.
MAX_TEXT_LENGTH = 255

# Income classes: at or above RICH_INCOME is Rich, at or below DEPRESSED_INCOME is Depressed.
RICH_INCOME = Decimal("45000.00")
DEPRESSED_INCOME = Decimal("26000.00")

# Trailing windows end at the anchor: 90 days back (91 dates) and one calendar year back.
WINDOW_DAYS = 90
WINDOW_MONTHS = 12

# Normal quantile of the 95% intervals of the marts and of the income effect.
Z_95 = 1.96
