"""A hand-made retail delivery with one row per edge case, written as raw Parquet inputs.

Every value is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from storelens.schemas import REGIONS_SCHEMA, SALES_SCHEMA, STORES_SCHEMA

from helpers import write_tables

REGIONS = [
    (" Alpha ", 1000000, D("45000.00")),   # trimmed; Rich boundary
    ("Beta", 500000, D("26000.00")),       # Depressed boundary
    ("Gamma", 750000, D("26000.01")),      # Moderate
    ("Void", 0, D("30000.00")),            # dropped with its store and sale
]
STORES = [
    (1, "A", " Alpha ", dt.date(2023, 12, 31)),   # new, on the boundary
    (2, "B", " Alpha ", dt.date(2023, 12, 30)),   # old
    (3, "C", "Beta", dt.date(2024, 6, 15)),       # new
    (4, "D", "Gamma", dt.date(2020, 1, 1)),       # old
    (5, "E", "Void", dt.date(2020, 1, 1)),        # dropped
]
SALES = [
    (1, dt.date(2024, 12, 31), D("100.00"), 10),  # anchor
    (1, dt.date(2024, 10, 2), D("600.00"), 30),   # first day of the 90-day window
    (1, dt.date(2024, 10, 1), D("999.00"), 1),    # just outside it
    (2, dt.date(2024, 12, 30), D("50.00"), 0),    # null check that still counts as a row
    (2, dt.date(2024, 12, 29), D("300.00"), 10),
    (2, dt.date(2023, 12, 31), D("70.00"), 7),    # first day of the one-year window
    (2, dt.date(2023, 12, 30), D("80.00"), 8),    # just outside it
    (3, dt.date(2024, 12, 31), D("40.00"), 5),    # one-row region
    (4, dt.date(2024, 12, 31), D("0.00"), 0),     # region with no check
    (5, dt.date(2024, 12, 31), D("10.00"), 1),    # dropped store
    (1, dt.date(2031, 1, 1), D("10.00"), 1),      # outside the calendar; must not move the anchor
]


def write_delivery(spark, regions=REGIONS, stores=STORES, sales=SALES,
                   regions2=(), stores2=(), sales2=()) -> str:
    folder = tempfile.mkdtemp(prefix="storelens-fixture-", dir="/tmp")
    return write_tables(spark, folder, {
        "regions_case": (REGIONS_SCHEMA, list(regions)),
        "stores_case": (STORES_SCHEMA, list(stores)),
        "sales_case": (SALES_SCHEMA, list(sales)),
        "regions_case_updates": (REGIONS_SCHEMA, list(regions2)),
        "stores_case_updates": (STORES_SCHEMA, list(stores2)),
        "sales_case_updates": (SALES_SCHEMA, list(sales2)),
    })
