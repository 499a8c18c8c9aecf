"""The stored warehouse: where each layer's tables live and how they are replaced.

Every write makes a new folder of Parquet files below `<root>/<layer>/<table>`, and a small list,
`<root>/versions/<number>.json`, names the folders that make up the warehouse. The list is renamed
into place last, so readers see a change whole or not at all, and a job that stops leaves the
warehouse as it was. Several tables can change together (`Warehouse.together`). Folders that no
list names any more are left for whoever looks after the storage.

The fact is partitioned by `month_start` (the first day of the sale's month), so trailing windows
prune whole months. Small batches of changed rows are stored as they are, beside the months; a
reader puts them in the place of the rows with their keys. Once they outgrow MOST_DELTA_BYTES, up
to which they are small enough to broadcast, the months that they touch are rewritten: a few months
at a time, so that their changes can be sent to the stored rows and these needn't be shuffled.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import month_start
from storelens.operators.loading import latest_per_key
from storelens.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    CHECK_ALERTS_SCHEMA,
    DIM_DATE_SCHEMA,
    DIM_REGIONS_SCHEMA,
    DIM_STORES_SCHEMA,
    FACT_SALES_SCHEMA,
    REGIONS_SCHEMA,
    SALES_REGION_MONTH_SCHEMA,
    SALES_SCHEMA,
    STORES_SCHEMA,
)
from storelens.session import new_run_id

FACT_PARTITION = "month_start"
FACT_KEYS = ["store_id", "date_id"]
MOST_DELTA_BYTES = 32 << 20  # of changed fact rows beside the months
MOST_DELTAS = 16  # folders of them; more become one
MOST_SENT_ROWS = 4_000_000  # keys of stores or of changes to every task, about as many as stored changes of the fact

# Layer of every table the warehouse owns.
LAYERS = {
    "stg_regions": "stg", "stg_stores": "stg", "stg_sales": "stg",
    "dim_regions": "dim", "dim_stores": "dim", "dim_date": "dim",
    "fact_sales": "fact",
    "sales_region_month": "marts", "avg_check_ci_region_last90": "marts",
    "sales_cohort_region": "marts", "sales_region_last90": "marts",
}

# Declared schemas of the tables that can start empty.
SCHEMAS = {
    "stg_regions": REGIONS_SCHEMA, "stg_stores": STORES_SCHEMA, "stg_sales": SALES_SCHEMA,
    "dim_regions": DIM_REGIONS_SCHEMA, "dim_stores": DIM_STORES_SCHEMA, "dim_date": DIM_DATE_SCHEMA,
    "fact_sales": FACT_SALES_SCHEMA, "sales_region_month": SALES_REGION_MONTH_SCHEMA,
    "check_alerts": CHECK_ALERTS_SCHEMA,
}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of a warehouse table."""
    return spark.createDataFrame([], SCHEMAS[name])


def months_to_send(rows: DataFrame) -> list[list[dt.date]]:
    """The months of rows with a date_id, in groups whose rows can be sent to every task.

    A month with more than MOST_SENT_ROWS has a group of its own."""
    groups, held = [], 0
    counts = rows.groupBy(month_start("date_id").alias(FACT_PARTITION)).agg(F.count(F.lit(1)).alias("n"))
    for month, n in sorted(counts.collect()):  # the calendar's months at most
        if not groups or held + n > MOST_SENT_ROWS:
            groups.append([])
            held = 0
        groups[-1].append(month)
        held += n
    return groups


@contextmanager
def file_per_month(spark: SparkSession) -> Iterator[None]:
    """Writes by month inside keep a file open for each month, where Spark would else sort a task's rows by month."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(12 * (CALENDAR_END.year - CALENDAR_START.year + 1)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class Warehouse:
    """Reads and writes of the warehouse tables under `root`, by one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, most_delta_bytes: int = MOST_DELTA_BYTES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.most_delta_bytes = most_delta_bytes
        self._pending: dict | None = None
        self._lock = Lock()

    # Versions ----------------------------------------------------------------------

    def _files(self, path: str):
        """The file system of a path below the root, and the path as it takes it."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _latest(self) -> tuple[int, dict]:
        """Number and contents of the newest list of folders."""
        files, folder = self._files("versions")
        if not files.exists(folder):
            return 0, {}
        numbers = [int(s.getPath().getName()[:-5]) for s in files.listStatus(folder) if s.getPath().getName().endswith(".json")]
        if not numbers:
            return 0, {}
        stream = files.open(self._files(f"versions/{max(numbers):08d}.json")[1])
        try:
            return max(numbers), json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, changes: dict) -> None:
        number, tables = self._latest()
        files, draft = self._files(f"versions/{new_run_id()}.draft")
        out = files.create(draft)
        out.write(json.dumps(tables | changes, indent=1).encode())
        out.close()
        if not files.rename(draft, self._files(f"versions/{number + 1:08d}.json")[1]):
            raise RuntimeError(f"another writer has changed the warehouse {self.root}")

    def _switch(self, changes: dict, at_once: bool = False) -> None:
        with self._lock:
            if self._pending is None or at_once:
                self._publish(changes)
            else:
                self._pending |= changes

    def _table(self, name: str) -> dict | None:
        if self._pending and name in self._pending:
            return self._pending[name]
        return self._latest()[1].get(name)

    @contextmanager
    def together(self) -> Iterator[None]:
        """All writes inside take effect at its end, or none if it is left by an error.

        Reads inside see what was written before them."""
        if self._pending is not None:
            yield
            return
        self._pending = {}
        try:
            yield
            changes, self._pending = self._pending, None
            if changes:
                self._publish(changes)
        finally:
            self._pending = None

    # Tables -------------------------------------------------------------------------

    def _store(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write rows to a new folder of the table and return it, relative to the root."""
        folder = f"{LAYERS.get(name, 'reports')}/{name}/{new_run_id()}"
        df.write.partitionBy(*partition_by or []).parquet(f"{self.root}/{folder}")
        return folder

    def exists(self, name: str) -> bool:
        return self._table(name) is not None

    def read(self, name: str) -> DataFrame:
        """Scan a table. The fact keeps its month partition column for pruning."""
        table = self._table(name)
        if table is None:
            raise ValueError(f"the warehouse {self.root} has no table {name}")
        if name == "fact_sales":
            return self._read_fact(table)
        if "months" in table:
            return self._read_months(table["months"], name).drop(FACT_PARTITION)
        reader = self.spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else self.spark.read
        return reader.parquet(f"{self.root}/{table['folder']}")

    def write(self, name: str, df: DataFrame, at_once: bool = False) -> None:
        """Replace a table with the rows of `df`; `at_once` also where others wait for each other."""
        if name == "fact_sales":
            self.write_fact(df)
        else:
            self._switch({name: {"folder": self._store(name, df)}}, at_once)

    def replace_months(self, name: str, rows: DataFrame, months: list[dt.date]) -> None:
        """Put `rows`, which have a date_id, in the place of a table's rows of these months.

        Other months stay as they are stored, and a table that doesn't exist yet begins with them."""
        stored = (self._table(name) or {"months": {}})["months"]
        others = {month: folder for month, folder in stored.items() if dt.date.fromisoformat(month) not in months}
        self._switch({name: {"months": others | self._months(rows, name)}})

    # The fact --------------------------------------------------------------------

    @staticmethod
    def fact_layout(fact: DataFrame, name: str = "fact_sales") -> DataFrame:
        """Fact rows, or those of another table by store and day, with their month partition, range-partitioned by day and store so
        that each write task covers a few adjacent days (few files per month). A month's rows are
        sorted by store, which stores them in the least space and sums them by store with little memory."""
        with_month = fact.select(*SCHEMAS[name].fieldNames()).withColumn(FACT_PARTITION, month_start("date_id"))
        # The month comes first, as writing by month asks for; else the rows are sorted twice.
        return with_month.repartitionByRange("date_id", "store_id").sortWithinPartitions(FACT_PARTITION, "store_id", "date_id")

    def _months(self, rows: DataFrame, name: str = "fact_sales", by_day: bool = False) -> dict[str, str]:
        """Store rows by month; returns each month's folder. Rows that come `by_day` are written as they come."""
        if by_day:
            with file_per_month(self.spark):
                folder = self._store(name, rows.withColumn(FACT_PARTITION, month_start("date_id")), [FACT_PARTITION])
        else:
            folder = self._store(name, self.fact_layout(rows, name), [FACT_PARTITION])
        files, path = self._files(folder)
        names = [s.getPath().getName() for s in files.listStatus(path)]
        return {n.removeprefix(f"{FACT_PARTITION}="): folder for n in names if n.startswith(FACT_PARTITION)}

    def _read_months(self, months: dict[str, str], name: str = "fact_sales") -> DataFrame:
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField(FACT_PARTITION, T.DateType())])
        folders = defaultdict(list)
        for month, folder in months.items():
            folders[folder].append(dt.date.fromisoformat(month))
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        return reduce(DataFrame.unionByName, [reader.parquet(f"{self.root}/{f}").where(F.col(FACT_PARTITION).isin(chosen))
                                              for f, chosen in folders.items()])

    def _read_deltas(self, folders: list[str]) -> DataFrame:
        """The latest stored change of each key."""
        rows = [self.spark.read.schema(FACT_SALES_SCHEMA).parquet(f"{self.root}/{f}").withColumn("_nth", F.lit(i))
                for i, f in enumerate(folders)]
        changes = rows[0].drop("_nth") if len(rows) == 1 else latest_per_key(reduce(DataFrame.unionByName, rows), FACT_KEYS, ["_nth"])
        return changes.withColumn(FACT_PARTITION, month_start("date_id"))

    def _read_fact(self, table: dict) -> DataFrame:
        fact = self._read_months(table["months"])
        if not table["deltas"]:
            return fact
        changes = self._read_deltas(table["deltas"])
        replaced = F.broadcast(changes.select(*FACT_KEYS))  # most_delta_bytes at most
        return fact.join(replaced, FACT_KEYS, "left_anti").unionByName(changes)

    def read_fact(self) -> DataFrame:
        """The fact with its declared columns only."""
        return self.read("fact_sales").select(*FACT_SALES_SCHEMA.fieldNames())

    def latest_month(self) -> DataFrame:
        """Fact rows among which the latest day is: those of the last stored month, and all small changes."""
        table = self._table("fact_sales")
        last = max(table["months"], default=None)
        fact = self._read_months({last: table["months"][last]} if last else {})
        return fact.unionByName(self._read_deltas(table["deltas"])) if table["deltas"] else fact

    def write_fact(self, fact: DataFrame, by_day: bool = False) -> None:
        """Replace the fact. `by_day` tells that each partition of `fact` holds few months, which spares a shuffle."""
        self._switch({"fact_sales": {"months": self._months(fact, by_day=by_day), "deltas": []}})

    def upsert_fact(self, batch: DataFrame) -> None:
        """Put the batch's rows in the place of those with their keys, and add the others.

        Writes as much as the batch holds, and the touched months only once stored changes have
        outgrown their bound. Keys are unique in the batch."""
        table = self._table("fact_sales")
        deltas = [*table["deltas"], self._store("fact_sales", batch.select(*FACT_SALES_SCHEMA.fieldNames()))]
        sizes = [files.getContentSummary(path).getLength() for files, path in map(self._files, deltas)]
        months = table["months"]
        if sum(sizes) > self.most_delta_bytes:
            changes = self._read_deltas(deltas)
            for group in months_to_send(changes):
                months = months | self._merged_months(months, changes.filter(F.col(FACT_PARTITION).isin(group)), group)
            deltas = []
        elif len(deltas) > MOST_DELTAS:
            deltas = [self._store("fact_sales", self._read_deltas(deltas).select(*FACT_SALES_SCHEMA.fieldNames()))]
        self._switch({"fact_sales": {"months": months, "deltas": deltas}})

    def _merged_months(self, months: dict[str, str], changes: DataFrame, touched: list[dt.date]) -> dict[str, str]:
        """Store these months anew with their changes; returns their folders.

        Unless there are too many changes to send to every task, stored rows are written as they lie."""
        stored = self._read_months({m: f for m, f in months.items() if dt.date.fromisoformat(m) in touched})
        keys = changes.select(*FACT_KEYS)
        if changes.count() > MOST_SENT_ROWS:
            return self._months(stored.join(keys, FACT_KEYS, "left_anti").unionByName(changes))
        kept = stored.join(F.broadcast(keys), FACT_KEYS, "left_anti")
        return self._months(kept.unionByName(self.fact_layout(changes)), by_day=True)
