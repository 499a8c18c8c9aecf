"""Read the result of a relational database query as a distributed table.

The query is wrapped as a derived table and read through Spark's JDBC source,
split into `num_partitions` ranges of a numeric or date partition column so that
executors fetch in parallel instead of one connection pulling every row. When the
bounds are not given they are asked of the database in one small query first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
                  num_partitions: int = 8, lower_bound=None, upper_bound=None,
                  properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """A table name or a query (SELECT or WITH), read in parallel ranges of `partition_column`.

    Without a partition column the result is read by one task (use this only for
    small lookups).
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    source = table_or_query
    if table_or_query.lstrip().lower().startswith(("select", "with")):
        source = f"({table_or_query}) AS storelens_source"
    if partition_column is None:
        return spark.read.jdbc(url, source, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds_sql = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}) AS b"
        bounds = spark.read.jdbc(url, bounds_sql, properties=props).first()
        lower_bound = bounds["lo"] if lower_bound is None else lower_bound
        upper_bound = bounds["hi"] if upper_bound is None else upper_bound
    if lower_bound is None:
        return spark.read.jdbc(url, source, properties=props)
    return (spark.read.format("jdbc").options(url=url, dbtable=source, partitionColumn=partition_column,
                                              lowerBound=str(lower_bound), upperBound=str(upper_bound),
                                              numPartitions=str(num_partitions), **props)
            .load())
