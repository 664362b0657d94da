"""Relational database access over JDBC: partitioned reads and key-aware appends.

Connection settings (URL, user, password, driver) always come from the
caller; nothing here names a host or credential.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Parents before children, so foreign keys always point at stored rows.
WRITE_ORDER = ["city", "agent", "status", "property", "listing", "address", "mls", "address_mls"]

PRIMARY_KEYS = {
    "city": ["city_id"],
    "agent": ["agent_id"],
    "status": ["status_id"],
    "property": ["property_id"],
    "listing": ["listing_id"],
    "address": ["address_id"],
    "mls": ["mls_key"],
    "address_mls": ["address_id", "mls_key"],
}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table, or a ``(SELECT ...)`` query, read in parallel slices of a numeric column.

    Without a partition column the read is one query in one task; with one,
    Spark issues ``num_partitions`` range queries on it (the bounds only
    shape the slices, no row is filtered out).
    """
    props = dict(properties or {})
    source = table_or_query
    if table_or_query.lstrip().lower().startswith("select"):
        source = f"({table_or_query}) query_result"
    if partition_column is None:
        return spark.read.jdbc(url, source, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}) b",
            properties=props,
        ).first()
        lower_bound, upper_bound = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return spark.read.jdbc(
        url,
        source,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound + 1,
        numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
        properties=props,
    )


def write_tables_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> dict[str, int]:
    """Append rows whose primary key the database does not hold yet, parents first.

    Each table's stored keys are read back over JDBC and removed with an
    anti-join, so rerunning the export appends nothing. JDBC writes are not
    atomic across tables; a failed export can be rerun safely.
    """
    props = dict(properties or {})
    added: dict[str, int] = {}
    for name in [t for t in WRITE_ORDER if t in tables]:
        df = tables[name]
        spark = df.sparkSession
        keys = PRIMARY_KEYS[name]
        try:
            stored = spark.read.jdbc(url, f"(SELECT {', '.join(keys)} FROM {name}) k", properties=props)
            new_rows = df.join(stored, keys, "left_anti")
        except Exception:  # the table does not exist yet: every row is new
            new_rows = df
        new_rows = new_rows.select(*df.columns)
        count = new_rows.count()
        if count:
            new_rows.write.option("batchsize", batch_size).jdbc(url, name, mode="append", properties=props)
        added[name] = count
    return added

