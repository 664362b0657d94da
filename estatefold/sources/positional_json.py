"""Positional JSON feeds: files holding one JSON array of 16-value records.

Reading parses each file body with ``from_json`` into array<array<string>>
(one task per file; a file is never split) and explodes it with positions.
Writing shards the records into files of a bounded number of records, each one
valid JSON array, so any number of records can be exported in order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatefold.operators.keys import assign_dense_ids
from estatefold.schemas import FEED_TEXT_COLUMNS

RECORD_WIDTH = len(FEED_TEXT_COLUMNS)


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_record(element: Column) -> Column:
    return F.from_json(element, "array<string>", _STRICT_JSON)


def parse_positional_json(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (file_name, body) documents into records and a quarantine.

    Records: file_name, position (0-based index in the outer array) and the 16
    fields as text, JSON null read as ''. Quarantine: file_name, position
    (NULL for a whole file) and reason, for bodies that are not one JSON array
    and for records that are not arrays of 16. A body is read as the first of two
    elements, of which the second is a word that no body knows: missing or surplus
    brackets and text after the array leave something else in its place. Records are
    parsed one by one, so a stray element costs no other record.
    """
    word = uuid.uuid4().hex
    pair = F.from_json(F.concat(F.lit("["), "body", F.lit(f',["{word}"]]')), "array<array<string>>", _STRICT_JSON)
    whole = (F.size(pair) == 2) & (F.get(F.get(pair, F.lit(1)), F.lit(0)) == word)
    parsed = docs.select("file_name", F.transform(F.when(whole, F.get(pair, F.lit(0))), _parse_record).alias("_records"))
    bad_files = parsed.where(F.col("_records").isNull()).select(
        "file_name",
        F.lit(None).cast("long").alias("position"),
        F.lit("file is not a valid JSON array").alias("reason"),
    )
    exploded = parsed.where(F.col("_records").isNotNull()).select(
        "file_name", F.posexplode("_records").alias("position", "_record")
    )
    width = F.coalesce(F.size("_record"), F.lit(-1))
    records = exploded.where(width == RECORD_WIDTH).select(
        "file_name",
        F.col("position").cast("long").alias("position"),
        *[F.coalesce(F.col("_record")[i], F.lit("")).alias(c) for i, c in enumerate(FEED_TEXT_COLUMNS)],
    )
    bad_records = exploded.where(width != RECORD_WIDTH).select(
        "file_name",
        F.col("position").cast("long").alias("position"),
        F.when(F.col("_record").isNull(), F.lit("record is not an array"))
        .otherwise(F.format_string("record has %d elements, expected %d", width, F.lit(RECORD_WIDTH)))
        .alias("reason"),
    )
    return records, bad_files.unionByName(bad_records)


def read_positional_json_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, body) for every file under ``path``, one row per whole file."""
    return spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("value").alias("body"),
    )


def write_positional_json(
    records: DataFrame,
    order: list[str],
    out_dir: str,
    fields: list[str] | None = None,
    shard_records: int = 50_000,
    subset_records: int = 12,
) -> tuple[int, int]:
    """Write records as ordered JSON shards plus a subset file of the first records.

    ``order`` must identify records uniquely. Records are numbered 1..N in that
    order (distributed dense numbering), shard k holds numbers
    (k*shard_records, (k+1)*shard_records], and each shard is written as one
    JSON array under ``out_dir/full/shard=<k zero-padded>/``; reading shards in
    name order yields the records in order. The first ``subset_records``
    records go to ``out_dir/subset``. Returns (records, subset records).
    """
    fields = fields or FEED_TEXT_COLUMNS
    spark = records.sparkSession
    rows = records.select(*order, F.array(*[F.col(c) for c in fields]).alias("_values"))
    if len(order) > 1:
        rows = rows.withColumn("_order", F.struct(*order))
        order_col = "_order"
    else:
        order_col = order[0]
    numbered = assign_dense_ids(rows, order_col, "_n")
    total = int(numbered.agg(F.max("_n")).first()[0] or 0)
    as_json = F.to_json(
        F.transform(F.array_sort(F.collect_list(F.struct("_n", "_values"))), lambda r: r["_values"])
    )
    shards = numbered.groupBy(((F.col("_n") - 1) / shard_records).cast("long").alias("_shard")).agg(
        as_json.alias("value")
    )
    if total:
        shards.select(F.format_string("%08d", "_shard").alias("shard"), "value").write.partitionBy(
            "shard"
        ).text(f"{out_dir}/full")
    else:
        spark.createDataFrame([("00000000", "[]")], "shard string, value string").write.partitionBy(
            "shard"
        ).text(f"{out_dir}/full")
    subset = numbered.where(F.col("_n") <= subset_records).agg(as_json.alias("value"))
    subset.select(F.coalesce("value", F.lit("[]")).alias("value")).coalesce(1).write.text(
        f"{out_dir}/subset"
    )
    return total, min(total, subset_records)
