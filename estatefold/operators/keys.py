"""First-wins deduplication and dense first-appearance ids.

"First" always means the lowest value of an explicit order column (the feed's
``row_ord``), never the physical position of a row, so results do not depend on
how Spark splits or shuffles the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import StorageLevel

from estatefold.session import checkpoint_root, shuffle_partitions, written

_PART_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def first_wins(df: DataFrame, keys: Sequence[str], order: str = "row_ord") -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` value.

    Planned as a row_number window with a partial WindowGroupLimit before the
    shuffle, so a hot key sends at most one row per map task across the network.
    Rows tied on ``order`` must be identical (exact re-deliveries).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_first_rank", F.row_number().over(w)).where("_first_rank = 1").drop(
        "_first_rank"
    )


def matching(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored rows that share a key with ``rows``.

    While ``rows`` are few, Spark broadcasts them, so a large stored table isn't shuffled.
    """
    return stored.join(rows.select(*keys), list(keys), "left_semi")


def max_id(df: DataFrame | None, id_col: str) -> int:
    """Largest id of a stored table, 0 when the table is absent or empty."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_dense_ids(
    df: DataFrame,
    order: str,
    id_col: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, 3, ... (after ``start``) in ascending ``order``, without gaps.

    ``order`` must be unique. A global row_number would pull every row into one
    task; instead the rows are range-partitioned on ``order``, sorted within
    each partition and tagged with their partition and position. That tagged
    table is checkpointed to the shared folder, so the numbering is computed
    once and survives executor loss. Per-partition counts (one small row per
    partition) give each partition's offset, which is broadcast back.
    """
    spark: SparkSession = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or shuffle_partitions(spark)
    tagged = (
        df.repartitionByRange(n, F.col(order))
        .sortWithinPartitions(order)
        .withColumn("_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_tag"), _PART_BITS)
    pos = F.col("_tag").bitwiseAND((1 << _PART_BITS) - 1)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).collect()
    running, offsets = 0, []
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["_rows"])
    offset_schema = T.StructType(
        [T.StructField("_part", T.LongType()), T.StructField("_offset", T.LongType())]
    )
    offset_df = spark.createDataFrame(offsets, offset_schema)
    # offset_df has one row per partition: its size is bounded by ``n``.
    return (
        tagged.withColumn("_part", part)
        .withColumn("_pos", pos)
        .join(F.broadcast(offset_df), "_part")
        .withColumn(id_col, F.lit(start) + F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_tag", "_part", "_pos", "_offset")
    )


def assign_dense_ids_many(
    tables: dict[str, DataFrame],
    order: str,
    id_cols: dict[str, str],
    starts: dict[str, int] | None = None,
    num_partitions: int | None = None,
) -> dict[str, DataFrame]:
    """``assign_dense_ids`` for several tables in one pass.

    The tables are stacked (missing columns as NULL) with a table tag,
    range-partitioned on (tag, order), tagged with partition and position and
    written once to the shared folder. One small collect of per-(table, partition)
    counts gives every table's offsets, so the fixed cost of sampling, writing
    and counting is paid once for all tables instead of once per table.
    """
    if not tables:
        return {}
    starts = starts or {}
    names = list(tables)
    first = names[0]
    spark: SparkSession = tables[first].sparkSession
    n = num_partitions or shuffle_partitions(spark)
    stacked = tables[first].withColumn("_table", F.lit(first))
    for name in names[1:]:
        stacked = stacked.unionByName(
            tables[name].withColumn("_table", F.lit(name)), allowMissingColumns=True
        )
    # The stacked rows feed both the range sampling and the shuffle: keep them for the write.
    stacked = stacked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = written(
            stacked.repartitionByRange(n, F.col("_table"), F.col(order))
            .sortWithinPartitions("_table", order)
            .withColumn("_tag", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright(F.col("_tag"), _PART_BITS))
            .withColumn("_pos", F.col("_tag").bitwiseAND((1 << _PART_BITS) - 1)),
            "numbered-keys",
        )
    finally:
        stacked.unpersist()
    counts = (
        tagged.groupBy("_table", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first_pos"))
        .collect()
    )
    running = {name: int(starts.get(name, 0)) for name in names}
    offsets = []
    for row in sorted(counts, key=lambda r: (r["_table"], r["_part"])):
        t = row["_table"]
        offsets.append((t, int(row["_part"]), running[t] - int(row["_first_pos"])))
        running[t] += int(row["_rows"])
    offset_schema = T.StructType(
        [
            T.StructField("_table", T.StringType()),
            T.StructField("_part", T.LongType()),
            T.StructField("_offset", T.LongType()),
        ]
    )
    # One row per (table, partition): bounded by len(tables) * n.
    offset_df = spark.createDataFrame(offsets, offset_schema)
    ided = tagged.join(F.broadcast(offset_df), ["_table", "_part"]).withColumn(
        "_id", F.col("_offset") + F.col("_pos") + F.lit(1)
    )
    out = {}
    for name in names:
        cols = tables[name].columns
        out[name] = ided.where(F.col("_table") == F.lit(name)).select(
            *cols, F.col("_id").alias(id_cols[name])
        )
    return out
