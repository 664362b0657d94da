"""Structured Streaming jobs over an arriving listing feed.

The feed arrives as Parquet files in a folder (one or more delivery batches
per file, files in batch order). Every job keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off:

* ``start_model_stream`` loads delivery batches into a model store with the
  incremental listing-model load. A batch is held back until a later one
  arrives, so its first records win however its files were split. Loading
  records again adds nothing, so a replayed micro-batch does no harm.
* ``start_dedup_stream`` passes each distinct record on once. It compares
  arrivals with what the sink has of the same days, however late they come.
* ``start_records_per_day_stream`` counts distinct records per day of
  emission, keeping each day open for the allowed lateness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from estatefold.functions.text import CI_AI
from estatefold.operators.feed_profile import batch_day
from estatefold.operators.listing_model import ModelBuild
from estatefold.operators.loads import load_listing_model, stored_listing_model
from estatefold.operators.reports import listings_by_status
from estatefold.session import folder_names, path_exists
from estatefold.sources.store import ModelStore


def read_feed_stream(
    spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int = 1
) -> DataFrame:
    """The feed folder as a stream: Parquet files picked up oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def event_time(col: str = "received_at") -> F.Column:
    """A wall-clock timestamp without zone read as UTC, as the watermark needs TIMESTAMP.

    Day windows over this column start at UTC midnight, i.e. they are exactly
    the calendar days of the original value, whatever the session time zone.
    """
    c = F.col(col)
    return F.to_timestamp(F.concat(c.cast("string"), F.lit("Z")))


def _with_event_time(stream: DataFrame, delay: str) -> DataFrame:
    return stream.withColumn("_event", event_time("received_at")).withWatermark("_event", delay)


def _writer(df: DataFrame, checkpoint_dir: str, available_now: bool):
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True) if available_now else writer


def start_model_stream(
    stream: DataFrame,
    store_root: str,
    checkpoint_dir: str,
    key_mode: str = CI_AI,
    available_now: bool = True,
    compact_every: int = 50,
    counts_dir: str | None = None,
) -> StreamingQuery:
    """Load the stream's complete delivery batches into the five listing tables of a store.

    The newest batch may still be arriving and waits in the store's ``arrivals`` folder;
    ``finish_model_load`` loads it when the stream has ended. Every ``compact_every``
    micro-batches the store is compacted, so a long running stream keeps reading one
    folder per table plus the recent loads. With ``counts_dir``, the listings per status
    after each micro-batch are appended there, with its number as ``epoch``.
    """
    spark = stream.sparkSession

    def load(batch: DataFrame, epoch_id: int) -> None:
        _load_batches(spark, store_root, key_mode, batch)
        if compact_every and epoch_id % compact_every == compact_every - 1:
            ModelStore(spark, store_root).compact()
        if counts_dir:
            _write_counts(spark, store_root, counts_dir, epoch_id)

    return _writer(stream, checkpoint_dir, available_now).foreachBatch(load).start()


def _load_batches(spark: SparkSession, store_root: str, key_mode: str, batch: DataFrame | None = None) -> None:
    """Load the delivery batches that are complete: all but the newest, or all without ``batch``.

    Records of the newest one are added to a folder of their own until a later batch arrives.
    """
    store, waiting = ModelStore(spark, store_root), f"{store_root}/arrivals"
    loaded = max((int(c.tag.removeprefix("until-")) for c in store.commits() if c.tag.startswith("until-")), default=-1)
    kept = [int(name.removeprefix("batch=")) for name in folder_names(spark, waiting)]
    newest = max([loaded, *kept])
    if batch is not None:
        newest = max(newest, batch.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
        if newest > loaded:
            batch.where(F.col("batch_id") == newest).write.mode("append").parquet(f"{waiting}/batch={newest}")
    until = newest if batch is None else newest - 1
    parts = [spark.read.parquet(f"{waiting}/batch={b}") for b in sorted(kept) if loaded < b <= until]
    if batch is not None:
        parts.append(batch.where(F.col("batch_id") <= max(until, loaded)))
    due = reduce(DataFrame.unionByName, parts) if parts else None
    if due is not None and not due.isEmpty():
        load_listing_model(
            store, due, key_mode=key_mode, tag=f"until-{max(until, loaded)}", details=lambda build: {"status_log": _status_gains(store, build)}
        )


STATUS_LOG = "batch_id long, status string, added long, cnt long"


def _status_gains(store: ModelStore, build: ModelBuild) -> DataFrame:
    """Listings per status that each newly loaded delivery batch added, and how many there are by then."""
    gains = build.keyed["listing_new"].groupBy("batch_id", "status_id").agg(F.count(F.lit(1)).alias("added"))
    gains = gains.join(build.keyed["status"].select("status_id", "status"), "status_id")
    before = store.table("status_log", StructType.fromDDL(STATUS_LOG)).groupBy("status").agg(F.sum("added").alias("before"))
    so_far = F.sum("added").over(Window.partitionBy("status").orderBy("batch_id"))
    return gains.join(before, "status", "left").select(
        "batch_id", "status", "added", (F.coalesce("before", F.lit(0)) + so_far).alias("cnt")
    )


def status_count_log(spark: SparkSession, store_root: str) -> DataFrame:
    """The log of a model stream: per delivery batch and status that gained listings, how many and the new total.

    A batch is logged in the commit that loads it, once it is complete, so the log is the same
    however the stream is split, stopped and started again.
    """
    return ModelStore(spark, store_root).table("status_log", StructType.fromDDL(STATUS_LOG))


def _write_counts(spark: SparkSession, store_root: str, counts_dir: str, epoch_id: int) -> None:
    counts = store_listings_by_status(spark, store_root)
    counts.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(counts_dir)


def finish_model_load(
    spark: SparkSession, store_root: str, key_mode: str = CI_AI, counts_dir: str | None = None
) -> None:
    """Load what a stopped model stream still holds back: its last delivery batch."""
    _load_batches(spark, store_root, key_mode)
    if counts_dir:
        last = spark.read.parquet(counts_dir).agg(F.max("epoch")).first()[0]
        _write_counts(spark, store_root, counts_dir, 0 if last is None else int(last) + 1)


def latest_status_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The newest listings per status that a model stream has written."""
    rows = spark.read.parquet(counts_dir)
    return rows.where(F.col("epoch") == rows.agg(F.max("epoch")).scalar()).select("status", "cnt").distinct()


def store_listings_by_status(spark: SparkSession, store_root: str) -> DataFrame:
    """Current listings per status of a store's committed model."""
    model = stored_listing_model(ModelStore(spark, store_root))
    if model is None:
        return spark.createDataFrame([], "status string, cnt long")
    return listings_by_status(model)


def store_table_rows(spark: SparkSession, store_root: str) -> DataFrame:
    """Row count of each committed listing-model table of a store."""
    store = ModelStore(spark, store_root)
    rows = [(name, store.table(name).count()) for name in ("city", "agent", "status", "property", "listing")]
    return spark.createDataFrame(rows, "table_name string, rows long")


def start_dedup_stream(
    stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Write every distinct row_ord once to a Parquet sink with a folder per day of emission.

    Copies share the original's received_at, so each micro-batch is compared with the
    sink's rows of its own days only. Neither late originals nor late copies need a limit,
    and a micro-batch replayed after a failure finds its rows in the sink.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.dropDuplicates(["row_ord"]).withColumn("day", F.to_date("received_at"))
        if path_exists(spark, sink_dir):
            days = [r[0] for r in batch.select("day").distinct().collect()]
            known = spark.read.schema("row_ord long, day date").parquet(sink_dir).where(F.col("day").isin(days))
            batch = batch.join(known.select("row_ord"), "row_ord", "left_anti")
        batch.write.mode("append").partitionBy("day").parquet(sink_dir)

    return _writer(stream, checkpoint_dir, available_now).foreachBatch(write).start()


def start_records_per_day_stream(
    stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    lateness_days: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Running per-day counts of distinct records and of late ones.

    Each micro-batch's updated days are appended to the sink with the
    micro-batch id; the latest row per day is the current count.
    """
    delay = f"{lateness_days + 1} days"
    distinct = _with_event_time(stream, delay).dropDuplicatesWithinWatermark(["row_ord"])
    late = F.to_date("received_at") < batch_day(F.col("batch_id"))
    per_day = distinct.groupBy(F.window("_event", "1 day").alias("w")).agg(
        F.min(F.to_date("received_at")).alias("day"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late"),
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.select(
            "day",
            F.col("records").cast("long").alias("records"),
            F.col("late").cast("long").alias("late"),
            F.lit(epoch_id).cast("long").alias("epoch"),
        ).write.mode("append").parquet(sink_dir)

    return (
        _writer(per_day, checkpoint_dir, available_now).outputMode("update").foreachBatch(write).start()
    )


def latest_day_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest count per day written by ``start_records_per_day_stream``."""
    rows = spark.read.parquet(sink_dir)
    latest = rows.groupBy("day").agg(F.max("epoch").alias("epoch"))
    return (
        rows.join(latest, ["day", "epoch"])
        .groupBy("day")
        .agg(F.max("records").alias("records"), F.max("late").alias("late"))
    )
