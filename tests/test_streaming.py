"""Streaming jobs resume after a stop and end equal to the batch results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from estatefold.operators.reports import listings_by_status
from estatefold.sources.tables import read_feed
from estatefold.plans.market_sql import STATUS_COUNT_LOG_SQL
from estatefold.streaming import feed_stream as S


def _arrivals(spark, feed, folder, cuts, first=0):
    """Write feed batches (lo, hi] as one shuffled file each, oldest first."""
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]), start=first):
        part = feed.where((F.col("batch_id") > lo) & (F.col("batch_id") <= hi))
        part.orderBy(F.rand(3)).coalesce(1).write.parquet(f"{folder}/arrival-{i:03d}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _records(spark, feed, rows):
    """Invented records: (row_ord, batch_id, price) of one property, all other fields alike."""
    one = feed.limit(1).drop("row_ord", "batch_id", "price")
    keys = spark.createDataFrame(rows, "row_ord long, batch_id long, price string")
    return keys.crossJoin(one).select(*feed.columns)  # one constant row


def test_dedup_stream_passes_each_record_once(spark, sf_small):
    feed = read_feed(spark, sf_small)
    source = tempfile.mkdtemp(prefix="estatefold-arrivals-")
    sink = tempfile.mkdtemp(prefix="estatefold-dedup-") + "/out"
    checkpoint = tempfile.mkdtemp(prefix="estatefold-dedup-ckpt-")
    _arrivals(spark, feed, source, [20, 200, 400])
    S.start_dedup_stream(S.read_feed_stream(spark, f"{source}/*", feed.schema), sink, checkpoint).awaitTermination()
    _arrivals(spark, feed, source, [400, 10_000], first=10)
    # Copies, and originals that arrive more than a year late.
    feed.where("batch_id between 390 and 400 or batch_id <= 20").coalesce(1).write.parquet(f"{source}/arrival-900")
    S.start_dedup_stream(S.read_feed_stream(spark, f"{source}/*", feed.schema), sink, checkpoint).awaitTermination()
    out = spark.read.parquet(sink).select(*feed.columns)
    assert out.count() == feed.select("row_ord").distinct().count()
    assert _rows(out) == _rows(feed.distinct())


def test_records_per_day_counts_late_records(spark, sf_small):
    feed = read_feed(spark, sf_small)
    source = tempfile.mkdtemp(prefix="estatefold-arrivals-")
    sink = tempfile.mkdtemp(prefix="estatefold-days-") + "/out"
    checkpoint = tempfile.mkdtemp(prefix="estatefold-days-ckpt-")
    _arrivals(spark, feed, source, [0, 100, 200, 300, 400, 10_000])
    S.start_records_per_day_stream(
        S.read_feed_stream(spark, f"{source}/*", feed.schema), sink, checkpoint
    ).awaitTermination()
    got = _rows(S.latest_day_counts(spark, sink))
    distinct = feed.dropDuplicates(["row_ord"])
    late = F.to_date("received_at") < F.date_add(F.lit("2025-01-06").cast("date"), (F.col("batch_id") - 1).cast("int"))
    expected = distinct.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late")
    )
    assert got == _rows(expected)
    assert sum(r[2] for r in got) > 0
