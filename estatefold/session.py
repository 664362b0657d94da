"""Session helpers: the shared work folder used for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master an unset folder is replaced by a fresh temporary folder
    (as tests and single-machine runs need); on a cluster the setting is
    required, because lineage cuts must survive the loss of any executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="estatefold-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/estatefold/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new shared folder and return it as read back.

    What follows reads the columns it needs from there, also after the loss of an executor,
    instead of computing the table again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(jobs: list[Callable]) -> list:
    """Run Spark jobs that don't need each other at the same time; their results in order.

    Planning and starting a small job takes longer than its tasks, so many small ones finish
    sooner side by side. All jobs end before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = [pool.submit(inheritable_thread_target(job)) for job in jobs]
    return [job.result() for job in running]


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (a number, or AQE's ``auto``)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return spark.sparkContext.defaultParallelism


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds; none if it doesn't exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
