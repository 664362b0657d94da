"""Tables that a job writes between its steps, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatefold.session import fresh_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Workspace:
    """A job's own new folder for intermediate tables.

    A written table cuts the lineage: when an executor is lost, later steps read the table
    again instead of repeating the steps before it. Tables that no later step reads can be
    dropped; what the job's result reads stays until the shared folder is cleaned.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = fresh_dir(spark, job)
        self._paths: list[tuple[DataFrame, str]] = []
        self._written = 0

    def write(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Write a table and return it as read back.

        The shuffle files of the write are deleted once it is done, as the table replaces them.
        """
        self._written += 1
        path = f"{self.folder}/{self._written:03d}-{name}"
        before = self.spark.conf.get(_CLEAN_UP)
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.parquet(path, compression=compression)
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``write`` of this object returned; others are left alone."""
        for written, folder in self._paths:
            if any(written is table for table in tables):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._paths = [(t, f) for t, f in self._paths if all(t is not table for table in tables)]
