"""Sinks that save stages and keyed results.

A stage is written once as Parquet and read back, so the rest of a job starts
from a short plan and a lost executor does not replay earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the saved rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )


def write_keyed_text(df: DataFrame, path: str, file_key: str, key: str, value: str) -> None:
    """Write ``key<TAB>value`` lines in key order, one output folder per ``file_key``.

    Rows are clustered by ``file_key`` so each output folder is written by one
    task, then sorted by key inside it; nothing is gathered on the driver.
    """
    (
        df.select(file_key, F.col(key).cast("string").alias(key), F.col(value).cast("string").alias(value))
        .repartition(file_key)
        .sortWithinPartitions(file_key, F.col(key).cast("int"))
        .write.mode("overwrite")
        .partitionBy(file_key)
        .option("sep", "\t")
        .option("header", "false")
        .csv(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a write to ``path`` finished (its ``_SUCCESS`` marker exists).

    A dynamic partition overwrite leaves no marker.
    """
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself made in this run."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def append_stage(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet stage at ``path``."""
    df.write.mode("append").parquet(path)


def saved_or_built(spark: SparkSession, path: str, build) -> DataFrame:
    """The stage at ``path`` if a previous write completed, else ``build()`` written there."""
    if is_complete(spark, path):
        return spark.read.parquet(path)
    return write_stage(build(), path)
