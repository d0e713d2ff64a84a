"""Open an input table as a stream of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelcast.sources.sinks import _fs
from fuelcast.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``folder``.

    ``folder`` is either an input folder holding the table as the single file
    ``<name>.parquet``, or a feed folder holding only this table's Parquet
    files (at any depth), to which new files are added as data arrives; each
    micro-batch takes the files added since the last one.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = f"{folder.rstrip('/')}/{name}.parquet"
    hpath, fs = _fs(spark, single)
    if fs.exists(hpath) and fs.isFile(hpath):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)
