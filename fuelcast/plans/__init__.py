"""Named jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Stages a job must save are written under ``spark.checkpoint.dir``.
"""
