"""Readers of the corpus tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def first_rows(found: DataFrame, rows: int, chars: int) -> list[Row]:
    """The first rows of ``found`` in the order of its column ``place``, a number: at most ``rows``, each with its whole text.

    They hold at most ``chars`` characters together, unless the first text alone has more. Of
    rows with the same place one counts. Tasks first send places and sizes, then only the
    chosen texts, so what reaches the driver doesn't grow with the number of tasks.
    """
    sizes = found.groupBy("place").agg(F.min(F.length("text")).alias("size")).orderBy("place").limit(rows).agg(
        F.sort_array(F.collect_list(F.struct("place", "size")))).first()[0]
    last, total = None, 0
    for place, size in sizes:
        total += size
        if last is not None and total > chars:
            break
        last = place
    if last is None:
        return []
    row = F.min(F.struct(F.length("text"), "text", *[c for c in found.columns if c not in ("place", "text")])).alias("row")
    return found.where(F.col("place") <= last).groupBy("place").agg(row).select("row.*").collect()


def sample_texts(texts: DataFrame, wanted: Column, rows: int, chars: int) -> list[str]:
    """Different whole texts (column text) for which ``wanted`` holds, those of the smallest hashes (see ``first_rows``)."""
    found = texts.where(wanted).select(F.xxhash64("text").alias("place"), "text")
    return sorted(r["text"] for r in first_rows(found, rows, chars))
