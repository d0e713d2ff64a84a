"""Streaming jobs, run over an input folder as a bounded stream.

Each call processes what is available and stops; its sink and checkpoint
live in the stage folder of the input, so calling it again resumes where it
stopped without reading or counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelcast.plans import news
from fuelcast.plans.routing import _cells
from fuelcast.session import stage_path
from fuelcast.streaming import beliefs, headline_counts, sentiment_index
from fuelcast.streaming.feeds import table_stream


def fuel_headline_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel and all distinct headline ids per UTC publication day and host, from the streamed feed."""
    root = stage_path(spark, "fuel_headline_counts_stream", data_dir, follow_input=False)
    headline_counts.run(table_stream(spark, data_dir, "headlines"), f"{root}/sink", f"{root}/checkpoint")
    return headline_counts.counts(spark, f"{root}/sink")


def sentiment_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sentiment index revised as page fetches stream in."""
    kept = news.page_fetch_stage(spark, data_dir).select("id", "ts_ms")
    root = stage_path(spark, "sentiment_index_stream", data_dir, follow_input=False)
    sentiment_index.run(table_stream(spark, data_dir, "page_fetches"), kept, f"{root}/sink", f"{root}/checkpoint")
    return sentiment_index.index(spark, f"{root}/sink")


def forward_beliefs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity's tracked belief maintained from the streamed readings."""
    root = stage_path(spark, "forward_beliefs_stream", data_dir, follow_input=False)
    beliefs.run(table_stream(spark, data_dir, "readings"), _cells(spark, data_dir), f"{root}/sink",
                f"{root}/checkpoint")
    return beliefs.final_beliefs(spark, f"{root}/sink")
