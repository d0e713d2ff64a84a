"""Fuel and total headlines per publication day and host, counted as the feed arrives.

A record is late, and ignored, when it arrives more than seven days after its
publication instant. Each (day, host, id) is counted once: the stream keeps
two de-duplications (all ids, fuel ids) whose state is bounded by a watermark
on the publication day, and appends first sightings to a file sink. Because
records arrive in arrival order, a record that passes the lateness rule is
never behind the watermark, so the watermark only frees state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.dates import MS_PER_DAY
from fuelcast.functions.text import any_token_in, nfkd_ascii
from fuelcast.operators.news import FUEL_WORDS

LATE_AFTER = "7 days"
STATE_HORIZON = "8 days"


def first_sightings(feed: DataFrame) -> DataFrame:
    """Streaming rows (day_ts, hostname, id, kind) for each first 'all' and 'fuel' sighting."""
    on_time = feed.filter(
        F.col("ts_ms").isNotNull()
        & (F.col("received_at") <= F.timestamp_millis(F.col("ts_ms")) + F.expr(f"INTERVAL {LATE_AFTER}"))
    )
    fuel = F.col("title").isNotNull() & any_token_in(nfkd_ascii(F.col("title")), FUEL_WORDS)
    dated = on_time.select(
        F.timestamp_seconds(F.floor(F.col("ts_ms") / F.lit(MS_PER_DAY)) * 86400).alias("day_ts"),
        "hostname", "id", fuel.alias("fuel"),
    ).withWatermark("day_ts", STATE_HORIZON)
    keys = ["day_ts", "hostname", "id"]
    every = dated.dropDuplicates(keys).select(*keys, F.lit("all").alias("kind"))
    fueled = dated.filter("fuel").dropDuplicates(keys).select(*keys, F.lit("fuel").alias("kind"))
    return every.unionByName(fueled)


def run(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now and stop; rerunning resumes from ``checkpoint``."""
    query = (
        first_sightings(feed).writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def counts(spark, sink: str) -> DataFrame:
    """The per-day, per-host counts from the sightings written so far."""
    rows = spark.read.schema("day_ts timestamp, hostname string, id bigint, kind string").parquet(sink)
    return rows.groupBy(F.to_date("day_ts").alias("day"), "hostname").agg(
        F.count_if(F.col("kind") == "fuel").alias("n_fuel"), F.count_if(F.col("kind") == "all").alias("n_all")
    )
