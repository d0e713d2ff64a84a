"""The monthly sentiment index kept current as page fetches stream in.

Each fetch is scored once, when it arrives, and its score is appended to the sink.
Of a headline's fetches the latest one counts (by fetched_at, then fetch_id), so a
month is revised when a page is fetched again, an older fetch arriving late changes
nothing, and a score that a restart writes again isn't counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.dates import utc_date_of_millis
from fuelcast.operators.news import lexicon_scores

SCORE_SCHEMA = "headline_id bigint, fetched_us bigint, fetch_id bigint, score bigint, year int, month int"


def fetch_scores(fetches: DataFrame, kept: DataFrame) -> DataFrame:
    """Streaming score and publication month of every fetch of a kept headline; failed fetches have no score.

    ``kept``: static table of fuel headline ids with their ts_ms (one row per id).
    """
    day = utc_date_of_millis(F.col("ts_ms"))
    ids = kept.filter(F.col("ts_ms").isNotNull()).select(
        F.col("id").alias("headline_id"), F.year(day).alias("year"), F.month(day).alias("month")
    )
    # Pages are scored where they lie; only ids and scores are joined with the headlines.
    scores = lexicon_scores(fetches).select(
        "headline_id", F.unix_micros("fetched_at").alias("fetched_us"), "fetch_id", F.col("score").cast("bigint").alias("score"))
    return scores.join(ids, "headline_id").select("headline_id", "fetched_us", "fetch_id", "score", "year", "month")


def run(fetches: DataFrame, kept: DataFrame, sink: str, checkpoint: str) -> None:
    query = (
        fetch_scores(fetches, kept).writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def index(spark, sink: str) -> DataFrame:
    """Monthly mean score and number of ids, from the latest of the scores written so far for each id."""
    scores = spark.read.schema(SCORE_SCHEMA).parquet(sink)
    latest = scores.groupBy("headline_id").agg(
        F.max(F.struct("fetched_us", "fetch_id", "score", "year", "month")).alias("_f")).select("_f.*")
    return latest.filter(F.col("score").isNotNull()).groupBy("year", "month").agg(
        F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("n_articles"))
