"""Fetch many pages politely: every URL once, hosts one request at a time, answers saved as they come."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.sources.sinks import append_stage, is_complete

ANSWER_SCHEMA = "url string, status int, content binary"
Fetcher = Callable[[str], tuple[int, bytes]]


def request_all(fetcher: Fetcher, pause: float):
    """Ask for the URLs of a task; requests to one host start at least ``pause`` seconds apart.

    The first request to a host waits as well, since another task may just have asked it.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begun = time.monotonic()
        last: dict[str | None, float] = {}
        for batch in batches:
            answers = []
            for host, url in zip(batch["host"], batch["url"], strict=True):
                time.sleep(max(0.0, last.get(host, begun) + pause - time.monotonic()))
                last[host] = time.monotonic()
                try:
                    status, content = fetcher(url)
                except Exception:  # whatever goes wrong with one page, the others go on
                    status, content = None, None
                answers.append((url, status, content))
            yield pd.DataFrame(answers, columns=["url", "status", "content"]).astype({"status": "Int32"})

    return work


def fetch_once(urls: DataFrame, fetcher: Fetcher, path: str, pause: float = 1.0, per_round: int = 500) -> DataFrame:
    """(url, status, content) of every distinct URL in ``urls``, from the answers saved at ``path``.

    URLs without a saved answer are requested, at most ``per_round`` of each host in a
    round. A round's answers are saved before the next begins, so a stopped run loses one
    round at most and is taken up where it stopped. A failed request is an answer with
    null status and content. All URLs of a host are in one task, whose requests take turns
    between its hosts. ``fetcher`` runs in the tasks and must be picklable.
    """
    spark = urls.sparkSession
    wanted = urls.select("url").where("url IS NOT NULL").distinct()
    todo = wanted
    if is_complete(spark, path):
        todo = wanted.join(spark.read.schema(ANSWER_SCHEMA).parquet(path), "url", "left_anti")
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    turn = F.row_number().over(Window.partitionBy("host").orderBy("url"))
    queue = todo.select("url", host.alias("host")).withColumn("turn", turn).checkpoint()
    last = queue.agg(F.max("turn")).first()[0] or 0
    for first in range(1, last + 1, per_round):
        some = queue.where(F.col("turn").between(first, first + per_round - 1))
        answers = some.repartition("host").sortWithinPartitions("turn", "host").mapInPandas(
            request_all(fetcher, pause), ANSWER_SCHEMA)
        append_stage(answers, path)
    if not last and not is_complete(spark, path):
        append_stage(spark.createDataFrame([], ANSWER_SCHEMA), path)
    return spark.read.schema(ANSWER_SCHEMA).parquet(path).join(wanted, "url", "left_semi")
