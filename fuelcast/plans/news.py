"""News jobs: the fuel headline index, fetched pages, sentiment scores and feed audits.

The sentiment chain writes three stages (kept headlines, fetched pages, the
monthly index) so a stopped job restarts from the last saved stage and a page
is never fetched twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.functions.dates import month_start, utc_date_of_millis
from fuelcast.functions.text import clean_url, nfkd_ascii, strip_non_ascii
from fuelcast.operators.fetching import Fetcher, fetch_once
from fuelcast.operators.news import keyword_filter, latest_by, lexicon_scores
from fuelcast.session import stage_path
from fuelcast.sources.sinks import append_stage, exists, is_complete, remove_own_folder, saved_or_built, write_stage
from fuelcast.sources.tables import SCHEMAS, read_table
from fuelcast.sources.tuple_lines import parse_headline_lines

INDEX_COLUMNS = ["id", "title", "url", "category", "ts_ms"]
FETCH_COLUMNS = ["id", "title", "clean_url", "ts_ms", "status", "content"]
FETCH_STAGE_SCHEMA = "id bigint, status int, content binary, fetch_id bigint, fetched_at timestamp"


def _headlines(spark, data_dir):
    return read_table(spark, data_dir, "headlines")


def _fetches(spark, data_dir):
    return read_table(spark, data_dir, "page_fetches")


def fuel_index_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the kept fuel headlines, one row per distinct version.

    Besides the feed columns each row carries ``last_received_at``, the latest
    arrival of that exact version, so later stages can pick the newest version
    without rereading the feed.
    """
    def build():
        kept = keyword_filter(_headlines(spark, data_dir))
        return kept.groupBy(*INDEX_COLUMNS).agg(F.max("received_at").alias("last_received_at"))

    return saved_or_built(spark, stage_path(spark, "fuel_headline_index", data_dir), build)


def fuel_headline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines whose folded title contains a fuel term, saved as the first stage."""
    return fuel_index_stage(spark, data_dir).select(*INDEX_COLUMNS)


def saved_headline_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel headlines that earlier runs saved as printed tuples, one row per good line.

    The parsed lines are saved once; rejected ones go to a quarantine stage with the
    first reason they fail.
    """
    out = stage_path(spark, "saved_headline_import", data_dir)
    parsed = write_stage(parse_headline_lines(read_table(spark, data_dir, "stage_lines")), f"{out}/parsed")
    write_stage(parsed.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason"),
                f"{out}/quarantine")
    return parsed.filter(F.col("reason").isNull()).select("file_id", "line_no", *INDEX_COLUMNS)


def ascii_fold_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct title folded to ASCII with and without NFKD decomposition."""
    titles = _headlines(spark, data_dir).select("title").filter(F.col("title").isNotNull()).distinct()
    return titles.select(
        "title", nfkd_ascii(F.col("title")).alias("folded_nfkd"), strip_non_ascii(F.col("title")).alias("folded_strip")
    )


def clean_headline_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed URL with non-ASCII characters and junk before 'http' removed."""
    urls = _headlines(spark, data_dir).select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", clean_url(F.col("url")).alias("clean_url"))


CLEAN_HEADLINE_URLS_SQL = r"""
WITH u AS (SELECT DISTINCT url FROM headlines WHERE url IS NOT NULL),
a AS (SELECT url, regexp_replace(url, '[^\x00-\x7F]', '', 'g') AS au FROM u)
SELECT url, CASE WHEN strpos(au, 'http') > 0 THEN substr(au, strpos(au, 'http')) END AS clean_url FROM a
"""


def page_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive minus negative stem counts of every fetched page."""
    return lexicon_scores(_fetches(spark, data_dir)).select("fetch_id", "headline_id", "score")


def headline_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC publication year, month and month start of each (id, ts_ms)."""
    rows = _headlines(spark, data_dir).select("id", "ts_ms").filter(F.col("ts_ms").isNotNull()).distinct()
    day = utc_date_of_millis(F.col("ts_ms"))
    return rows.select("id", "ts_ms", F.year(day).alias("year"), F.month(day).alias("month"),
                       month_start(day).alias("month_start"))


HEADLINE_MONTHS_SQL = """
WITH r AS (SELECT DISTINCT id, ts_ms FROM headlines WHERE ts_ms IS NOT NULL),
d AS (SELECT id, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS day FROM r)
SELECT id, ts_ms, CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
       CAST(date_trunc('month', day) AS DATE) AS month_start FROM d
"""


def _kept_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept headline id as last received: title, url, ts_ms."""
    index = fuel_index_stage(spark, data_dir)
    return latest_by(index, ["id"], ["last_received_at", "title"], ["title", "url", "ts_ms"])


def fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched page of each kept headline id that has one: id, status, content.

    The stage is append-only and holds nothing but fetches: one saved by an earlier
    (possibly interrupted) run is never taken in again. If an id has a newer fetch
    since, that one is added and stands for the id from then on. Which fetch is the
    newest is decided without the page bodies, so these are shuffled once at most.
    """
    path = stage_path(spark, "page_fetch_stage", data_dir, follow_input=False)
    ids = fuel_index_stage(spark, data_dir).select("id").distinct()
    fetches = _fetches(spark, data_dir).withColumnRenamed("headline_id", "id")
    wanted = latest_by(fetches.join(ids, "id", "left_semi"), ["id"], ["fetched_at", "fetch_id"], ["fetched_at", "fetch_id"])
    if is_complete(spark, path):
        saved = spark.read.schema(FETCH_STAGE_SCHEMA).parquet(path).select("id", "fetched_at", "fetch_id")
        wanted = wanted.join(saved, _same_fetch(wanted, saved), "left_anti")
    bodies = fetches.join(wanted.select("id", "fetch_id"), ["id", "fetch_id"], "left_semi")
    # An id has one wanted fetch; grouped by both columns, its body stays in the task that joined it.
    append_stage(latest_by(bodies, ["id", "fetch_id"], ["fetched_at"], ["status", "content", "fetched_at"]), path)
    return _current_fetches(spark.read.schema(FETCH_STAGE_SCHEMA).parquet(path)).select("id", "status", "content")


def page_fetch_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept headline id with its cleaned URL and its latest fetched page.

    Pages come from the saved fetches; title, URL and time from the version of the
    headline that was received last, so corrections show without another fetch.
    """
    kept = _kept_versions(spark, data_dir).withColumn("clean_url", clean_url(F.col("url")))
    return kept.join(fetched_pages(spark, data_dir), "id", "left").select(*FETCH_COLUMNS)


def _same_fetch(a: DataFrame, b: DataFrame):
    return (a["id"] == b["id"]) & a["fetch_id"].eqNullSafe(b["fetch_id"]) & a["fetched_at"].eqNullSafe(b["fetched_at"])


def _current_fetches(stage: DataFrame) -> DataFrame:
    """The stage without rows that a newer fetch of the same id replaces."""
    saved = stage.select("id", "fetched_at", "fetch_id")
    newest = latest_by(saved, ["id"], ["fetched_at", "fetch_id"], ["fetched_at", "fetch_id"])
    replaced = saved.join(newest, _same_fetch(saved, newest), "left_anti")
    # Mostly there are none, and the page bodies needn't be joined with anything.
    return stage if replaced.isEmpty() else stage.join(replaced, _same_fetch(stage, replaced), "left_anti")


def monthly_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean lexicon score of fuel-news pages, each headline id counted once."""
    pages = fetched_pages(spark, data_dir)

    def build():
        # Pages are scored where they lie; only ids and scores are joined with the headlines.
        scores = lexicon_scores(pages.filter(F.col("content").isNotNull())).select("id", "score")
        scored = scores.join(_kept_versions(spark, data_dir).filter(F.col("ts_ms").isNotNull()), "id")
        day = utc_date_of_millis(F.col("ts_ms"))
        return scored.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
            F.avg(F.col("score").cast("double")).alias("avg_score"), F.count(F.lit(1)).alias("n_articles")
        )

    return saved_or_built(spark, stage_path(spark, "monthly_sentiment_index", data_dir), build)


ID_BUCKETS = 64  # partitions of the headline table


def headline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the current headline table: the last received version per id wins.

    The table lives under the checkpoint folder, partitioned by a hash of the id.
    Merging the same records again leaves it unchanged (see ``merge_latest``).
    """
    table = stage_path(spark, "headline_table", data_dir, follow_input=False)
    return merge_latest(spark, table, _headlines(spark, data_dir))


def merge_latest(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the keyed headline table at ``table``.

    1. The table's rows in partitions that the updates fall in are united with the
       updates and reduced to the latest version per id (largest received_at, then
       largest title).
    2. The merged rows are staged beside the table, then replace just those
       partitions (dynamic partition overwrite), and the staged copy is removed.
    A crash before step 2 leaves the table as it was; re-running a batch is a no-op.
    """
    columns = [c.split()[0] for c in SCHEMAS["headlines"].split(", ")]
    with_bucket = SCHEMAS["headlines"] + ", id_bucket bigint"
    fresh = updates.select(*columns, F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).alias("id_bucket"))
    merged_input = fresh
    if exists(spark, table):
        # At most one row per partition.
        touched = F.broadcast(fresh.select("id_bucket").distinct())
        current = spark.read.schema(with_bucket).parquet(table).join(touched, "id_bucket", "left_semi")
        merged_input = current.select(*columns, "id_bucket").unionByName(fresh)
    others = [c for c in columns if c not in ("id", "received_at", "title")]
    merged = latest_by(merged_input, ["id_bucket", "id"], ["received_at", "title", *others],
                       [c for c in columns if c != "id"])
    staging = f"{table}-staging/{uuid.uuid4().hex}"
    merged.select(*columns, "id_bucket").write.parquet(staging)
    staged = spark.read.schema(with_bucket).parquet(staging)
    (staged.repartition(ID_BUCKETS, "id_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("id_bucket").parquet(table))
    remove_own_folder(spark, staging)
    return spark.read.schema(with_bucket).parquet(table).select(*columns)


HEADLINE_UPSERT_SQL = """
SELECT id, title, url, publisher, category, story, hostname, ts_ms, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, title DESC, url DESC,
         publisher DESC, category DESC, story DESC, hostname DESC, ts_ms DESC) AS rn
  FROM headlines
) WHERE rn = 1
"""


def top_fuel_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per publication year, the k hosts with the most distinct fuel headline ids."""
    fuel_ids = fuel_index_stage(spark, data_dir).select("id").distinct()
    rows = _headlines(spark, data_dir).filter(F.col("ts_ms").isNotNull()).join(fuel_ids, "id", "left_semi")
    per = rows.select(F.year(utc_date_of_millis(F.col("ts_ms"))).alias("year"), "hostname", "id").distinct()
    counts = per.groupBy("year", "hostname").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("hostname").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "year", "rank", "hostname", "n"
    )


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: fetch attempts, failures, error pages, successes and refetched headlines."""
    hosts = _headlines(spark, data_dir).groupBy("id").agg(F.min("hostname").alias("hostname"))
    fetches = _fetches(spark, data_dir).select("headline_id", "status")
    per_headline = fetches.groupBy("headline_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status").isNull()).alias("failed"),
        F.count_if(F.col("status") >= 400).alias("error"),
        F.count_if(F.col("status") == 200).alias("ok"),
    )
    joined = per_headline.join(hosts, per_headline["headline_id"] == hosts["id"], "left")
    return joined.groupBy("hostname").agg(
        F.sum("n").alias("n_fetches"),
        F.sum("failed").alias("n_failed"),
        F.sum("error").alias("n_error"),
        F.sum("ok").alias("n_ok"),
        F.count_if(F.col("n") > 1).alias("n_refetched"),
    )


FETCH_STATUS_SUMMARY_SQL = """
WITH h AS (SELECT id, min(hostname) AS hostname FROM headlines GROUP BY id),
per AS (
  SELECT headline_id, count(*) AS n,
         count(*) FILTER (WHERE status IS NULL) AS failed,
         count(*) FILTER (WHERE status >= 400) AS error,
         count(*) FILTER (WHERE status = 200) AS ok
  FROM page_fetches GROUP BY headline_id
)
SELECT h.hostname, sum(n) AS n_fetches, sum(failed) AS n_failed, sum(error) AS n_error, sum(ok) AS n_ok,
       count(*) FILTER (WHERE n > 1) AS n_refetched
FROM per LEFT JOIN h ON per.headline_id = h.id
GROUP BY h.hostname
"""


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel headline ids without a successful fetch: where an interrupted fetch job resumes.

    Each row has the id's cleaned URL from its last received version, the
    number of attempts so far, and whether a retry can succeed (a URL exists).
    """
    candidates = fuel_index_stage(spark, data_dir).select("id").distinct()
    fetch_counts = _fetches(spark, data_dir).groupBy("headline_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == 200).alias("_ok")
    ).withColumnRenamed("headline_id", "id")
    headlines = _headlines(spark, data_dir).join(candidates, "id", "left_semi")
    url = latest_by(headlines, ["id"], ["received_at", "title"], ["url"])
    todo = candidates.join(fetch_counts, "id", "left").filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return todo.join(url, "id", "left").select(
        "id",
        clean_url(F.col("url")).alias("clean_url"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        clean_url(F.col("url")).isNotNull().alias("retryable"),
    )


def fetch_backlog_pages(spark: SparkSession, data_dir: str, fetcher: Fetcher, pause: float = 1.0) -> DataFrame:
    """Work off the backlog with ``fetcher``: each id that can be retried, with the answer for its URL.

    ``fetcher`` takes a URL and returns a status and a body. Answers are saved under the
    checkpoint folder as they come; a URL answered once, even by a failure, is never
    requested again. ``pause`` is the least time in seconds between two requests to a host.
    """
    todo = fetch_backlog(spark, data_dir).filter("retryable").select("id", "clean_url").checkpoint()
    path = stage_path(spark, "backlog_answers", data_dir, follow_input=False)
    answers = fetch_once(todo.select(F.col("clean_url").alias("url")), fetcher, path, pause)
    return todo.join(answers.withColumnRenamed("url", "clean_url"), "clean_url", "left").select(
        "id", "clean_url", "status", "content")


def approx_monthly_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stories per UTC month and lower-cased category.

    HyperLogLog++ sketches with 1% relative standard error merge map-side, so
    no group's story ids are ever gathered in one place.
    """
    rows = _headlines(spark, data_dir).filter(F.col("ts_ms").isNotNull())
    day = utc_date_of_millis(F.col("ts_ms"))
    return rows.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), F.lower("category").alias("category")
    ).agg(F.approx_count_distinct("story", 0.01).cast("double").alias("n_stories"))


def story_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news story: first and last publication, distinct headlines and distinct hosts.

    Distinct counts are two-level aggregates (deduplicate, then count), so a
    story carried by a hot host is combined map-side before its shuffle.
    """
    rows = _headlines(spark, data_dir)
    return rows.groupBy("story").agg(
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.count_distinct("id").alias("n_headlines"),
        F.count_distinct("hostname").alias("n_hosts"),
    )


STORY_TIMELINE_SQL = """
SELECT story, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       count(DISTINCT id) AS n_headlines, count(DISTINCT hostname) AS n_hosts
FROM headlines GROUP BY story
"""
