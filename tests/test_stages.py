"""Saved stages: resumable fetch stage, idempotent upsert, clear errors on empty input."""

import datetime as dt
import os
import re
import shutil
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from fuelcast.plans import news
from fuelcast.session import input_fingerprint, stage_path
from tests.conftest import data_root


def _copy_input(tables):
    """A private copy of some input tables, so stages of this test start empty."""
    folder = tempfile.mkdtemp(prefix="input-")
    for t in tables:
        shutil.copy(f"{data_root()}/sf0.001/{t}.parquet", f"{folder}/{t}.parquet")
    return folder


def test_upsert_is_idempotent(spark):
    folder = _copy_input(["headlines"])
    first = {tuple(r) for r in news.headline_upsert(spark, folder).collect()}
    second = {tuple(r) for r in news.headline_upsert(spark, folder).collect()}
    assert first == second
    ids = spark.read.parquet(f"{folder}/headlines.parquet").select("id").distinct().count()
    assert len(first) == ids


def test_fetch_stage_resumes_without_refetching(spark):
    folder = _copy_input(["headlines", "page_fetches"])
    full = {r.id: r for r in news.page_fetch_stage(spark, folder).collect()}
    again = news.page_fetch_stage(spark, folder)
    assert again.count() == len(full)
    # Simulate a run stopped half way: a new input folder whose stage holds only some ids.
    partial = _copy_input(["headlines", "page_fetches"])
    path = stage_path(spark, "page_fetch_stage", partial, follow_input=False)
    ids = sorted(full)[: len(full) // 2]
    news.page_fetch_stage(spark, folder).filter(F.col("id").isin(ids)).write.parquet(path)
    resumed = {r.id: r for r in news.page_fetch_stage(spark, partial).collect()}
    assert set(resumed) == set(full)
    assert all(resumed[i].status == full[i].status and resumed[i].clean_url == full[i].clean_url for i in full)


def test_upsert_merges_only_touched_partitions(spark):
    folder = _copy_input(["headlines"])
    heads = spark.read.parquet(f"{folder}/headlines.parquet")
    table = stage_path(spark, "upsert_parts", folder, follow_input=False)

    def files():
        return {d: sorted(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if d.startswith("id_bucket=")}

    one = heads.filter("id is not null").first().id
    news.merge_latest(spark, table, heads.filter(F.col("id") != one))
    before = files()
    merged = news.merge_latest(spark, table, heads.filter(F.col("id") == one))
    after = files()
    assert len(before) > 8 and sum(before.get(d) != names for d, names in after.items()) == 1
    assert not os.listdir(f"{table}-staging")
    whole = news.merge_latest(spark, stage_path(spark, "upsert_whole", folder, follow_input=False), heads)
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in whole.collect()}


def test_fetch_stage_takes_in_later_fetches(spark):
    """Invented pages: a failed fetch, then a page, then a newer one; an id fetched once stays as it is."""
    folder = tempfile.mkdtemp(prefix="input-")
    early, later, last = (dt.datetime(2014, 3, day) for day in (1, 2, 3))
    heads = [(i, f"price of oil {i}", f"http://a.example/{i}", None, "b", None, None, 1394481300752, early) for i in (1, 2)]
    spark.createDataFrame(heads, news.SCHEMAS["headlines"]).write.parquet(f"{folder}/headlines.parquet")

    def fetched(*rows):
        spark.createDataFrame(rows, news.SCHEMAS["page_fetches"]).write.mode("append").parquet(f"{folder}/page_fetches.parquet")
        staged = {r["id"]: (r["status"], r["content"]) for r in news.page_fetch_stage(spark, folder).collect()}
        months = [tuple(r) for r in news.monthly_sentiment_index(spark, folder).collect()]
        return staged, months

    url = "http://a.example/1"
    assert fetched((10, 1, url, early, None, None)) == ({1: (None, None), 2: (None, None)}, [])
    page = {1: (200, b"prices rise"), 2: (None, None)}
    assert fetched((11, 1, url, later, 200, b"prices rise")) == (page, [(2014, 3, -1.0, 1)])
    assert fetched((12, 2, url, early, 200, b"good")) == (page | {2: (200, b"good")}, [(2014, 3, 0.0, 2)])
    assert fetched((13, 1, url, last, 404, b"good")) == ({1: (404, b"good"), 2: (200, b"good")}, [(2014, 3, 1.0, 2)])
    assert fetched((9, 1, url, later, 500, b"older")) == ({1: (404, b"good"), 2: (200, b"good")}, [(2014, 3, 1.0, 2)])


def test_table_rewritten_at_the_same_size_counts_as_new(spark):
    folder = tempfile.mkdtemp(prefix="input-")
    os.mkdir(f"{folder}/t.parquet")
    with open(f"{folder}/t.parquet/part", "w") as f:
        f.write("one")
    before = input_fingerprint(spark, folder)
    assert input_fingerprint(spark, folder) == before
    with open(f"{folder}/t.parquet/part", "w") as f:
        f.write("two")
    os.utime(f"{folder}/t.parquet/part", (1, 1))
    assert input_fingerprint(spark, folder) != before


def test_corrected_headlines_reach_the_saved_pages(spark):
    """Invented headlines: one is corrected after its page was fetched, one leaves the feed."""
    folder = tempfile.mkdtemp(prefix="input-")
    early, later = dt.datetime(2014, 3, 1), dt.datetime(2014, 5, 1)

    def head(i, title, url, ts_ms, received):
        return (i, title, url, None, "b", None, None, ts_ms, received)

    def write(rows):
        spark.createDataFrame(rows, news.SCHEMAS["headlines"]).write.mode("overwrite").parquet(f"{folder}/headlines.parquet")

    first = [head(1, "oil up", "http://a.example/old", 1394481300752, early), head(2, "gas", "http://a.example/2", None, early)]
    write(first)
    pages = [(10, 1, "http://a.example/old", early, 200, b"prices rise"), (11, 2, "http://a.example/2", early, 200, b"good")]
    spark.createDataFrame(pages, news.SCHEMAS["page_fetches"]).write.parquet(f"{folder}/page_fetches.parquet")
    assert news.page_fetch_stage(spark, folder).count() == 2
    assert [tuple(r) for r in news.monthly_sentiment_index(spark, folder).collect()] == [(2014, 3, -1.0, 1)]
    write([first[0], head(1, "oil down", "x http://a.example/new", 1397000000000, later)])
    # The page isn't in the input any more, so it can only come from the saved fetches.
    spark.createDataFrame([], news.SCHEMAS["page_fetches"]).write.mode("overwrite").parquet(f"{folder}/page_fetches.parquet")
    got = [tuple(r) for r in news.page_fetch_stage(spark, folder).collect()]
    assert got == [(1, "oil down", "http://a.example/new", 1397000000000, 200, b"prices rise")]
    assert [tuple(r) for r in news.monthly_sentiment_index(spark, folder).collect()] == [(2014, 4, -1.0, 1)]


def test_session_without_checkpoint_folder_works():
    code = ("from pyspark.sql import SparkSession\nfrom fuelcast.session import checkpoint_root\n"
            "s = (SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
            ".getOrCreate())\nassert not s.conf.get('spark.checkpoint.dir', None)\n"
            "root = checkpoint_root(s)\nassert root and checkpoint_root(s) == root\n"
            "assert s.range(3).checkpoint().count() == 3\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # An empty folder of settings leaves out the machine's own.
    env = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="settings-")}
    subprocess.run([sys.executable, "-c", code], cwd=root, env=env, check=True, timeout=120)


def test_page_bodies_are_shuffled_once(spark, monkeypatch):
    """Invented pages, one of them fetched twice under the same number and one delivered twice."""
    folder = tempfile.mkdtemp(prefix="input-")
    early, late = dt.datetime(2014, 3, 1), dt.datetime(2014, 3, 2)
    heads = [(i, f"price of oil {i}", None, None, "b", None, None, 1394481300752, early) for i in (1, 2, 3)]
    spark.createDataFrame(heads, news.SCHEMAS["headlines"]).write.parquet(f"{folder}/headlines.parquet")
    fetches = [(7, 1, None, late, 200, b"new"), (7, 1, None, early, 200, b"old"), (8, 2, None, None, None, None),
               (9, 3, None, early, 200, b"copy"), (9, 3, None, early, 200, b"copy"), (9, 4, None, late, 200, b"no headline")]
    spark.createDataFrame(fetches, news.SCHEMAS["page_fetches"]).write.parquet(f"{folder}/page_fetches.parquet")
    plans, append = [], news.append_stage

    def appended(df, path):
        plans.append(df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))
        append(df, path)

    monkeypatch.setattr(news, "append_stage", appended)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pages = news.fetched_pages(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.id, r.status, r.content and bytes(r.content)) for r in pages) == [(1, 200, b"new"), (2, None, None), (3, 200, b"copy")]
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans[0])
    assert len(shuffled) > 1 and sum("content" in columns for columns in shuffled) == 1
