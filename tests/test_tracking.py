"""Noise model, single observe/predict steps, the forward filter and the streams."""

import re
import tempfile
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from fuelcast.operators import tracking as trk
from fuelcast.plans import news, routing, tracking
from fuelcast.sources.tables import SCHEMAS
from fuelcast.streaming import beliefs, headline_counts, sentiment_index
from tests.conftest import data_root


def test_likelihood_examples(spark):
    vals = spark.createDataFrame([(0,), (9,)], "reading int")
    got = {(r.reading, r.distance): r.likelihood for r in trk.reading_likelihoods(vals).collect()}
    assert abs(got[(0, 1)] - 319 / 382) < 1e-12 and abs(got[(0, 2)] - 32 / 382) < 1e-12
    assert abs(got[(9, 9)] - 128 / 382) < 1e-12 and (0, 0) not in got
    for r in (0, 9):
        assert abs(sum(v for (rr, _), v in got.items() if rr == r) - 1) < 1e-12


def test_observe_weights_by_distance(spark):
    prior = spark.createDataFrame([(1, 1, x, 2, 1 / 3) for x in (8, 9, 10)], "entity_id long, graph_id long, x int, y int, p double")
    reading = spark.createDataFrame([(1, 1, 0, 2, 9)], "entity_id long, graph_id long, sensor_x int, sensor_y int, reading int")
    lik = trk.reading_likelihoods(spark.createDataFrame([(9,)], "reading int"))
    got = {r.x: r.p for r in trk.observe(prior, reading, lik).collect()}
    assert {k: round(v, 12) for k, v in got.items()} == {8: 0.25, 9: 0.5, 10: 0.25}


def test_predict_on_corridor(spark):
    cells = spark.createDataFrame([(1, x, 5, "open", False) for x in range(3)],
                                  "graph_id long, x int, y int, kind string, blocked boolean")
    from fuelcast.sources.grid_maps import grid_edges
    moves = trk.transitions(cells, grid_edges(cells)).filter(F.col("policy") == "uniform")
    prior = spark.createDataFrame([(1, 1, x, 5, 1 / 3) for x in range(3)], "entity_id long, graph_id long, x int, y int, p double")
    got = {r.x: r.p for r in trk.predict(prior, moves).collect()}
    assert all(abs(got[x] - v) < 1e-12 for x, v in {0: 5 / 18, 1: 8 / 18, 2: 5 / 18}.items())


def test_forward_filter_equals_join_steps(spark):
    folder = f"{data_root()}/sf0.001"
    clean = trk.clean_readings(spark.read.parquet(f"{folder}/readings.parquet"))
    few = clean.filter(F.col("step") <= 2)
    cells = routing.grid_cells(spark, folder)
    filtered = {(r.entity_id, r.x, r.y): r.p for r in trk.forward_filter(few, cells).collect() if r.x is not None}
    lik = trk.reading_likelihoods(few.select("reading").filter("reading is not null").distinct())
    moves = tracking._transitions(spark, folder).filter(F.col("policy") == "uniform")
    ents = few.select("entity_id", "graph_id").distinct()
    finished = {r.entity_id for r in few.filter(F.col("reading").isNull()).select("entity_id").collect()}
    belief = trk.uniform_prior(ents, cells)
    for step in range(3):
        if step:
            belief = trk.predict(belief, moves)
        obs = trk.observe(belief, few.filter(F.col("step") == step), lik)
        belief = obs.filter(F.col("x").isNotNull()).select("entity_id", "graph_id", "x", "y", "p")
    joined = {(r.entity_id, r.x, r.y): r.p for r in belief.collect() if r.p > 0}
    checked = 0
    for key, p in joined.items():
        if key[0] in finished:
            continue
        assert abs(filtered.get(key, 0.0) - p) < 1e-9
        checked += 1
    assert checked > 0


def test_clean_readings_keep_the_earliest_arrival(spark):
    # step, second of the event, second of the arrival, reading
    sent = [(0, 1, 5, 7), (0, 1, 5, 7), (0, 3, 4, 8), (1, 1, 5, None), (1, 1, 5, 2), (2, 2, 5, 3), (2, 1, 5, 3), (3, 1, 5, 3), (3, 2, 5, 3)]
    readings = spark.createDataFrame(
        [(1, 1, step, datetime(2020, 1, 1, 0, 0, ts), datetime(2020, 1, 1, 0, 0, at), 0, 0, r) for step, ts, at, r in sent],
        SCHEMAS["readings"])
    clean = trk.clean_readings(readings.coalesce(1))
    got = sorted((r.step, r.ts.second, r.received_at.second, r.reading) for r in clean.collect())
    # Of arrivals that differ only in the time of the event, the one with the earliest event counts.
    assert got == [(0, 3, 4, 8), (1, 1, 5, None), (2, 1, 5, 3), (3, 1, 5, 3)]


def test_forward_filter_of_odd_histories_without_pandas(spark):
    cells = spark.createDataFrame([(1, x, 5, False) for x in range(3)] + [(1, 3, 5, True), (2, 0, 1, False)],
                                  "graph_id long, x int, y int, blocked boolean")
    readings = spark.createDataFrame(
        [(1, 1, 1, 0, 5, None), (1, 1, 0, 0, 5, 1), (1, 1, 2, 0, 5, 1),  # ended by a null reading
         (2, 1, 4, 0, 5, 100), (2, 1, 7, 0, 5, 1),  # no cell explains the first reading
         (3, 2, 0, 0, 0, 1), (4, 9, 0, 0, 0, 1),  # only a low row, no map
         (5, 1, 3, 0, 5, 9)],
        "entity_id long, graph_id long, step long, sensor_x int, sensor_y int, reading int")
    beliefs_ = trk.forward_filter(readings, cells)
    got = sorted(((r.entity_id, r.graph_id, r.step, r.x, r.y, round(r.p, 9), r.degenerate) for r in beliefs_.collect()), key=str)
    assert got == [(1, 1, 1, None, None, 1.0, False), *[(2, 1, 7, x, 5, 0.0, True) for x in range(3)], (5, 1, 3, 2, 5, 1.0, False)]
    # Most groups are small, so turning each into pandas and back costs as much as the filter.
    assert "FlatMapCoGroupsInArrow" in beliefs_._jdf.queryExecution().toString()


def _split_into_files(spark, df, order_col, folder, name, parts=4):
    """Write ``df`` as several Parquet files in ``order_col`` order (test input only)."""
    from pyspark.sql import Window
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col))).cache()
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/{name}/part_{i:03d}")


def test_belief_stream_matches_batch_in_batches_and_restart(spark):
    folder = f"{data_root()}/sf0.001"
    work = tempfile.mkdtemp(prefix="beliefs-")
    feed = f"{work}/feed"
    readings = spark.read.schema(SCHEMAS["readings"]).parquet(f"{folder}/readings.parquet")
    _split_into_files(spark, readings, "received_at", feed, "readings", parts=5)
    cells = routing.grid_cells(spark, folder)
    from fuelcast.streaming.feeds import table_stream
    beliefs.run(table_stream(spark, f"{feed}/readings", "readings", 2), cells, f"{work}/sink", f"{work}/ckpt")
    beliefs.run(table_stream(spark, f"{feed}/readings", "readings", 2), cells, f"{work}/sink", f"{work}/ckpt")
    got = {(r.entity_id, r.x, r.y): (r.step, round(r.p, 9), r.degenerate)
           for r in beliefs.final_beliefs(spark, f"{work}/sink").collect()}
    on_time = readings.filter(F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 5 MINUTES"))
    want = {(r.entity_id, r.x, r.y): (r.step, round(r.p, 9), r.degenerate)
            for r in trk.forward_filter(trk.clean_readings(on_time), cells).collect()}
    assert got == want


def test_headline_counts_stream_is_batch_independent(spark):
    folder = f"{data_root()}/sf0.001"
    work = tempfile.mkdtemp(prefix="counts-")
    heads = spark.read.schema(SCHEMAS["headlines"]).parquet(f"{folder}/headlines.parquet")
    _split_into_files(spark, heads, "received_at", f"{work}/feed", "headlines", parts=4)
    from fuelcast.streaming.feeds import table_stream
    headline_counts.run(table_stream(spark, f"{work}/feed/headlines", "headlines", 1), f"{work}/sink", f"{work}/ckpt")
    headline_counts.run(table_stream(spark, f"{work}/feed/headlines", "headlines", 1), f"{work}/sink", f"{work}/ckpt")
    many = {tuple(r) for r in headline_counts.counts(spark, f"{work}/sink").collect()}
    headline_counts.run(table_stream(spark, f"{work}/feed/headlines", "headlines"), f"{work}/sink1", f"{work}/ckpt1")
    one = {tuple(r) for r in headline_counts.counts(spark, f"{work}/sink1").collect()}
    assert many == one and len(many) > 0


def test_sentiment_stream_matches_batch_index(spark):
    folder = f"{data_root()}/sf0.01"
    work = tempfile.mkdtemp(prefix="sentiment-")
    fetches = spark.read.schema(SCHEMAS["page_fetches"]).parquet(f"{folder}/page_fetches.parquet")
    _split_into_files(spark, fetches, "fetched_at", f"{work}/feed", "page_fetches", parts=3)
    kept = news.page_fetch_stage(spark, folder).select("id", "ts_ms")
    from fuelcast.streaming.feeds import table_stream
    sentiment_index.run(table_stream(spark, f"{work}/feed/page_fetches", "page_fetches", 1), kept, f"{work}/sink", f"{work}/ckpt")
    got = {(r.year, r.month): (round(r.avg_score, 9), r.n_articles) for r in sentiment_index.index(spark, f"{work}/sink").collect()}
    want = {(r.year, r.month): (round(r.avg_score, 9), r.n_articles)
            for r in news.monthly_sentiment_index(spark, folder).collect()}
    assert got == want


def test_stream_joins_scores_not_page_bodies(spark):
    # Invented pages: one fetched again, one failed, one without a date, one of no kept headline.
    at = datetime(2014, 3, 1)
    fetches = spark.createDataFrame(
        [(1, 1, None, at, 200, b"Prices RISE"), (2, 1, None, at, 200, b"good"), (2, 1, None, at, 200, b"good"),
         (3, 2, None, at, None, None), (4, 3, None, at, 200, b"good"), (5, 4, None, at, 200, b"good")], SCHEMAS["page_fetches"])
    kept = spark.createDataFrame([(1, 1394481300752), (2, 1397000000000), (3, None)], "id long, ts_ms long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scores = sentiment_index.fetch_scores(fetches, kept)
        got = sorted(scores.select("headline_id", "fetch_id", "score", "year", "month").collect())
        plan = spark._jvm.PythonSQLUtils.explainString(scores._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [tuple(r) for r in got] == [(1, 1, -1, 2014, 3), (1, 2, 1, 2014, 3), (1, 2, 1, 2014, 3), (2, 3, None, 2014, 4)]
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(shuffled) > 1 and not any("content" in columns for columns in shuffled)


def test_samples_follow_beliefs(spark):
    folder = f"{data_root()}/sf0.001"
    a = tracking.belief_samples(spark, folder).collect()
    b = tracking.belief_samples(spark, folder).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    bel = {(r.entity_id, r.x, r.y): r.p for r in tracking.forward_beliefs(spark, folder).collect() if r.x is not None}
    assert all(bel.get((r.entity_id, r.x, r.y), 0) > 0 for r in a)
    counts = pd.DataFrame([(r.entity_id, r.draw) for r in a], columns=["e", "d"]).groupby("e").size()
    assert (counts == 100).all()


def test_streamed_readings_bring_their_grid_packed():
    cells = [(x, y) for y in range(2, 20) for x in range(5, 40) if (x * y) % 3]
    packed = beliefs.pack_cells([x for x, _ in reversed(cells)], [y for _, y in reversed(cells)])
    assert list(zip(*beliefs.unpack_cells(packed))) == cells
    assert len(packed) < len(cells)


def test_fetch_scores_are_kept_without_state(spark, tmp_path):
    # Invented scores: headline 1 was fetched again, and a restart wrote its first score twice.
    rows = [(1, 10, 1, 4, 2014, 3), (1, 10, 1, 4, 2014, 3), (1, 20, 2, 1, 2014, 3), (2, 15, 3, 2, 2014, 3), (3, 5, 4, 7, 2014, 4),
            (3, 6, 5, None, 2014, 4)]
    spark.createDataFrame(rows, sentiment_index.SCORE_SCHEMA).write.parquet(f"{tmp_path}/sink")
    assert [tuple(r) for r in sentiment_index.index(spark, f"{tmp_path}/sink").collect()] == [(2014, 3, 1.5, 2)]
