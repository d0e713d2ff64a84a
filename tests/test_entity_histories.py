"""Beliefs and most likely paths over whole histories, compared with enumeration of every path on small grids."""

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelcast.operators import tracking as trk
from fuelcast.operators.path_estimate import best_path, most_likely_paths, moves_into, policy_likelihoods
from fuelcast.sources.grid_maps import grid_cells
from fuelcast.sources.tables import SCHEMAS
from fuelcast.streaming import beliefs

# Made-up maps. The open cells of the two bottom rows are passable but never hold an entity.
MAPS = {1: "%%%%%\n%   %\n% % %\n%   %\n%%%%%", 2: "%%%%\n%  %\n%%%%\n%%%%", 3: "%%%\n% %\n%%%"}
# Made-up readings: entity, grid, step, sensor cell, reading. Steps have gaps; 3 ends; 4 can't be explained; 5 has
# no map; 6 has no allowed cell; 7 ends at once; 8 ends after a reading that can't be explained.
READINGS = [
    (1, 1, 0, 1, 1, 2), (1, 1, 1, 1, 1, 4), (1, 1, 5, 2, 1, 1), (1, 1, 6, 1, 2, 3),
    (2, 2, 3, 0, 0, 3), (2, 2, 4, 3, 3, 2), (3, 1, 0, 1, 1, 3), (3, 1, 1, 1, 1, 5), (3, 1, 2, 1, 1, None),
    (3, 1, 3, 1, 1, 4), (4, 1, 0, 1, 1, 2), (4, 1, 1, 1, 1, 90), (4, 1, 2, 1, 1, 2), (5, 9, 0, 1, 1, 2),
    (6, 3, 0, 1, 1, 2), (7, 1, 0, 1, 1, None), (8, 1, 0, 1, 1, 90), (8, 1, 1, 1, 1, None),
]


def open_cells(grid):
    rows = MAPS.get(grid, "").split("\n")[::-1]
    return [(x, y) for y, row in enumerate(rows) for x, c in enumerate(row) if c != "%"]


def likelihood(reading, distance):
    return sum(2.0 ** (7 - abs(e)) / 382 for e in range(-7, 8) if max(1, reading - e) == distance)


def move(cells, a, b):
    near = [c for c in cells if abs(c[0] - a[0]) + abs(c[1] - a[1]) <= 1]
    return 1 / len(near) if b in near else 0.0


def history(entity):
    rows = sorted(r for r in READINGS if r[0] == entity)
    ends = [i for i, r in enumerate(rows) if r[5] is None]
    return rows[:ends[0]] if ends else rows, bool(ends)


def weighted_paths(entity, move=move):
    """Every path over the allowed cells with its probability."""
    rows, _ = history(entity)
    cells = open_cells(rows[0][1]) if rows else []
    allowed = [c for c in cells if c[1] > 1]
    for path in itertools.product(allowed, repeat=len(rows)):
        p = 1 / len(allowed)
        for i, (c, (_, _, _, sx, sy, reading)) in enumerate(zip(path, rows, strict=True)):
            p *= likelihood(reading, abs(c[0] - sx) + abs(c[1] - sy)) * (move(cells, path[i - 1], c) if i else 1)
        yield path, p


@pytest.fixture(scope="module")
def tables(spark):
    readings = spark.createDataFrame(
        READINGS, "entity_id long, graph_id long, step long, sensor_x int, sensor_y int, reading int")
    at = F.timestamp_seconds(F.col("step") + 1_700_000_000)
    readings = readings.select("entity_id", "graph_id", "step", at.alias("ts"), at.alias("received_at"),
                               "sensor_x", "sensor_y", "reading")
    maps = spark.createDataFrame(list(MAPS.items()), "graph_id long, layout string")
    return readings, grid_cells(maps)


def test_paths_equal_the_best_of_all_paths(tables):
    readings, cells = tables
    got = {}
    for r in most_likely_paths(readings, cells).collect():
        got.setdefault(r["entity_id"], []).append(r)
    for entity in {r[0] for r in READINGS}:
        rows, _ = history(entity)
        mine = sorted(got.get(entity, []), key=lambda r: r["step"])
        assert [r["step"] for r in mine] == [r[2] for r in rows]
        every = dict(weighted_paths(entity)) if rows else {}
        best = max(every.values(), default=0.0)
        if best == 0:
            assert all(r["x"] is None and r["y"] is None and r["log_p"] is None for r in mine)
            continue
        assert {round(r["log_p"], 9) for r in mine} == {round(math.log(best), 9)}
        assert math.isclose(every[tuple((r["x"], r["y"]) for r in mine)], best, rel_tol=1e-9)
    assert 7 not in got and len(got[4]) == 3


def enumerated_beliefs():
    """Final belief per entity from the weights of all paths: cell -> p."""
    out = {}
    for entity in {r[0] for r in READINGS} - {5, 6}:
        rows, ended = history(entity)
        allowed = [c for c in open_cells(1 if entity != 2 else 2) if c[1] > 1]
        if ended:
            out[entity] = {(None, None): (1.0, False)}
            continue
        total = dict.fromkeys(allowed, 0.0)
        for path, p in weighted_paths(entity):
            total[path[-1]] += p
        whole = sum(total.values())
        out[entity] = {c: (round(p / whole, 9) if whole else 0.0, not whole) for c, p in total.items() if p or not whole}
    return out


def as_beliefs(frame):
    out = {}
    for r in frame.collect():
        out.setdefault(r["entity_id"], {})[r["x"], r["y"]] = (round(r["p"], 9), r["degenerate"])
    return out


def test_forward_beliefs_equal_sums_over_all_paths(tables):
    assert as_beliefs(trk.forward_filter(*tables)) == enumerated_beliefs()


def test_streamed_beliefs_equal_sums_over_all_paths(spark, tables):
    readings, cells = tables
    work = tempfile.mkdtemp(prefix="histories-")
    readings.coalesce(1).write.parquet(f"{work}/readings")
    feed = spark.readStream.schema(SCHEMAS["readings"]).parquet(f"{work}/readings")
    beliefs.run(feed, cells, f"{work}/sink", f"{work}/checkpoint")
    assert as_beliefs(beliefs.final_beliefs(spark, f"{work}/sink")) == enumerated_beliefs()


def test_back_pointers_of_every_stretch_join_up():
    xs, ys = np.arange(6), np.full(6, 2)
    sources, log_move = moves_into(xs, ys)
    rng = np.random.default_rng(3)
    for steps in (1, 2, 3, 7, 16, 30):
        weights = np.log(rng.random((steps, 6)))
        path, best = best_path(np.zeros(6), lambda k, w=weights: w[k], steps, sources, log_move)
        score = weights[0][path[0]]
        for k in range(1, steps):
            assert abs(path[k] - path[k - 1]) <= 1
            score += log_move[path[k - 1]] + weights[k][path[k]]
        assert math.isclose(score, best, rel_tol=1e-9)


def south_twice(cells, a, b):
    near = {c: 2 if c == (a[0], a[1] - 1) else 1 for c in cells if abs(c[0] - a[0]) + abs(c[1] - a[1]) <= 1}
    return near.get(b, 0) / sum(near.values())


def test_policies_equal_sums_over_all_paths(tables):
    got = {}
    for r in policy_likelihoods(*tables).collect():
        got.setdefault(r["entity_id"], {})[r["policy"]] = r
    moves = {"uniform": move, "biased": south_twice, "stationary": lambda cells, a, b: float(a == b)}
    for entity in {r[0] for r in READINGS} - {7}:
        rows, _ = history(entity)
        total = {name: sum(p for _, p in weighted_paths(entity, m)) for name, m in moves.items()}
        for name, r in got[entity].items():
            assert r["n_steps"] == len(rows)
            if not any(total.values()):
                assert r["share"] is None and r["log_likelihood"] is None
                continue
            assert math.isclose(r["share"], total[name] / sum(total.values()), abs_tol=1e-9)
            assert (r["log_likelihood"] is None) == (not total[name])
            assert not total[name] or math.isclose(r["log_likelihood"], math.log(total[name]), rel_tol=1e-9)
    assert 7 not in got
