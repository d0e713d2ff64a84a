"""Hidden-state tracking of many entities on grids from noisy distance readings.

A belief is a long table ``entity_id, graph_id, x, y, p``. Priors,
likelihoods, transitions and single observe/predict steps are joins and
grouped sums. The full forward filter runs each entity's history in order
inside one grouped task (an entity's history is a sequence), with the grid's
open cells delivered to the same group by a co-grouped join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sensor noise: error e in -RADIUS..RADIUS has weight 2^(RADIUS - |e|) / NOISE_TOTAL
# and is added at true distance max(1, reading - e).
NOISE_RADIUS = 7
NOISE_TOTAL = 382.0
FEASIBLE_BAND = 7
LOW_ROWS = 1  # cells with y <= LOW_ROWS are not allowed as entity positions


def clean_readings(readings: DataFrame) -> DataFrame:
    """One row per (entity_id, step): the earliest arrival."""
    return readings.groupBy("entity_id", "step").agg(
        F.min(F.struct("received_at", "graph_id", "sensor_x", "sensor_y", "reading", "ts")).alias("_r")
    ).select("entity_id", "_r.graph_id", "step", "_r.ts", "_r.received_at", "_r.sensor_x", "_r.sensor_y", "_r.reading")


def allowed_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(~F.col("blocked") & (F.col("y") > LOW_ROWS)).select("graph_id", "x", "y")


def uniform_prior(entities: DataFrame, cells: DataFrame) -> DataFrame:
    """Equal belief over the allowed cells of each entity's grid."""
    allowed = allowed_cells(cells)
    sizes = allowed.groupBy("graph_id").agg(F.count(F.lit(1)).alias("_k"))
    return entities.join(allowed, "graph_id").join(sizes, "graph_id").select(
        "entity_id", "graph_id", "x", "y", (F.lit(1.0) / F.col("_k")).alias("p")
    ).hint("merge")


def reading_likelihoods(values: DataFrame) -> DataFrame:
    """Likelihood of each true distance for each reading value under the sensor noise model."""
    errors = F.sequence(F.lit(-NOISE_RADIUS), F.lit(NOISE_RADIUS))
    expanded = values.select("reading", F.explode(errors).alias("_e")).select(
        "reading",
        F.greatest(F.lit(1), F.col("reading") - F.col("_e")).alias("distance"),
        (F.pow(F.lit(2.0), F.lit(NOISE_RADIUS) - F.abs("_e")) / F.lit(NOISE_TOTAL)).alias("_w"),
    )
    return expanded.groupBy("reading", "distance").agg(F.sum("_w").alias("likelihood")).filter(
        F.col("likelihood") > 0
    )


def normalize(df: DataFrame, keys: list[str], p: str = "p") -> DataFrame:
    """Divide ``p`` by its total per ``keys``; a zero total leaves every p at 0."""
    total = F.sum(p).over(Window.partitionBy(*keys))
    return df.withColumn(p, F.coalesce(F.try_divide(F.col(p), total), F.lit(0.0)))


def transitions(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """One-step movement probabilities for the uniform, stationary and south-biased policies.

    Legal moves of an open cell are its grid edges plus Stop.
    """
    open_cells = cells.filter(~F.col("blocked")).select("graph_id", "x", "y")
    moves = edges.select("graph_id", F.col("src_x").alias("x"), F.col("src_y").alias("y"), "action",
                         F.col("dst_x").alias("nx"), F.col("dst_y").alias("ny")).unionByName(
        open_cells.select("graph_id", "x", "y", F.lit("Stop").alias("action"), F.col("x").alias("nx"),
                          F.col("y").alias("ny"))
    )
    w = Window.partitionBy("graph_id", "x", "y")
    uniform = moves.select("graph_id", F.lit("uniform").alias("policy"), "x", "y", "nx", "ny",
                           (F.lit(1.0) / F.count(F.lit(1)).over(w)).alias("p"))
    stationary = open_cells.select("graph_id", F.lit("stationary").alias("policy"), "x", "y",
                                   F.col("x").alias("nx"), F.col("y").alias("ny"), F.lit(1.0).alias("p"))
    weight = F.when(F.col("action") == "South", F.lit(2.0)).otherwise(F.lit(1.0))
    biased = moves.select("graph_id", F.lit("biased").alias("policy"), "x", "y", "nx", "ny",
                          (weight / F.sum(weight).over(w)).alias("p"))
    return uniform.unionByName(stationary).unionByName(biased).hint("merge")


def manhattan(ax, ay, bx, by):
    return F.abs(ax - bx) + F.abs(ay - by)


def observe(beliefs: DataFrame, readings: DataFrame, likelihoods: DataFrame) -> DataFrame:
    """Weight each belief cell by the likelihood of the entity's reading at its distance, normalise.

    readings: entity_id, graph_id, sensor_x, sensor_y, reading (one row per
    entity). Cells in the low rows are left out: entities are never there. A null
    reading ends tracking: one row with null x, y and p = 1. An all-zero result
    keeps p = 0 in every given allowed cell with ``degenerate`` true. Likelihoods
    go to every task: they have a few rows per different reading.
    """
    r = readings.select("entity_id", "graph_id", "sensor_x", "sensor_y", "reading")
    allowed = beliefs.filter(F.col("y") > LOW_ROWS)
    live = allowed.join(r.filter(F.col("reading").isNotNull()), ["entity_id", "graph_id"]).withColumn(
        "distance", manhattan(F.col("x"), F.col("y"), F.col("sensor_x"), F.col("sensor_y"))
    ).join(F.broadcast(likelihoods), ["reading", "distance"], "left").select(
        "entity_id", "graph_id", "x", "y", (F.col("p") * F.coalesce(F.col("likelihood"), F.lit(0.0))).alias("p")
    )
    total = F.sum("p").over(Window.partitionBy("entity_id", "graph_id"))
    live = live.select("*", (total <= 0).alias("degenerate"))
    live = normalize(live, ["entity_id", "graph_id"])
    finished = r.filter(F.col("reading").isNull()).select(
        "entity_id", "graph_id", F.lit(None).cast("int").alias("x"), F.lit(None).cast("int").alias("y"),
        F.lit(1.0).alias("p"), F.lit(False).alias("degenerate"),
    )
    return live.unionByName(finished)


def predict(beliefs: DataFrame, moves: DataFrame) -> DataFrame:
    """One Markov step: p'(s') = sum_s p(s) P(s' | s), normalised per entity; keeps p' > 0."""
    stepped = beliefs.join(moves.select("graph_id", "x", "y", "nx", "ny", F.col("p").alias("_t")),
                           ["graph_id", "x", "y"]).groupBy("entity_id", "graph_id", "nx", "ny").agg(
        F.sum(F.col("p") * F.col("_t")).alias("p")
    ).select("entity_id", "graph_id", F.col("nx").alias("x"), F.col("ny").alias("y"), "p")
    return normalize(stepped, ["entity_id", "graph_id"]).filter(F.col("p") > 0)


# ---------------------------------------------------------------- forward filter

FORWARD_SCHEMA = "entity_id bigint, graph_id bigint, step bigint, x int, y int, p double, degenerate boolean"
FORWARD_TYPES = pa.schema([("entity_id", pa.int64()), ("graph_id", pa.int64()), ("step", pa.int64()), ("x", pa.int32()),
                           ("y", pa.int32()), ("p", pa.float64()), ("degenerate", pa.bool_())])


def _likelihood_by_distance(reading: int, max_distance: int) -> np.ndarray:
    lik = np.zeros(max_distance + 1)
    for e in range(-NOISE_RADIUS, NOISE_RADIUS + 1):
        d = max(1, reading - e)
        if d <= max_distance:
            lik[d] += 2.0 ** (NOISE_RADIUS - abs(e)) / NOISE_TOTAL
    return lik


def _grid_model(xs: np.ndarray, ys: np.ndarray):
    if not len(xs):
        return xs, xs, xs
    # The cells' numbers on a map with a border, so that every cell has four neighbours.
    left, bottom = xs.min() - 1, ys.min() - 1
    number = np.full((xs.max() - left + 2, ys.max() - bottom + 2), -1)
    number[xs - left, ys - bottom] = np.arange(len(xs))
    near = np.stack([number[xs - left + dx, ys - bottom + dy] for dx, dy in ((0, 1), (0, -1), (1, 0), (-1, 0))], axis=1)
    src, side = np.nonzero(near >= 0)
    degree = np.bincount(src, minlength=len(xs)) + 1
    return src, near[src, side], degree


def predict_uniform(p: np.ndarray, src: np.ndarray, dst: np.ndarray, degree: np.ndarray) -> np.ndarray:
    """One uniform-policy step over a grid's open cells (each legal move, Stop included, equally likely)."""
    moved = p / degree
    nxt = moved.copy()
    np.add.at(nxt, dst, moved[src])
    total = nxt.sum()
    return nxt / total if total > 0 else nxt


def reading_weights(xs: np.ndarray, ys: np.ndarray, sensor_x: int, sensor_y: int, reading: int) -> np.ndarray:
    """Likelihood of the reading at each open cell, 0 where entities are not allowed."""
    dist = np.abs(xs - sensor_x) + np.abs(ys - sensor_y)
    lik = _likelihood_by_distance(reading, int(dist.max()) if len(dist) else 0)
    return np.where(ys > LOW_ROWS, lik[dist], 0.0)


def observe_reading(p: np.ndarray, xs: np.ndarray, ys: np.ndarray, sensor_x: int, sensor_y: int,
                    reading: int) -> tuple[np.ndarray, bool]:
    """Multiply by the reading's likelihood at each cell's distance from the sensor and normalise.

    Cells in the low rows are never entity positions, so they drop to 0 even if
    the prediction moved belief there. Returns the new belief and whether it
    became all-zero (degenerate).
    """
    p = p * reading_weights(xs, ys, sensor_x, sensor_y, reading)
    total = p.sum()
    if total > 0:
        return p / total, False
    return np.zeros_like(p), True


def prior_vector(ys: np.ndarray) -> np.ndarray:
    p = (ys > LOW_ROWS).astype(float)
    return p / p.sum() if p.sum() > 0 else p


def apply_readings(p, degenerate, started, xs, ys, src, dst, degree, rows):
    """Apply readings (dicts with step, sensor_x, sensor_y, reading) in the given order.

    ``started`` says whether a reading was applied before (the first one skips
    the prediction). Returns (p, degenerate, started, last_step, finished).
    """
    last_step = None
    for row in rows:
        if started:
            p = predict_uniform(p, src, dst, degree)
        started = True
        last_step = int(row["step"])
        if row["reading"] is None or pd.isna(row["reading"]):
            return p, degenerate, started, last_step, True
        p, zero = observe_reading(p, xs, ys, int(row["sensor_x"]), int(row["sensor_y"]), int(row["reading"]))
        degenerate = degenerate or zero
    return p, degenerate, started, last_step, False


def belief_columns(entity, graph, step, xs, ys, p, degenerate, finished) -> dict:
    """Output columns of a final belief: cells with p > 0 (all allowed cells if degenerate), or one finished row."""
    if finished:
        return {"entity_id": [entity], "graph_id": [graph], "step": [step],
                "x": [None], "y": [None], "p": [1.0], "degenerate": [False]}
    keep = ys > LOW_ROWS if degenerate else p > 0
    n = np.count_nonzero(keep)
    return {
        "entity_id": np.full(n, entity), "graph_id": np.full(n, graph), "step": np.full(n, step),
        "x": xs[keep].astype("int32"), "y": ys[keep].astype("int32"), "p": p[keep], "degenerate": np.full(n, bool(degenerate)),
    }


def forward_filter_group(readings: pa.Table, cells: pa.Table) -> pa.Table:
    """Run one entity's readings in step order: predict (uniform moves), then observe.

    ``cells`` are the open cells of the entity's grid; the prior is uniform
    over those above the low rows.
    """
    if not readings.num_rows or not cells.num_rows:
        return FORWARD_TYPES.empty_table()
    entity, graph = readings["entity_id"][0].as_py(), readings["graph_id"][0].as_py()
    xs, ys = cells["x"].to_numpy().astype(np.int64), cells["y"].to_numpy().astype(np.int64)
    p = prior_vector(ys)
    if p.sum() == 0:
        return FORWARD_TYPES.empty_table()
    rows = readings.select(["step", "sensor_x", "sensor_y", "reading"]).sort_by("step").to_pylist()
    p, degenerate, _, last_step, finished = apply_readings(p, False, False, xs, ys, *_grid_model(xs, ys), rows)
    return pa.table(belief_columns(entity, graph, last_step, xs, ys, p, degenerate, finished), schema=FORWARD_TYPES)


def cells_of_entities(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """The open cells of each entity's grid, keyed for a co-grouped join with its readings."""
    entities = readings.select("entity_id", "graph_id").distinct()
    return entities.join(cells.filter(~F.col("blocked")).select("graph_id", "x", "y"), "graph_id").select(
        F.col("graph_id").alias("_graph"), F.col("entity_id").alias("_entity"), "x", "y")


def forward_filter(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """Final belief of every entity after its whole reading history.

    Readings are grouped by (graph_id, entity_id); each group is co-grouped
    with that grid's open cells, so one task holds one entity's history and
    one grid, never a whole table. Groups come as Arrow tables: most are so small
    that turning them into pandas and back would take as long as the filter.
    """
    r = readings.select("entity_id", "graph_id", "step", "sensor_x", "sensor_y", "reading")
    grid = cells_of_entities(r, cells)
    return r.groupBy("graph_id", "entity_id").cogroup(grid.groupBy("_graph", "_entity")).applyInArrow(
        forward_filter_group, FORWARD_SCHEMA
    )
