"""Most likely cell sequence of each tracked entity: max-product recursion with back-pointers.

The model is that of the forward filter (uniform prior over the allowed cells,
uniform moves, noisy distance readings), but it asks for the one best path
instead of the belief at the end. All scores are logarithms, so long histories
don't underflow.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.operators import tracking as trk

PATH_SCHEMA = "entity_id bigint, graph_id bigint, step bigint, x int, y int, log_p double"


def moves_into(xs: np.ndarray, ys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each open cell the cells from which one legal move enters it, and the log probability of such a move.

    Column 0 is the cell itself (Stop). Missing neighbours point at an extra last
    entry whose probability is 0.
    """
    at = {cell: i for i, cell in enumerate(zip(xs.tolist(), ys.tolist(), strict=True))}
    shifts = ((0, 0), (0, 1), (0, -1), (1, 0), (-1, 0))
    sources = np.array([[at.get((x + dx, y + dy), len(xs)) for dx, dy in shifts] for x, y in at], np.int64)
    choices = (sources < len(xs)).sum(axis=1)
    return sources.reshape(-1, len(shifts)), np.append(-np.log(choices), -np.inf)


def best_path(start: np.ndarray, weights, steps: int, sources: np.ndarray,
              log_move: np.ndarray) -> tuple[np.ndarray | None, float]:
    """Indexes of the cells on a most likely path, and the log of its probability.

    start      log prior of each cell
    weights    function of a step's number that gives the log likelihood of its reading at each cell
    Back-pointers are kept for one stretch of about sqrt(steps) steps at a time and
    worked out again from the scores saved at its start, so memory grows with the
    square root of the history.
    """
    stretch = max(1, math.isqrt(steps))

    def advance(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        options = (np.append(score, -np.inf) + log_move)[sources]
        choice = options.argmax(axis=1)
        return options[np.arange(len(choice)), choice], choice

    score = start + weights(0)
    saved = {0: score}
    for step in range(1, steps):
        score = advance(score)[0] + weights(step)
        if step % stretch == 0:
            saved[step] = score
    best = float(score.max()) if len(score) else -math.inf
    if best == -math.inf:
        return None, best
    path = np.empty(steps, np.int64)
    path[-1] = cell = int(score.argmax())
    for first in sorted(saved, reverse=True):
        last = min(first + stretch, steps - 1)
        score, choices = saved[first], []
        for step in range(first + 1, last + 1):
            score, choice = advance(score)
            score = score + weights(step)
            choices.append(choice)
        for step in range(last, first, -1):
            cell = int(sources[cell, choices[step - first - 1][cell]])
            path[step - 1] = cell
    return path, best


def estimate_group(readings: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    """One entity's used steps (those before its first null reading) with their cells on a best path."""
    if readings.empty:
        return pd.DataFrame(columns=["entity_id", "graph_id", "step", "x", "y", "log_p"])
    rows = readings.sort_values("step")
    rows = rows[~rows["reading"].isna().cummax()]
    out = rows[["entity_id", "graph_id", "step"]].assign(x=None, y=None, log_p=None)
    xs, ys = cells["x"].to_numpy(np.int64), cells["y"].to_numpy(np.int64)
    prior = trk.prior_vector(ys)
    if rows.empty or not prior.any():
        return out
    sensors = rows[["sensor_x", "sensor_y", "reading"]].to_numpy(np.int64)

    def weights(step: int) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.log(trk.reading_weights(xs, ys, *sensors[step]))

    with np.errstate(divide="ignore"):
        path, log_p = best_path(np.log(prior), weights, len(rows), *moves_into(xs, ys))
    return out if path is None else out.assign(x=xs[path], y=ys[path], log_p=log_p)


def most_likely_paths(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """(entity_id, graph_id, step, x, y, log_p): a most likely path over each entity's readings.

    readings: one row per entity and step. A null reading ends the path before it;
    gaps between steps count as one move. ``log_p`` is the log probability of the
    whole path. An entity whose readings no path can explain, or whose grid has no
    map, keeps its rows with nulls. One task holds one entity's readings and its
    grid's open cells.
    """
    used = readings.select("entity_id", "graph_id", "step", "sensor_x", "sensor_y", "reading")
    grid = trk.cells_of_entities(used, cells)
    return used.groupBy("graph_id", "entity_id").cogroup(grid.groupBy("_graph", "_entity")).applyInPandas(
        estimate_group, PATH_SCHEMA)


# Weights of the moves that each policy makes from a cell, by direction.
POLICIES = {
    "uniform": {"Stop": 1, "North": 1, "South": 1, "East": 1, "West": 1},
    "stationary": {"Stop": 1, "North": 0, "South": 0, "East": 0, "West": 0},
    "biased": {"Stop": 1, "North": 1, "South": 2, "East": 1, "West": 1},
}
POLICY_SCHEMA = "entity_id bigint, graph_id bigint, policy string, n_steps bigint, log_likelihood double, share double"


def log_likelihood(prior: np.ndarray, weights: list[np.ndarray], sources: np.ndarray, policy: dict[str, int]) -> float:
    """Log of the summed probability of all paths; beliefs are scaled to 1 after each step, so nothing underflows."""
    here = sources < len(sources)
    # A cell's neighbour above enters it by South, the one to its right by West, and so on.
    enter = np.array([policy[d] for d in ("Stop", "South", "North", "West", "East")])
    leave = np.array([policy[d] for d in ("Stop", "North", "South", "East", "West")])
    share = np.append(1 / (here * leave).sum(axis=1), 0.0)
    p, total = prior, 0.0
    for step, weight in enumerate(weights):
        if step:
            p = ((np.append(p, 0.0) * share)[sources] * enter).sum(axis=1)
        p = p * weight
        scale = p.sum()
        if not scale:
            return -math.inf
        p, total = p / scale, total + math.log(scale)
    return total


def judge_policies(readings: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    columns = ["entity_id", "graph_id", "policy", "n_steps", "log_likelihood", "share"]
    rows = readings.sort_values("step")
    rows = rows[~rows["reading"].isna().cummax()]
    if rows.empty:
        return pd.DataFrame(columns=columns)
    xs, ys = cells["x"].to_numpy(np.int64), cells["y"].to_numpy(np.int64)
    prior = trk.prior_vector(ys)
    found = np.full(len(POLICIES), -np.inf)
    if prior.any():
        weights = [trk.reading_weights(xs, ys, *s) for s in rows[["sensor_x", "sensor_y", "reading"]].to_numpy(np.int64)]
        sources, _ = moves_into(xs, ys)
        found = np.array([log_likelihood(prior, weights, sources, p) for p in POLICIES.values()])
    some = np.isfinite(found)
    share = np.exp(found - found.max()) if some.any() else np.full(len(found), np.nan)
    share = share / share.sum()
    return pd.DataFrame({
        "entity_id": rows["entity_id"].iloc[0], "graph_id": rows["graph_id"].iloc[0], "policy": list(POLICIES), "n_steps": len(rows),
        "log_likelihood": pd.Series(found).where(some).astype("Float64"),
        "share": pd.Series(np.where(share < 1e-9, 0.0, share)).astype("Float64")})


def policy_likelihoods(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """How well each movement policy explains each entity's readings up to its first null one.

    ``share`` is a policy's likelihood among those of all policies. Readings that a
    policy can't explain give it a null log_likelihood and share 0; if no policy
    can, all shares are null. One task holds one entity's readings.
    """
    used = readings.select("entity_id", "graph_id", "step", "sensor_x", "sensor_y", "reading")
    grid = trk.cells_of_entities(used, cells)
    return used.groupBy("graph_id", "entity_id").cogroup(grid.groupBy("_graph", "_entity")).applyInPandas(
        judge_policies, POLICY_SCHEMA)
