"""Least costs on many grids at once, one group of rows per grid.

A grid is a single map, so its cells fit in one task. There all of its sources
advance together: a step lowers every cell's cost by way of its four neighbours,
until nothing changes. Spark spreads the grids over the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES_AT_ONCE = 64


def spread(entry: np.ndarray, ys: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Least cost from each source (ys, xs) to every cell, infinite where none leads.

    ``entry`` holds what a move into each cell costs; walls are infinite.
    """
    cost = np.full((len(ys), entry.shape[0] + 2, entry.shape[1] + 2), np.inf)
    inner = cost[:, 1:-1, 1:-1]
    inner[np.arange(len(ys)), ys, xs] = 0
    while True:
        near = np.minimum(np.minimum(cost[:, :-2, 1:-1], cost[:, 2:, 1:-1]),
                          np.minimum(cost[:, 1:-1, :-2], cost[:, 1:-1, 2:])) + entry
        if not (near < inner).any():
            return inner
        np.minimum(inner, near, out=inner)


def search_grid(cells: pd.DataFrame) -> pd.DataFrame:
    """Costs between the marked cells of one grid (columns of ``grid_costs``)."""
    left, bottom = cells["x"].min(), cells["y"].min()
    entry = np.full((cells["y"].max() - bottom + 1, cells["x"].max() - left + 1), np.inf)
    entry[cells["y"] - bottom, cells["x"] - left] = cells["entry"]
    sources, ends = cells[cells["is_source"]], cells[cells["is_end"]]
    found = []
    for at in range(0, len(sources), SOURCES_AT_ONCE):
        part = sources.iloc[at:at + SOURCES_AT_ONCE]
        costs = spread(entry, part["y"].to_numpy() - bottom, part["x"].to_numpy() - left)
        costs = costs[:, ends["y"] - bottom, ends["x"] - left]
        source, end = np.nonzero(np.isfinite(costs))
        found.append(pd.DataFrame({
            "graph_id": cells["graph_id"].iloc[0],
            "sx": part["x"].to_numpy()[source], "sy": part["y"].to_numpy()[source],
            "x": ends["x"].to_numpy()[end], "y": ends["y"].to_numpy()[end], "cost": costs[source, end],
        }))
    return pd.concat(found) if found else pd.DataFrame(columns=["graph_id", "sx", "sy", "x", "y", "cost"])


def grid_costs(cells: DataFrame, is_source: Column, is_end: Column, entry: Column | None = None) -> DataFrame:
    """Least cost from every source to every end that it reaches: graph_id, sx, sy, x, y, cost.

    ``is_source`` and ``is_end`` mark rows of ``cells`` (graph_id, x, y, blocked);
    ``entry`` is the cost of a move into a cell, 1 by default, which counts moves.
    Blocked cells are neither source nor end. A source reaches itself at no cost.
    """
    marked = cells.filter(~F.col("blocked")).select(
        "graph_id", "x", "y", (F.lit(1.0) if entry is None else entry).cast("double").alias("entry"),
        F.coalesce(is_source, F.lit(False)).alias("is_source"), F.coalesce(is_end, F.lit(False)).alias("is_end"))
    return marked.groupBy("graph_id").applyInPandas(
        search_grid, "graph_id bigint, sx int, sy int, x int, y int, cost double").hint("merge")


def greedy_walk(legs: pd.DataFrame) -> pd.DataFrame:
    """Walk one grid's legs (sx, sy, x, y, hops, from_start) from the start to the nearest unvisited end each time.

    Ties go to the smallest (y, x). Returns graph_id, cost and the ends visited, as 'x,y'.
    """
    legs = legs.sort_values(["hops", "y", "x"])
    onward: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for sx, sy, x, y, hops in legs[["sx", "sy", "x", "y", "hops"]].itertuples(index=False):
        onward.setdefault((sx, sy), []).append((x, y, hops))
    first = legs[legs["from_start"]]
    place = (first["sx"].iloc[0], first["sy"].iloc[0]) if len(first) else None
    cost, visited = 0, {}
    while step := next((leg for leg in onward.get(place, []) if leg[:2] not in visited), None):
        place = step[:2]
        cost += step[2]
        visited[place] = f"{place[0]},{place[1]}"
    return pd.DataFrame({"graph_id": [legs["graph_id"].iloc[0]], "cost": [cost], "visits": [list(visited.values())]})


def search_pairs(wanted: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    """Fewest moves for the wanted pairs of cells of one grid, which all have the source's search in common."""
    columns = ["graph_id", "sx", "sy", "x", "y", "hops"]
    if wanted.empty or cells.empty:
        return pd.DataFrame(columns=columns)
    left, bottom = cells["x"].min(), cells["y"].min()
    entry = np.full((cells["y"].max() - bottom + 1, cells["x"].max() - left + 1), np.inf)
    entry[cells["y"] - bottom, cells["x"] - left] = 1.0
    found = []
    wanted = wanted.sort_values(["sy", "sx"], ignore_index=True)
    number = wanted.groupby(["sy", "sx"]).ngroup().to_numpy()
    sources = wanted.drop_duplicates(["sy", "sx"])
    for at in range(0, len(sources), SOURCES_AT_ONCE):
        part = sources.iloc[at:at + SOURCES_AT_ONCE]
        costs = spread(entry, part["sy"].to_numpy() - bottom, part["sx"].to_numpy() - left)
        own = np.flatnonzero((number >= at) & (number < at + SOURCES_AT_ONCE))
        asked = wanted.iloc[own]
        hops = costs[number[own] - at, asked["y"].to_numpy() - bottom, asked["x"].to_numpy() - left]
        found.append(asked.assign(hops=hops)[np.isfinite(hops)])
    return pd.concat(found)[columns]


def pair_hops(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Fewest moves between the open cells of each distinct pair that are connected: graph_id, sx, sy, x, y, hops.

    pairs: graph_id, sx, sy, x, y, in any number and order; blocked and absent cells give no
    row. Only cells asked for are searched from. What one task gets is bounded by its grid.
    """
    free = cells.filter(~F.col("blocked")).select("graph_id", "x", "y")
    wanted = pairs.select("graph_id", "sx", "sy", "x", "y").distinct()
    wanted = wanted.join(free, ["graph_id", "x", "y"], "left_semi").join(
        free.select("graph_id", F.col("x").alias("sx"), F.col("y").alias("sy")), ["graph_id", "sx", "sy"], "left_semi")
    return wanted.groupBy("graph_id").cogroup(free.groupBy("graph_id")).applyInPandas(
        search_pairs, "graph_id bigint, sx int, sy int, x int, y int, hops double").hint("merge")
