"""Distances between positions, and agents' routes, against a plain breadth-first search."""

import itertools
import math
import tempfile

from fuelcast.plans import routing
from fuelcast.sources.tables import SCHEMAS

# Made-up maps; the second has two parts that aren't connected.
MAPS = {1: "%%%%%%\n%P . %\n% %% %\n%.   %\n%%%%%%", 2: "%%%%%\n% % %\n%%%%%"}


def open_cells(grid):
    return {(x, y) for y, row in enumerate(MAPS.get(grid, "").split("\n")[::-1]) for x, c in enumerate(row) if c != "%"}


def moves(cells, start):
    found, edge = {start: 0}, [start]
    for x, y in edge:
        for cell in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
            if cell in cells and cell not in found:
                found[cell] = found[x, y] + 1
                edge.append(cell)
    return found


def distance(grid, ax, ay, bx, by):
    if any(v is None or not math.isfinite(v) for v in (ax, ay, bx, by)):
        return None
    cells = open_cells(grid)

    def corners(x, y):
        return [((i, j), abs(x - i) + abs(y - j)) for i in {math.floor(x), math.ceil(x)} for j in {math.floor(y), math.ceil(y)}]

    sums = [p + q + moves(cells, a)[b] for (a, p), (b, q) in itertools.product(corners(ax, ay), corners(bx, by))
            if a in cells and b in moves(cells, a)]
    return min(sums, default=None)


def _inputs(spark, **tables):
    folder = tempfile.mkdtemp(prefix="input-")
    tables["grid_maps"] = list(MAPS.items())
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pair_distances_equal_plain_search(spark):
    steps = [0.5, 1.0, 1.25, 2.0, 3.5, 4.0]
    pairs = [(g, *p) for g in (1, 2) for p in itertools.product(steps[::2], [1.0, 1.5, 3.0], steps, [1.0, 2.75])]
    pairs += [(1, None, 1.0, 1.0, 1.0), (1, math.nan, 1.0, 1.0, 1.0), (1, math.inf, 1.0, 1.0, 1.0), (1, 1e300, 1.0, 1.0, 1.0),
              (9, 1.0, 1.0, 1.0, 1.0), (1, -3.0, 1.0, 1.0, 1.0), (1, 1.5, 1.0, 1.5, 1.0), (1, 1.25, 1.0, 3.0, 1.0)]
    rows = [(i, *p) for i, p in enumerate(pairs)] + [(1000 + i, g, c, d, a, b) for i, (g, a, b, c, d) in enumerate(pairs)]
    got = {r["pair_id"]: r["distance"] for r in routing.position_pair_distances(spark, _inputs(spark, position_pairs=rows)).collect()}
    assert got == {i: distance(*p) for i, *p in rows}
    assert got[len(pairs) - 2] == 1.0 and got[len(pairs) - 1] == 1.75


def test_agents_are_compared_with_shortest_routes(spark):
    east, around = ["East", "East"], ["South", "South"]
    logs = [(1, 1, "a", east), (2, 1, "a", ["Stop", *east, "East", "West"]), (3, 1, "a", ["North"]), (4, 1, "a", around),
            (5, 1, "b", None), (6, 1, "b", ["East"]), (7, 2, "A", [])]
    folder = _inputs(spark, route_logs=[(i, g, who, walk, None, None, None) for i, g, who, walk in logs])
    got = {r["agent"]: tuple(r)[1:] for r in routing.agent_route_efficiency(spark, folder).collect()}
    assert got == {"a": (4, 3, 2, 1.0, 9 / 6), "b": (2, 0, 0, None, None), "A": (1, 0, 0, None, None)}
