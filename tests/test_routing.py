"""Route searches on a hand-built graph and brute-force checks on the sample grids."""

import math
import random
import tempfile
from collections import deque

from pyspark.sql import functions as F

from fuelcast.operators.graph import fewest_hop_routes, least_cost_routes
from fuelcast.plans import routing
from fuelcast.sources.graph_files import edge_table, route_requests
from tests.conftest import data_root

# Five places joined by roads; nothing leads to the isle. From the dock, the keep is two
# roads away over the mill (4 + 7), but cheapest by ford, mill and barn (1 + 2 + 5 + 1).
EDGES = [("dock", "upstream", "mill", 1, 4.0), ("dock", "wade", "ford", 2, 1.0), ("ford", "back", "dock", 3, 1.0),
         ("ford", "climb", "mill", 4, 2.0), ("ford", "trail", "barn", 5, 8.0), ("mill", "cart", "barn", 6, 5.0),
         ("mill", "stairs", "keep", 7, 7.0), ("barn", "gate", "keep", 8, 1.0)]


def _graph(spark):
    edges = spark.createDataFrame([(1, s, a, d, o, c) for s, a, d, o, c in EDGES],
                                  "graph_id long, src string, action string, dst string, ord long, cost double")
    return edges


def test_hops_and_costs_on_small_graph(spark):
    edges = _graph(spark)
    src = spark.createDataFrame([(1, "dock")], "graph_id long, node string")
    hop = fewest_hop_routes(edges, src, spark.createDataFrame([(1, "keep")], "graph_id long, node string")).first()
    assert (hop.reachable, hop.hops, hop.actions) == (True, 2, ["upstream", "stairs"])
    none = fewest_hop_routes(edges, src, spark.createDataFrame([(1, "isle")], "graph_id long, node string")).first()
    assert none.reachable is False and none.hops is None
    best = {r.node: r for r in least_cost_routes(edges, src.withColumn("source", F.col("node"))).collect()}
    assert best["keep"].cost == 9.0 and best["keep"].actions == ["wade", "climb", "cart", "gate"]
    assert best["dock"].cost == 0.0 and "isle" not in best


def test_edge_line_parsing(spark):
    lines = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate([
        "start_state: A", "goal_states: C B B", "# comment", "", "A go B", "A\tjump\tC 2.5", "B x C -1",
        "B y", "C z A nan",
    ])], "graph_id long, line_no long, line string")
    edges = {r.ord: (r.src, r.action, r.dst, r.cost) for r in edge_table(lines).collect()}
    assert edges == {5: ("A", "go", "B", 1.0), 6: ("A", "jump", "C", 2.5)}
    req = route_requests(lines).first()
    assert (req.source, req.targets) == ("A", ["B", "C"])


def _grid_bfs(open_cells, start):
    dist = {start: 0}
    queue = deque([start])
    while queue:
        x, y = queue.popleft()
        for dx, dy in ((0, 1), (0, -1), (1, 0), (-1, 0)):
            n = (x + dx, y + dy)
            if n in open_cells and n not in dist:
                dist[n] = dist[(x, y)] + 1
                queue.append(n)
    return dist


def test_grid_jobs_match_brute_force(spark):
    folder = f"{data_root()}/sf0.001"
    cells = routing.grid_cells(spark, folder).collect()
    by_grid = {}
    for c in cells:
        by_grid.setdefault(c.graph_id, []).append(c)
    dist_rows = routing.grid_distances(spark, folder).collect()
    nearest = {r.graph_id: r for r in routing.nearest_targets(spark, folder).collect()}
    greedy = {r.graph_id: r for r in routing.greedy_tours(spark, folder).collect()}
    tours = {r.graph_id: r for r in routing.waypoint_tours(spark, folder).collect()}
    guided = {(r.graph_id, r.x, r.y): r.cost for r in routing.guided_routes(spark, folder).collect()}
    for g, cs in by_grid.items():
        open_cells = {(c.x, c.y) for c in cs if not c.blocked}
        landmarks = [(c.x, c.y) for c in cs if c.kind in ("start", "entity", "bonus")]
        want = {(sx, sy, x, y, d) for sx, sy in landmarks for (x, y), d in _grid_bfs(open_cells, (sx, sy)).items()}
        assert {(r.sx, r.sy, r.x, r.y, r.hops) for r in dist_rows if r.graph_id == g} == want
        starts = sorted(((c.y, c.x) for c in cs if c.kind == "start"))
        if not starts:
            continue
        start = (starts[0][1], starts[0][0])
        d0 = _grid_bfs(open_cells, start)
        targets = [(c.x, c.y) for c in cs if c.kind == "target"]
        reach = [d0[t] for t in targets if t in d0]
        if reach:
            assert nearest[g].hops == min(reach)
            x, y = start
            for a in nearest[g].route:
                dx, dy = {"North": (0, 1), "South": (0, -1), "East": (1, 0), "West": (-1, 0)}[a]
                x, y = x + dx, y + dy
                assert (x, y) in open_cells
            assert (x, y) == (nearest[g].tx, nearest[g].ty) and (x, y) in targets
        else:
            assert nearest[g].reachable is False
        if tours[g].cost is not None:
            assert tours[g].cost <= greedy[g].cost
        for t in targets:
            if t not in d0:
                assert guided[(g, t[0], t[1])] is None
            else:
                assert guided[(g, t[0], t[1])] >= d0[t]


def test_cheapest_equals_hops_at_unit_cost(spark):
    folder = f"{data_root()}/sf0.01"
    lines = spark.read.parquet(f"{folder}/graph_lines.parquet")
    edges = edge_table(lines).withColumn("cost", F.lit(1.0))
    req = route_requests(lines)
    targets = req.select("graph_id", F.explode("targets").alias("node"))
    hops = fewest_hop_routes(edges, req.select("graph_id", F.col("source").alias("node")), targets)
    best = least_cost_routes(edges, req.select("graph_id", F.col("source").alias("source"), F.col("source").alias("node")))
    cheapest = best.join(targets, ["graph_id", "node"]).groupBy("graph_id").agg(F.min("cost").alias("c"))
    got = {r.graph_id: r.c for r in cheapest.collect()}
    for r in hops.collect():
        assert got.get(r.graph_id) == (float(r.hops) if r.reachable else None)


def test_route_replay_small(spark, tmp_path):
    # A made-up 5 x 4 map and logged routes for the test.
    layout = "%%%%%\n%P .%\n%  %%\n%%%%%"
    maps = spark.createDataFrame([(7, layout)], "graph_id long, layout string")
    maps.write.parquet(str(tmp_path / "grid_maps.parquet"))
    logs = spark.createDataFrame([
        (1, 7, "a", ["East", "East"], 1.0, True), (2, 7, "a", ["North"], None, None),
        (3, 7, "b", ["east"], 2.0, False), (4, 7, "b", [], 3.0, True), (5, 7, "b", None, None, None),
        (6, 7, "b", ["South", "Stop", "East"], 1.0, True),
    ], "route_id long, graph_id long, agent string, actions array<string>, score double, win boolean").withColumn(
        "logged_at", F.current_timestamp())
    logs.write.parquet(str(tmp_path / "route_logs.parquet"))
    got = {r.route_id: (r.legal, r.cost, r.end_x, r.end_y, r.on_target)
           for r in routing.route_replay(spark, str(tmp_path)).collect()}
    assert got == {1: (True, 2, 3, 2, True), 2: (False, None, None, None, False), 3: (False, None, None, None, False),
                   4: (True, 0, 1, 2, False), 5: (False, None, None, None, None), 6: (True, 3, 2, 1, False)}
    outcomes = {r.agent: (r.n_runs, r.n_wins, r.win_rate) for r in routing.run_outcomes(spark, str(tmp_path)).collect()}
    assert outcomes == {"a": (2, 1, 1.0), "b": (4, 2, 2 / 3)}


def test_greedy_tours_small(spark, tmp_path):
    # Made-up maps: a tie between two targets with one walled in, a map without targets, one without a start.
    maps = [(1, "%%%%%%%%\n%  .%.%%\n%.P  %%%\n%%%%%%%%"), (2, "%%%%\n%P %\n%%%%"), (3, "%%%%\n%. %\n%%%%")]
    spark.createDataFrame(maps, "graph_id long, layout string").write.parquet(str(tmp_path / "grid_maps.parquet"))
    got = {r.graph_id: (r.cost, r.visits, r.n_unreached) for r in routing.greedy_tours(spark, str(tmp_path)).collect()}
    assert got == {1: (4, ["1,1", "3,2"], 1), 2: (0, [], 0)}
    routes = {(r.graph_id, r.x, r.y): r.cost for r in routing.guided_routes(spark, str(tmp_path)).collect()}
    assert routes == {(1, 1, 1): 2.0, (1, 3, 2): 12.0, (1, 5, 2): None, (3, 1, 1): None}
    other = str(tmp_path / "no_start")
    spark.createDataFrame(maps[2:], "graph_id long, layout string").write.parquet(f"{other}/grid_maps.parquet")
    assert routing.greedy_tours(spark, other).count() == 0


def _dijkstra(open_cells, start):
    import heapq
    best = {start: 0.0}
    heap = [(0.0, start)]
    while heap:
        c, (x, y) = heapq.heappop(heap)
        if c > best[(x, y)]:
            continue
        for dx, dy in ((0, 1), (0, -1), (1, 0), (-1, 0)):
            n = (x + dx, y + dy)
            if n in open_cells:
                nc = c + 2.0 ** n[0]
                if nc < best.get(n, float("inf")):
                    best[n] = nc
                    heapq.heappush(heap, (nc, n))
    return best


def test_guided_routes_equal_dijkstra(spark):
    folder = f"{data_root()}/sf0.01"
    cells = routing.grid_cells(spark, folder).collect()
    got = {(r.graph_id, r.x, r.y): r.cost for r in routing.guided_routes(spark, folder).collect()}
    by_grid = {}
    for c in cells:
        by_grid.setdefault(c.graph_id, []).append(c)
    for g, cs in by_grid.items():
        starts = sorted((c.y, c.x) for c in cs if c.kind == "start")
        targets = [(c.x, c.y) for c in cs if c.kind == "target"]
        if not starts:
            continue
        best = _dijkstra({(c.x, c.y) for c in cs if not c.blocked}, (starts[0][1], starts[0][0]))
        for t in targets:
            assert got[(g, t[0], t[1])] == best.get(t)


def test_offgrid_distances_match_brute_force(spark):
    import math

    from fuelcast.plans import tracking
    folder = f"{data_root()}/sf0.001"
    cells = routing.grid_cells(spark, folder).collect()
    open_by_grid, marks = {}, {}
    for c in cells:
        if not c.blocked:
            open_by_grid.setdefault(c.graph_id, set()).add((c.x, c.y))
        if c.kind in ("start", "entity", "bonus"):
            marks.setdefault(c.graph_id, []).append((c.x, c.y))
    rows = tracking.offgrid_distances(spark, folder).collect()
    assert rows
    for r in rows:
        d = _grid_bfs(open_by_grid[r.graph_id], (r.sx, r.sy))
        cands = {(fx, fy) for fx in (math.floor(r.px), math.ceil(r.px)) for fy in (math.floor(r.py), math.ceil(r.py))}
        vals = [d[c] + abs(r.px - c[0]) + abs(r.py - c[1]) for c in cands if c in d]
        want = min(vals) if vals else None
        assert (r.distance is None and want is None) or abs(r.distance - want) < 1e-9


def test_repaired_estimates_guide_the_search(spark):
    """Random made-up graphs with wrong estimates, against plain relaxation of all edges."""
    rng = random.Random(12)
    lines, guesses, want = [], [], {}
    for g in range(12):
        names = [f"n{i}" for i in range(9)]
        edges = [(rng.choice(names), rng.choice(names), rng.randint(0, 8) / 2) for _ in range(18)]
        goals = rng.sample(names[1:], 2)
        lines += [(g, 1, "start_state: n0"), (g, 2, "goal_states: " + " ".join(goals))]
        lines += [(g, i + 3, f"{a} go {b} {c}") for i, (a, b, c) in enumerate(edges)]
        own = [(g, rng.choice(names), rng.choice([-1.0, 0.5, 2.0, 9.0, math.nan])) for _ in range(9)]
        guesses += own
        given = {n: max([0.0, *(h for _, m, h in own if m == n and h == h)]) * (n not in goals) for n in names}
        h, cost = dict(given), {n: 0.0 if n == "n0" else math.inf for n in names}
        for _ in names:
            for a, b, c in edges:
                h[a], cost[b] = min(h[a], c + h[b]), min(cost[b], cost[a] + c)
        least = min(cost[n] for n in goals)
        found = least < math.inf
        want[g] = (least if found else None, sum(h[n] < given[n] for n in names),
                   sum(c < least for c in cost.values()) if found else None,
                   sum(c + h[n] < least for n, c in cost.items()) if found else None)
    folder = tempfile.mkdtemp(prefix="input-")
    spark.createDataFrame(lines, "graph_id bigint, line_no bigint, line string").write.parquet(f"{folder}/graph_lines.parquet")
    spark.createDataFrame(guesses, "graph_id bigint, node string, h double").write.parquet(f"{folder}/estimates.parquet")
    got = {r["graph_id"]: tuple(r)[1:] for r in routing.estimate_guided_routes(spark, folder).collect()}
    assert got == want and any(w[3] is not None and w[3] < w[2] for w in want.values())
