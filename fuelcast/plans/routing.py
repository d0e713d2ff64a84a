"""Routing jobs over edge-list graphs and character grids.

Every job answers all graphs of its input in one search: the frontier of all
graphs moves together, one join round per level, so the number of Spark jobs
depends on the deepest route, not on the number of graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.operators.graph import RoundStore, fewest_hop_routes, least_cost_routes
from fuelcast.operators.grid_search import greedy_walk, grid_costs, pair_hops
from fuelcast.session import stage_path
from fuelcast.sources import grid_maps as grids
from fuelcast.sources.graph_files import edge_table, rejected_edge_lines, route_requests
from fuelcast.sources.sinks import saved_or_built, write_stage
from fuelcast.sources.tables import read_table

WAYPOINT_STOP_CAP = 13


# ------------------------------------------------------------- edge lists

def _graph_lines(spark, data_dir):
    return read_table(spark, data_dir, "graph_lines")


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges of every edge-list file (cost 1 when absent); rejected lines are quarantined."""
    lines = _graph_lines(spark, data_dir)
    write_stage(rejected_edge_lines(lines), stage_path(spark, "graph_edge_quarantine", data_dir))
    return edge_table(lines)


GRAPH_EDGES_SQL = r"""
WITH t AS (
  SELECT graph_id, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM graph_lines
),
c AS (
  SELECT graph_id, line_no, regexp_split_to_array(s, '[ \t]+') AS f FROM t
  WHERE s <> '' AND NOT starts_with(s, '#') AND NOT starts_with(s, 'start_state:') AND NOT starts_with(s, 'goal_states:')
),
p AS (
  SELECT graph_id, line_no, f, len(f) AS n,
         CASE WHEN len(f) = 3 THEN 1.0
              WHEN len(f) = 4 AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS cost
  FROM c
)
SELECT graph_id, line_no AS ord, f[1] AS src, f[2] AS action, f[3] AS dst, cost
FROM p WHERE n IN (3, 4) AND cost IS NOT NULL AND cost >= 0
"""


def graph_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One route request per graph: its start node and its sorted, distinct goal nodes."""
    return route_requests(_graph_lines(spark, data_dir))


GRAPH_REQUESTS_SQL = r"""
WITH t AS (SELECT graph_id, line_no, regexp_replace(line, '^\s+', '') AS s FROM graph_lines),
st AS (SELECT graph_id, arg_min(s, line_no) AS s FROM t WHERE starts_with(s, 'start_state:') GROUP BY graph_id),
gl AS (SELECT graph_id, arg_min(s, line_no) AS s FROM t WHERE starts_with(s, 'goal_states:') GROUP BY graph_id)
SELECT st.graph_id, regexp_replace(substr(st.s, 13), '^\s+|\s+$', '', 'g') AS source,
       list_sort(list_distinct(list_filter(regexp_split_to_array(substr(gl.s, 13), '\s+'), lambda x: x <> ''))) AS targets
FROM st JOIN gl USING (graph_id)
"""


def _edge_inputs(spark, data_dir):
    lines = _graph_lines(spark, data_dir)
    edges = edge_table(lines)
    requests = route_requests(lines)
    targets = requests.select("graph_id", F.explode("targets").alias("node"))
    return edges, requests, targets


def hop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph, the fewest-edge route from its start to any goal (ties: smallest edge order)."""
    edges, requests, targets = _edge_inputs(spark, data_dir)
    found = fewest_hop_routes(edges, requests.select("graph_id", F.col("source").alias("node")), targets)
    return found.select("graph_id", "reachable", "target", "hops", F.col("actions").alias("route"))


def cheapest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph, the least-cost route from its start to any goal (ties: fewer hops, then edge order)."""
    edges, requests, targets = _edge_inputs(spark, data_dir)
    best = least_cost_routes(edges, requests.select("graph_id", F.col("source").alias("source"),
                                                    F.col("source").alias("node")))
    at_target = best.join(targets, ["graph_id", "node"], "inner").groupBy("graph_id").agg(
        F.min(F.struct("cost", "hops", "ords", "node", "actions")).alias("_b")
    )
    return requests.select("graph_id").join(at_target, "graph_id", "left").select(
        "graph_id", F.col("_b").isNotNull().alias("reachable"), F.col("_b.node").alias("target"),
        F.col("_b.cost").alias("cost"), F.col("_b.hops").alias("hops"), F.col("_b.actions").alias("route"),
    )


def estimate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of bad cost estimates per graph: negative, non-zero at a goal, zero elsewhere,
    above the true remaining cost, and inconsistent across an edge."""
    edges, requests, targets = _edge_inputs(spark, data_dir)
    estimates = read_table(spark, data_dir, "estimates")
    reverse = edges.select("graph_id", F.col("dst").alias("src"), F.col("src").alias("dst"), "ord", "action", "cost")
    remaining = least_cost_routes(
        reverse, targets.select("graph_id", F.lit("goal").alias("source"), "node"), with_routes=False
    ).select("graph_id", "node", F.col("cost").alias("true_cost"))
    tagged = estimates.join(targets.distinct().withColumn("is_goal", F.lit(True)), ["graph_id", "node"], "left").join(
        remaining, ["graph_id", "node"], "left"
    )
    counts = tagged.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_estimates"),
        F.count_if(F.col("h") < 0).alias("n_negative"),
        F.count_if(F.coalesce(F.col("is_goal"), F.lit(False)) & (F.col("h") != 0)).alias("n_goal_nonzero"),
        F.count_if(F.col("is_goal").isNull() & (F.col("h") == 0)).alias("n_zero_nongoal"),
        F.count_if(F.col("true_cost").isNotNull() & (F.col("h") > F.col("true_cost"))).alias("n_over"),
    )
    hs = estimates.select("graph_id", F.col("node").alias("src"), F.col("h").alias("h_src"))
    hd = estimates.select("graph_id", F.col("node").alias("dst"), F.col("h").alias("h_dst"))
    bad = edges.join(hs, ["graph_id", "src"]).join(hd, ["graph_id", "dst"]).groupBy("graph_id").agg(
        F.count_if(F.col("h_src") > F.col("cost") + F.col("h_dst")).alias("n_inconsistent")
    )
    return counts.join(bad, "graph_id", "left").select(
        "graph_id", "n_estimates", "n_negative", "n_goal_nonzero", "n_zero_nongoal", "n_over",
        F.coalesce(F.col("n_inconsistent"), F.lit(0)).cast("bigint").alias("n_inconsistent"),
    )


def repaired_estimates(edges: DataFrame, targets: DataFrame, estimates: DataFrame) -> DataFrame:
    """(graph_id, node, given, h): the greatest consistent estimates that none of the given ones is below.

    Of a node's estimates the largest counts; targets and nodes with none or only
    negative ones have 0. Each estimate is spread backwards along the edges: h is the
    least sum of a way's cost and the estimate at its end.
    """
    nodes = edges.select("graph_id", F.col("src").alias("node")).union(edges.select("graph_id", "dst")).union(
        estimates.select("graph_id", "node")).distinct()
    largest = estimates.filter(~F.isnan("h")).groupBy("graph_id", "node").agg(F.max("h").alias("_h"))
    goals = targets.select("graph_id", "node").distinct().withColumn("_goal", F.lit(True))
    given = nodes.join(largest, ["graph_id", "node"], "left").join(goals, ["graph_id", "node"], "left").select(
        "graph_id", "node", F.when(F.col("_goal").isNull() & (F.col("_h") > 0), F.col("_h")).otherwise(F.lit(0.0)).alias("given"))
    back = edges.select("graph_id", F.col("dst").alias("src"), F.col("src").alias("dst"), "ord", "action", "cost")
    starts = given.select("graph_id", F.lit("estimate").alias("source"), "node", F.col("given").alias("cost"))
    spread = least_cost_routes(back, starts, with_routes=False).select("graph_id", "node", F.col("cost").alias("h"))
    return given.join(spread, ["graph_id", "node"])


def estimate_guided_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph, the least cost to any goal, found with repaired estimates, and how much searching they save.

    ``n_blind`` and ``n_guided`` count the nodes that a search must visit without and with
    the estimates; ``n_lowered`` the estimates that were too high. The repaired estimates
    are saved as a stage.
    """
    edges, requests, targets = _edge_inputs(spark, data_dir)
    path = stage_path(spark, "repaired_estimates", data_dir)
    repaired = write_stage(repaired_estimates(edges, targets, read_table(spark, data_dir, "estimates")), path)
    # Both searches run side by side, told apart by their source.
    starts = requests.select("graph_id", F.explode(F.array(F.lit("guided"), F.lit("blind"))).alias("source"), F.col("source").alias("node"))
    labels = least_cost_routes(edges, starts, with_routes=False, targets=targets,
                               estimates=repaired.withColumn("source", F.lit("guided")))
    cost = labels.filter("source = 'guided'").join(targets, ["graph_id", "node"], "left_semi").groupBy("graph_id").agg(
        F.min("cost").alias("least"))
    known = labels.join(cost, "graph_id").join(repaired, ["graph_id", "node"], "left")
    ahead = F.when(F.col("source") == "guided", F.coalesce("h", F.lit(0.0))).otherwise(F.lit(0.0))
    below = known.filter(F.col("cost") + ahead < F.col("least") - 1e-9)
    visited = below.groupBy("graph_id").agg(
        F.count_if(F.col("source") == "blind").alias("n_blind"), F.count_if(F.col("source") == "guided").alias("n_guided"))
    lowered = repaired.groupBy("graph_id").agg(F.count_if(F.col("h") < F.col("given") - 1e-9).alias("n_lowered"))
    out = requests.select("graph_id").join(cost, "graph_id", "left").join(lowered, "graph_id", "left")
    out = out.join(visited, "graph_id", "left")

    def counted(name: str):
        return F.when(F.col("least").isNotNull(), F.coalesce(name, F.lit(0))).cast("bigint").alias(name)

    return out.select("graph_id", F.col("least").alias("cost"), F.coalesce("n_lowered", F.lit(0)).cast("bigint").alias("n_lowered"),
                      counted("n_blind"), counted("n_guided"))


# ------------------------------------------------------------------ grids

def _cells(spark, data_dir):
    return grids.grid_cells(read_table(spark, data_dir, "grid_maps"))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per map character: coordinates, cell kind and whether it blocks movement."""
    return _cells(spark, data_dir)


# DuckDB text of the cell and edge tables, shared by the grid and tracking SQL below.
GRID_SQL = r"""
glines AS (
  SELECT graph_id, string_split(regexp_replace(replace(layout, chr(13), ''), '\n$', ''), chr(10)) AS ls FROM grid_maps
),
grows AS (SELECT graph_id, len(ls) - i AS y, ls[i] AS line FROM glines, range(1, len(ls) + 1) t(i)),
gchars AS (
  SELECT graph_id, CAST(j - 1 AS INT) AS x, CAST(y AS INT) AS y, substr(line, j, 1) AS c
  FROM grows, range(1, length(line) + 1) t(j)
),
cells AS (
  SELECT graph_id, x, y,
         CASE c WHEN '%' THEN 'wall' WHEN '.' THEN 'target' WHEN 'o' THEN 'bonus' WHEN 'P' THEN 'start'
                WHEN 'G' THEN 'entity' WHEN '1' THEN 'entity' WHEN '2' THEN 'entity' WHEN '3' THEN 'entity'
                WHEN '4' THEN 'entity' ELSE 'open' END AS kind,
         c = '%' AS blocked
  FROM gchars
),
moves AS (
  SELECT * FROM (VALUES ('North', 1, 0, 1), ('South', 2, 0, -1), ('East', 3, 1, 0), ('West', 4, -1, 0))
    t(action, ord, dx, dy)
),
gedges AS (
  SELECT s.graph_id, s.x AS src_x, s.y AS src_y, m.action, m.ord, d.x AS dst_x, d.y AS dst_y,
         1.0::DOUBLE AS cost_unit, pow(0.5, d.x) AS cost_west, pow(2.0, d.x) AS cost_east
  FROM cells s, moves m, cells d
  WHERE NOT s.blocked AND NOT d.blocked AND d.graph_id = s.graph_id AND d.x = s.x + m.dx AND d.y = s.y + m.dy
)
"""

GRID_CELLS_SQL = f"WITH {GRID_SQL} SELECT * FROM cells"
GRID_EDGES_SQL = f"WITH {GRID_SQL} SELECT * FROM gedges"


def grid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between neighbouring open cells with unit, west-cheap and east-expensive costs."""
    return grids.grid_edges(_cells(spark, data_dir))


def node_edges(edges: DataFrame, cost_col: str = "cost_unit") -> DataFrame:
    """Grid edges in the generic form used by the route search (nodes are (x, y) structs)."""
    return edges.select(
        "graph_id",
        F.struct(F.col("src_x").alias("x"), F.col("src_y").alias("y")).alias("src"),
        F.struct(F.col("dst_x").alias("x"), F.col("dst_y").alias("y")).alias("dst"),
        F.col("ord").cast("bigint").alias("ord"), "action", F.col(cost_col).alias("cost"),
    )


def _node(x="x", y="y"):
    return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))


def _target_cells(cells):
    return cells.filter(F.col("kind") == "target").select("graph_id", "x", "y")


def nearest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid, the target fewest moves from the start and the route there (ties N < S < E < W)."""
    cells = _cells(spark, data_dir)
    edges = node_edges(grids.grid_edges(cells))
    starts = grids.start_cells(cells)
    found = fewest_hop_routes(
        edges, starts.select("graph_id", _node().alias("node")),
        _target_cells(cells).select("graph_id", _node().alias("node")), undirected=True,
    )
    return found.select(
        "graph_id", "reachable", F.col("target.x").alias("tx"), F.col("target.y").alias("ty"), "hops",
        F.col("actions").alias("route"),
    )


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest moves from every start, entity and bonus cell to every open cell it reaches, saved for reuse."""
    def build():
        found = grid_costs(_cells(spark, data_dir), F.col("kind").isin("start", "entity", "bonus"), F.lit(True))
        return found.select("graph_id", "sx", "sy", "x", "y", F.col("cost").cast("int").alias("hops"))

    return saved_or_built(spark, stage_path(spark, "grid_landmark_distances", data_dir), build)


def grid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest moves from each grid's start, entity and bonus cells to every reachable open cell.

    Read from the saved distance table, which tracking jobs reuse.
    """
    return landmark_distances(spark, data_dir)


def guided_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least east-expensive cost from each grid's start to every target cell; null where none leads.

    A move costs 2^x of the cell it enters, so sums are exact.
    """
    cells = _cells(spark, data_dir)
    found = grid_costs(_with_start(cells), F.col("is_start"), F.col("kind") == "target", F.pow(F.lit(2.0), F.col("x")))
    return _target_cells(cells).join(found.select("graph_id", "x", "y", "cost"), ["graph_id", "x", "y"], "left").select(
        "graph_id", "x", "y", F.col("cost").isNotNull().alias("reachable"), "cost",
    )


def _with_start(cells: DataFrame) -> DataFrame:
    """``cells`` with ``is_start``, true for the start cell of each grid."""
    starts = grids.start_cells(cells).withColumn("is_start", F.lit(True))
    return cells.join(starts, ["graph_id", "x", "y"], "left").withColumn("is_start", F.coalesce("is_start", F.lit(False)))


def position_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walking distance of each asked pair of positions, which may lie between cells.

    A position between cells stands for the up to four cells around it, each at its
    offset. The distance is the least sum of both offsets and the moves between one
    cell of either side; null if no cells of the two sides are connected.
    """
    pairs = read_table(spark, data_dir, "position_pairs")

    def corners(x: str, y: str):
        def near(c: str):
            whole = F.array_distinct(F.array(F.floor(c), F.ceil(c)))
            return F.transform(whole, lambda v: F.struct(v.try_cast("int").alias("at"), F.abs(F.col(c) - v).alias("off")))

        return F.explode(F.flatten(F.transform(near(x), lambda a: F.transform(near(y), lambda b: F.struct(
            a["at"].alias("x"), b["at"].alias("y"), (a["off"] + b["off"]).alias("off"))))))

    finite = F.lit(True)
    for c in ("ax", "ay", "bx", "by"):
        finite = finite & (F.abs(c) < 2.0 ** 31)
    sides = pairs.filter(finite).withColumn("a", corners("ax", "ay")).withColumn("b", corners("bx", "by"))
    # Moves lead both ways, so each two cells are searched in one direction only.
    low, high = F.least(F.struct("a.x", "a.y"), F.struct("b.x", "b.y")), F.greatest(F.struct("a.x", "a.y"), F.struct("b.x", "b.y"))
    options = sides.select("pair_id", "graph_id", (F.col("a.off") + F.col("b.off")).alias("off"), low.alias("s"), high.alias("e")).select(
        "pair_id", "graph_id", "off", F.col("s.x").alias("sx"), F.col("s.y").alias("sy"), "e.x", "e.y")
    hops = pair_hops(options, _cells(spark, data_dir))
    best = options.join(hops, ["graph_id", "sx", "sy", "x", "y"]).groupBy("pair_id").agg(
        F.min(F.col("off") + F.col("hops")).alias("distance"))
    return pairs.select("pair_id", "graph_id").join(best, "pair_id", "left")


def agent_route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent: its logged routes, those that arrive at a target, and how much longer than the shortest they are."""
    cells = _cells(spark, data_dir)
    shortest = grid_costs(_with_start(cells), F.col("is_start"), F.col("kind") == "target").select(
        "graph_id", F.col("x").alias("end_x"), F.col("y").alias("end_y"), F.col("cost").cast("bigint").alias("shortest"))
    arrived = route_replay(spark, data_dir).filter(F.col("legal") & F.col("on_target")).join(
        shortest, ["graph_id", "end_x", "end_y"]).select("route_id", "cost", "shortest")
    logs = read_table(spark, data_dir, "route_logs").select("route_id", "agent").join(arrived, "route_id", "left")
    return logs.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_routes"), F.count("cost").alias("n_arrived"),
        F.count_if(F.col("cost") == F.col("shortest")).alias("n_shortest"),
        F.avg(F.col("cost") - F.col("shortest")).alias("avg_excess"),
        F.try_divide(F.sum("cost"), F.sum("shortest")).alias("ratio"))


_MOVE_OFFSETS = {"North": (0, 1), "South": (0, -1), "East": (1, 0), "West": (-1, 0), "Stop": (0, 0)}


def route_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged move lists from each grid's start: legality, cost, end cell, on target.

    Moves are case-sensitive; an unknown move or a step into a wall or off the
    map makes the route illegal. Each move becomes a row whose position is a
    running sum of offsets within its route, then one join checks every cell.
    """
    cells = _cells(spark, data_dir)
    starts = grids.start_cells(cells).select("graph_id", F.col("x").alias("x0"), F.col("y").alias("y0"))
    logs = read_table(spark, data_dir, "route_logs").select("route_id", "graph_id", "actions")
    dx = F.lit(None).cast("int")
    dy = F.lit(None).cast("int")
    for name, (ox, oy) in reversed(list(_MOVE_OFFSETS.items())):
        dx = F.when(F.col("_a") == name, F.lit(ox)).otherwise(dx)
        dy = F.when(F.col("_a") == name, F.lit(oy)).otherwise(dy)
    steps = logs.join(starts, "graph_id", "left").select(
        "route_id", "graph_id", "x0", "y0", F.posexplode("actions").alias("_i", "_a")
    ).select("*", dx.alias("_dx"), dy.alias("_dy"))
    w = Window.partitionBy("route_id").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    walked = steps.select(
        "route_id", "graph_id", "_i", (F.col("_dx").isNull()).alias("_unknown"),
        (F.col("x0") + F.sum("_dx").over(w)).alias("x"), (F.col("y0") + F.sum("_dy").over(w)).alias("y"),
    )
    free = cells.filter(~F.col("blocked")).select("graph_id", "x", "y", F.lit(True).alias("_free"))
    checked = walked.join(free, ["graph_id", "x", "y"], "left").groupBy("route_id").agg(
        F.bool_or(F.col("_unknown") | F.col("_free").isNull()).alias("_bad"),
        F.max_by(F.struct("x", "y"), F.col("_i")).alias("_end"),
    )
    targets = cells.filter(F.col("kind") == "target").select(
        "graph_id", F.col("x").alias("_ex"), F.col("y").alias("_ey"), F.lit(True).alias("_hit")
    )
    out = logs.join(starts, "graph_id", "left").join(checked, "route_id", "left")
    legal = (
        F.when(F.col("actions").isNull() | F.col("x0").isNull(), F.lit(False))
        .when(F.size("actions") == 0, F.lit(True))
        .otherwise(~F.col("_bad"))
    )
    out = out.select(
        "route_id", "graph_id", legal.alias("legal"),
        F.when(legal, F.size("actions")).alias("cost"),
        F.when(legal, F.coalesce(F.col("_end.x"), F.col("x0"))).cast("int").alias("end_x"),
        F.when(legal, F.coalesce(F.col("_end.y"), F.col("y0"))).cast("int").alias("end_y"),
        (F.col("actions").isNotNull() & F.col("x0").isNotNull()).alias("_walked"),
    )
    return out.join(targets, (out["graph_id"] == targets["graph_id"]) & (out["end_x"] == targets["_ex"])
                    & (out["end_y"] == targets["_ey"]), "left").select(
        "route_id", out["graph_id"], "legal", "cost", "end_x", "end_y",
        F.when(F.col("_walked"), F.coalesce(F.col("_hit"), F.lit(False))).alias("on_target"),
    )


ROUTE_REPLAY_SQL = f"""WITH {GRID_SQL},
starts AS (
  SELECT graph_id, x AS x0, y AS y0 FROM (
    SELECT *, row_number() OVER (PARTITION BY graph_id ORDER BY y, x) AS k FROM cells WHERE kind = 'start'
  ) WHERE k = 1
),
steps AS (
  SELECT route_id, graph_id, unnest(actions) AS a, generate_subscripts(actions, 1) AS i FROM route_logs
),
offs AS (
  SELECT s.*, st.x0, st.y0,
    CASE a WHEN 'North' THEN 0 WHEN 'South' THEN 0 WHEN 'East' THEN 1 WHEN 'West' THEN -1 WHEN 'Stop' THEN 0 END AS dx,
    CASE a WHEN 'North' THEN 1 WHEN 'South' THEN -1 WHEN 'East' THEN 0 WHEN 'West' THEN 0 WHEN 'Stop' THEN 0 END AS dy
  FROM steps s LEFT JOIN starts st USING (graph_id)
),
walk AS (
  SELECT route_id, graph_id, i, dx IS NULL AS unknown,
         x0 + sum(dx) OVER w AS x, y0 + sum(dy) OVER w AS y
  FROM offs WINDOW w AS (PARTITION BY route_id ORDER BY i ROWS UNBOUNDED PRECEDING)
),
checked AS (
  SELECT w.route_id, bool_or(w.unknown OR c.graph_id IS NULL) AS bad, arg_max(w.x, w.i) AS ex, arg_max(w.y, w.i) AS ey
  FROM walk w LEFT JOIN cells c ON c.graph_id = w.graph_id AND c.x = w.x AND c.y = w.y AND NOT c.blocked
  GROUP BY w.route_id
),
res AS (
  SELECT r.route_id, r.graph_id,
    CASE WHEN r.actions IS NULL OR st.x0 IS NULL THEN false WHEN len(r.actions) = 0 THEN true
         ELSE NOT ch.bad END AS legal,
    r.actions IS NOT NULL AND st.x0 IS NOT NULL AS walked, coalesce(ch.ex, st.x0) AS ex, coalesce(ch.ey, st.y0) AS ey, len(r.actions) AS n
  FROM route_logs r LEFT JOIN starts st USING (graph_id) LEFT JOIN checked ch USING (route_id)
)
SELECT route_id, graph_id, legal, CASE WHEN legal THEN CAST(n AS INT) END AS cost,
       CAST(CASE WHEN legal THEN ex END AS INT) AS end_x, CAST(CASE WHEN legal THEN ey END AS INT) AS end_y,
       CASE WHEN walked THEN legal AND EXISTS (SELECT 1 FROM cells c WHERE c.graph_id = res.graph_id AND c.x = res.ex
                                    AND c.y = res.ey AND c.kind = 'target') END AS on_target
FROM res
"""


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, mean score, wins and win rate per agent over the route log."""
    logs = read_table(spark, data_dir, "route_logs")
    return logs.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.col("win")).alias("n_wins"),
        (F.count_if(F.col("win")) / F.nullif(F.count("win"), F.lit(0))).alias("win_rate"),
    )


RUN_OUTCOMES_SQL = """
SELECT agent, count(*) AS n_runs, avg(score) AS avg_score, count(*) FILTER (WHERE win) AS n_wins,
       (count(*) FILTER (WHERE win)) / nullif(count(win), 0) AS win_rate
FROM route_logs GROUP BY agent
"""


def stop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest moves from each grid's start cell and targets to its targets, saved for the tours."""
    def build():
        cells = _with_start(_cells(spark, data_dir))
        is_target = F.col("kind") == "target"
        found = grid_costs(cells, F.col("is_start") | is_target, is_target)
        starts = cells.filter("is_start").select("graph_id", F.col("x").alias("sx"), F.col("y").alias("sy"),
                                                 F.lit(True).alias("from_start"))
        return found.join(starts, ["graph_id", "sx", "sy"], "left").select(
            "graph_id", "sx", "sy", "x", "y", F.col("cost").cast("int").alias("hops"),
            F.coalesce("from_start", F.lit(False)).alias("from_start"))

    return saved_or_built(spark, stage_path(spark, "grid_stop_distances", data_dir), build)


def greedy_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """From each grid's start, keep walking to the nearest unvisited target (ties: smallest (y, x)).

    Each grid's walk is one grouped step over the saved distances between its targets. No cap on targets.
    """
    cells = _cells(spark, data_dir)
    walks = stop_distances(spark, data_dir).groupBy("graph_id").applyInPandas(
        greedy_walk, "graph_id bigint, cost int, visits array<string>")
    n_targets = _target_cells(cells).groupBy("graph_id").agg(F.count(F.lit(1)).alias("_k"))
    visits = F.coalesce("visits", F.array().cast("array<string>"))
    return grids.start_cells(cells).join(walks, "graph_id", "left").join(n_targets, "graph_id", "left").select(
        "graph_id", F.coalesce("cost", F.lit(0)).alias("cost"), visits.alias("visits"),
        (F.coalesce(F.col("_k"), F.lit(0)) - F.size(visits)).cast("int").alias("n_unreached"),
    )


def waypoint_tours(spark: SparkSession, data_dir: str, cap: int = WAYPOINT_STOP_CAP) -> DataFrame:
    """Fewest moves of a walk from each grid's start through all its targets, ending anywhere.

    Held-Karp over (grid, visited set, last stop) as join rounds, one round
    per stop. Grids with more than ``cap`` stops are reported as capped with a
    null cost (the state space doubles per stop); a grid with an unreachable
    stop has a null cost.
    """
    cells = _cells(spark, data_dir)
    starts, targets = grids.start_cells(cells), _target_cells(cells)
    d = stop_distances(spark, data_dir).select("graph_id", _node("sx", "sy").alias("source"), _node().alias("node"), "hops")
    store = RoundStore(spark, "waypoints")
    w = Window.partitionBy("graph_id").orderBy("y", "x")
    stops = targets.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    k = stops.groupBy("graph_id").agg(F.count(F.lit(1)).cast("int").alias("n_targets"))
    summary = starts.select("graph_id").join(k, "graph_id", "left").select(
        "graph_id", F.coalesce(F.col("n_targets"), F.lit(0)).alias("n_targets")
    )
    from_start = d.join(starts.select("graph_id", _node().alias("source")), ["graph_id", "source"], "left_semi")
    reach = from_start.groupBy("graph_id").agg(F.count(F.lit(1)).alias("_reached"))
    summary = store.save(summary.join(reach, "graph_id", "left").select(
        "graph_id", "n_targets", (F.col("n_targets") > cap).alias("capped"),
        (F.coalesce(F.col("_reached"), F.lit(0)) == F.col("n_targets")).alias("_all_reachable"),
    ))
    solvable = summary.filter(~F.col("capped") & F.col("_all_reachable") & (F.col("n_targets") > 0)).select(
        "graph_id", "n_targets"
    )
    idx = stops.join(solvable, "graph_id", "left_semi").select("graph_id", _node().alias("node"), "idx")
    pair = d.join(idx.withColumnRenamed("node", "source").withColumnRenamed("idx", "i"), ["graph_id", "source"]).join(
        idx.withColumnRenamed("idx", "j"), ["graph_id", "node"]
    ).select("graph_id", "i", "j", "hops")
    pair, _ = store.save_counted(pair.select("graph_id", F.col("i").alias("last"), F.col("j").alias("_j"),
                                             F.col("hops").alias("_hops")))
    first = from_start.join(idx, ["graph_id", "node"]).select(
        "graph_id", F.expr("shiftleft(cast(1 as bigint), idx)").alias("mask"), F.col("idx").alias("last"),
        F.col("hops").cast("bigint").alias("cost"),
    )
    state, _ = store.save_counted(first)
    max_k = solvable.agg(F.max("n_targets")).first()[0] or 0
    for _ in range(1, max_k):
        bit = F.expr("shiftleft(cast(1 as bigint), _j)")
        ext = state.join(pair, ["graph_id", "last"]).filter(F.col("mask").bitwiseAND(bit) == 0).select(
            "graph_id", F.col("mask").bitwiseOR(bit).alias("mask"), F.col("_j").alias("last"),
            (F.col("cost") + F.col("_hops")).alias("cost"),
        )
        grown = ext.groupBy("graph_id", "mask", "last").agg(F.min("cost").alias("cost"))
        done_now = state.join(solvable, "graph_id").filter(F.bit_count("mask") == F.col("n_targets")).select(
            "graph_id", "mask", "last", "cost"
        )
        state, _ = store.save_counted(grown.unionByName(done_now))
    full = state.join(solvable, "graph_id").filter(F.bit_count("mask") == F.col("n_targets")).groupBy(
        "graph_id"
    ).agg(F.min("cost").alias("_best"))
    return summary.join(full, "graph_id", "left").select(
        "graph_id", F.col("n_targets").cast("int").alias("n_targets"), "capped",
        F.when(F.col("n_targets") == 0, F.lit(0)).when(~F.col("capped") & F.col("_all_reachable"), F.col("_best"))
        .cast("int").alias("cost"),
    )
