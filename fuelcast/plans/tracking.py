"""Tracking jobs: where is each entity, given noisy distance readings from a sensor?

Priors, likelihoods, transitions and single steps are joins and grouped sums;
the full history runs per entity in step order. Reports on the final beliefs
(top cells, marginals, drift, overlap, occupancy, samples, chase moves) are
plain aggregates over the belief table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.operators import tracking as trk
from fuelcast.operators.grid_search import grid_costs
from fuelcast.operators.path_estimate import most_likely_paths, policy_likelihoods
from fuelcast.plans import routing as routing_sql
from fuelcast.plans.routing import _cells, landmark_distances
from fuelcast.session import stage_path
from fuelcast.sources import grid_maps as grids
from fuelcast.sources.sinks import saved_or_built
from fuelcast.sources.tables import read_table

BELIEF_KEYS = ["entity_id", "graph_id"]


def _readings(spark, data_dir):
    return read_table(spark, data_dir, "readings")


def _clean(spark, data_dir):
    return trk.clean_readings(_readings(spark, data_dir))


def _dealt_cells(spark, data_dir):
    return grids.grid_cells(grids.deal_maps(read_table(spark, data_dir, "grid_maps")))


def uniform_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal belief over the allowed cells (open, above the two bottom rows) of each entity's grid."""
    entities = _readings(spark, data_dir).select("entity_id", "graph_id").distinct()
    return trk.uniform_prior(entities, _dealt_cells(spark, data_dir))


UNIFORM_PRIORS_SQL = r"""
WITH RECURSIVE lines AS (
  SELECT graph_id, string_split(regexp_replace(replace(layout, chr(13), ''), '\n$', ''), chr(10)) AS ls FROM grid_maps
),
rows_ AS (
  SELECT graph_id, len(ls) - i AS y, ls[i] AS line FROM lines, range(1, len(ls) + 1) t(i)
),
cells AS (
  SELECT graph_id, CAST(j - 1 AS INT) AS x, CAST(y AS INT) AS y, substr(line, j, 1) AS c
  FROM rows_, range(1, length(line) + 1) t(j)
),
allowed AS (SELECT graph_id, x, y FROM cells WHERE c <> '%' AND y > 1),
k AS (SELECT graph_id, count(*) AS k FROM allowed GROUP BY graph_id),
ent AS (SELECT DISTINCT entity_id, graph_id FROM readings)
SELECT e.entity_id, e.graph_id, a.x, a.y, 1.0 / k.k AS p
FROM ent e JOIN allowed a USING (graph_id) JOIN k USING (graph_id)
"""


def reading_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each observed reading value, the likelihood of every true distance."""
    values = _readings(spark, data_dir).select("reading").filter(F.col("reading").isNotNull()).distinct()
    return trk.reading_likelihoods(values)


READING_LIKELIHOODS_SQL = """
WITH v AS (SELECT DISTINCT reading FROM readings WHERE reading IS NOT NULL),
e AS (SELECT v.reading, greatest(1, v.reading - e) AS distance, pow(2, 7 - abs(e)) / 382.0 AS w
      FROM v, range(-7, 8) t(e))
SELECT reading, CAST(distance AS INT) AS distance, sum(w) AS likelihood FROM e GROUP BY ALL HAVING sum(w) > 0
"""


def _transitions(spark, data_dir):
    cells = _cells(spark, data_dir)
    return trk.transitions(cells, grids.grid_edges(cells))


def transition_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step movement probabilities per grid for the uniform, stationary and south-biased policies."""
    return _transitions(spark, data_dir)


TRACKING_SQL = routing_sql.GRID_SQL + r""",
legal AS (
  SELECT graph_id, src_x AS x, src_y AS y, action, dst_x AS nx, dst_y AS ny FROM gedges
  UNION ALL SELECT graph_id, x, y, 'Stop', x, y FROM cells WHERE NOT blocked
),
trans AS (
  SELECT graph_id, 'uniform' AS policy, x, y, nx, ny, 1.0 / count(*) OVER (PARTITION BY graph_id, x, y) AS p FROM legal
  UNION ALL SELECT graph_id, 'stationary', x, y, x, y, 1.0 FROM cells WHERE NOT blocked
  UNION ALL SELECT graph_id, 'biased', x, y, nx, ny,
    (CASE WHEN action = 'South' THEN 2.0 ELSE 1.0 END)
      / sum(CASE WHEN action = 'South' THEN 2.0 ELSE 1.0 END) OVER (PARTITION BY graph_id, x, y) FROM legal
),
allowed AS (SELECT graph_id, x, y FROM cells WHERE NOT blocked AND y > 1),
ents AS (SELECT DISTINCT entity_id, graph_id FROM readings),
priors AS (
  SELECT e.entity_id, e.graph_id, a.x, a.y, 1.0 / count(*) OVER (PARTITION BY e.entity_id, e.graph_id) AS p
  FROM ents e JOIN allowed a USING (graph_id)
),
clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, step
              ORDER BY received_at, graph_id, sensor_x, sensor_y, reading NULLS FIRST) AS rn
    FROM readings) WHERE rn = 1
),
lik AS (
  SELECT reading, greatest(1, reading - e) AS distance, sum(pow(2, 7 - abs(e)) / 382.0) AS likelihood
  FROM (SELECT DISTINCT reading FROM readings WHERE reading IS NOT NULL), range(-7, 8) t(e) GROUP BY ALL
)
"""


TRANSITION_TABLES_SQL = f"WITH {TRACKING_SQL} SELECT * FROM trans"


def pursuit_transitions(spark: SparkSession, data_dir: str, toward_share: float = 0.8,
                        disperse_share: float = 0.5) -> DataFrame:
    """Movement probabilities of entities that chase or flee an anchor, or spread out.

    The anchor is the grid's start cell (where the pursuer starts). 'toward'
    ('away') gives the moves that minimise (maximise) the Manhattan distance to
    the anchor ``toward_share`` between them and spreads the rest over all
    legal moves. 'disperse' gives the moves that minimise the crowding
    sum of (1 + distance)^-2 to the grid's other entity cells ``disperse_share``
    and spreads the rest. Legal moves are the grid edges plus Stop.
    """
    cells = _dealt_cells(spark, data_dir)
    edges = grids.grid_edges(cells)
    open_cells = cells.filter(~F.col("blocked")).select("graph_id", "x", "y")
    moves = edges.select("graph_id", F.col("src_x").alias("x"), F.col("src_y").alias("y"),
                         F.col("dst_x").alias("nx"), F.col("dst_y").alias("ny")).unionByName(
        open_cells.select("graph_id", "x", "y", F.col("x").alias("nx"), F.col("y").alias("ny")))
    anchor = grids.start_cells(cells).select("graph_id", F.col("x").alias("ax"), F.col("y").alias("ay"))
    others = cells.filter(F.col("kind") == "entity").groupBy("graph_id").agg(
        F.collect_list(F.struct("x", "y")).alias("_others")
    )
    scored = moves.join(anchor, "graph_id").join(others, "graph_id", "left").select(
        "graph_id", "x", "y", "nx", "ny",
        trk.manhattan(F.col("nx"), F.col("ny"), F.col("ax"), F.col("ay")).alias("_d"),
        F.aggregate(F.coalesce("_others", F.array()), F.lit(0.0), lambda acc, o: acc + F.pow(
            1 + trk.manhattan(F.col("nx"), F.col("ny"), o["x"], o["y"]), -2)).alias("_crowd"),
    )
    w = Window.partitionBy("graph_id", "x", "y")
    best = {"toward": (F.col("_d") == F.min("_d").over(w), toward_share),
            "away": (F.col("_d") == F.max("_d").over(w), toward_share),
            "disperse": (F.col("_crowd") == F.min("_crowd").over(w), disperse_share)}
    flagged = scored.select("graph_id", "x", "y", "nx", "ny", *[flag.alias(name) for name, (flag, _) in best.items()])
    n = F.count(F.lit(1)).over(w)

    def policy(name, share):
        p = F.lit(1.0 - share) / n + F.when(F.col(name), F.lit(share) / F.sum(F.col(name).cast("int")).over(w)).otherwise(F.lit(0.0))
        return F.struct(F.lit(name).alias("policy"), p.alias("p"))

    shares = flagged.select("graph_id", "x", "y", "nx", "ny", F.array(*[policy(name, share) for name, (_, share) in best.items()]).alias("_p"))
    return shares.select("graph_id", "x", "y", "nx", "ny", F.explode("_p").alias("_p")).select(
        "graph_id", "_p.policy", "x", "y", "nx", "ny", "_p.p")


def _likelihoods(spark, data_dir):
    return reading_likelihoods(spark, data_dir)


def observe_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's uniform prior updated with its step-0 reading."""
    first = _clean(spark, data_dir).filter(F.col("step") == 0)
    sizes = read_table(spark, data_dir, "grid_maps").select("graph_id", F.length("layout").alias("_chars"))
    tasks = (first.join(sizes, "graph_id").agg(F.sum("_chars")).first()[0] or 0) // grids.MAP_CHARS + 1
    # Whole entities go to as many tasks as their cells need.
    prior = uniform_priors(spark, data_dir).repartition(tasks, *BELIEF_KEYS)
    first = first.repartition(tasks, *BELIEF_KEYS)
    prior = prior.join(first.select(*BELIEF_KEYS), BELIEF_KEYS, "left_semi")
    return trk.observe(prior, first, _likelihoods(spark, data_dir))


OBSERVE_STEP_SQL = f"""WITH {TRACKING_SQL},
first AS (SELECT * FROM clean WHERE step = 0),
w AS (
  SELECT p.entity_id, p.graph_id, p.x, p.y, p.p * coalesce(l.likelihood, 0) AS w
  FROM priors p JOIN first f ON p.entity_id = f.entity_id AND p.graph_id = f.graph_id AND f.reading IS NOT NULL
  LEFT JOIN lik l ON l.reading = f.reading AND l.distance = abs(p.x - f.sensor_x) + abs(p.y - f.sensor_y)
),
t AS (SELECT *, sum(w) OVER (PARTITION BY entity_id, graph_id) AS total FROM w)
SELECT entity_id, graph_id, x, y, CASE WHEN total > 0 THEN w / total ELSE 0.0 END AS p, total <= 0 AS degenerate FROM t
UNION ALL
SELECT f.entity_id, f.graph_id, NULL, NULL, 1.0, false FROM first f
WHERE f.reading IS NULL AND EXISTS (SELECT 1 FROM priors p WHERE p.entity_id = f.entity_id AND p.graph_id = f.graph_id)
"""


def predict_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's uniform prior advanced by one step of the uniform movement policy."""
    moves = _transitions(spark, data_dir).filter(F.col("policy") == "uniform")
    return trk.predict(uniform_priors(spark, data_dir), moves)


PREDICT_STEP_SQL = f"""WITH {TRACKING_SQL},
stepped AS (
  SELECT p.entity_id, p.graph_id, t.nx AS x, t.ny AS y, sum(p.p * t.p) AS p
  FROM priors p JOIN trans t ON t.policy = 'uniform' AND t.graph_id = p.graph_id AND t.x = p.x AND t.y = p.y
  GROUP BY ALL
)
SELECT entity_id, graph_id, x, y, p / sum(p) OVER (PARTITION BY entity_id, graph_id) AS p FROM stepped WHERE p > 0
"""


def _feasible(spark, data_dir):
    clean = _clean(spark, data_dir).filter(F.col("reading").isNotNull())
    latest = clean.groupBy(*BELIEF_KEYS).agg(F.max_by(F.struct("step", "sensor_x", "sensor_y", "reading"),
                                                      F.col("step")).alias("_r")).select(*BELIEF_KEYS, "_r.*")
    allowed = trk.allowed_cells(_cells(spark, data_dir))
    d = trk.manhattan(F.col("x"), F.col("y"), F.col("sensor_x"), F.col("sensor_y"))
    ok = latest.join(allowed, "graph_id").filter(
        (d >= F.greatest(F.lit(1), F.col("reading") - trk.FEASIBLE_BAND)) & (d <= F.col("reading") + trk.FEASIBLE_BAND)
    )
    return ok.select(*BELIEF_KEYS, "step", "x", "y",
                     (F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy(*BELIEF_KEYS))).alias("p"))


def feasible_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform belief over the allowed cells consistent with each entity's latest reading."""
    return _feasible(spark, data_dir)


FEASIBLE_STATES_SQL = f"""WITH {TRACKING_SQL},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, graph_id ORDER BY step DESC) AS k
                 FROM clean WHERE reading IS NOT NULL) WHERE k = 1
),
ok AS (
  SELECT l.entity_id, l.graph_id, l.step, a.x, a.y FROM latest l JOIN allowed a USING (graph_id)
  WHERE abs(a.x - l.sensor_x) + abs(a.y - l.sensor_y) BETWEEN greatest(1, l.reading - 7) AND l.reading + 7
)
SELECT *, 1.0 / count(*) OVER (PARTITION BY entity_id, graph_id) AS p FROM ok
"""


def _forward(spark, data_dir):
    return trk.forward_filter(_clean(spark, data_dir), _cells(spark, data_dir))


def forward_beliefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity's final belief after predicting and observing over its whole history (saved)."""
    return saved_or_built(spark, stage_path(spark, "forward_beliefs", data_dir), lambda: _forward(spark, data_dir))


def entity_path_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely cell sequence of every entity over its whole reading history."""
    return most_likely_paths(_clean(spark, data_dir), _cells(spark, data_dir))


def entity_movement_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the uniform, stationary and south-biased policies explain each entity's readings."""
    return policy_likelihoods(_clean(spark, data_dir), _cells(spark, data_dir))


def _final_beliefs(spark, data_dir):
    return forward_beliefs(spark, data_dir).filter(F.col("x").isNotNull())


def top_states(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most likely cells of each live entity's final belief."""
    b = _final_beliefs(spark, data_dir).filter(F.col("p") > 0)
    w = Window.partitionBy(*BELIEF_KEYS).orderBy(F.col("p").desc(), "x", "y")
    return b.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        *BELIEF_KEYS, "rank", "x", "y", "p"
    )


def belief_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's final belief summed over grid columns (axis x) and rows (axis y)."""
    b = _final_beliefs(spark, data_dir)
    xs = b.groupBy(*BELIEF_KEYS, F.col("x").alias("value")).agg(F.sum("p").alias("p")).withColumn("axis", F.lit("x"))
    ys = b.groupBy(*BELIEF_KEYS, F.col("y").alias("value")).agg(F.sum("p").alias("p")).withColumn("axis", F.lit("y"))
    return xs.unionByName(ys).filter(F.col("p") != 0).select(*BELIEF_KEYS, "axis", "value", "p")


def belief_drift(spark: SparkSession, data_dir: str, tolerance: float = 1e-4) -> DataFrame:
    """Squared L2 distance and top-value gap between history and latest-reading beliefs."""
    a = _final_beliefs(spark, data_dir).select(*BELIEF_KEYS, "x", "y", F.col("p").alias("pa"))
    b = _feasible(spark, data_dir).select(*BELIEF_KEYS, "x", "y", F.col("p").alias("pb"))
    joined = a.join(b, [*BELIEF_KEYS, "x", "y"], "full_outer")
    diff = F.coalesce("pa", F.lit(0.0)) - F.coalesce("pb", F.lit(0.0))
    out = joined.groupBy(*BELIEF_KEYS).agg(
        F.sum(diff * diff).alias("sq_l2"),
        F.abs(F.coalesce(F.max("pa"), F.lit(0.0)) - F.coalesce(F.max("pb"), F.lit(0.0))).alias("max_gap"),
    )
    return out.withColumn("flagged", F.col("sq_l2") > tolerance)


def entity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that two entities of a grid share a cell, for every pair a < b."""
    b = _final_beliefs(spark, data_dir).select(*BELIEF_KEYS, "x", "y", "p")
    ents = b.select(*BELIEF_KEYS).distinct()
    pairs = ents.alias("a").join(ents.alias("b"), "graph_id").filter(F.col("a.entity_id") < F.col("b.entity_id")).select(
        "graph_id", F.col("a.entity_id").alias("entity_a"), F.col("b.entity_id").alias("entity_b")
    )
    ba = b.select("graph_id", "x", "y", F.col("entity_id").alias("entity_a"), F.col("p").alias("pa"))
    bb = b.select("graph_id", "x", "y", F.col("entity_id").alias("entity_b"), F.col("p").alias("pb"))
    shared = ba.join(bb, ["graph_id", "x", "y"]).filter(F.col("entity_a") < F.col("entity_b")).groupBy(
        "graph_id", "entity_a", "entity_b"
    ).agg(F.sum(F.col("pa") * F.col("pb")).alias("overlap"))
    return pairs.join(shared, ["graph_id", "entity_a", "entity_b"], "left").select(
        "graph_id", "entity_a", "entity_b", F.coalesce("overlap", F.lit(0.0)).alias("overlap")
    )


def expected_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected number of tracked entities per grid cell (sum of beliefs)."""
    b = _final_beliefs(spark, data_dir)
    return b.groupBy("graph_id", "x", "y").agg(F.sum("p").alias("occupancy")).filter(F.col("occupancy") != 0)


def belief_samples(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 17) -> DataFrame:
    """n seeded draws per entity of a cell from its final belief (inverse CDF in (x, y) order).

    Draw u of (entity, draw) comes from a hash of the seed, the entity and the
    draw number. Draws and cell boundaries are sorted together per entity and
    each draw takes the last boundary at or below it, so no draw is compared
    with every cell.
    """
    b = _final_beliefs(spark, data_dir).filter(F.col("p") > 0)
    w = Window.partitionBy(*BELIEF_KEYS).orderBy("x", "y").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("p").over(Window.partitionBy(*BELIEF_KEYS))
    bounds = b.select(*BELIEF_KEYS, "x", "y", ((F.sum("p").over(w) - F.col("p")) / total).alias("pos"),
                      F.lit(None).cast("int").alias("draw"))
    ents = b.select(*BELIEF_KEYS).distinct()
    u = (F.xxhash64(F.lit(seed), F.col("entity_id"), F.col("graph_id"), F.col("draw")).bitwiseAND(
        F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    draws = ents.select(*BELIEF_KEYS, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("draw")).select(
        *BELIEF_KEYS, F.lit(None).cast("int").alias("x"), F.lit(None).cast("int").alias("y"), u.alias("pos"), "draw"
    )
    both = bounds.unionByName(draws)
    order = Window.partitionBy(*BELIEF_KEYS).orderBy("pos", F.col("draw").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    picked = both.select(
        *BELIEF_KEYS, "draw",
        F.last("x", ignorenulls=True).over(order).alias("x"),
        F.last("y", ignorenulls=True).over(order).alias("y"),
    )
    return picked.filter(F.col("draw").isNotNull()).select(*BELIEF_KEYS, "draw", "x", "y")


def chase_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid: the likely entity position nearest the pursuer and the pursuer's best first move.

    The pursuer stands at the sensor cell of the grid's latest reading. One
    search from the pursuer and its neighbours gives both the
    distance to each candidate cell and each move's distance to the target.
    """
    cells = _cells(spark, data_dir)
    edges = grids.grid_edges(cells)
    clean = _clean(spark, data_dir)
    pursuer = clean.groupBy("graph_id").agg(
        F.max_by(F.struct("sensor_x", "sensor_y"), F.struct(F.col("step"), -F.col("entity_id"))).alias("_s")
    ).select("graph_id", F.col("_s.sensor_x").alias("px"), F.col("_s.sensor_y").alias("py"))
    first_moves = edges.join(pursuer, (edges["graph_id"] == pursuer["graph_id"]) & (edges["src_x"] == pursuer["px"])
                             & (edges["src_y"] == pursuer["py"])).select(
        edges["graph_id"], "action", "ord", "dst_x", "dst_y")
    sources = pursuer.select("graph_id", F.col("px").alias("x"), F.col("py").alias("y")).unionByName(
        first_moves.select("graph_id", F.col("dst_x").alias("x"), F.col("dst_y").alias("y"))
    ).distinct().withColumn("is_source", F.lit(True))
    d = grid_costs(cells.join(sources, ["graph_id", "x", "y"], "left"), F.col("is_source"), F.lit(True)).select(
        "graph_id", "sx", "sy", "x", "y", F.col("cost").cast("int").alias("hops"))
    tops = top_states(spark, data_dir, 1).select("entity_id", "graph_id", "x", "y")
    from_pursuer = d.join(pursuer, (d["graph_id"] == pursuer["graph_id"]) & (d["sx"] == pursuer["px"])
                          & (d["sy"] == pursuer["py"])).select(d["graph_id"], "x", "y", "hops")
    target = tops.join(from_pursuer, ["graph_id", "x", "y"]).groupBy("graph_id").agg(
        F.min(F.struct("hops", "entity_id", "x", "y")).alias("_t")
    ).select("graph_id", F.col("_t.entity_id").alias("entity_id"), F.col("_t.x").alias("target_x"),
             F.col("_t.y").alias("target_y"))
    move_d = first_moves.join(d, (first_moves["graph_id"] == d["graph_id"]) & (first_moves["dst_x"] == d["sx"])
                              & (first_moves["dst_y"] == d["sy"])).select(
        first_moves["graph_id"], "action", "ord", d["x"], d["y"], "hops")
    best_move = target.join(move_d, (target["graph_id"] == move_d["graph_id"]) & (target["target_x"] == move_d["x"])
                            & (target["target_y"] == move_d["y"])).groupBy(target["graph_id"]).agg(
        F.min(F.struct("hops", "ord", "action")).alias("_m")
    ).select(F.col("graph_id"), F.col("_m.action").alias("move"))
    return target.join(best_move, "graph_id", "left").select("graph_id", "entity_id", "target_x", "target_y", "move")


def reading_quality(spark: SparkSession, data_dir: str, late_after_seconds: int = 300) -> DataFrame:
    """Per grid: rows, exact copies, re-sent steps, late, finished and impossible readings, entities."""
    r = _readings(spark, data_dir)
    cols = r.columns
    copies = r.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).groupBy("graph_id").agg(
        F.sum(F.col("_c") - 1).alias("n_copies")
    )
    resent = r.groupBy("graph_id", "entity_id", "step").agg(F.count_distinct("received_at").alias("_k")).groupBy(
        "graph_id").agg(F.count_if(F.col("_k") > 1).alias("n_resent"))
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {late_after_seconds} SECONDS")
    base = r.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("reading").isNull()).alias("n_null"),
        F.count_if(F.col("reading") < 0).alias("n_negative"),
        F.count_distinct("entity_id").alias("n_entities"),
    )
    return base.join(copies, "graph_id", "left").join(resent, "graph_id", "left").select(
        "graph_id", "n_rows", F.coalesce("n_copies", F.lit(0)).cast("bigint").alias("n_copies"),
        F.coalesce("n_resent", F.lit(0)).cast("bigint").alias("n_resent"), "n_late", "n_null", "n_negative",
        "n_entities",
    )


READING_QUALITY_SQL = """
WITH c AS (SELECT graph_id, count(*) - 1 AS extra FROM readings GROUP BY ALL),
cc AS (SELECT graph_id, sum(extra) AS n_copies FROM (
        SELECT graph_id, count(*) - 1 AS extra FROM readings
        GROUP BY entity_id, graph_id, step, ts, received_at, sensor_x, sensor_y, reading) GROUP BY graph_id),
rs AS (SELECT graph_id, count(*) FILTER (WHERE k > 1) AS n_resent FROM (
        SELECT graph_id, entity_id, step, count(DISTINCT received_at) AS k FROM readings GROUP BY ALL) GROUP BY graph_id),
b AS (SELECT graph_id, count(*) AS n_rows,
             count(*) FILTER (WHERE received_at > ts + INTERVAL 300 SECOND) AS n_late,
             count(*) FILTER (WHERE reading IS NULL) AS n_null,
             count(*) FILTER (WHERE reading < 0) AS n_negative,
             count(DISTINCT entity_id) AS n_entities
      FROM readings GROUP BY graph_id)
SELECT b.graph_id, b.n_rows, coalesce(cc.n_copies, 0) AS n_copies, coalesce(rs.n_resent, 0) AS n_resent,
       b.n_late, b.n_null, b.n_negative, b.n_entities
FROM b LEFT JOIN cc USING (graph_id) LEFT JOIN rs USING (graph_id)
"""


def offgrid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each live entity's expected position to each landmark cell of its grid.

    The expected position (the belief-weighted mean of x and y) is fractional.
    Its distance to a landmark (start, entity or bonus cell) is the minimum,
    over the open cells at the floor and ceiling of both coordinates, of the
    saved landmark distance to that cell plus the Manhattan offset from the
    point to it. Blocked or unreachable neighbouring cells are skipped; a point
    with none left gets a null distance.
    """
    b = _final_beliefs(spark, data_dir).filter(F.col("p") > 0)
    means = b.groupBy(*BELIEF_KEYS).agg(
        (F.sum(F.col("p") * F.col("x")) / F.sum("p")).alias("px"),
        (F.sum(F.col("p") * F.col("y")) / F.sum("p")).alias("py"),
    )
    near = means.select(
        *BELIEF_KEYS, "px", "py",
        F.explode(F.array_distinct(F.array(
            F.struct(F.floor("px").cast("int").alias("cx"), F.floor("py").cast("int").alias("cy")),
            F.struct(F.floor("px").cast("int").alias("cx"), F.ceil("py").cast("int").alias("cy")),
            F.struct(F.ceil("px").cast("int").alias("cx"), F.floor("py").cast("int").alias("cy")),
            F.struct(F.ceil("px").cast("int").alias("cx"), F.ceil("py").cast("int").alias("cy")),
        ))).alias("_c"),
    ).select(*BELIEF_KEYS, "px", "py", "_c.cx", "_c.cy")
    landmarks = landmark_distances(spark, data_dir)
    table = landmarks.select("graph_id", "sx", "sy", F.col("x").alias("cx"), F.col("y").alias("cy"), "hops")
    sources = landmarks.select("graph_id", "sx", "sy").distinct()
    offset = F.abs(F.col("px") - F.col("cx")) + F.abs(F.col("py") - F.col("cy"))
    best = near.join(table, ["graph_id", "cx", "cy"]).groupBy(*BELIEF_KEYS, "sx", "sy").agg(
        F.min(F.col("hops") + offset).alias("distance")
    )
    return means.join(sources, "graph_id").join(best, [*BELIEF_KEYS, "sx", "sy"], "left").select(
        *BELIEF_KEYS, "px", "py", "sx", "sy", "distance"
    )
