"""Route search over edge tables, for every graph of a table at once.

The frontier of all searches lives in one DataFrame; each round is one join of
the frontier with the edges and one grouped minimum, and the driver only counts
rounds. Every round's table is written to the checkpoint folder and read back,
so plans stay short and a lost executor recomputes at most one round.

Edges are ``graph_id, src, dst, ord, action, cost``; a node is any comparable
column (a name on edge lists, a struct of x and y on grids). Costs must be
non-negative; callers reject negative edges when they parse them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.session import checkpoint_root

DEFAULT_MAX_ROUNDS = 100_000

# Tables up to this size are broadcast to every task of a round; larger ones are
# joined with a shuffle. Rows are counted, never assumed. Every round sends its tables
# through the driver anew, so the limit is low.
BROADCAST_BYTES = 2 << 20
ROW_BYTES = 100  # of a row with its graph, nodes and one move
STEP_BYTES = 40  # of each further move that a row carries


def sized(df: DataFrame, rows: int | None = None, row_bytes: int = ROW_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows take at most ``BROADCAST_BYTES``, else for a join by shuffle."""
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n * row_bytes <= BROADCAST_BYTES else df.hint("merge")


def kept_edges(edges: DataFrame) -> DataFrame:
    """``edges`` (graph_id, node, ...) computed once for all rounds; many are dealt out by node once, not in every round."""
    n = edges.count()
    if n * ROW_BYTES > BROADCAST_BYTES:
        parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        edges = edges.repartition(parts, "graph_id", "node").sortWithinPartitions("graph_id", "node")
    return sized(edges.persist(StorageLevel.MEMORY_AND_DISK), n)


class RoundStore:
    """Keeps the tables of an iterative job's rounds.

    Each round is checkpointed to the reliable checkpoint folder, which cuts
    its lineage: plans stay short however many rounds run, and a lost executor
    recomputes only the current round.
    """

    def __init__(self, spark, name: str):
        self.spark = spark
        checkpoint_root(spark)
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        saved = cached.checkpoint(eager=True)
        cached.unpersist()
        return saved

    def save_lazy(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` and mark it for a checkpoint taken by the caller's next action.

        The caller's first action on the result (typically a count of some of
        its rows) computes the round once and writes the checkpoint from the
        cached blocks.
        """
        self.count += 1
        return df.persist(StorageLevel.MEMORY_AND_DISK).checkpoint(eager=False)

    def save_counted(self, df: DataFrame, row_bytes: int = ROW_BYTES) -> tuple[DataFrame, int]:
        """Save ``df``; return the saved rows (broadcast-marked when small) and their count.

        The count is the action that materialises the round: the table is
        persisted and marked for a lazy checkpoint, so one job computes and
        counts it and a second writes the checkpoint from the cached blocks.
        """
        self.count += 1
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        saved = cached.checkpoint(eager=False)
        n = saved.count()
        cached.unpersist()
        return sized(saved, n, row_bytes), n


def _check_rounds(rounds: int, max_rounds: int) -> None:
    if rounds > max_rounds:
        raise RuntimeError(f"search did not finish within {max_rounds} rounds")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fewest_hop_routes(edges: DataFrame, sources: DataFrame, targets: DataFrame, undirected: bool = False,
                      max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Per graph, the route with the fewest edges from its source to any target.

    Among shortest routes the one whose sequence of edge ``ord`` values is
    lexicographically smallest wins; it fixes the target. Breadth-first levels
    are expanded for all graphs together and a graph leaves the frontier as
    soon as a level reaches one of its targets. On ``undirected`` graphs (every
    edge has a reverse) a new level can only touch the previous two, so only
    those are kept for the visited check.

    sources: graph_id, node. targets: graph_id, node. Returns graph_id,
    reachable, target, hops, ords, actions (unreachable graphs: nulls).
    """
    spark = sources.sparkSession
    store = RoundStore(spark, "hops")
    e = kept_edges(edges.select("graph_id", F.col("src").alias("node"), F.col("dst").alias("_dst"),
                                F.col("ord").cast("bigint").alias("_ord"), F.col("action").alias("_action")))
    ends, _ = store.save_counted(targets.select("graph_id", "node").distinct().withColumn("_end", F.lit(True)))

    def save_level(found: DataFrame, hops: int) -> tuple[DataFrame, int]:
        return store.save_counted(found.join(ends, ["graph_id", "node"], "left").withColumn("hops", F.lit(hops)),
                                  ROW_BYTES + hops * STEP_BYTES)

    level, n = save_level(sources.select(
        "graph_id", "node", F.array().cast("array<bigint>").alias("ords"), F.array().cast("array<string>").alias("actions")
    ), 0)
    levels, sizes, found_parts = [], [], []
    hops = 0
    while n > 0:
        levels.append(level.select("graph_id", "node"))
        sizes.append(n)
        hit = level.filter("_end")
        found_parts.append(hit)
        frontier = level.join(sized(hit.select("graph_id"), n), "graph_id", "left_anti")
        hops += 1
        _check_rounds(hops, max_rounds)
        cand = frontier.join(e, ["graph_id", "node"]).select(
            "graph_id", F.col("_dst").alias("node"),
            F.array_append("ords", F.col("_ord")).alias("ords"),
            F.array_append("actions", F.col("_action")).alias("actions"),
        )
        recent = levels[-2:] if undirected else levels
        seen = _union_all(recent)
        cand = cand.join(sized(seen, sum(sizes[-len(recent):])), ["graph_id", "node"], "left_anti")
        level, n = save_level(cand.groupBy("graph_id", "node").agg(
            F.min(F.struct("ords", "actions")).alias("_b")
        ).select("graph_id", "node", "_b.ords", "_b.actions"), hops)
    e.unpersist()
    # A graph leaves the search at its first hit, so all its hits are of one level.
    found = _union_all(found_parts or [level]).groupBy("graph_id").agg(
        F.min(F.struct("ords", "node", "actions", "hops")).alias("_b")).select("graph_id", "_b.*")
    return sources.select("graph_id").distinct().join(found, "graph_id", "left").select(
        "graph_id", F.col("node").isNotNull().alias("reachable"), F.col("node").alias("target"), "hops", "ords", "actions",
    )


def least_cost_routes(edges: DataFrame, sources: DataFrame, with_routes: bool = True,
                      max_rounds: int = DEFAULT_MAX_ROUNDS, targets: DataFrame | None = None,
                      estimates: DataFrame | None = None) -> DataFrame:
    """Least-cost labels from each source to every node it reaches (label-correcting rounds).

    A label is (cost, hops, ords, actions) and labels compare in that order,
    so ties in cost go to fewer hops and then to the smallest sequence of edge
    ordinals. Reaching a node early does not end its search: a round relaxes
    only the labels that improved in the previous round, until none improves.

    sources: graph_id, source, node, and optionally the cost at which a node starts.
    Returns graph_id, source, node, cost, hops (and ords, actions when ``with_routes``).

    With ``targets`` (graph_id, node) the search only goes on where a cheaper way to a
    target may still lie: a label whose cost plus estimate reaches the cost of a target
    found so far isn't followed. ``estimates`` (graph_id, node, h, and source if they differ by
    it) holds lower bounds of the remaining cost, consistent along edges, 0 where absent. Costs are then exact for
    the cheapest target and every node whose cost plus estimate is below it.
    """
    spark = sources.sparkSession
    store = RoundStore(spark, "costs")
    keys = ["graph_id", "source", "node"]
    label_fields = ["cost", "hops", "ords", "actions"] if with_routes else ["cost", "hops"]
    first_cost = F.col("cost") if "cost" in sources.columns else F.lit(0.0)
    start = sources.groupBy(*keys).agg(F.min(first_cost.cast("double")).alias("cost")).select(
        *keys, "cost", F.lit(0).alias("hops"),
        *([F.array().cast("array<bigint>").alias("ords"), F.array().cast("array<string>").alias("actions")]
          if with_routes else []),
    )
    best, _ = store.save_counted(start)
    improved = best
    rounds = 0
    e = kept_edges(edges.select("graph_id", F.col("src").alias("node"), F.col("dst").alias("_dst"),
                                F.col("ord").cast("bigint").alias("_ord"), F.col("action").alias("_action"),
                                F.col("cost").alias("_cost")))
    if targets is not None:
        targets, _ = store.save_counted(targets.select("graph_id", "node").distinct())
    if estimates is not None:
        estimates = sized(estimates)
    while True:
        rounds += 1
        _check_rounds(rounds, max_rounds)
        cand = improved.join(e, ["graph_id", "node"]).select(
            "graph_id", "source", F.col("_dst").alias("node"),
            (F.col("cost") + F.col("_cost")).alias("cost"), (F.col("hops") + 1).alias("hops"),
            *([F.array_append("ords", F.col("_ord")).alias("ords"),
               F.array_append("actions", F.col("_action")).alias("actions")] if with_routes else []),
        )
        cand = cand.groupBy(*keys).agg(F.min(F.struct(*label_fields)).alias("_l")).select(*keys, "_l.*")
        new = cand.select(*keys, F.struct(*label_fields).alias("_new"))
        old = best.select(*keys, F.struct(*label_fields).alias("_old"))
        merged = old.join(new, keys, "full_outer").select(
            *keys,
            (F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new") < F.col("_old")))).alias("_better"),
            F.least("_old", "_new").alias("_l"),
        ).select(*keys, "_better", *[F.col(f"_l.{c}").alias(c) for c in label_fields])
        merged = store.save_lazy(merged)
        improved = merged.filter("_better").drop("_better")
        if targets is not None:
            improved = _still_promising(improved, merged, targets, estimates)
        n = improved.count()
        best = merged.drop("_better")
        if n == 0:
            break
        improved = sized(improved, n)
    e.unpersist()
    return best


def _still_promising(improved: DataFrame, best: DataFrame, targets: DataFrame, estimates: DataFrame | None) -> DataFrame:
    """The labels from which a target may be reached more cheaply than the cheapest one found."""
    limit = best.join(targets, ["graph_id", "node"], "left_semi").groupBy("graph_id", "source").agg(F.min("cost").alias("_limit"))
    out = improved.join(limit, ["graph_id", "source"], "left")
    ahead = F.lit(0.0)
    if estimates is not None:
        keys = [c for c in ("graph_id", "source", "node") if c in estimates.columns]
        out = out.join(estimates.select(*keys, F.col("h").alias("_h")), keys, "left")
        ahead = F.coalesce("_h", F.lit(0.0))
    return out.filter(F.col("_limit").isNull() | (F.col("cost") + ahead < F.col("_limit"))).select(*improved.columns)
