"""Searches run in rounds, each of which sends its tables anew, so only small ones may go to every task."""

from fuelcast.operators import graph

EDGES = "graph_id bigint, src string, dst string, ord bigint, action string, cost double"
NODES = "graph_id bigint, node string"


def lattice(spark):
    # Two ways lead from a to d; the one by b has the smaller moves, the one by c the lower cost.
    rows = [(g, s, d, o, f"{s}{d}", c) for g in (1, 2) for s, d, o, c in (
        ("a", "b", 1, 5.0), ("a", "c", 2, 1.0), ("b", "d", 1, 1.0), ("c", "d", 1, 1.0), ("d", "a", 1, 1.0))]
    return (spark.createDataFrame(rows, EDGES), spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], NODES),
            spark.createDataFrame([(1, "d"), (2, "c"), (2, "c")], NODES))


def test_only_small_tables_go_to_every_task(spark):
    def joined(rows):
        return spark.range(10).join(graph.sized(spark.range(10), rows), "id")._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in joined(1_000)
    assert "Broadcast" not in joined(100_000)


def test_fewest_hops_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_BYTES", 0)
    found = graph.fewest_hop_routes(*lattice(spark)).collect()
    assert {r["graph_id"]: (r["reachable"], r["target"], r["hops"], r["actions"]) for r in found} == {
        1: (True, "d", 2, ["ab", "bd"]), 2: (True, "c", 3, ["bd", "da", "ac"]), 3: (False, None, None, None)}


def test_least_costs_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_BYTES", 0)
    edges, starts, ends = lattice(spark)
    estimates = spark.createDataFrame([(1, "a", 2.0), (1, "b", 1.0)], "graph_id bigint, node string, h double")
    found = graph.least_cost_routes(edges, starts.selectExpr("*", "'s' AS source"), targets=ends, estimates=estimates)
    assert {r["graph_id"]: r["cost"] for r in found.join(ends.distinct(), ["graph_id", "node"]).collect()} == {1: 2.0, 2: 3.0}
