"""Maps are small and their cells many, so the number of tasks has to follow the cells."""

import pytest
from pyspark.sql import functions as F

from fuelcast.plans import tracking
from fuelcast.sources import grid_maps as grids


@pytest.mark.parametrize("query", [tracking.pursuit_transitions, tracking.observe_step])
def test_no_task_holds_the_cells_of_many_maps(spark, sf_mid, monkeypatch, query):
    monkeypatch.setattr(grids, "MAP_CHARS", 500, raising=False)
    tasks = query(spark, sf_mid).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 8
    assert max(r["count"] for r in tasks) < 0.5 * sum(r["count"] for r in tasks)


def test_edges_end_in_open_cells_only(spark):
    maps = spark.createDataFrame([(1, "%%%%\n%P.%\n%% %\n%%%%"), (2, "  ")], "graph_id bigint, layout string")
    edges = grids.grid_edges(grids.grid_cells(grids.deal_maps(maps)))
    assert {(r.graph_id, r.src_x, r.src_y, r.action, r.dst_x, r.dst_y) for r in edges.collect()} == {
        (1, 1, 2, "East", 2, 2), (1, 2, 2, "West", 1, 2), (1, 2, 2, "South", 2, 1), (1, 2, 1, "North", 2, 2),
        (2, 0, 0, "East", 1, 0), (2, 1, 0, "West", 0, 0)}
