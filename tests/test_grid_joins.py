"""Tables of cells grow to hundreds of times their maps' size, so no join may send them to every task."""

import pytest

from fuelcast.operators import tracking as trk
from fuelcast.sources import grid_maps as grids


def steps(spark):
    maps = spark.createDataFrame([(1, "%%%%\n%P.%\n%  %\n%  %\n%%%%"), (2, "%%%\n%P%\n% %\n%%%")], "graph_id bigint, layout string")
    cells = grids.grid_cells(maps)
    edges = grids.grid_edges(cells)
    moves = trk.transitions(cells, edges)
    prior = trk.uniform_prior(spark.createDataFrame([(7, 1), (8, 2)], "entity_id bigint, graph_id bigint"), cells)
    return {"edges": (edges, 16), "moves": (moves, 56), "prior": (prior, 5),
            "predicted": (trk.predict(prior, moves.filter("policy = 'uniform'")), 8)}


@pytest.mark.parametrize("name", ["edges", "moves", "prior", "predicted"])
def test_cells_are_joined_by_shuffle(spark, name):
    found, rows = steps(spark)[name]
    assert found.count() == rows
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
