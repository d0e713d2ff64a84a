"""Turn character-raster maps into a cell table.

The last text line is y = 0 and x is the character's position in its line.
Carriage returns are deleted and one trailing empty line is dropped; short
lines simply have fewer cells.

A map's text becomes hundreds of rows, but Spark judges tables made from it by the
size of the text and would send millions of cells to every task. Tables of cells
and of moves are therefore marked for joins by shuffle and sort. Spark also chooses the
number of tasks by that size; ``deal_maps`` sets it by the number of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cell kinds by map character; any other character is an open cell.
KINDS = {"%": "wall", ".": "target", "o": "bonus", "P": "start", "G": "entity",
         "1": "entity", "2": "entity", "3": "entity", "4": "entity"}


MAP_CHARS = 250_000  # characters of maps that one task turns into cells


def deal_maps(maps: DataFrame) -> DataFrame:
    """Deal whole maps out to as many tasks as their characters need.

    Joins and windows on the cells of a grid then stay within these tasks, so their
    memory doesn't grow with the number of maps.
    """
    chars = maps.agg(F.sum(F.length("layout"))).first()[0] or 0
    return maps.repartition(chars // MAP_CHARS + 1, "graph_id")


def grid_cells(maps: DataFrame) -> DataFrame:
    """graph_id, x, y, kind, blocked (walls only) for every character of every map."""
    lines = F.split(F.regexp_replace(F.col("layout"), "\r", ""), "\n", -1)
    trimmed = F.when(
        (F.size(lines) > 0) & (F.element_at(lines, -1) == ""), F.slice(lines, 1, F.size(lines) - 1)
    ).otherwise(lines)
    rows = maps.select("graph_id", trimmed.alias("_lines")).select(
        "graph_id", F.size("_lines").alias("_h"), F.posexplode("_lines").alias("_row", "_text")
    )
    chars = F.when(
        F.length("_text") > 0,
        F.transform(F.sequence(F.lit(1), F.length("_text")), lambda i: F.substring(F.col("_text"), i, 1)),
    ).otherwise(F.array().cast("array<string>"))
    cells = rows.select(
        "graph_id", (F.col("_h") - 1 - F.col("_row")).cast("int").alias("y"), F.posexplode(chars).alias("x", "_c")
    )
    kind = F.lit("open")
    for ch, name in reversed(list(KINDS.items())):
        kind = F.when(F.col("_c") == ch, F.lit(name)).otherwise(kind)
    return cells.select(
        "graph_id", F.col("x").cast("int").alias("x"), "y", kind.alias("kind"), (F.col("_c") == "%").alias("blocked")
    ).hint("merge")


# Moves on a grid: name, ordinal, dx, dy (North is y + 1).
MOVES = [("North", 1, 0, 1), ("South", 2, 0, -1), ("East", 3, 1, 0), ("West", 4, -1, 0)]


def grid_edges(cells: DataFrame) -> DataFrame:
    """Directed edges between neighbouring open cells with three destination-based costs."""
    open_cells = cells.filter(~F.col("blocked")).select("graph_id", "x", "y")

    def move(name, ord_, dx, dy):
        return F.struct(F.lit(name).alias("action"), F.lit(ord_).alias("ord"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                        F.lit(1 << ord_).alias("bit"))

    moves, stay = [move(*m) for m in MOVES], move("Stop", 0, 0, 0)
    # Each open cell marks itself and the places it can move to; marked places that are open themselves end an edge.
    marks = open_cells.select("graph_id", "x", "y", F.explode(F.array(stay, *moves)).alias("_m")).select(
        "graph_id", (F.col("x") + F.col("_m.dx")).alias("dst_x"), (F.col("y") + F.col("_m.dy")).alias("dst_y"), "_m.bit")
    reached = marks.groupBy("graph_id", "dst_x", "dst_y").agg(F.bit_or("bit").alias("_bits")).filter(F.col("_bits") % 2 == 1)
    used = F.filter(F.array(*moves), lambda m: F.col("_bits").bitwiseAND(m["bit"]) > 0)
    return reached.select("graph_id", "dst_x", "dst_y", F.explode(used).alias("_m")).select(
        "graph_id", (F.col("dst_x") - F.col("_m.dx")).alias("src_x"), (F.col("dst_y") - F.col("_m.dy")).alias("src_y"),
        "_m.action", "_m.ord", "dst_x", "dst_y",
        F.lit(1.0).alias("cost_unit"),
        F.pow(F.lit(0.5), F.col("dst_x")).alias("cost_west"),
        F.pow(F.lit(2.0), F.col("dst_x")).alias("cost_east"),
    ).hint("merge")


def start_cells(cells: DataFrame) -> DataFrame:
    """Each grid's start cell (the smallest (y, x) if a map has several)."""
    return cells.filter(F.col("kind") == "start").groupBy("graph_id").agg(
        F.min(F.struct("y", "x")).alias("_s")
    ).select("graph_id", F.col("_s.x").alias("x"), F.col("_s.y").alias("y"))
