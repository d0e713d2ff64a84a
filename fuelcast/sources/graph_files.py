"""Parse edge-list files: a ``start_state:`` line, a ``goal_states:`` line and
``src action dst [cost]`` edge lines separated by spaces or tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _stripped():
    return F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Every candidate edge line with its parsed fields and a rejection ``reason`` (null if accepted)."""
    text = _stripped()
    candidates = lines.withColumn("_t", text).filter(
        (F.col("_t") != "")
        & ~F.col("_t").startswith("#")
        & ~F.col("_t").startswith("start_state:")
        & ~F.col("_t").startswith("goal_states:")
    )
    fields = F.split(F.col("_t"), r"[ \t]+", -1)
    parsed = candidates.select(
        "graph_id", "line_no", "line", fields.alias("_f"),
    ).select(
        "*",
        F.size("_f").alias("_n"),
        F.when(F.get(F.col("_f"), 3).rlike(DECIMAL), F.get(F.col("_f"), 3).cast("double")).alias("_cost"),
    )
    cost = F.when(F.col("_n") == 3, F.lit(1.0)).otherwise(F.col("_cost"))
    reason = (
        F.when(~F.col("_n").isin(3, 4), F.lit("field_count"))
        .when(cost.isNull(), F.lit("bad_cost"))
        .when(cost < 0, F.lit("negative_cost"))
    )
    return parsed.select(
        "graph_id", "line_no", "line",
        F.col("line_no").alias("ord"),
        F.get(F.col("_f"), 0).alias("src"),
        F.get(F.col("_f"), 1).alias("action"),
        F.get(F.col("_f"), 2).alias("dst"),
        cost.alias("cost"),
        reason.alias("reason"),
    )


def edge_table(lines: DataFrame) -> DataFrame:
    """Accepted edges: graph_id, ord (the line number), src, action, dst, cost."""
    return parse_edge_lines(lines).filter(F.col("reason").isNull()).select(
        "graph_id", "ord", "src", "action", "dst", "cost"
    )


def rejected_edge_lines(lines: DataFrame) -> DataFrame:
    return parse_edge_lines(lines).filter(F.col("reason").isNotNull()).select("graph_id", "line_no", "line", "reason")


def route_requests(lines: DataFrame) -> DataFrame:
    """One request per graph: the first start line's node and the first goal line's sorted targets."""
    text = F.ltrim(F.regexp_replace(F.col("line"), r"^\s+", ""))
    tagged = lines.select("graph_id", "line_no", text.alias("_t"))
    start = tagged.filter(F.col("_t").startswith("start_state:")).groupBy("graph_id").agg(
        F.min_by(F.col("_t"), F.col("line_no")).alias("_s")
    ).select("graph_id", F.regexp_replace(F.substring(F.col("_s"), 13, 1 << 30), r"^\s+|\s+$", "").alias("source"))
    goals = tagged.filter(F.col("_t").startswith("goal_states:")).groupBy("graph_id").agg(
        F.min_by(F.col("_t"), F.col("line_no")).alias("_g")
    ).select(
        "graph_id",
        F.array_sort(F.array_distinct(F.filter(
            F.split(F.substring(F.col("_g"), 13, 1 << 30), r"\s+", -1), lambda s: s != ""
        ))).alias("targets"),
    )
    return start.join(goals, "graph_id", "inner")
