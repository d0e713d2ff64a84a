"""Fixed-schema readers for the input tables.

Every table is read with a declared schema: a file whose columns drift fails
loudly instead of silently changing types, and Parquet column pruning still
reaches the scan because only the selected columns are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "headlines": (
        "id bigint, title string, url string, publisher string, category string, "
        "story string, hostname string, ts_ms bigint, received_at timestamp"
    ),
    "page_fetches": (
        "fetch_id bigint, headline_id bigint, url string, fetched_at timestamp, "
        "status int, content binary"
    ),
    "stage_lines": "file_id bigint, line_no bigint, line string",
    "price_lines": "station_id bigint, region int, layout string, line_no bigint, line string",
    "climate_lines": "file_id bigint, region int, line_no bigint, line string",
    "survey_lines": "file_id bigint, wave int, line_no bigint, line string",
    "grid_maps": "graph_id bigint, layout string",
    "readings": (
        "entity_id bigint, graph_id bigint, step bigint, ts timestamp, "
        "received_at timestamp, sensor_x int, sensor_y int, reading int"
    ),
    "route_logs": (
        "route_id bigint, graph_id bigint, agent string, actions array<string>, "
        "score double, win boolean, logged_at timestamp"
    ),
    "position_pairs": "pair_id bigint, graph_id bigint, ax double, ay double, bx double, by double",
    "graph_lines": "graph_id bigint, line_no bigint, line string",
    "estimates": "graph_id bigint, node string, h double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
