"""Tracked beliefs maintained as sensor readings stream in.

State per entity: its belief over the grid's open cells, the last applied
step and a buffer of readings not yet applied. A reading is late, and
dropped, when it arrives more than five minutes after its event time; each
(entity, step) counts once, the earliest arrival. Readings are applied in step
order once the arrival watermark shows that no earlier step can still arrive
(any on-time reading for an earlier step would have an earlier event time).
Each change emits a snapshot (belief plus pending readings) to a file sink;
``final_beliefs`` applies the pending readings of the latest snapshots, which
is what the stream reaches once its input ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fuelcast.operators import tracking as trk

LATE_AFTER_MS = 5 * 60 * 1000

SNAPSHOT_SCHEMA = (
    "entity_id bigint, graph_id bigint, seq bigint, kind string, started boolean, finished boolean, "
    "degenerate boolean, step bigint, x int, y int, p double, "
    "pstep bigint, psx int, psy int, preading int"
)
STATE_SCHEMA = (
    "started boolean, finished boolean, degenerate boolean, last_step bigint, seq bigint, "
    "xs array<int>, ys array<int>, p array<double>, "
    "pend_step array<bigint>, pend_ts array<bigint>, pend_recv array<bigint>, "
    "pend_sx array<int>, pend_sy array<int>, pend_r array<int>"
)


def pack_cells(xs, ys):
    """Cells as one bit per place of their map, a small fraction of two lists of numbers."""
    xs, ys = np.asarray(xs, dtype=np.int64), np.asarray(ys, dtype=np.int64)
    left, bottom = xs.min(), ys.min()
    taken = np.zeros((ys.max() - bottom + 1, xs.max() - left + 1), bool)
    taken[ys - bottom, xs - left] = True
    return np.array([left, bottom, *taken.shape], "<i8").tobytes() + np.packbits(taken).tobytes()


def unpack_cells(packed: bytes) -> tuple[list[int], list[int]]:
    """The x and y of packed cells, in the order of (y, x)."""
    left, bottom, height, width = np.frombuffer(packed, "<i8", 4)
    taken = np.unpackbits(np.frombuffer(packed, np.uint8, offset=32), count=height * width).reshape(height, width)
    ys, xs = np.nonzero(taken)
    return (xs + left).tolist(), (ys + bottom).tolist()


def _snapshot(key, seq, started, finished, degenerate, last_step, xs, ys, p, pending):
    n, k = len(xs), len(pending)
    waits = np.repeat([False, True], [n, k])

    def of_cells(values):
        return pd.arrays.IntegerArray(np.concatenate([np.asarray(values, "int32"), np.zeros(k, "int32")]), waits)

    def of_pending(name, kind):
        values = [r[name] for r in pending]
        missing = np.array([v is None for v in values], bool)
        numbers = np.array([0 if v is None else v for v in values], kind)
        return pd.arrays.IntegerArray(np.concatenate([np.zeros(n, kind), numbers]), np.concatenate([~waits[:n], missing]))

    return pd.DataFrame({
        "entity_id": int(key[0]), "graph_id": int(key[1]), "seq": seq, "kind": np.where(waits, "pending", "belief").astype(object),
        "started": started, "finished": finished, "degenerate": degenerate, "step": last_step,
        "x": of_cells(xs), "y": of_cells(ys), "p": np.concatenate([np.asarray(p, dtype=float), np.full(k, np.nan)]),
        "pstep": of_pending("step", "int64"), "psx": of_pending("sensor_x", "int32"),
        "psy": of_pending("sensor_y", "int32"), "preading": of_pending("reading", "int32"),
    })


def _track(key, batches, state):
    frames = [b for b in batches if not b.empty]
    rows = pd.concat(frames) if frames else pd.DataFrame()
    if state.exists:
        (started, finished, degenerate, last_step, seq, xs, ys, p,
         ps, pt, pr, psx, psy, prd) = state.get
        xs, ys, p = list(xs), list(ys), np.asarray(p, dtype=float)
        pending = {int(s): {"step": int(s), "ts": int(t), "recv": int(r), "sensor_x": int(a), "sensor_y": int(b),
                            "reading": None if d is None else int(d)}
                   for s, t, r, a, b, d in zip(ps, pt, pr, psx, psy, prd)}
    else:
        if rows.empty:
            return
        xs, ys = unpack_cells(rows["cells"].iloc[0])
        p = trk.prior_vector(np.asarray(ys))
        started, finished, degenerate, last_step, seq, pending = False, False, False, None, 0, {}
    if finished:
        return
    changed = False
    for r in rows.sort_values("received_ms").to_dict("records") if not rows.empty else []:
        step = int(r["step"])
        if last_step is not None and step <= last_step:
            continue
        if step in pending and pending[step]["recv"] <= int(r["received_ms"]):
            continue
        pending[step] = {"step": step, "ts": int(r["ts_ms"]), "recv": int(r["received_ms"]),
                         "sensor_x": int(r["sensor_x"]), "sensor_y": int(r["sensor_y"]),
                         "reading": None if pd.isna(r["reading"]) else int(r["reading"])}
        changed = True
    watermark = state.getCurrentWatermarkMs()
    ready = sorted((s for s, v in pending.items() if v["ts"] + LATE_AFTER_MS < watermark))
    if ready:
        xs_a, ys_a = np.asarray(xs, np.int64), np.asarray(ys, np.int64)
        p, degenerate, started, step, finished = trk.apply_readings(
            p, degenerate, started, xs_a, ys_a, *trk._grid_model(xs_a, ys_a), [pending.pop(s) for s in ready]
        )
        last_step = step
        changed = True
        if finished:
            pending = {}
    if not changed:
        return
    seq += 1
    order = sorted(pending)
    state.update((started, finished, degenerate, last_step, seq, xs, ys, [float(v) for v in p],
                  [pending[s]["step"] for s in order], [pending[s]["ts"] for s in order],
                  [pending[s]["recv"] for s in order], [pending[s]["sensor_x"] for s in order],
                  [pending[s]["sensor_y"] for s in order], [pending[s]["reading"] for s in order]))
    if pending:
        state.setTimeoutTimestamp(min(v["ts"] for v in pending.values()) + LATE_AFTER_MS + 1)
    yield _snapshot(key, seq, started, finished, degenerate, last_step, xs, ys, p, [pending[s] for s in order])


def snapshots(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """Streaming belief snapshots of every entity. ``cells``: static grid cell table."""
    # Every reading brings its grid along, so the grid is packed.
    model = cells.filter(~F.col("blocked")).groupBy("graph_id").agg(F.collect_list(F.struct("x", "y")).alias("_c")).select(
        "graph_id", F.udf(pack_cells, "binary")("_c.x", "_c.y").alias("cells"))
    on_time = readings.filter(F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 5 MINUTES"))
    rows = on_time.join(model, "graph_id", "inner").select(
        "entity_id", "graph_id", "step", F.unix_millis("ts").alias("ts_ms"), "received_at",
        F.unix_millis("received_at").alias("received_ms"), "sensor_x", "sensor_y", "reading", "cells",
    ).withWatermark("received_at", "0 seconds")
    return rows.groupBy("entity_id", "graph_id").applyInPandasWithState(
        _track, SNAPSHOT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def run(readings: DataFrame, cells: DataFrame, sink: str, checkpoint: str) -> None:
    query = (
        snapshots(readings, cells).writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _drain(snap: pd.DataFrame) -> pd.DataFrame:
    belief = snap[snap["kind"] == "belief"]
    pend = snap[snap["kind"] == "pending"].sort_values("pstep")
    head = belief.iloc[0]
    entity, graph = int(head["entity_id"]), int(head["graph_id"])
    xs, ys = belief["x"].to_numpy(dtype=np.int64), belief["y"].to_numpy(dtype=np.int64)
    p = belief["p"].to_numpy(dtype=float)
    last_step = None if pd.isna(head["step"]) else int(head["step"])
    finished, degenerate, started = bool(head["finished"]), bool(head["degenerate"]), bool(head["started"])
    if not finished and len(pend):
        rows = [{"step": int(r.pstep), "sensor_x": r.psx, "sensor_y": r.psy,
                 "reading": None if pd.isna(r.preading) else int(r.preading)} for r in pend.itertuples()]
        p, degenerate, started, step, finished = trk.apply_readings(
            p, degenerate, started, xs, ys, *trk._grid_model(xs, ys), rows)
        last_step = step
    return pd.DataFrame(trk.belief_columns(entity, graph, last_step, xs, ys, p, degenerate, finished))


def final_beliefs(spark, sink: str) -> DataFrame:
    """Each entity's belief once every on-time reading written to the sink is applied."""
    snaps = spark.read.schema(SNAPSHOT_SCHEMA).parquet(sink)
    latest = snaps.groupBy("entity_id", "graph_id").agg(F.max("seq").alias("seq"))
    current = snaps.join(latest, ["entity_id", "graph_id", "seq"], "left_semi")
    return current.groupBy("entity_id", "graph_id").applyInPandas(_drain, trk.FORWARD_SCHEMA)
