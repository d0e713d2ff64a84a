"""Which openings do conversations share? A trie of their turns, found by truncation peeling.

Conversations are put in order of their turns, so all that start alike stand together. Each
task peels blocks of them from the deepest turn up: at each depth the conversations that end
there join the nodes left from below, equal ones are merged, and their last turn is stripped.
This finds every node and settles its figures in one pass over the depths.

Only nodes on the first and last conversation of a block can go on in other blocks: two
paths a block. Their partial figures are added up and peeled once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.words import STEP, mix, powers
from fuelcast.session import checkpoint_root

BLOCK_TURNS = 500_000

PART_FIELDS = {
    "low": np.int64, "high": np.int64, "parent_low": np.int64, "parent_high": np.int64, "conv_id": np.int64,
    "depth": np.int64, "parent_conv_id": np.int64, "n_convs": np.int64, "n_children": np.int64, "n_leaves": np.int64,
    "saved_tokens": np.int64, "size": np.int64, "whole": bool, "parent_whole": bool,
}
PART_SCHEMA = ", ".join(f"{n} {'boolean' if t is bool else 'bigint'}" for n, t in PART_FIELDS.items()) + (
    ", ends binary, first_end bigint")
NONE_ENDED = hashlib.sha256(b"").digest()


def prefix_keys(hashes: np.ndarray, offsets: np.ndarray, base: int) -> np.ndarray:
    """Key of every prefix of every conversation, the empty one first (turns + 1 keys for each)."""
    length = np.diff(offsets)
    place = np.arange(len(hashes)) - np.repeat(offsets[:-1], length)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(base, int(length.max(initial=0)) + 1)[place], out=sums[1:])
    row = np.repeat(np.arange(len(length)), length + 1)
    at = np.arange(len(row)) - row
    return mix(sums[at] - sums[offsets[row]] + (at - offsets[row]).astype(np.uint64))


def peel(ids: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray, size: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All nodes of a block of conversations, given in order of their turns and then ids.

    Nodes are ``whole`` if no other block can hold conversations that start with them. For
    others, n_children, n_leaves and saved_tokens count only what lies beneath whole
    children, and ``ends`` lists the ids that end there instead of their digest.
    """
    keys = [prefix_keys(h, offsets, b).view(np.int64) for h, b in ((low, STEP), (high, STEP + 2))]
    length, last_row = np.diff(offsets), len(ids) - 1
    by_length = np.argsort(length, kind="stable")
    cut = np.searchsorted(length[by_length], np.arange(length.max(initial=0) + 2))
    names = ("head", "tail", "conv_id", "n_convs", "n_leaves", "saved_tokens", "whole", "child")
    left = {n: np.zeros(0, np.int64) for n in names}
    below: dict | None = None
    for depth in range(int(length.max(initial=0)), -1, -1):
        ended = by_length[cut[depth]:cut[depth + 1]]
        zero, one = np.zeros(len(ended), np.int64), np.ones(len(ended), np.int64)
        fresh = dict(zip(names, (ended, ended, ids[ended], one, zero, zero, zero, zero), strict=True))
        order = np.argsort(np.concatenate([left["head"], ended]), kind="stable")
        at = {n: np.concatenate([left[n], fresh[n]])[order] for n in names}
        place = offsets[at["head"]] + at["head"] + depth
        own = [k[place] for k in keys]
        new = np.ones(len(place), bool)
        new[1:] = (own[0][1:] != own[0][:-1]) | (own[1][1:] != own[1][:-1])
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1

        def total(values: np.ndarray, first: np.ndarray = first) -> np.ndarray:
            return np.add.reduceat(values, first)

        node = {"low": own[0][first], "high": own[1][first], "conv_id": np.minimum.reduceat(at["conv_id"], first),
                "n_convs": total(at["n_convs"]), "depth": np.full(len(first), depth),
                "size": size[offsets[at["head"][first]] + depth - 1] if depth else np.zeros(len(first), np.int64)}
        head, tail = at["head"][first], np.maximum.reduceat(at["tail"], first)
        whole = (head > 0) & (tail < last_row)
        settled = at["child"] & at["whole"]
        node["n_children"] = total(settled)
        node["n_leaves"] = total(at["n_leaves"] * settled) + (whole & (node["n_children"] == 0))
        node["saved_tokens"] = total(at["saved_tokens"] * settled) + whole * (node["n_convs"] - 1) * node["size"]
        node["whole"] = whole
        stops = np.flatnonzero(at["child"] == 0)
        node |= ends(at["conv_id"][stops], group[stops], whole)
        if below is not None:
            # Nodes of the last depth now learn about their parents.
            up = group[at["child"] == 1]
            yield record(below | {"parent_low": node["low"][up], "parent_high": node["high"][up],
                                  "parent_conv_id": node["conv_id"][up], "parent_whole": whole[up]})
        below = node
        left = {"head": head, "tail": tail, "child": np.ones(len(head), np.int64),
                **{n: node[n].astype(np.int64) for n in ("conv_id", "n_convs", "n_leaves", "saved_tokens", "whole")}}
    nothing = np.zeros(len(below["low"]), np.int64)
    yield record(below | {"parent_low": nothing, "parent_high": nothing, "parent_conv_id": nothing,
                          "parent_whole": nothing.astype(bool)})


def ends(ids: np.ndarray, group: np.ndarray, whole: np.ndarray) -> dict[str, list]:
    """Per node the digest of the ids that end there, or for nodes that aren't whole the ids and the first of them."""
    digest: list[bytes | None] = [NONE_ENDED if w else None for w in whole]
    first: list[int | None] = [None] * len(whole)
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        at = int(group[a])
        text = ",".join(map(str, ids[a:b].tolist())).encode()
        digest[at] = hashlib.sha256(text).digest() if whole[at] else text
        first[at] = int(ids[a])
    return {"ends": digest, "first_end": first}


def record(node: dict) -> pa.RecordBatch:
    columns = [pa.array(np.asarray(node[n], t)) for n, t in PART_FIELDS.items()]
    return pa.RecordBatch.from_arrays([*columns, pa.array(node["ends"], pa.binary()), pa.array(node["first_end"], pa.int64())],
                                      [*PART_FIELDS, "ends", "first_end"])


def peel_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0

    def release() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        path = table["path"].chunk(0)
        offsets = path.offsets.to_numpy().astype(np.int64)
        low, high, size = (f.to_numpy(zero_copy_only=False) for f in path.values.flatten())
        yield from peel(table["conv_id"].to_numpy(), offsets, low.view(np.uint64), high.view(np.uint64), size)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch["path"].flatten()) + batch.num_rows
        if turns >= BLOCK_TURNS:
            yield from release()
            held, turns = [], 0
    if held:
        yield from release()


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's ids, from pieces that come in order; no node's ids are held together."""
    key, running = None, hashlib.sha256()

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]]), pa.array([key[1]]), pa.array([running.digest()])], ["low", "high", "digest"])

    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("low", "high", "ends")), strict=True):
            if row[:2] == key:
                running.update(b",")
            else:
                if key is not None:
                    yield result()
                key, running = row[:2], hashlib.sha256()
            running.update(row[2])
    if key is not None:
        yield result()


def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Peel the merged nodes that several blocks share: add what each of them holds to its parent, deepest first."""
    nodes = pd.concat(list(batches), ignore_index=True)
    if nodes.empty:
        return
    parent = pd.MultiIndex.from_frame(nodes[["low", "high"]]).get_indexer(
        pd.MultiIndex.from_frame(nodes[["parent_low", "parent_high"]]))
    depth, n_convs, size = (nodes[c].to_numpy() for c in ("depth", "n_convs", "size"))
    children, leaves, saved = (nodes[c].to_numpy().copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    order = np.argsort(-depth, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        leaves[own] += children[own] == 0
        saved[own] += (n_convs[own] - 1) * size[own]
        if depth[own[0]]:
            np.add.at(children, parent[own], 1)
            np.add.at(leaves, parent[own], leaves[own])
            np.add.at(saved, parent[own], saved[own])
    above = nodes["conv_id"].to_numpy()[parent]
    yield nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved,
                       parent_conv_id=pd.array(np.where(depth > 0, above, 0), "Int64"))[
        ["low", "high", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]]


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the empty one on.

    turns   conv_id, turn, role, text: a conversation's turns in order of ``turn``, null first;
            turns of equal number stand in a fixed order. A null role or text counts as empty.
    ids     optional conv_ids that count as conversations even without turns
    Returns conv_id (the smallest of the conversations that start so), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (nodes without children at or beneath it),
    saved_tokens (bytes of the last texts at or beneath it that need no second reading if
    shared prefixes are read once) and ends_sha256 (of the ids whose conversation ends there,
    ascending, joined by commas). Other columns are ignored. No conversations give no rows. A
    conversation's hashed turns, 24 bytes each, must fit into a task; its texts needn't.
    """
    checkpoint_root(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", F.struct(
        "turn", F.xxhash64(role, text).alias("low"), F.xxhash64(text, F.lit(1), role).alias("high"),
        F.octet_length(text).cast("bigint").alias("size")).alias("turn"))
    if ids is not None:
        hashed = hashed.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    paths = hashed.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["low"], t["high"], t["size"])).alias("path"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = ordered.mapInArrow(peel_blocks, PART_SCHEMA).checkpoint()

    shared = parts.where("NOT whole")
    merged = shared.groupBy("low", "high").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        *[F.first(c).alias(c) for c in ("parent_low", "parent_high", "depth", "size")])
    figures = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    # Two paths for each block of half a million turns: few rows, even for a large table.
    top = merged.repartition(1).mapInPandas(finish, "low bigint, high bigint, " + ", ".join(f"{c} bigint" for c in figures))
    top = top.checkpoint()
    digests = (shared.where("ends IS NOT NULL").select("low", "high", "first_end", "ends").repartition("low", "high")
               .sortWithinPartitions("low", "high", "first_end").mapInArrow(digest_ends, "low bigint, high bigint, digest binary"))
    top_nodes = top.join(digests, ["low", "high"], "left").select(
        *[F.when(F.col("depth") > 0, F.col(c)).alias(c) if c == "parent_conv_id" else c for c in figures],
        F.coalesce("digest", F.lit(NONE_ENDED)).alias("ends"))

    inner = parts.where("whole")
    beneath = inner.where("NOT parent_whole").drop("parent_conv_id").join(
        top.select(F.col("low").alias("parent_low"), F.col("high").alias("parent_high"),
                   F.col("conv_id").alias("parent_conv_id")), ["parent_low", "parent_high"])
    nodes = (inner.where("parent_whole").select(*figures, "ends").unionByName(beneath.select(*figures, "ends"))
             .unionByName(top_nodes))
    return nodes.select(*figures, F.lower(F.hex("ends")).alias("ends_sha256"))
