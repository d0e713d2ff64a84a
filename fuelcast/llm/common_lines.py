"""Drop lines that many documents hold, found through a perfect-hash index instead of a join.

1. Each task hashes its texts' lines and counts, per hash, the documents that hold it;
   Spark adds the counts up. Only hashes are shuffled.
2. The distinct hashes that enough documents hold are dealt to shards. Each shard becomes a
   minimal perfect hash that leads to one fingerprint and one count per line. Rarer lines
   can't be dropped and need no place in the index.
3. Every task holds the arrays and looks its own lines up, so texts are never shuffled.
   An index over ``INDEX_LINES`` lines is used in parts of that size, one after the other:
   each part removes its own lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import perfect_hash as ph
from fuelcast.llm import words as w
from fuelcast.llm.tables import read_table
from fuelcast.session import checkpoint_root

SHARD_LINES = 100_000
INDEX_LINES = 2_000_000  # about 17 bytes each, in the driver and in every Python worker


class Lines(NamedTuple):
    """Byte spans of all lines of a block, the row that each belongs to, and two hashes of its key.

    ``keyed`` is false where the key has fewer code points than asked for.
    """

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keyed: np.ndarray


def split_lines(block: w.Block, min_chars: int) -> Lines:
    """Lines end at a line feed. A line's key is the line in lower case (A-Z) without white space around it."""
    data, offsets = block.data, block.offsets
    feeds = np.flatnonzero(data == 10)
    per_row = np.diff(np.searchsorted(feeds, offsets)) + 1
    last = np.cumsum(per_row) - 1
    start, end = np.empty(per_row.sum(), np.int64), np.empty(per_row.sum(), np.int64)
    opens, closes = np.zeros(len(start), bool), np.zeros(len(start), bool)
    opens[last - per_row + 1] = closes[last] = True
    start[opens], start[~opens] = offsets[:-1], feeds + 1
    end[closes], end[~closes] = offsets[1:], feeds
    solid = np.flatnonzero(~w.white_space()[data])
    first, stop = np.searchsorted(solid, start), np.searchsorted(solid, end)
    low, high = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
    keyed = stop > first
    a, b = solid[first[keyed]], solid[stop[keyed] - 1] + 1
    lower = w.lower_ascii(data)
    low[keyed] = w.hash_spans(lower, a, b)
    high[keyed] = w.hash_spans(np.random.default_rng(7).permutation(256).astype(np.uint8)[lower], a, b)
    points = w.code_points(data)
    keyed[keyed] = points[b] - points[a] >= min_chars
    return Lines(start, end, np.repeat(np.arange(block.rows), per_row), low, high, keyed)


def held_lines(min_chars: int):
    """(low, high, documents) of the distinct line keys of each batch of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.uint64)]
            for block in w.blocks(batch["text"]):
                lines = split_lines(block, min_chars)
                row, low, high = (x[lines.keyed] for x in (lines.row, lines.low, lines.high))
                order = np.lexsort((high, low, row))
                row, low, high = row[order], low[order], high[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
                found.append(np.stack([low[new], high[new]]))
            low, high = np.concatenate(found, axis=1)
            order = np.lexsort((high, low))
            low, high = low[order], high[order]
            new = np.ones(len(low), bool)
            new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            documents = np.diff(np.append(np.flatnonzero(new), len(low)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(low[new].view(np.int64)), pa.array(high[new].view(np.int64)), pa.array(documents)],
                ["low", "high", "documents"])

    return count


def common_lines(docs: DataFrame, min_docs: int, min_chars: int = 1) -> DataFrame:
    """(low, high, documents): hashes of the lines that at least ``min_docs`` documents hold."""
    counted = docs.select("text").mapInArrow(held_lines(min_chars), "low bigint, high bigint, documents bigint")
    return counted.groupBy("low", "high").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_docs)


def shard_rows(lines: pd.DataFrame) -> pd.DataFrame:
    low, high = (lines[c].to_numpy(np.int64).view(np.uint64) for c in ("low", "high"))
    made = ph.make_shard(low, high, lines["documents"].to_numpy(np.int64))
    return pd.DataFrame({"shard": [int(lines["shard"].iloc[0])], **{f: [getattr(made, f).tobytes()] for f in made._fields}})


def line_index(lines: DataFrame, shards: int, part: int, parts: int) -> ph.Index:
    """The index of those shards whose number leaves ``part`` when divided by ``parts``, built by one task a shard."""
    number = F.pmod("low", F.lit(shards)).cast("int")
    rows = (lines.withColumn("shard", number).where(F.col("shard") % parts == part).groupBy("shard")
            .applyInPandas(shard_rows, "shard int, sizes binary, bits binary, fingerprints binary, counts binary").collect())
    types = ph.Shard(np.int64, np.uint8, np.uint64, np.int64)
    return ph.Index([(r["shard"], ph.Shard(*(np.frombuffer(r[f], t) for f, t in zip(types._fields, types, strict=True))))
                     for r in rows], shards)


def strip_lines(index: ph.Index, min_chars: int):
    """A column function: the text without the indexed lines, the number of its lines and of those dropped."""
    kept_type = pa.struct([("kept", pa.string()), ("lines", pa.int64()), ("dropped", pa.int64())])

    def strip(block: w.Block) -> pa.StructArray:
        lines = split_lines(block, min_chars)
        drop = np.zeros(len(lines.start), bool)
        drop[lines.keyed] = index.count(lines.low[lines.keyed], lines.high[lines.keyed]) > 0
        data, offsets = block.data, block.offsets
        if drop.any():
            # A kept line brings the line feed before it along, unless it is the first one kept.
            row = lines.row[~drop]
            later = np.zeros(len(row), np.int64)
            later[1:] = row[1:] == row[:-1]
            size = len(data) + 1
            edges = (np.bincount(lines.start[~drop] - later, minlength=size)
                     - np.bincount(lines.end[~drop], minlength=size))
            keep = np.cumsum(edges)[:-1] > 0
            data = data[keep]
            offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        kept = pa.StringArray.from_buffers(
            block.rows, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
        counts = (pa.array(w.per_row(r, block.rows)) for r in (lines.row, lines.row[drop]))
        return pa.StructArray.from_arrays([kept, *counts], fields=list(kept_type))

    def evaluate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [strip(block) for block in w.blocks(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kept_type)

    return F.arrow_udf(evaluate, "kept string, lines bigint, dropped bigint")


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of its rows hold.

    Lines are compared without white space around them and without regard to the case of
    A-Z; lines of fewer than ``min_chars`` code points always stay. A line that a text
    repeats counts once, and each row counts, also one that repeats another. The lines left
    are joined by line feeds. A null or empty text is one empty line, so its result is
    empty. n_lines (before dropping) and n_dropped are added, in place of columns of these
    names. An empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    lines = common_lines(docs, min_docs, min_chars).checkpoint()
    held = lines.count()
    shards, parts = -(-held // SHARD_LINES) or 1, -(-held // INDEX_LINES) or 1
    plain = [c for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    out = docs
    for part in range(parts):
        found = strip_lines(line_index(lines, shards, part, parts), min_chars)("text").alias("_found")
        before = [F.col(c) for c in ("n_lines", "n_dropped")] if part else [F.col("_found.lines"), F.lit(0)]
        out = out.select(*plain, *(["n_lines", "n_dropped"] if part else []), found).select(
            *plain, F.col("_found.kept").alias("text"), before[0].alias("n_lines"),
            (before[1] + F.col("_found.dropped")).alias("n_dropped"))
        if part + 1 < parts:
            out = out.checkpoint()
    return out.select(*[c for c in docs.columns if c in plain or c.lower() == "text"], "n_lines", "n_dropped")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because ten documents or more hold them, and a digest of the rest."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
