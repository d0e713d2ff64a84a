"""Repeated passages: seed and extend over winnowed anchors.

A window is ``WINDOW`` consecutive words of one text. Each window is anchored at
the 8-word run in it with the smallest hash, so equal windows have equal anchors
wherever they stand, and a run of neighbouring windows shares one anchor.

1. Anchors are the seeds. Each is extended both ways over all windows that it
   anchors, and the extended passage is matched as a whole: if the same one starts
   earlier, all its windows are repeats.
2. Where equal seeds extend to different passages, their single windows are matched.
3. Neighbouring repeated windows add up to maximal repeats, which are removed.

Before anything is shuffled, each task settles what its own rows already decide.
So a passage that a third of all texts share costs one row per task, not per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.llm import words as w
from fuelcast.llm.tables import read_table
from fuelcast.session import checkpoint_root

WINDOW = 20
SEED = 8
SETTLE_ROWS = 2_000_000

# What is known of a passage: nothing yet, it starts earlier elsewhere, or its windows must be matched singly.
OPEN, REPEATED, SPLIT = 0, 1, 2
NAMES = ("seed", "passage", "doc_order", "row_id", "at", "windows", "state")
TYPES = (np.int64, np.int64, np.int64, np.int64, np.int32, np.int32, np.int8)
SCHEMA = "seed bigint, passage bigint, doc_order bigint, row_id bigint, at int, windows int, state tinyint"


def word_hashes(block: w.Block) -> tuple[np.ndarray, np.ndarray]:
    found = w.split_words(block)
    return w.hash_spans(block.data, found.start, found.end), found.row


def ranges_hash(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the word hashes in each range."""
    base = int(w.STEP)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * w.powers(base, len(hashes)))])
    back = w.powers(pow(base, -1, 2**64), len(hashes) + 1)
    return w.mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def anchored(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors' hashes, with the first window of each and the number of windows."""
    grams, _ = w.sequences(hashes, np.zeros(len(hashes), np.int8), SEED)
    count = len(hashes) - WINDOW + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    best, place = grams[:count].copy(), np.zeros(count, np.int64)
    for k in range(1, WINDOW - SEED + 1):
        lower = grams[k:k + count] < best
        best[lower] = grams[k:k + count][lower]
        place[lower] = k
    whole = np.flatnonzero(row[:count] == row[WINDOW - 1:])
    anchor = whole + place[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[whole[1:]] != row[whole[:-1]])
    first = np.flatnonzero(new)
    return best[whole[first]], whole[first], np.diff(np.append(first, len(whole)))


def settle(rows: list[np.ndarray], split_seeds: bool) -> Iterator[pa.RecordBatch]:
    """Decide what the given rows decide among themselves.

    Of equal passages all but the earliest are repeats. With ``split_seeds``, the
    passages of a seed that has several are split, and one open row without windows
    stays to tell the seed's passages elsewhere.
    """
    seed, passage, doc, row, at, windows = rows
    order = np.lexsort((at, doc, passage, seed))
    seed, passage, doc, row, at, windows = (x[order] for x in (seed, passage, doc, row, at, windows))
    new = np.ones(len(seed), bool)
    new[1:] = (seed[1:] != seed[:-1]) | (passage[1:] != passage[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    state = np.where((doc != doc[head]) | (at != at[head]), REPEATED, OPEN)
    # Rows that repeat an id may share the earliest place: each of them stays open.
    extra = []
    if split_seeds and len(seed):
        group = np.cumsum(np.concatenate([[True], seed[1:] != seed[:-1]])) - 1
        several = np.bincount(group, weights=new) > 1
        state[(state == OPEN) & several[group]] = SPLIT
        told = np.flatnonzero(new & several[group])
        ends = told[np.concatenate([np.diff(group[told]) > 0, [True]])] if len(told) else told
        extra = [seed[ends], passage[ends], np.full(len(ends), np.iinfo(np.int64).max), row[ends], at[ends],
                 np.zeros(len(ends), np.int32), np.full(len(ends), SPLIT)]
    # Settled rows go to a place of their own, so that hot seeds don't gather them.
    seed = np.where((state != OPEN), row, seed)
    columns = [seed, passage, doc, row, at, windows, state]
    if extra:
        columns = [np.concatenate([a, b]) for a, b in zip(columns, extra, strict=True)]
    for low in range(0, len(columns[0]), 50_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[low:low + 50_000].astype(t)) for c, t in zip(columns, TYPES, strict=True)], list(NAMES))


def passages(single_windows: bool):
    """A task's anchored passages, or with ``single_windows`` the windows of the given ones, settled among themselves."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            doc, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_order", "row_id"))
            wanted = batch["places"].to_pylist() if single_windows else None
            done = 0
            for block in w.blocks(batch["text"]):
                hashes, row = word_hashes(block)
                if wanted is None:
                    seeds, first, count = anchored(hashes, row)
                    passage = ranges_hash(hashes, first, first + count + WINDOW - 1)
                else:
                    begin = np.searchsorted(row, np.arange(block.rows))
                    first = np.unique(np.array([begin[i] + p["at"] + k for i in range(block.rows)
                                                for p in wanted[done + i] for k in range(p["windows"])], np.int64))
                    count = np.ones(len(first), np.int32)
                    seeds = ranges_hash(hashes, first, first + WINDOW)
                    passage = ranges_hash(w.mix(hashes), first, first + WINDOW)
                own = row[first]
                at = first - np.searchsorted(row, own)
                held.append([seeds.view(np.int64), passage.view(np.int64), doc[done + own], ids[done + own], at, count])
                done += block.rows
                if sum(len(h[0]) for h in held) >= SETTLE_ROWS:
                    yield from settle([np.concatenate(c) for c in zip(*held, strict=True)], not single_windows)
                    held = []
        if held:
            yield from settle([np.concatenate(c) for c in zip(*held, strict=True)], not single_windows)

    return find


def matched(found: DataFrame) -> DataFrame:
    """Settle the open rows of all tasks; repeated and split passages remain."""
    earliest = F.min(F.struct("doc_order", "at")).over(Window.partitionBy("seed", "passage"))
    seeds = Window.partitionBy("seed")
    several = (F.min("passage").over(seeds) != F.max("passage").over(seeds)) | (
        F.max(F.when(F.col("windows") == 0, 1).otherwise(0)).over(seeds) == 1)
    is_open = F.col("state") == OPEN
    state = (F.when(~is_open, F.col("state"))
             .when(F.struct("doc_order", "at") > F.col("earliest"), REPEATED)
             .when(F.col("several"), SPLIT).otherwise(OPEN))
    return (found.repartition("seed").withColumn("earliest", earliest).withColumn("several", several)
            .select("row_id", "at", "windows", state.alias("state"))
            .where((F.col("state") != OPEN) & (F.col("windows") > 0)))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(row_id, at, windows): runs of 20-word windows of ``docs`` (doc_id, text, row_id) that start earlier too.

    Earlier means in a row of smaller doc_id (null last), or before in the same text.
    """
    order = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_order")
    found = matched(docs.select("row_id", order, "text").mapInArrow(passages(False), SCHEMA)).checkpoint()
    split = found.where(F.col("state") == SPLIT).groupBy("row_id").agg(F.collect_list(F.struct("at", "windows")).alias("places"))
    # The texts are dealt out by row_id as in ``without_repeats``, so that Spark shuffles them once for both.
    singles = matched(docs.join(split, "row_id").select("row_id", order, "text", "places").mapInArrow(passages(True), SCHEMA))
    return found.where(F.col("state") == REPEATED).union(singles.where(F.col("state") == REPEATED)).drop("state")


def cut_block(block: w.Block, places: list) -> dict:
    found = w.split_words(block)
    begin = np.searchsorted(found.row, np.arange(block.rows + 1))
    edges = np.zeros(len(found.row) + 1, np.int64)
    for row, own in enumerate(places):
        for p in own or ():
            edges[begin[row] + p["at"]] += 1
            edges[begin[row] + p["at"] + p["windows"] + WINDOW - 1] -= 1
    removed = np.cumsum(edges)[:-1] > 0
    kept = []
    for row in range(block.rows):
        own = slice(begin[row], begin[row + 1])
        stay = ~removed[own]
        text = block.data
        kept.append(b" ".join(text[a:b].tobytes() for a, b in zip(found.start[own][stay], found.end[own][stay], strict=True)))
    return {"n_words": np.diff(begin), "n_removed": w.per_row(found.row[removed], block.rows), "kept": kept}


def cut_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done, places = 0, batch["places"].to_pylist()
        for block in w.blocks(batch["text"]):
            cut = cut_block(block, places[done:done + block.rows])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(done, block.rows), pa.array(cut["n_words"], pa.int64()),
                 pa.array(cut["n_removed"], pa.int64()), pa.array(cut["kept"], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])
            done += block.rows


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text the words of 20-word windows that start earlier as well.

    One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and
    kept_text, the other words joined by one space. A null text has no words. Null ids
    come after all others. Rows that repeat an id count as one document: of equal
    windows at one place in them, each stays.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    places = (repeated_windows(rows).groupBy("row_id")
              .agg(F.collect_set(F.struct("at", "windows")).alias("places")))
    return rows.join(places, "row_id", "left").select("doc_id", "text", "places").mapInArrow(
        cut_repeats, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that repeated passages take from each of the ``documents``, and a digest of what is left."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
