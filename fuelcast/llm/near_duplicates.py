"""Near-duplicate groups: SuperMinHash, banding, verification on full sets, union-find.

1. Every text becomes a set of word shingles with a SuperMinHash signature. Texts
   with equal sets form one class, which counts once from there on.
2. Classes that share a band of their signature may be similar. Instead of all
   pairs of such a group, each member is compared with the group's hub: the class
   that shares most bands with others, which in a family of copies is the text
   nearest to the original. Groups that share two bands have hubs of their own,
   which link members whose nearest relative is not the first hub.
3. A pair is linked only if the full shingle sets are similar enough.
4. Linked classes are joined by union-find.
5. Classes that still share a band with another component may be similar to a member
   that was no hub, as pages of one template are. They are joined on their rarest
   shingles: two sets can only be similar enough if the first shingle they share, rarest
   first, comes early in both. Pairs that pass this bound are compared in full, a few hubs
   of each shingle first, then ever more, without pairs that have been linked meanwhile.

So two similar texts that share a band always end in one group. A link is missed only if
no band is shared (4 in 10 million at a similarity of 0.85, 5 in 100,000 at 0.8).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import words as w
from fuelcast.llm.components import components
from fuelcast.llm.superminhash import bands, shingles, signatures
from fuelcast.llm.tables import read_table, spare_name
from fuelcast.session import checkpoint_root

BAND_WIDTH = 5
HUB_SHARE = 2000  # members of one hub that a task compares
COUNTERS = 1 << 18  # shingles are counted by hash in so many counters, to order them by rarity
FIRST_HUBS = 16  # hubs of a shared rare shingle in the first pass; each pass has so many times more
BROADCAST_CLASSES = 200_000


def sketch_block(block: w.Block, length: int) -> dict:
    """Per text: the set's size, a 128-bit id of the set (null if empty) and its bands."""
    sets = shingles(block, length)
    size = np.bincount(sets.row, minlength=block.rows)
    ends = np.cumsum(size)
    halves = np.zeros((block.rows, 2), np.uint64)
    for k, salt in enumerate((w.BASE, w.STEP)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(sets.hashes ^ np.uint64(salt)))])
        halves[:, k] = w.mix(sums[ends] - sums[ends - size] + size.astype(np.uint64))
    keys = bands(signatures(sets, block.rows), BAND_WIDTH)
    return {
        "n_shingles": size,
        "set_id": [h.tobytes() if n else None for h, n in zip(halves, size, strict=True)],
        "bands": pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel().view(np.int64)),
    }


def sketch(text: str, length: int) -> Column:
    function = w.text_function(
        "struct<n_shingles:bigint,set_id:binary,bands:array<bigint>>",
        pa.schema([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64()))]),
        lambda: lambda block: sketch_block(block, length))
    return function(text)


def hub_pairs(classes: DataFrame) -> DataFrame:
    """(set_id, hub) pairs to compare: each class with the hubs of the groups it is in."""
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    weights = banded.join(shared, "band").groupBy("set_id").agg(F.sum("members").alias("weight"))
    # The signature's bands in a ring: one group per band, and per band with its next and next but one.
    def ring(shift: int) -> Column:
        return F.transform("bands", lambda x, i: F.xxhash64(
            F.lit(shift), x, F.get("bands", (i + shift) % F.size("bands"))))

    grouped = (classes.join(weights, "set_id")
               .select("set_id", "n_shingles", "weight", F.explode(F.concat(ring(0), ring(1), ring(2))).alias("band")))
    hubs = (grouped.groupBy("band").agg(
        F.count("*").alias("members"),
        F.min(F.struct(-F.col("weight"), F.col("set_id").alias("hub"), F.col("n_shingles").alias("hub_size"))).alias("first"))
        .where("members > 1").select("band", "first.hub", "first.hub_size"))
    return (grouped.join(hubs, "band").where("set_id != hub")
            .select("set_id", "n_shingles", "hub", "hub_size").distinct())


def compare_with_hubs(length: int, percent: int):
    """Keep the rows whose set is similar to that of the hub row before them.

    Rows come sorted: a hub's own text, then the texts to compare with it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, hub = None, np.zeros(0, np.uint64)
        for batch in batches:
            keys = list(zip(batch["hub"].to_pylist(), batch["part"].to_pylist(), strict=True))
            members = batch["set_id"].to_pylist()
            at, linked = 0, []
            for block in w.blocks(batch["text"]):
                sets = shingles(block, length)
                cuts = np.searchsorted(sets.row, np.arange(block.rows + 1))
                for i in range(block.rows):
                    own = sets.hashes[cuts[i]:cuts[i + 1]]
                    if keys[at + i] != group:
                        group, hub = keys[at + i], own
                        continue
                    common = len(np.intersect1d(own, hub, assume_unique=True))
                    if 100 * common >= percent * (len(own) + len(hub) - common):
                        linked.append((members[at + i], group[0]))
                at += block.rows
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in linked], pa.binary()) for k in (0, 1)], ["a", "b"])

    return compare


def similar_pairs(pairs: DataFrame, texts: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (set_id, hub) whose full sets are similar enough, as links (a, b)."""
    parts = F.ceil(F.col("members") / HUB_SHARE).cast("int")
    hubs = pairs.groupBy("hub").agg(F.count("*").alias("members")).select("hub", parts.alias("parts"))
    tasks = pairs.join(hubs, "hub").select(
        "set_id", "hub", F.pmod(F.xxhash64("set_id"), "parts").cast("int").alias("part"), F.lit(1).alias("place"))
    tasks = tasks.union(hubs.select(
        F.col("hub").alias("set_id"), "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), F.lit(0)))
    found = texts.join(
        tasks.join(classes.select("set_id", "row_id"), "set_id"), "row_id").dropDuplicates(["row_id", "set_id", "hub", "part"])
    return (found.repartition("hub", "part").sortWithinPartitions("hub", "part", "place")
            .select("hub", "part", "set_id", "text")
            .mapInArrow(compare_with_hubs(length, percent), "a binary, b binary"))


def with_roots(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """``classes`` with the root of each one's component, which is itself if it has no link."""
    return (classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))


def count_shingles(length: int):
    """Count the shingles of all texts in ``COUNTERS`` counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for block in w.blocks(batch["text"]):
                total += np.bincount((shingles(block, length).hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    return count


def rare_shingles(length: int, percent: int, counts: np.ndarray):
    """The rarest shingles of each set, with their places in its order from rare to common.

    A similar set shares ``percent`` of this one at least, so the first shared shingle is among them.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in w.blocks(batch["text"]):
                sets = shingles(block, length)
                order = np.lexsort((sets.hashes, counts[(sets.hashes % np.uint64(COUNTERS)).astype(np.int64)], sets.row))
                size = np.bincount(sets.row, minlength=block.rows)
                place = np.arange(len(order)) - (np.cumsum(size) - size)[sets.row]
                early = 100 * (size[sets.row] - place) >= percent * size[sets.row]
                yield pa.RecordBatch.from_arrays(
                    [batch["set_id"].take(pa.array(at + sets.row[early])), pa.array(size[sets.row[early]]),
                     pa.array(place[early]), pa.array(sets.hashes[order][early].view(np.int64))],
                    ["set_id", "size", "place", "shingle"])
                at += block.rows

    return rarest


def join_components(roots: DataFrame, rows: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """``roots`` after linking all similar classes that share a band but are in different components."""
    banded = with_roots(classes.select("set_id", "row_id", "bands"), roots).select("set_id", "row_id", "root", F.explode("bands").alias("band"))
    mixed = banded.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = banded.join(mixed, "band").select("set_id", "row_id").distinct().checkpoint()
    count = apart.count()
    if not count:
        return roots
    side = F.broadcast(apart) if count <= BROADCAST_CLASSES else apart
    texts = rows.join(side, "row_id").select("set_id", "row_id", "text").dropDuplicates(["set_id"]).checkpoint()
    counts = np.zeros(COUNTERS, np.int64)
    counted = texts.select("text").mapInArrow(count_shingles(length), "counter bigint, n bigint").groupBy("counter").agg(
        F.sum("n").alias("n")).toArrow()
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    rare = texts.select("set_id", "text").mapInArrow(
        rare_shingles(length, percent, counts), "set_id binary, size bigint, place bigint, shingle bigint")
    # Only shingles of two sets or more can link anything.
    members = rare.groupBy("shingle").agg(F.count("*").alias("members"), F.min("size").alias("least")).where("members > 1")
    # The first shared shingle bounds what two sets share: no more than what follows it in either.
    def enough(common: Column, sizes: Column) -> Column:
        return common * (100 + percent) >= percent * sizes

    draw = F.pmod(F.xxhash64("set_id"), F.lit(1 << 30))
    rare = (rare.join(members, "shingle").where(enough(F.col("size") - F.col("place"), F.col("size") + F.col("least")))
            .select("shingle", "set_id", "size", (F.col("size") - F.col("place")).alias("rest"), "members",
                    draw.alias("draw"), F.floor(draw * F.col("members") / (1 << 30)).alias("turn")).checkpoint())
    done, limit = 0, FIRST_HUBS
    while True:
        now = with_roots(rare.where(F.col("members") > done), roots)
        mixed = now.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        now = now.where(F.col("turn") >= done).join(mixed.select("shingle"), "shingle").checkpoint()
        if now.isEmpty():
            return roots
        a, b = now.where(F.col("turn") < limit).alias("a"), now.alias("b")
        pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root"))
                       & (F.struct("a.draw", "a.set_id") < F.struct("b.draw", "b.set_id"))
                       & enough(F.least("a.rest", "b.rest"), F.col("a.size") + F.col("b.size")))
        pairs = pairs.select(F.col("b.set_id").alias("set_id"), F.col("a.set_id").alias("hub")).distinct().checkpoint()
        links = similar_pairs(pairs, texts.select("row_id", "text"), classes, length, percent).checkpoint()
        if not links.isEmpty():
            roots = components(links.union(roots.select("node", "root")))
        done, limit = limit, limit * FIRST_HUBS


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group rows of ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of ``percent``.

    One row per row of ``docs``: doc_id, row_id (hash of id and text), n_shingles,
    component_id (smallest doc_id of the group) and kept (doc_id = component_id).
    Texts that are null or without words are linked with nothing and kept. Null
    ids never name a group that has another id; a group of null ids only has a null
    component_id, and its rows are kept where their row_id is the group's smallest.
    Rows that repeat one id count as documents of their own.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    sketches = rows.select("doc_id", "row_id", sketch("text", length).alias("s")).select("doc_id", "row_id", "s.*").checkpoint()
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("least_id"), F.min("row_id").alias("row_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")).checkpoint()

    pairs = hub_pairs(classes).where(100 * F.least("n_shingles", "hub_size") >= percent * F.greatest("n_shingles", "hub_size"))
    pairs = pairs.select("set_id", "hub").checkpoint()
    roots = components(similar_pairs(pairs, rows.select("row_id", "text"), classes, length, percent))
    roots = join_components(roots, rows, classes, length, percent)

    named = with_roots(classes.select("set_id", "least_id", "row_id"), roots)
    groups = named.groupBy("root").agg(F.min("least_id").alias("component_id"), F.min("row_id").alias("least_row"))
    named = named.select("set_id", "root").join(groups, "root").drop("root")
    out = sketches.drop("bands").join(named, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    kept = F.coalesce(F.col("doc_id") == component,
                      component.isNull() & (F.col("set_id").isNull() | (F.col("row_id") == F.col("least_row"))))
    return out.select("doc_id", "row_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85% of their three-word shingles; one row per document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), length=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group, with all its columns; identical rows count once."""
    found = near_duplicates(docs, length, percent).where("kept")
    key = spare_name(docs, "row_id")
    return (docs.withColumn(key, F.xxhash64("doc_id", "text"))
            .join(found.select(F.col("row_id").alias(key)).distinct(), key, "left_semi")
            .dropDuplicates([key, "doc_id"]).drop(key))
