"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents fall by a hash into blocks. The driver sees only the
words of each block (a few hundred blocks per source, and one more per 4096
documents), never a document:

1. A source's target is met by whole passes over its blocks plus a random choice
   of blocks that fills the rest.
2. The blocks drawn from all sources are divided among the output shards by
   halving: at each node of the tree, a multivariate hypergeometric draw decides
   how many blocks of each source go left. So every shard holds a fair sample of
   the mix while the totals stay exact.
3. Each shard takes the next blocks of each source's random order, so no two
   shards share a draw. Within a shard, documents are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import words as w
from fuelcast.llm.tables import read_table, spare_name
from fuelcast.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
LEAST_BLOCKS = 256
DOCS_PER_BLOCK = 4096
SHARD_WORDS = 4_000_000


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as none."""
    function = w.text_function(
        "struct<n:bigint>", pa.schema([("n", pa.int64())]),
        lambda: lambda block: {"n": w.per_row(w.split_words(block).row, block.rows)})
    return function(text)["n"]


def target_sizes(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share out the sum of ``sizes`` by weight, none above ``most`` times its own size."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        above = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        if not above:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in above:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in above)
        open_ -= above
    return targets


def draw_blocks(words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Indexes of the blocks to take, in random order pass by pass, whose words come near ``target``."""
    total = int(words.sum())
    if not total:
        return np.zeros(0, np.int64)
    passes = int(target // total)
    drawn = [rng.permutation(len(words)) for _ in range(passes)]
    left, some, skipped = target - passes * total, [], None
    for i in rng.permutation(len(words)):
        if words[i] <= left:
            some.append(i)
            left -= words[i]
        elif skipped is None or words[i] < words[skipped]:
            skipped = i
    if skipped is not None and words[skipped] < 2 * left:
        some.append(skipped)
    return np.concatenate([*drawn, np.array(some, np.int64)])


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source that each shard gets; columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)])


def plan_mix(sized: DataFrame, seed: int) -> DataFrame:
    """(mix_source, mix_block, source_size, target, shards) from rows with mix_source, mix_hash and size.

    Sources take the weights 5, 2, 1 in turn, ordered by code point, null last.
    """
    spark = sized.sparkSession
    counts = sized.groupBy("mix_source").agg(F.count("*").alias("docs"), F.sum("size").alias("words")).collect()
    counts.sort(key=lambda r: (r["mix_source"] is None, r["mix_source"] or ""))
    sizes = [r["words"] for r in counts]
    targets = target_sizes(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))])
    blocks = [LEAST_BLOCKS + r["docs"] // DOCS_PER_BLOCK for r in counts]
    order = spark.createDataFrame(
        [(r["mix_source"], i, b) for i, (r, b) in enumerate(zip(counts, blocks, strict=True))],
        "mix_source string, source_no int, blocks int")
    # One row per source.
    placed = sized.join(F.broadcast(order), sized["mix_source"].eqNullSafe(order["mix_source"]))
    table = (placed.groupBy("source_no", F.pmod("mix_hash", "blocks").cast("int").alias("block"))
             .agg(F.sum("size").alias("words")).toPandas())
    words = [np.zeros(b, np.int64) for b in blocks]
    for number, own in table.groupby("source_no"):
        words[number][own["block"]] = own["words"]

    rng = np.random.default_rng(seed)
    drawn = [draw_blocks(x, t, rng) for x, t in zip(words, targets, strict=True)]
    shards = max(1, round(sum(targets) / SHARD_WORDS))
    quotas = split_quotas(np.array([len(d) for d in drawn], np.int64), shards, rng) if drawn else np.zeros((1, 0), np.int64)
    rows = []
    for i, own in enumerate(drawn):
        homes = np.repeat(np.arange(shards), quotas[:, i])
        at: list[list[int]] = [[] for _ in range(blocks[i])]
        for block, shard in zip(own.tolist(), homes.tolist(), strict=True):
            at[block].append(shard)
        rows += [(counts[i]["mix_source"], b, blocks[i], sizes[i], targets[i], x) for b, x in enumerate(at)]
    return spark.createDataFrame(
        rows, "plan_source string, plan_block int, blocks int, source_size bigint, target double, shards array<int>")


def attach_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's source_size, target and shards (one entry per copy to take)."""
    sources = plan.select(F.col("plan_source").alias("own_source"), F.col("blocks").alias("own_blocks")).distinct()
    # A row per source, then a row per block: both hold next to nothing beside the documents.
    placed = sized.join(F.broadcast(sources), sized["mix_source"].eqNullSafe(F.col("own_source")))
    return placed.join(F.broadcast(plan), F.col("mix_source").eqNullSafe(F.col("plan_source"))
                       & (F.pmod("mix_hash", "own_blocks").cast("int") == F.col("plan_block")))


def mixed_documents(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes, repeats counted; one row per document.

    ``shards`` names the output shard of each copy, as the splitting tree dealt them.
    """
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", F.col("source").alias("mix_source"), F.xxhash64(F.lit(seed), "doc_id").alias("mix_hash"),
                        word_count("text").alias("size")).checkpoint()
    return attach_plan(sized, plan_mix(sized, seed)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mix(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mixed corpus: each drawn copy of a row of ``docs`` with its columns and its shard and place.

    A row drawn twice appears twice, in places of their own. Rows without words have
    no weight in a target but go with their block. The result is partitioned by shard
    and in random order within it. New columns take other names where theirs are taken.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(F.struct("*").alias("doc"), F.col("source").alias("mix_source"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("mix_hash"))
    sized = keyed.select("mix_source", "mix_hash", word_count(F.col("doc.text")).alias("size")).checkpoint()
    shard, place = spare_name(docs, "shard"), spare_name(docs, "place")
    copies = attach_plan(keyed, plan_mix(sized, seed)).select("doc", "mix_hash", F.posexplode("shards").alias("copy", "to"))
    return (copies.select("doc.*", F.col("to").alias(shard), F.xxhash64("mix_hash", "copy", "to").alias(place))
            .repartition(shard).sortWithinPartitions(shard, place))
