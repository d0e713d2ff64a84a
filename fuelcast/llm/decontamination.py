"""Benchmark decontamination by spaced-seed hashing, in DataFrame functions only.

A seed mask picks some of the words in a short window and skips the others, so a
changed word at a skipped place doesn't hide a match. Documents and benchmark
items are hashed under the same masks at every position and joined on the hash.
Around each hit, every window of 20 words that holds the seed is then compared word by
word: the best counts as an overlap if at least four fifths of its words agree.

Benchmarks are small beside a corpus. They are sent to the executors in parts of
at most ``PART_WORDS`` words; a larger benchmark takes more passes, never a larger
broadcast or a shuffle of the corpus.

Every hit carries the words around it. Long texts are therefore first cut into passages
that overlap by a window, so that a hit never carries its whole text.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.tables import read_table, spare_name

MASKS = ((0, 1, 2, 5, 7, 8), (0, 2, 3, 6, 8, 9))
SPAN = 10
WINDOW = 20
AGREE = 0.8
PART_WORDS = 250_000
PASSAGE = 200  # words from which a passage's own hits start
LEAD = WINDOW - SPAN  # words before a seed that a window around it may hold
SHORTEST = 5  # words from which an item counts wherever it stands; shorter ones are found everywhere by chance


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; an empty word may follow the last one."""
    return F.split(F.regexp_replace(F.lower(text), r"^[^\p{L}\p{N}]+", ""), r"[^\p{L}\p{N}]+")


def passages(texts: DataFrame) -> DataFrame:
    """Cut the word arrays ``doc`` into passages, each with the words that its windows may reach into.

    ``skipped`` counts the text's words before the passage's ``doc``. Hits that start at one of the
    ``PASSAGE`` places from ``own`` on belong to the passage, the others to its neighbours.
    """
    last = F.greatest(F.lit(0), F.size("doc") - 1)

    def passage(first: Column) -> Column:
        places = F.sequence(F.greatest(F.lit(0), first - LEAD), F.least(last, first + PASSAGE + WINDOW))
        return F.struct(F.greatest(F.lit(0), first - LEAD).alias("skipped"), F.least(first, F.lit(LEAD)).alias("own"),
                        F.transform(places, lambda i: F.get("doc", i)).alias("doc"))

    # An outer explode, since Spark would split the text again for each passage to see if a plain one has rows.
    cut = F.explode_outer(F.transform(F.sequence(F.lit(0), last, F.lit(PASSAGE)), passage)).alias("passage")
    return texts.where(F.col("doc").isNotNull()).select("doc_id", "row_id", cut).select("doc_id", "row_id", "passage.*")


def starts_here(place: str) -> Column:
    """Whether a hit at ``place`` belongs to its passage."""
    return (F.col(place) >= F.col("own")) & (F.col(place) < F.col("own") + PASSAGE)


def seeded(df: DataFrame, words: str, place: str) -> DataFrame:
    """One row per position of a whole mask window and mask: ``place`` and ``seed`` are added."""
    def seed(number: int, mask: tuple[int, ...]) -> Column:
        return F.xxhash64(F.lit(number), *(F.get(words, F.col(place) + k) for k in mask))

    return (df.select("*", F.posexplode(words).alias(place, "word")).drop("word")
            .where(F.col(place) <= F.size(words) - SPAN)
            .select("*", F.explode(F.array(*(seed(i, m) for i, m in enumerate(MASKS)))).alias("seed")))


def whole_items(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Places in passages where an item shorter than the masks stands word for word, found by a hash of all its words.

    Items of fewer than ``SHORTEST`` words only count where they are the whole text.
    """
    found = []
    for n in lengths:
        if n < SHORTEST:
            places = texts.where(F.size("doc") <= n + 1).withColumn("doc", F.array_remove("doc", "")).withColumn("at", F.lit(0))
            places = places.where(F.size("doc") == n)
        else:
            places = texts.where(F.size("doc") >= n).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("doc") - n)))
            places = places.where(starts_here("at"))
        own = F.slice("doc", F.col("at") + 1, n)
        some = items.where(F.size("item") == n).select("item_id", "item", F.xxhash64("item").alias("key"))
        found.append(places.withColumn("key", F.xxhash64(own)).join(F.broadcast(some), "key").where(own == F.col("item")).select(
            "doc_id", "row_id", "item_id", F.struct(F.lit(n).alias("matched"), (-F.col("skipped") - F.col("at")).alias("before")).alias("best")))
    return functools.reduce(DataFrame.union, found)


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. One row per pair:
    doc_id, row_id (hash of id and text), item_id, matched (most equal words in one
    window of 20, or of the whole item if that is shorter) and start (the first such
    window's place among the document's words). Items of 5 to 9 words are found word for
    word, shorter ones where they are the whole text. Null texts overlap with nothing;
    rows that repeat an id count each for itself.
    """
    items = (benchmark.select("item_id", F.filter(plain_words(F.col("text")), lambda x: x != "").alias("item"))
             .where(F.size("item") > 0).distinct())
    size, short = items.agg(F.sum(F.size("item")), F.sort_array(F.collect_set(F.when(F.size("item") < SPAN, F.size("item"))))).first()
    parts = -(-(size or 0) // PART_WORDS) or 1
    texts = passages(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), plain_words(F.col("text")).alias("doc")))
    places = seeded(texts, "doc", "at").where(starts_here("at"))

    found, whole = [], []
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(parts)) == part)
        some = some.withColumn("item_key", F.xxhash64("item_id", "item"))
        seeds = seeded(some, "item", "item_at").select("seed", "item_key", "item_at")
        # Both sides to broadcast hold about PART_WORDS words.
        found.append(places.join(F.broadcast(seeds), "seed").join(F.broadcast(some), "item_key"))
        if short:
            whole.append(whole_items(texts, some, short))
    hits = functools.reduce(DataFrame.union, found)

    length = F.least(F.size("item"), F.lit(WINDOW))
    lowest = F.greatest(F.lit(0), F.col("item_at") + SPAN - length)
    highest = F.least(F.col("item_at"), F.size("item") - length)
    hits = hits.select("doc_id", "row_id", "item_id", "skipped", "doc", "item", length.alias("length"), lowest.alias("lowest"),
                       highest.alias("highest"), (F.col("at") - F.col("item_at")).alias("shift"))

    def matched(first: Column) -> Column:
        return F.aggregate(
            F.sequence(first, first + F.col("length") - 1), F.lit(0),
            lambda total, k: total + F.coalesce((F.get("item", k) == F.get("doc", k + F.col("shift"))).cast("int"), F.lit(0)))

    best = F.array_max(F.transform(F.sequence("lowest", "highest"), lambda first: F.struct(
        matched(first).alias("matched"), (-F.col("skipped") - F.greatest(F.lit(0), first + F.col("shift"))).alias("before"))))
    alike = (hits.select("doc_id", "row_id", "item_id", "length", best.alias("best"))
                .where(F.col("best.matched") >= AGREE * F.col("length")).drop("length"))
    return (functools.reduce(DataFrame.union, [alike, *whole])
            .groupBy("doc_id", "row_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "row_id", "item_id", "best.matched", (-F.col("best.before")).alias("start")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of ``benchmark`` found in ``documents``, as (doc_id, item_id) pairs with the match's size and place."""
    found = overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    best = F.max(F.struct("matched", (-F.col("start")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.matched", (-F.col("best.before")).alias("start"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns unchanged."""
    key = spare_name(docs, "row_id")
    found = overlaps(docs, benchmark).select(F.col("row_id").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(found, key, "left_anti").drop(key)
