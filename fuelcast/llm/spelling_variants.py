"""Group rare spellings with the common word that they are one edit away from.

1. Tasks count the words of their texts; Spark adds the counts up.
2. A k-d tree over letter counts for each word length, fitted on a bounded sample, cuts the
   words into cells. A word goes to its own cell, and as a query to the cells of lengths one
   less, equal and one more whose boxes are near enough.
3. Each cell searches its own tree, checks the order of letters, and returns per query only
   how many near words there are and the most frequent one.
4. Words follow their forms to the last one by doubling steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.llm import letter_tree as lt
from fuelcast.llm import words as w
from fuelcast.session import checkpoint_root

SAMPLE_WORDS = 50_000  # about so many words, chosen by hash, show where to draw the cells' borders
CELL_WORDS = 8_000


def letter_runs(block: w.Block) -> w.Words:
    """Maximal runs of A-Z, a-z and the code points 00C0 to 00FF."""
    data = block.data
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128)
    lead = np.flatnonzero(data[:-1] == 0xC3)
    letter[lead] = letter[lead + 1] = True
    return w.runs(letter, block.offsets)


def count_batch_words(min_chars: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, data = [], []
            for number, block in enumerate(w.blocks(batch["text"])):
                runs = letter_runs(block)
                points = w.code_points(block.data)
                long = points[runs.end] - points[runs.start] >= min_chars
                start, end = runs.start[long], runs.end[long]
                hashes, first, times = np.unique(
                    w.hash_spans(w.lower_ascii(block.data), start, end), return_index=True, return_counts=True)
                data.append(block.data)
                found.append((hashes, times, np.full(len(first), number), start[first], end[first]))
            if not found:
                continue
            hashes, times, number, start, end = (np.concatenate(part) for part in zip(*found, strict=True))
            _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
            words = [data[k][a:b].tobytes().lower() for k, a, b in
                     zip(number[first].tolist(), start[first].tolist(), end[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(w.per_row(group, len(first), times))], ["word", "n"])

    return count


def word_counts(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): the words of all texts, in lower case (A-Z only), and how often each occurs."""
    counted = docs.select("text").mapInArrow(count_batch_words(min_chars), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def fit_cells(words: DataFrame) -> dict[int, tuple[int, lt.LetterTree]]:
    """Per word length a tree whose leaves are cells, and the number of its first cell."""
    lengths = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    sample: dict[int, list[str]] = {n: [] for n in lengths}
    chosen = F.pmod(F.xxhash64("word"), F.lit(max(1, sum(lengths.values())))) < SAMPLE_WORDS
    for row in words.select("word").where(chosen).collect():
        sample[len(row["word"])].append(row["word"])
    cells, first = {}, 0
    for length, total in sorted(lengths.items()):
        own = lt.letter_counts(lt.characters(sample[length]).reshape(-1, length))
        tree = lt.LetterTree(own, max(8, len(own) * CELL_WORDS // total))
        cells[length] = first, tree
        first += len(tree.leaves)
    return cells


def send_to_cells(cells: dict[int, tuple[int, lt.LetterTree]]):
    """Each word once as a point of its own cell, and as a query for every cell that may hold a near word."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch["word"].to_pylist(), batch["n"]
            length = np.array([len(t) for t in texts], np.int64)
            for own in np.unique(length).tolist():
                rows = np.flatnonzero(length == own)
                vectors = lt.letter_counts(lt.characters([texts[i] for i in rows]))
                for other, radius, point in ((own, 0, True), (own - 1, 1, False), (own, 2, False), (own + 1, 1, False)):
                    if other not in cells:
                        continue
                    first, tree = cells[other]
                    asked, leaf = tree.leaves_near(vectors, radius)
                    for low in range(0, len(asked), 100_000):
                        at = pa.array(rows[asked[low:low + 100_000]])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(leaf[low:low + 100_000] + first), pa.array([point] * len(at)),
                             batch["word"].take(at), counts.take(at)], ["cell", "point", "word", "n"])

    return send


def search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Per query with near words in the cell: their number, and the most frequent one (ties: the smallest word)."""
    points = rows[rows["point"]].sort_values(["n", "word"], ascending=[False, True])
    queries = rows[~rows["point"]]
    out = [pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})]
    if len(points):
        have = lt.characters(points["word"].tolist())
        for _, asked in queries.groupby(queries["word"].str.len()):
            want = lt.characters(asked["word"].tolist())
            number, best = np.zeros(len(asked), np.int64), np.full(len(asked), len(points))
            for query, point in lt.edit_pairs(have, want):
                number += np.bincount(query, minlength=len(asked))
                np.minimum.at(best, query, point)
            some = np.flatnonzero(number)
            out.append(pd.DataFrame({
                "word": asked["word"].to_numpy()[some], "n_near": number[some],
                "near_n": points["n"].to_numpy()[best[some]], "near": points["word"].to_numpy()[best[some]]}))
    return pd.concat(out, ignore_index=True).astype({"n_near": "int64", "near_n": "int64"})


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word gets by following ``form`` to a word without one; each round doubles the steps."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(onward, "root", "left").checkpoint()
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return steps


def variant_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word's common form among the words one edit away.

    words   word (letters, never null or empty, no repeats) and n, how often it occurs
    Returns word, form, root, n, n_near, form_n. n_near counts the words that differ by exactly
    one inserted, deleted or replaced code point. ``form`` is the most frequent of them (ties:
    the smallest in code-point order) if it occurs at least ``times`` as often, else null.
    ``root`` is the last word reached by following forms, the word itself if it has none.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    sent = words.mapInArrow(send_to_cells(fit_cells(words)), "cell bigint, point boolean, word string, n bigint")
    found = sent.groupBy("cell").applyInPandas(search_cell, "word string, n_near bigint, near_n bigint, near string")
    near = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``variant_forms`` of the words of at least ``min_chars`` letters that occur ``min_count`` times in ``docs``.

    Whole texts count, repeated rows each time; a null or empty text has no words. Columns
    other than text are ignored. No words give no rows.
    """
    return variant_forms(word_counts(docs, min_chars, min_count), times)
