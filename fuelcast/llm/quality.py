"""Quality classifier: supervised subword embeddings.

Every word, pair of neighbouring words and run of 3 or 5 characters has a hashed
entry in a table of learned vectors. A document is the mean of its entries'
vectors, and a softmax over that mean gives the probability that it is worth
keeping. A word that repeats its neighbour shares one entry with all such pairs,
so stuttering text is recognised whatever the word.

The model is linear in the entries, so scoring needs only one number per entry:
the trained vectors are multiplied with the output layer beforehand.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import words as w
from fuelcast.llm.tables import first_rows, read_table, spare_name

ENTRIES = 1 << 17
CHARACTER_RUNS = (3, 5)
KEEP_FROM = 0.7
SAMPLE_ROWS = 3000
SAMPLE_CHARS = 12_000_000


class QualityModel(NamedTuple):
    """Log odds that each entry adds to a document of that entry alone, and the constant part."""

    entries: np.ndarray
    bias: float


def document_entries(block: w.Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Entry numbers of all features of a block with the text row of each, by kind of feature."""
    found = w.split_words(block)
    hashes = w.hash_spans(block.data, found.start, found.end)
    pairs, first = w.sequences(hashes, found.row, 2)
    pairs[hashes[first] == hashes[first + 1]] = 0
    kinds = [(hashes, found.row), (pairs, found.row[first])]
    row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    data = block.data.astype(np.uint64)
    for length in CHARACTER_RUNS:
        grams, at = w.sequences(data, row, length)
        kinds.append((grams, row[at]))
    mask = np.uint64(ENTRIES - 1)
    return [((h & mask).astype(np.int32), r) for h, r in kinds]


def train_quality(texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 5,
                  rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit vectors and output layer by stochastic gradient descent, one document a step.

    Without texts every score is one half; with one label only, scores lean to it.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (ENTRIES, dimensions)).astype(np.float32) / np.float32(dimensions)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    bags = []
    for block in w.blocks(pa.array(texts, pa.string()), block_bytes=1):
        entries = np.concatenate([e for e, _ in document_entries(block)])
        entries, counts = np.unique(entries, return_counts=True)
        bags.append((entries, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, total = 0, epochs * len(bags)
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            entries, share = bags[i]
            mean = np.einsum("i,ij->j", share, vectors[entries])
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            step = np.float32(rate * (1 - steps / total))
            # Shares are small numbers: their part of the gradient is scaled up to reach the vectors.
            vectors[entries] -= np.outer(np.minimum(1, share * 20), step * (output @ error))
            output -= step * np.outer(mean, error)
            bias -= np.float32(0.1) * step * error
            steps += 1
    odds = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ odds).astype(np.float32), float(bias[1] - bias[0]))


def score_block(model: QualityModel, block: w.Block) -> np.ndarray:
    total, count = np.zeros(block.rows), np.zeros(block.rows)
    for entries, row in document_entries(block):
        total += np.bincount(row, weights=model.entries[entries], minlength=block.rows)
        count += np.bincount(row, minlength=block.rows)
    return 1 / (1 + np.exp(-(total / np.maximum(1, count) + model.bias)))


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """Probability that each text is worth keeping; an empty or null text gets the constant part alone."""
    function = w.text_function(
        "struct<score:double>", pa.schema([("score", pa.float64())]),
        lambda: lambda block: {"score": score_block(model, block)})
    return function(text)["score"]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> tuple[list[str], list[int]]:
    """Whole texts and labels of at most ``rows`` labelled documents, chosen by a hash of the id.

    Only the fitting uses this sample, which holds at most ``chars`` characters in all. Ids
    whose CRC-32 leaves 2 on division by 4 are held out. Null ids, texts and labels are
    skipped; of an id's different labels the highest counts, of its texts the shortest.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` pairs of numbers: small enough to send to every executor.
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("doc_id").alias("place"), "doc_id", "text", "label")
    sample = sorted(first_rows(found, rows, chars), key=lambda r: r["doc_id"])
    return [r["text"] for r in sample], [r["label"] for r in sample]


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def corpus_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return train_quality(*labelled_sample(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "labels")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's whole text; one row per row of ``documents``.

    ``held_out`` marks ids that the fit never saw (a null id is not marked),
    ``predicted`` is 1 from a score of 0.7.
    """
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(corpus_model(spark, data_dir), "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that score at least 0.7, with all their columns unchanged."""
    score = spare_name(docs, "quality_score")
    return docs.withColumn(score, quality_score(model, docs["text"])).where(F.col(score) >= KEEP_FROM).drop(score)
