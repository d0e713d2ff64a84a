"""Quality rules by labelling lines as content or boilerplate.

A linear-chain conditional random field reads a text's lines in order, each
described by its length, symbols, repetition, capitals and the like. The Viterbi
path marks lines as content or boilerplate, and a text stays if at least half of
its words stand in content. The field learns from pages whose lines are labelled. Two plain rules reject texts that are too short or
repeat themselves, whatever their lines look like.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import words as w
from fuelcast.llm.crf import Crf, train_crf, viterbi
from fuelcast.llm.page_lines import PAGES
from fuelcast.llm.quality import labelled_sample
from fuelcast.llm.tables import read_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words
LEVELS = 8  # of each line feature
FEATURES = 8


class Measures(NamedTuple):
    """Counts per text, and the lines that have a word: their text row, words and feature numbers."""

    counts: dict[str, np.ndarray]
    row: np.ndarray
    words: np.ndarray
    items: np.ndarray


def level(share: np.ndarray) -> np.ndarray:
    """0 for none, then finer steps for small shares than for large ones."""
    return np.searchsorted([0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7], share, "left")


def measure(block: w.Block) -> Measures:
    data, rows = block.data, block.rows
    found = w.split_words(block)
    hashes = w.hash_spans(data, found.start, found.end)
    before = w.code_points(data)
    chars = before[found.end] - before[found.start]

    lines = w.runs(data != 10, block.offsets)
    line = np.searchsorted(lines.start, found.start, "right") - 1
    count = np.bincount(line, minlength=len(lines.start))
    has_word = np.flatnonzero(count)
    line_hash = w.hash_spans(data, lines.start[has_word], lines.end[has_word])
    order = np.lexsort((line_hash, lines.row[has_word]))
    again = np.zeros(len(has_word), bool)
    again[order[1:]] = (line_hash[order[1:]] == line_hash[order[:-1]]) & (
        lines.row[has_word][order[1:]] == lines.row[has_word][order[:-1]])

    grams, first = w.sequences(hashes, found.row, REPEAT_WORDS)
    order = np.lexsort((grams, found.row[first]))
    same = (grams[order[1:]] == grams[order[:-1]]) & (found.row[first[order[1:]]] == found.row[first[order[:-1]]])
    twice = np.zeros(len(grams), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, first[twice], 1)
    np.add.at(edges, first[twice] + REPEAT_WORDS, -1)
    repeated = np.cumsum(edges)[:-1] > 0

    table = np.zeros(256, bool)
    table[np.frombuffer(SYMBOLS, np.uint8)] = True
    is_symbol = table[data]
    counts = {
        "n_words": w.per_row(found.row, rows), "word_chars": w.per_row(found.row, rows, chars),
        "n_symbols": np.diff(np.concatenate([[0], np.cumsum(is_symbol)])[block.offsets]),
        "n_dup_lines": w.per_row(lines.row[has_word][again], rows),
        "n_repeat_words": w.per_row(found.row[repeated], rows),
    }

    def in_lines(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[lines.end[has_word]] - sums[lines.start[has_word]]

    words = count[has_word]
    stutter = np.zeros(len(hashes), bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    size = in_lines((data & 0xC0) != 0x80)
    features = [
        np.minimum(LEVELS - 1, np.log2(words).astype(np.int64)),
        level(in_lines(is_symbol) / words),
        level(np.bincount(line[stutter], minlength=len(count))[has_word] / words),
        level(np.bincount(line[repeated], minlength=len(count))[has_word] / words),
        level(in_lines((data >= 65) & (data <= 90)) / size),
        level(in_lines((data >= 48) & (data <= 57)) / size),
        np.minimum(LEVELS - 1, size // words // 2),
        again.astype(np.int64) + 2 * np.isin(data[lines.end[has_word] - 1], np.frombuffer(b".!?", np.uint8)),
    ]
    items = np.stack([f + LEVELS * i for i, f in enumerate(features)], axis=1) if len(words) else np.zeros((0, FEATURES), np.int64)
    return Measures(counts, lines.row[has_word], words, items)


# Passages of one page in order, each with the label of all its lines: 1 for content, 0 for boilerplate.
Page = list[tuple[str, int]]


def marked_pages(table: str) -> list[Page]:
    """Pages from a table with a line per line: its sign (+ or -), a space and its text. Empty lines part the pages."""
    return [[(line[2:], int(line[0] == "+")) for line in page.splitlines()] for page in table.split("\n\n") if page]


def spliced_pages(texts: list[str], labels: list[int]) -> list[Page]:
    """Pages from whole texts that are good (1) or bad (0) throughout.

    Each text is a page. Each bad one also stands in the middle of a good one, so that
    there are pages which change from content to boilerplate and back.
    """
    good, bad = ([t for t, own in zip(texts, labels, strict=True) if own == label] for label in (1, 0))
    pages: list[Page] = [[(t, own)] for t, own in zip(texts, labels, strict=True)]
    for host, guest in zip(good, bad):
        lines = host.split("\n")
        half = (len(lines) + 1) // 2
        pages.append([("\n".join(lines[:half]), 1), (guest, 0), ("\n".join(lines[half:]), 1)])
    return pages


def train_lines(pages: list[Page]) -> Crf:
    """Learn from pages whose lines are labelled; lines without a word don't count."""
    items, labels, rows = [np.zeros((0, FEATURES), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for number, page in enumerate(pages):
        own = [label for passage, label in page for line in passage.encode().split(b"\n") if line.split()]
        for block in w.blocks(pa.array(["\n".join(passage for passage, _ in page)], pa.string())):
            items.append(measure(block).items)
            labels.append(np.array(own, np.int64))
            rows.append(np.full(len(own), number))
    return train_crf(np.concatenate(items), np.concatenate(labels), np.concatenate(rows), FEATURES * LEVELS, 2, rounds=150)


def judge_block(model: Crf, block: w.Block) -> dict:
    found = measure(block)
    content = viterbi(model, found.items, found.row) == 1
    words = found.counts["n_words"]
    good = w.per_row(found.row, block.rows, found.words * content)
    failed = (words < LEAST_WORDS) | (100 * found.counts["n_repeat_words"] > MOST_REPEATED * words)
    return found.counts | {"content_words": good, "base_failed": failed, "kept": ~failed & (2 * good >= words)}


def line_verdict(model: Crf, text: str | Column) -> Column:
    """Counts and verdict per text; a null or empty text has no words and fails."""
    numbers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words")
    kinds = [(n, "bigint", pa.int64()) for n in numbers] + [(n, "boolean", pa.bool_()) for n in ("base_failed", "kept")]
    return w.text_function(f"struct<{','.join(f'{n}:{t}' for n, t, _ in kinds)}>", pa.schema([(n, t) for n, _, t in kinds]),
                           lambda: lambda block: judge_block(model, block))(text)


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every whole text of ``documents`` by its lines; one row per row of the table."""
    docs = read_table(spark, data_dir, "documents")
    labelled = labelled_sample(docs, read_table(spark, data_dir, "labels"))
    model = train_lines(spliced_pages(*labelled) + marked_pages(PAGES))
    return docs.select("doc_id", line_verdict(model, "text").alias("found")).select(
        "doc_id", *(f"found.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept", "content_words")))
