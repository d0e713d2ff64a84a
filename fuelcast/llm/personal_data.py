"""Personal data: fixed rules plus a conditional random field over word shapes.

The rules find e-mail and IP addresses, card numbers and international phone
numbers. The field learns from a small table of sentences marked by hand what the
shapes of such words and of their neighbours look like, and so also marks data that
the rules miss, such as a phone number without its country code or a masked card.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from fuelcast.llm import words as w
from fuelcast.llm.crf import Crf, train_crf, viterbi
from fuelcast.llm.personal_samples import SAMPLES
from fuelcast.llm.spans import Span, span_columns, span_fields, without_overlaps
from fuelcast.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails at its first digit fails at its later ones too, so only first digits are tried.
IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"

MARK = re.compile(r"\{(\w+)\|([^}]*)\}")

SHAPES = 1 << 12
NAMES = 1 << 14
SIZES = 24
# Signs around words that belong to the sentence or its layout.
EDGES = b",.;:!?\"'"
ENDS = EDGES + b"#%&$*|"
# Personal data has a digit or one of these signs in it; the field reads such words and this many around them.
SIGNS = b"@()[]*"
AROUND = 4
FEATURES = 3 * SHAPES + 2 * NAMES + SIZES + len(KINDS) + 1


def luhn(digits: bytes) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = (d - 48) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def digits_of(text: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", text)


def emails(text: bytes) -> list[Span]:
    """Addresses around each @: the longest local part before it that no earlier address has taken."""
    spans, last, at = [], 0, text.find(b"@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            spans.append(("email", start, last))
        else:
            last = at + 1
        at = text.find(b"@", last)
    return spans


def rule_spans(text: bytes) -> list[Span]:
    """Leftmost matches of each rule that don't overlap; those that fail their check are dropped."""
    spans = emails(text)
    for m in IP.finditer(text):
        if all(len(p.lstrip(b"0")) <= 3 and int(p.lstrip(b"0") or 0) <= 255 for p in m[0].split(b".")):
            spans.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def trimmed(data: np.ndarray, found: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words without up to five signs around them; one byte at least stays."""
    before, after = np.zeros(256, bool), np.zeros(256, bool)
    before[np.frombuffer(EDGES, np.uint8)] = True
    after[np.frombuffer(ENDS, np.uint8)] = True
    start, end = found.start.copy(), found.end.copy()
    for _ in range(5):
        end -= after[data[end - 1]] & (end - start > 1)
        start += before[data[start]] & (end - start > 1)
    return start, end


def word_items(block: w.Block, base: list[list[Span]]) -> tuple[np.ndarray, w.Words, np.ndarray]:
    """The words near a digit or sign, with their feature numbers and the sequence that each belongs to.

    A sequence is a run of such words in one text. The features are the shapes of the word and
    its neighbours, the names of it and the word before, its digits and the rules' mark. A
    shape has one sign per run of capitals, small letters, digits or equal marks, and the
    number of digits. A name is the word itself in small letters.
    """
    found = w.split_words(block)
    start, end = trimmed(block.data, found)
    table = np.arange(256, dtype=np.uint8)
    table[65:91], table[97:123], table[48:58], table[128:] = 65, 97, 48, 97
    data = table[block.data]
    new = np.ones(len(data), bool)
    new[1:] = data[1:] != data[:-1]
    new[start] = True
    place = np.concatenate([[0], np.cumsum(new)])
    digits = np.concatenate([[0], np.cumsum(data == 48)])
    shape = w.mix(w.hash_spans(data[new], place[start], place[end]) + (digits[end] - digits[start]).astype(np.uint64))
    shape = (shape % np.uint64(SHAPES - 1)).astype(np.int64) + 1
    name = (w.hash_spans(w.lower_ascii(block.data), start, end) % np.uint64(NAMES - 1)).astype(np.int64) + 1
    before, after, last = np.zeros_like(shape), np.zeros_like(shape), np.zeros_like(shape)
    same = found.row[1:] == found.row[:-1]
    before[1:][same] = shape[:-1][same]
    after[:-1][same] = shape[1:][same]
    last[1:][same] = name[:-1][same]
    ruled = np.zeros_like(shape)
    for row, spans in enumerate(base):
        for kind, low, high in spans:
            at = block.offsets[row]
            ruled[np.searchsorted(found.end, at + low, "right"):np.searchsorted(found.start, at + high)] = KINDS.index(kind) + 1
    # Every word has a known number of digits, so words of unknown shapes are judged by that.
    columns = (shape, before, after, name, last, np.minimum(SIZES - 1, digits[end] - digits[start]), ruled)
    first = np.cumsum([0, SHAPES, SHAPES, SHAPES, NAMES, NAMES, SIZES])
    items = np.stack(columns, axis=1) + first

    is_sign = np.zeros(256, bool)
    is_sign[np.frombuffer(b"0123456789" + SIGNS, np.uint8)] = True
    signs = np.concatenate([[0], np.cumsum(is_sign[block.data])])
    marked = np.flatnonzero(signs[end] > signs[start])
    edges = np.zeros(len(shape) + 1, np.int64)
    np.add.at(edges, np.maximum(marked - AROUND, np.searchsorted(found.row, found.row[marked])), 1)
    np.add.at(edges, np.minimum(marked + AROUND + 1, np.searchsorted(found.row, found.row[marked], "right")), -1)
    near = np.flatnonzero(np.cumsum(edges)[:-1])
    row = found.row[near]
    breaks = np.ones(len(near), np.int64)
    breaks[1:] = (np.diff(near) > 1) | (np.diff(row) != 0)
    return items[near], w.Words(found.start[near], found.end[near], row), np.cumsum(breaks)


def read_marks(line: str) -> tuple[str, list[Span]]:
    """A sentence without its {kind|text} marks, and the marked spans in bytes."""
    text, spans, at = b"", [], 0
    for m in MARK.finditer(line):
        text += line[at:m.start()].encode()
        spans.append((m[1], len(text), len(text) + len(m[2].encode())))
        text, at = text + m[2].encode(), m.end()
    return (text + line[at:].encode()).decode(), spans


def train_shapes(marked: list[str]) -> Crf:
    """Learn from sentences with marks (see ``read_marks``): label 0 for plain words, then one per kind."""
    items, labels, rows = [np.zeros((0, 7), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    count = 0
    for text, spans in map(read_marks, marked):
        for block in w.blocks(pa.array([text], pa.string())):
            own, found, sequence = word_items(block, [rule_spans(block.text(0))])
            marks = np.zeros(len(own), np.int64)
            for kind, start, end in spans:
                marks[(found.start < end) & (found.end > start)] = KINDS.index(kind) + 1
            items.append(own)
            labels.append(marks)
            rows.append(sequence + count)
            count += len(own)
    return train_crf(np.concatenate(items), np.concatenate(labels), np.concatenate(rows), FEATURES, len(KINDS) + 1,
                     rounds=200)


def find_personal(model: Crf, block: w.Block) -> tuple[list[list[Span]], list[list[Span]]]:
    """Spans of the rules and spans that only the field marks, per text."""
    base = [rule_spans(block.text(i)) for i in range(block.rows)]
    items, found, sequence = word_items(block, base)
    labels = viterbi(model, items, sequence)
    added: list[list[Span]] = [[] for _ in range(block.rows)]
    marked = np.flatnonzero(labels)
    if len(marked):
        starts = marked[np.concatenate([[True], (np.diff(marked) > 1) | (np.diff(labels[marked]) != 0) | (np.diff(sequence[marked]) != 0)])]
        ends = marked[np.concatenate([np.searchsorted(marked, starts)[1:] - 1, [len(marked) - 1]])]
        for first, last in zip(starts, ends, strict=True):
            row = found.row[first]
            at = block.offsets[row]
            text = block.data[found.start[first]:found.end[last]].tobytes()
            # Marks at the ends belong to the sentence; a span has to name something.
            start = len(text) - len(text.lstrip(EDGES))
            end = len(text.rstrip(ENDS))
            if start < end:
                added[row].append((KINDS[labels[first] - 1], int(found.start[first] + start - at), int(found.start[first] + end - at)))
    return base, [without_overlaps(a, b) if a else a for a, b in zip(added, base, strict=True)]


def personal_spans(model: Crf, text: str | Column) -> Column:
    """Per text: counts per kind, base_sha256 and spans; a null text has none."""
    schema, fields = span_fields(KINDS)
    return w.text_function(schema, fields, lambda: lambda block: span_columns(
        block, *find_personal(model, block), KINDS, lambda s: (KINDS.index(s[0]), s[1])))(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every whole text of ``documents``; one row per row of the table."""
    docs = read_table(spark, data_dir, "documents")
    model = train_shapes(SAMPLES.splitlines())
    return docs.select("doc_id", personal_spans(model, "text").alias("found")).select("doc_id", "found.*")
