"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Arrow hands a task the texts of a batch as one byte buffer with offsets. These
helpers cut that buffer into blocks of bounded size, find the words (runs of
bytes other than ASCII white space) and hash them without making a Python
object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
# Odd multipliers of the polynomial word hash and of the hash of word sequences.
BASE = 0x9E3779B97F4A7C15 | 1
STEP = 0xC2B2AE3D27D4EB4F | 1


class Block(NamedTuple):
    """Whole texts of consecutive rows: their bytes, and where each text starts (one more than rows)."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


class Words(NamedTuple):
    """Byte spans of words and the row that each belongs to, in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        low = offsets[first]
        yield Block(data[low:offsets[last]], offsets[first:last + 1] - low)
        first = last


def white_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def runs(mask: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of set positions, never reaching from one text into the next."""
    if not len(mask):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1]
    last[:-1] &= ~mask[1:]
    edges = offsets[(offsets > 0) & (offsets < len(mask))]
    first[edges] = mask[edges]
    last[edges - 1] = mask[edges - 1]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1)


def split_words(block: Block) -> Words:
    """Maximal runs of bytes other than tab, line feed, vertical tab, form feed, return and space."""
    return runs(~white_space()[block.data], block.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base^0 to base^(count - 1) modulo 2^64."""
    side = 512
    low = np.multiply.accumulate(np.array([1] + [base] * (side - 1), np.uint64))
    high = np.multiply.accumulate(np.array([1] + [pow(base, side, 2**64)] * (count // side), np.uint64))
    return (high[:, None] * low).ravel()[:count]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and may overlap.

    Prefix sums of byte * base^position give every span's polynomial at once. A
    span's sum is brought to position 0 by the inverse power.
    """
    out = np.zeros(len(start), np.uint64)
    inverse = pow(BASE, -1, 2**64)
    at = 0
    while at < len(start):
        low = int(start[at])
        stop = max(at + 1, int(np.searchsorted(start, low + BLOCK_BYTES)))
        high = int(end[at:stop].max())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * powers(BASE, high - low), out=sums[1:])
        back = powers(inverse, high - low + 1)
        a, b = start[at:stop] - low, end[at:stop] - low
        out[at:stop] = mix((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64))
        at = stop
    return out


def sequences(hashes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``length`` consecutive words of one text, and the index of each one's first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(STEP) + hashes[k:k + count]
    whole = np.flatnonzero(row[:count] == row[length - 1:])
    return mix(total[whole]), whole


def per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Entries (or the sum of their weights) per row, as integers."""
    if weights is None:
        return np.bincount(rows, minlength=count)
    return np.bincount(rows, weights=weights, minlength=count).astype(np.int64)


def code_points(data: np.ndarray) -> np.ndarray:
    """Code points before each byte position (one more than bytes)."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out


def text_function(schema: str, fields: pa.Schema, prepare: Callable[[], Callable[[Block], dict]]):
    """A column function of a text column that returns one struct per row.

    ``prepare`` runs once per task and returns the function that turns a block
    into one array per field.
    """

    def evaluate(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
        work = prepare()
        for column in columns:
            parts = []
            for block in blocks(column):
                found = work(block)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(found[f.name], f.type) for f in fields], fields=list(fields)))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(fields)))

    evaluate.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(evaluate, schema)
