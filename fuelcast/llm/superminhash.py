"""SuperMinHash signatures of word-shingle sets, for all texts of a block at once.

A plain MinHash draws an independent random number for every (element, slot)
pair. Here each element visits the slots in an order of its own: its value for
the slot it visits j-th is j plus a random fraction, and each slot keeps its
smallest value. As an element's values differ in rank, the estimate varies less
than a plain MinHash's. A text is finished early, once every slot holds a value
below j: later visits can't lower any of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fuelcast.llm import words as w

SLOTS = 127  # prime, so that any step visits every slot once


class Shingles(NamedTuple):
    """Distinct shingle hashes of each text, ordered by text, then hash."""

    hashes: np.ndarray
    row: np.ndarray


def shingles(block: w.Block, length: int) -> Shingles:
    """The set of ``length``-word shingles of each lower-cased text.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    lowered = w.Block(w.lower_ascii(block.data), block.offsets)
    found = w.split_words(lowered)
    hashes = w.hash_spans(lowered.data, found.start, found.end)
    whole, first = w.sequences(hashes, found.row, length)
    row = found.row[first]
    counts = np.bincount(found.row, minlength=block.rows)
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        starts = np.concatenate([[0], np.cumsum(counts)])
        single = np.zeros(len(short), np.uint64)
        for k in range(length - 1):
            has = counts[short] > k
            single[has] = single[has] * np.uint64(w.STEP) + hashes[starts[short[has]] + k]
        whole = np.concatenate([whole, w.mix(single + counts[short].astype(np.uint64))])
        row = np.concatenate([row, short])
    order = np.lexsort((whole, row))
    whole, row = whole[order], row[order]
    new = np.ones(len(whole), bool)
    new[1:] = (whole[1:] != whole[:-1]) | (row[1:] != row[:-1])
    return Shingles(whole[new], row[new])


def signatures(sets: Shingles, rows: int) -> np.ndarray:
    """One row of ``SLOTS`` values per text; all ones for a text without shingles."""
    out = np.full(rows * SLOTS, np.iinfo(np.uint64).max)
    seed = w.mix(sets.hashes ^ np.uint64(w.BASE))
    first = (seed % np.uint64(SLOTS)).astype(np.int64)
    step = ((seed >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    hashes, row = sets.hashes, sets.row
    for j in range(SLOTS):
        if not len(hashes):
            break
        slot = row * SLOTS + (first + j * step) % SLOTS
        value = (w.mix(hashes + np.uint64(j + 1)) >> np.uint64(8)) | np.uint64(j << 56)
        np.minimum.at(out, slot, value)
        if j % 2 or j < 4:
            highest = out.reshape(rows, SLOTS).max(axis=1)
            going = (highest >= np.uint64((j + 1) << 56))[row]
            hashes, row, first, step = hashes[going], row[going], first[going], step[going]
    return out.reshape(rows, SLOTS)


def bands(signature: np.ndarray, width: int) -> np.ndarray:
    """A hash of each group of ``width`` neighbouring slots, one column per group."""
    count = SLOTS // width
    total = np.zeros((len(signature), count), np.uint64)
    for k in range(width):
        total = total * np.uint64(w.STEP) + signature[:, k:count * width:width]
    return w.mix(total + np.arange(count, dtype=np.uint64))
