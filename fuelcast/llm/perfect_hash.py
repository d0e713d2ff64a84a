"""Minimal perfect hashing of 128-bit keys, in shards, with numpy arrays.

A shard is built in levels. On each level every key left points at one bit of an
array of twice as many bits; keys that are alone there set their bit, the others go on
to the next level. The number of set bits before a key's own bit is its slot: n
keys fill exactly the slots 0 to n - 1, at about four bits a key.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from fuelcast.llm.words import mix

BITS_PER_KEY = 2


def position(low: np.ndarray, high: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    """The bit that each key points at on a level of ``size`` bits."""
    with np.errstate(over="ignore"):
        spread = mix(low + np.uint64(level + 1) * (high | np.uint64(1)))
    return (spread % np.asarray(size, np.uint64)).astype(np.int64)


def build(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of each level, all levels' bits in order, and the slot of each key. Keys must differ."""
    left = np.arange(len(low))
    sizes, levels, order = [], [], []
    while len(left):
        size = -(-BITS_PER_KEY * len(left) // 64) * 64
        at = position(low[left], high[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        settled = alone[at]
        order.append(left[settled][np.argsort(at[settled])])
        sizes.append(size)
        levels.append(alone)
        left = left[~settled]
    slots = np.empty(len(low), np.int64)
    if order:
        slots[np.concatenate(order)] = np.arange(len(low))
    return np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool), slots


class Shard(NamedTuple):
    """One shard: bits per level, its bits packed into bytes, and an entry per slot in the other arrays."""

    sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray


def make_shard(low: np.ndarray, high: np.ndarray, counts: np.ndarray) -> Shard:
    sizes, bits, slots = build(low, high)
    order = np.argsort(slots)
    return Shard(sizes, np.packbits(bits, bitorder="little"), high[order], counts[order])


class Index:
    """Shards joined end to end, so that keys of all shards are looked up together.

    ``shards`` is the number of shards that all keys are dealt to; those not given hold no key.
    """

    def __init__(self, given: Iterable[tuple[int, Shard]], shards: int):
        given = list(given)
        levels = max((len(s.sizes) for _, s in given), default=0)
        self.shards = shards
        self.size = np.zeros((levels, shards), np.int64)
        self.begin = np.zeros((levels, shards), np.int64)
        at = 0
        for number, shard in given:
            own = len(shard.sizes)
            self.size[:own, number] = shard.sizes
            self.begin[:own, number] = at + np.cumsum(shard.sizes) - shard.sizes
            at += int(shard.sizes.sum())

        def joined(field: str, dtype: type) -> np.ndarray:
            return np.concatenate([np.zeros(0, dtype), *(getattr(s, field) for _, s in given)])

        self.words = joined("bits", np.uint8).view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        self.fingerprints = joined("fingerprints", np.uint64)
        self.counts = joined("counts", np.int64)

    def count(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The count stored for each key, 0 for keys that the index doesn't hold."""
        found = np.zeros(len(low), np.int64)
        left, shard = np.arange(len(low)), shard_of(low, self.shards)
        for level in range(len(self.size)):
            size = self.size[level, shard[left]]
            left, size = left[size > 0], size[size > 0]
            bit = self.begin[level, shard[left]] + position(low[left], high[left], level, size)
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            here = (word >> shift) & np.uint64(1) == 1
            slot = self.before[bit >> 6] + np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            own, slot = left[here], slot[here]
            same = self.fingerprints[slot] == high[own]
            found[own[same]] = self.counts[slot[same]]
            left = left[~here]
        return found


def shard_of(low: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key: the first hash, read as a signed number, modulo the number of shards."""
    return low.view(np.int64) % shards
