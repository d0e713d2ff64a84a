"""K-d trees over the letter counts of words, to find words one edit apart.

Inserting or deleting a letter changes one count by one, replacing a letter changes two. So
words one edit apart lie within L1 distance 1 or 2, and a search skips every box of the tree
that is farther away.
"""

from __future__ import annotations

import numpy as np

BINS = 32  # a to z have one each, all other letters share the rest
PAIRS = 2_000_000


def characters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row for each."""
    length = len(words[0]) if words else 0
    return np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(chars: np.ndarray) -> np.ndarray:
    """How often each bin's letters occur in each word, at most 255 times."""
    latin = (chars >= 97) & (chars <= 122)
    bins = np.where(latin, chars - np.uint32(97), 26 + chars % (BINS - 26)).astype(np.int64)
    bins += np.arange(len(chars))[:, None] * BINS
    return np.minimum(np.bincount(bins.ravel(), minlength=len(chars) * BINS), 255).astype(np.uint8).reshape(-1, BINS)


class LetterTree:
    """Boxes that split a set of count vectors in halves until at most ``leaf_size`` differing ones are left.

    The boxes of the leaves cover every possible vector, each exactly once.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int):
        low, high, child, leaf = [np.zeros(BINS, np.int16)], [np.full(BINS, 255, np.int16)], [-1], [-1]
        self.leaves: list[np.ndarray] = []
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, own = todo.pop()
            cut = best_cut(vectors[own]) if len(own) > leaf_size else None
            if cut is None:
                leaf[node] = len(self.leaves)
                self.leaves.append(own)
                continue
            axis, most = cut
            left = vectors[own, axis] <= most
            child[node] = len(low)
            for part in (own[left], own[~left]):
                todo.append((len(low), part))
                low.append(low[node].copy())
                high.append(high[node].copy())
                child.append(-1)
                leaf.append(-1)
            high[-2][axis], low[-1][axis] = most, most + 1
        self.low, self.high, self.child, self.leaf = np.array(low), np.array(high), np.array(child), np.array(leaf)

    def leaves_near(self, vectors: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(vector, leaf) for all leaves whose box is within ``radius`` of a vector."""
        vectors = vectors.astype(np.int16)
        found = []
        for first in range(0, len(vectors), 2000):
            query = np.arange(first, min(first + 2000, len(vectors)))
            node = np.zeros(len(query), np.int64)
            while len(query):
                own = vectors[query]
                away = np.maximum(self.low[node] - own, 0) + np.maximum(own - self.high[node], 0)
                near = away.sum(axis=1) <= radius
                query, node = query[near], node[near]
                end = self.leaf[node] >= 0
                found.append((query[end], self.leaf[node[end]]))
                query, node = np.repeat(query[~end], 2), np.repeat(self.child[node[~end]], 2)
                node[1::2] += 1
        return tuple(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found, strict=True)) if found else (
            np.zeros(0, np.int64), np.zeros(0, np.int64))


def best_cut(vectors: np.ndarray) -> tuple[int, int] | None:
    """The axis and count that halve the vectors best, or None if all are equal."""
    shares = np.array([(vectors <= most).mean(axis=0) for most in range(4)])
    balance = np.minimum(shares, 1 - shares)
    most, axis = np.unravel_index(balance.argmax(), balance.shape)
    if balance[most, axis] > 0:
        return int(axis), int(most)
    spread = vectors.max(axis=0) - vectors.min(axis=0)
    axis = int(spread.argmax())
    return (axis, int(vectors[:, axis].max()) - 1) if spread[axis] else None


def unary(vectors: np.ndarray) -> np.ndarray:
    """Each count, up to 4, as that many set bits: differing bits never outnumber the L1 distance."""
    bits = np.array([0, 1, 3, 7, 15], np.uint64)[np.minimum(vectors, 4)]
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    return np.stack([np.bitwise_or.reduce(bits[:, part:part + 16] << shifts, axis=1) for part in (0, 16)], axis=1)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words of each row are one inserted, deleted or replaced letter apart; lengths differ by 1 at most."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= short.shape[1]


def edit_pairs(points: np.ndarray, queries: np.ndarray, leaf_size: int = 24):
    """Yield (query, point) index arrays of all words one edit apart; each side has words of one length."""
    vectors, wanted = letter_counts(points), letter_counts(queries)
    radius = 2 if points.shape[1] == queries.shape[1] else 1
    tree = LetterTree(vectors, leaf_size)
    members = np.concatenate(tree.leaves)
    sizes = np.array([len(x) for x in tree.leaves])
    begin = np.cumsum(sizes) - sizes
    have, want = unary(vectors), unary(wanted)
    for first in range(0, len(queries), 2000):
        query, leaf = tree.leaves_near(wanted[first:first + 2000], radius)
        query += first
        total = np.cumsum(sizes[leaf])
        at = 0
        while at < len(query):
            stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS)))
            n = sizes[leaf[at:stop]]
            point = members[np.repeat(begin[leaf[at:stop]] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            asked = np.repeat(query[at:stop], n)
            close = np.bitwise_count(have[point, 0] ^ want[asked, 0]) + np.bitwise_count(have[point, 1] ^ want[asked, 1]) <= radius
            asked, point = asked[close], point[close]
            same = one_edit(queries[asked], points[point])
            yield asked[same], point[same]
            at = stop
