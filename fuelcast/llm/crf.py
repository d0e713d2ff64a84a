"""Linear-chain conditional random fields over numbered features, in numpy.

An item (a word or a line) has one feature number per column. A label's score is
the sum of its features' weights plus the weight of the step from the last label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fuelcast.llm import words as w


class Crf(NamedTuple):
    """Weights of features (feature by label), first labels, and steps (from label by to label)."""

    features: np.ndarray
    first: np.ndarray
    steps: np.ndarray


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_crf(items: np.ndarray, labels: np.ndarray, row: np.ndarray, size: int, kinds: int,
              rounds: int = 60, rate: float = 0.3, decay: float = 1e-4) -> Crf:
    """Fit by gradient ascent on the likelihood of whole sequences, all at once.

    ``items`` has one row of feature numbers (below ``size``) per item, ``row`` the
    sequence of each item in order. Without items, all weights are zero.
    """
    features, first, steps = np.zeros((size, kinds)), np.zeros(kinds), np.zeros((kinds, kinds))
    if not len(items):
        return Crf(features, first, steps)
    starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    lengths = np.diff(np.append(starts, len(row)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    going = [int(np.searchsorted(-lengths, -t)) for t in range(lengths[0])]  # sequences longer than t
    truth = np.eye(kinds)[labels]
    inner = np.flatnonzero(row[1:] == row[:-1])
    true_steps = truth[inner].T @ truth[inner + 1]
    squares = [np.full_like(x, 1e-8) for x in (features, first, steps)]
    for _ in range(rounds):
        score = features[items].sum(axis=1)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[starts] = first + score[starts]
        for t in range(1, lengths[0]):
            at = starts[:going[t]] + t
            forward[at] = log_sum(forward[at - 1][:, :, None] + steps, 1) + score[at]
        for t in range(lengths[0] - 1, 0, -1):
            at = starts[:going[t]] + t
            backward[at - 1] = log_sum(steps + (score[at] + backward[at])[:, None, :], 2)
        total = np.zeros(len(row))
        total[starts] = log_sum(forward[starts] + backward[starts], 1)
        total = total[np.repeat(np.sort(starts), np.diff(np.append(np.sort(starts), len(row))))]
        chance = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[inner][:, :, None] + steps + (score[inner + 1] + backward[inner + 1])[:, None, :]
                       - total[inner][:, None, None]).sum(axis=0)
        error = truth - chance
        slope = np.stack([np.bincount(items.ravel(), np.repeat(error[:, k], items.shape[1]), size) for k in range(kinds)], 1)
        slopes = (slope - decay * len(row) * features, error[starts].sum(axis=0), true_steps - pairs)
        for weights, gradient, square in zip((features, first, steps), slopes, squares, strict=True):
            square += gradient**2
            weights += rate * gradient / np.sqrt(square)
    return Crf(features, first, steps)


def viterbi(model: Crf, items: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The best label of each item in its sequence (``row``, in order).

    An item whose own score for a label beats every other label by more than the
    steps around it could make up has that label in the best path for certain. Such
    items cut the sequences, so only the short runs between them are searched.
    """
    if not len(items):
        return np.zeros(0, np.int64)
    score = np.zeros((len(items), model.first.size))
    for column in items.T:
        score += model.features[column]
    into = np.vstack([model.steps, model.first])
    out = np.hstack([model.steps, np.zeros((model.first.size, 1))])
    # The most that steps can favour label b over label a.
    favour = ((into[:, None, :] - into[:, :, None]).max(axis=0) + (out[None, :, :] - out[:, None, :]).max(axis=2))
    labels = score.argmax(axis=1)
    lead = score[np.arange(len(score)), labels][:, None] - score - favour[labels]
    lead[np.arange(len(score)), labels] = 1
    certain = (lead > 0).all(axis=1)
    offsets = np.append(np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])), len(row))
    open_ = w.runs(~certain, offsets)
    if not len(open_.start):
        return labels
    starts, ends = open_.start, open_.end
    begins = np.isin(starts, offsets)
    score[starts] += np.where(begins[:, None], model.first, model.steps[labels[starts - 1]])
    inside = np.flatnonzero(~np.isin(ends, offsets))
    score[ends[inside] - 1] += model.steps[:, labels[ends[inside]]].T
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    back = np.zeros(score.shape, np.int8)
    for t in range(1, lengths[0]):
        at = starts[:np.searchsorted(-lengths, -t)] + t
        paths = score[at - 1][:, :, None] + model.steps
        back[at] = paths.argmax(axis=1)
        score[at] += paths.max(axis=1)
    last = starts + lengths - 1
    labels[last] = score[last].argmax(axis=1)
    for t in range(lengths[0] - 1, 0, -1):
        at = starts[:np.searchsorted(-lengths, -t)] + t
        labels[at - 1] = back[at, labels[at]]
    return labels
