"""Random forests for many groups and folds at once, grown level by level from histograms.

All trees of all models take the same passes. In a pass every task sends its rows down
the trees so far and counts, for each node still open, weight and class per feature and
bin. Spark adds the counts up and finds each node's best cut per feature; the driver
only gets those and picks one per node. So a level costs one job, however many groups,
folds and trees there are, and the rows are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.session import checkpoint_root

BINS = 32
CELLS = 10_000_000  # counters a task holds; more open nodes take several passes a level
CELL_SCHEMA = "node bigint, feature int, bin int, weight double, positive double"


class Trees(NamedTuple):
    """Trees of every model (group and held-out fold), all in arrays of model, tree and node.

    The children of node i are 2i + 1 and 2i + 2. ``feature`` is -1 in leaves; a row whose bin of
    that feature is at most ``cut`` goes left. ``share`` is the class-1 share of the training rows.
    """

    feature: np.ndarray
    cut: np.ndarray
    share: np.ndarray

    def leaves(self, model: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """The node where each row ends in each tree of its model."""
        node = np.zeros((len(model), self.feature.shape[1]), np.int64)
        row, tree = np.arange(len(model))[:, None], np.arange(self.feature.shape[1])
        while True:
            feature = self.feature[model[:, None], tree, node]
            if not (feature >= 0).any():
                return node
            right = bins[row, np.maximum(feature, 0)] > self.cut[model[:, None], tree, node]
            node = np.where(feature >= 0, 2 * node + 1 + right, node)


def bootstrap(keys: np.ndarray, model: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """How often each row is drawn for each tree of the model: Poisson with mean 1, from a hash."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        x = x[:, None] + (model.astype(np.uint64)[:, None] * np.uint64(trees) + np.arange(trees, dtype=np.uint64)
                          + np.uint64(1)) * np.uint64(0xD1342543DE82EF95)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    steps = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(8)])
    return np.searchsorted(steps, (x >> np.uint64(11)).astype(float) / 2.0**53)


def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Group, fold, label, key and the bins of each row."""
    group, fold, label, key = (batch[c].to_numpy(zero_copy_only=False) for c in ("_group", "_fold", "_label", "_key"))
    return group, fold, label, key, batch["_bins"].flatten().to_numpy().reshape(len(group), -1)


def count_cells(trees: Trees, open_nodes: np.ndarray, names: np.ndarray, folds: int, features: int, seed: int):
    """Weight and class-1 weight of the training rows per open node, feature and bin, summed over a task's rows.

    ``open_nodes`` are positions in the flattened trees, ``names`` what the result calls them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.full(trees.feature.size, -1, np.int64)
        number[open_nodes] = np.arange(len(open_nodes))
        total = np.zeros((2, len(open_nodes) * features * BINS))
        for batch in batches:
            group, fold, label, key, bins = columns(batch)
            for held_out in range(folds):
                train = np.flatnonzero(fold != held_out + 1)
                model = group[train] * folds + held_out
                weight = bootstrap(key[train], model, trees.feature.shape[1], seed)
                at = trees.leaves(model, bins[train])
                place = (model[:, None] * trees.feature.shape[1] + np.arange(at.shape[1])) * trees.feature.shape[2] + at
                row, tree = np.nonzero((weight > 0) & (number[place] >= 0))
                cell = ((number[place[row, tree]][:, None] * features + np.arange(features)) * BINS
                        + bins[train][row]).ravel()
                drawn = np.repeat(weight[row, tree], features).astype(float)
                total[0] += np.bincount(cell, drawn, total.shape[1])
                total[1] += np.bincount(cell, drawn * np.repeat(label[train][row] == 1, features), total.shape[1])
        some = np.flatnonzero(total[0])
        for low in range(0, len(some), 100_000):
            cell = some[low:low + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[cell // (features * BINS)]), pa.array((cell // BINS % features).astype(np.int32)),
                 pa.array((cell % BINS).astype(np.int32)), pa.array(total[0][cell]), pa.array(total[1][cell])],
                ["node", "feature", "bin", "weight", "positive"])

    return count


def best_cuts(cells: DataFrame) -> DataFrame:
    """Per node and feature the cut that lowers Gini impurity most: bin, gain, and the weights on its left and in all."""
    # Tasks have summed their rows already, so one shuffle serves the sums and the running sums.
    summed = cells.repartition("node", "feature").groupBy("node", "feature", "bin").agg(F.sum("weight").alias("w"), F.sum("positive").alias("p"))
    every = Window.partitionBy("node", "feature")  # one row per bin
    upto = every.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    sums = summed.select("node", "feature", "bin", F.sum("w").over(upto).alias("wl"), F.sum("p").over(upto).alias("pl"),
                         F.sum("w").over(every).alias("w"), F.sum("p").over(every).alias("p"))

    def purity(p, w):
        return F.coalesce(F.try_divide(p * p + (w - p) * (w - p), w), F.lit(0.0))

    gain = F.when(F.col("w") > F.col("wl"), purity(F.col("pl"), F.col("wl"))
                  + purity(F.col("p") - F.col("pl"), F.col("w") - F.col("wl")) - purity(F.col("p"), F.col("w")))
    return sums.withColumn("gain", F.coalesce(gain, F.lit(-1.0))).groupBy("node", "feature").agg(
        F.max(F.struct("gain", (-F.col("bin")).alias("less"), "wl", "pl", "w", "p")).alias("best")).select(
        "node", "feature", (-F.col("best.less")).alias("bin"), "best.gain", "best.wl", "best.pl", "best.w", "best.p")


def grow(rows: DataFrame, groups: int, folds: int, features: int, num_trees: int, max_depth: int, seed: int) -> Trees:
    shape = (groups * folds, num_trees, 2 ** (max_depth + 1) - 1)
    trees = Trees(np.full(shape, -1, np.int8), np.zeros(shape, np.int8), np.full(shape, np.nan, np.float32))
    rng = np.random.default_rng(seed)
    feature, cut, share = (a.reshape(-1) for a in trees)
    open_nodes = np.arange(groups * folds * num_trees) * shape[2]
    for depth in range(max_depth):
        at_once = max(1, CELLS // (features * BINS))
        levels = 2 ** (depth + 1) - 1
        so_far = Trees(*(a[:, :, :levels].copy() for a in trees))
        found = []
        for low in range(0, len(open_nodes), at_once):
            part = open_nodes[low:low + at_once]
            counted = rows.mapInArrow(count_cells(
                so_far, part // shape[2] * levels + part % shape[2], part, folds, features, seed), CELL_SCHEMA)
            found += best_cuts(counted).collect()
        options: dict[int, list] = {}
        for r in sorted(found, key=lambda r: (r["node"], r["feature"])):
            share[r["node"]] = r["p"] / r["w"]
            if r["gain"] > 1e-9:
                options.setdefault(r["node"], []).append(r)
        grown = []
        for node, cuts in options.items():
            # Each node may use a random part of the features that tell its rows apart.
            some = rng.permutation(len(cuts))[:math.ceil(math.sqrt(len(cuts)))]
            best = max((cuts[i] for i in some), key=lambda r: (r["gain"], -r["feature"]))
            feature[node], cut[node] = best["feature"], best["bin"]
            tree, own = divmod(node, shape[2])
            left = tree * shape[2] + 2 * own + 1
            wl, pl, w, p = best["wl"], best["pl"], best["w"], best["p"]
            share[left], share[left + 1] = pl / wl, (p - pl) / (w - wl)
            grown += [n for n in (left, left + 1) if 0 < share[n] < 1]
        open_nodes = np.array(grown, np.int64)
        if not grown:
            break
    return trees


def forest_cv(df: DataFrame, group_cols: list[str], features: list[str], label: str = "label", fold_col: str = "fold",
              k: int = 5, num_trees: int = 10, max_depth: int = 10, seed: int = 7) -> DataFrame:
    """Held-out class-1 probability of random forests, one per group and fold. Adds column ``score``.

    Each forest learns from the other folds of its group: trees on bootstrap samples, cuts
    between at most 32 bins a feature, with a random part of the features tried in each
    node. The same rows and seed give the same scores. A group without rows in other folds
    gets null. Trees are held by the driver and every task: 6 bytes a node, at most
    2^(max_depth + 1) nodes a tree.
    """
    checkpoint_root(df.sparkSession)
    at = [i / BINS for i in range(1, BINS)]
    edges = df.groupBy(*group_cols).agg(F.array(*[
        F.array_distinct(F.percentile_approx(F.col(c).cast("double"), at, 10_000)) for c in features]).alias("_edges"))
    numbered = [(*r, i) for i, r in enumerate(sorted(df.select(*group_cols).distinct().collect(), key=str))]
    if not numbered:
        return df.withColumn("score", F.lit(None).cast("double"))
    schema = ", ".join(f"`{c}` {t}" for c, t in df.select(*group_cols).dtypes) + ", _group int"
    models = edges.join(df.sparkSession.createDataFrame(numbered, schema), group_cols)

    def edges_below(number: int, feature: str) -> Column:
        return F.size(F.filter(F.get("_edges", number), lambda edge: F.col(feature) > edge)).cast("tinyint")

    binned = df.join(models, group_cols, "left").withColumn(
        "_bins", F.array(*[edges_below(i, c) for i, c in enumerate(features)]))
    rows = binned.select("_group", F.col(fold_col).cast("int").alias("_fold"), F.col(label).cast("int").alias("_label"),
                         F.xxhash64(*df.columns).alias("_key"), "_bins").checkpoint()
    trees = grow(rows, len(numbered), k, len(features), num_trees, max_depth, seed)

    def score(parts: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for group, fold, own in parts:
            model = group.to_numpy(zero_copy_only=False) * k + fold.to_numpy(zero_copy_only=False) - 1
            leaf = trees.leaves(model, own.flatten().to_numpy().reshape(len(model), -1))
            share = trees.share[model[:, None], np.arange(num_trees), leaf].astype(float)
            # Of very few rows a tree's sample may hold none; such a tree has no say.
            grown = np.count_nonzero(~np.isnan(share), axis=1)
            yield pa.array(np.nansum(share, axis=1) / np.maximum(grown, 1), mask=grown == 0)

    score.__annotations__ = {"parts": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    scored = binned.withColumn("score", F.arrow_udf(score, "double")("_group", F.col(fold_col).cast("int"), "_bins"))
    return scored.select(*df.columns, "score")
