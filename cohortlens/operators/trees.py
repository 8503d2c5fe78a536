"""Boosted trees and random forests, grown level by level for several fits at once.

Each task keeps a part of the feature profiles as arrays of bin numbers. For a level of
the trees it adds up what falls into each bin of each node, and only these sums leave
the task. One job thus serves a level of all fits, which differ in the profiles that
count for them: a model and those of its cross-validation cost few jobs more than one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.storage import ensure_checkpoint_dir

#: Features of few values are counted together, up to so many combinations.
JOINED_VALUES = 1024
#: Boosting stages after which the way that scores were computed is cut off.
CHECKPOINT_STAGES = 25


class Part(NamedTuple):
    """Profiles of one task. Features are bin numbers; ``joined`` has one number for each of
    the ``feature_groups``, and ``counts`` has a line for each fit."""

    bins: np.ndarray
    joined: np.ndarray
    label: np.ndarray
    counts: np.ndarray
    scores: np.ndarray


class Trees(NamedTuple):
    """Trees of equal depth, one a line. A node sends values above its threshold (bins above
    its cut) right; one that is not split sends all left. ``value`` is that of the leaves."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray


def unsplit(trees: int, depth: int) -> Trees:
    nodes = (trees, 2**depth - 1)
    return Trees(np.zeros(nodes, np.int64), np.full(nodes, np.iinfo(np.int64).max), np.zeros(nodes),
                 np.zeros((trees, 2**depth)))


def split_points(profiles: DataFrame, features: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """Thresholds of each feature: halfway between all its values, or between quantiles if it has over ``max_bins``."""
    values = profiles.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in features])).alias("feature", "value"))
    values = values.where("value IS NOT NULL AND NOT isnan(value)").distinct()
    sizes = {r.feature: r["count"] for r in values.groupBy("feature").count().collect()}
    many = [i for i, size in sizes.items() if size > max_bins]
    found = {i: [] for i in range(len(features))}
    for r in values.where(~F.col("feature").isin(many)).collect():
        found[r.feature].append(r.value)
    if many:
        shares = [k / (max_bins - 1) for k in range(max_bins)]
        found |= dict(zip(many, profiles.approxQuantile([features[i] for i in many], shares, 1 / (8 * max_bins))))
    points = [np.unique(np.array(found[i], float)) for i in range(len(features))]
    return [(x[1:] + x[:-1]) / 2 for x in points]


def feature_groups(sizes: np.ndarray) -> list[slice]:
    """Neighbouring features with at most ``JOINED_VALUES`` combinations of bins."""
    starts, combinations = [0], 1
    for i, size in enumerate(sizes):
        combinations *= int(size)
        if combinations > JOINED_VALUES:
            starts.append(i)
            combinations = int(size)
    return [slice(*ends) for ends in zip(starts, [*starts[1:], len(sizes)])]


def parts_of(profiles: DataFrame, features: Sequence[str], counts: Sequence[str], points: list[np.ndarray]) -> RDD:
    """The partitions of ``profiles`` as one ``Part`` each; a missing value counts as the lowest."""

    sizes = np.array([len(edges) + 1 for edges in points])
    groups = feature_groups(sizes)
    empty = pd.DataFrame(columns=[*features, "label", *counts], dtype=float)

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([empty, *frames])
        bins = [np.searchsorted(edges, rows[c].fillna(-np.inf).to_numpy(float)) for c, edges in zip(features, points)]
        yield pd.DataFrame({
            "size": [len(rows)], "bins": [np.array(bins, np.uint8).tobytes()],
            "label": [rows["label"].to_numpy(np.int8).tobytes()],
            "counts": [rows[list(counts)].to_numpy(float).T.tobytes()],
        })

    def unpack(row) -> Part:
        table = np.frombuffer(row.counts).reshape(len(counts), row.size)
        bins = np.frombuffer(row.bins, np.uint8).reshape(len(features), row.size)
        joined = np.array([np.ravel_multi_index(tuple(bins[group]), sizes[group]) for group in groups], np.uint16)
        return Part(bins, joined, np.frombuffer(row.label, np.int8), table, np.zeros(table.shape))

    ensure_checkpoint_dir(profiles.sparkSession)
    packed = profiles.mapInPandas(pack, "size long, bins binary, label binary, counts binary")
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def nodes_at(table: np.ndarray, feature: np.ndarray, limit: np.ndarray, level: int, rows: np.ndarray) -> np.ndarray:
    """Place in the level of one tree's node that each of ``rows`` comes to; ``table`` has a line for each feature."""
    values, size = table.reshape(-1), table.shape[1]
    place = np.zeros(len(rows), np.int64)
    for above in range(level):
        nodes = slice(2**above - 1, 2 ** (above + 1) - 1)
        place = 2 * place + (values.take((feature[nodes] * size).take(place) + rows) > limit[nodes].take(place))
    return place


def best_splits(tried: np.ndarray, sizes: np.ndarray, sums: np.ndarray, weights: np.ndarray | None = None) -> tuple:
    """The split of each node that makes its sides most alike inside: feature, cut, gain, sums left and right.

    ``tried`` has the features of each node, and ``sums`` two lines with the sums of their
    bins, one after another: of rows and of targets, to lower the variance of targets, or
    with ``weights`` of the rows of both labels, to lower their Gini impurity. Of splits
    that are equally good the first counts.
    """
    width = sizes[tried.reshape(-1)]
    ends = np.cumsum(width)
    running = np.cumsum(sums, axis=1)
    before = np.where(ends > width, running[:, ends - width - 1], 0)
    left = running - np.repeat(before, width, axis=1)
    whole = np.repeat(running[:, ends - 1] - before, width, axis=1)
    right = whole - left

    def likeness(x):
        if weights is None:
            return x[1] ** 2 / x[0]
        x = x * weights[:, None]
        return (x**2).sum(axis=0) / x.sum(axis=0)

    def rows(x):
        return x[0] if weights is None else x.sum(axis=0)

    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((rows(left) > 0) & (rows(right) > 0), likeness(left) + likeness(right) - likeness(whole), 0.0)
    starts = (ends - width)[:: tried.shape[1]]
    top = np.maximum.reduceat(gain, starts)
    per_node = np.diff(np.append(starts, len(gain)))
    good = np.flatnonzero(gain >= np.repeat(top - 1e-9 * np.abs(top), per_node))
    at = good[np.searchsorted(good, starts)]
    segment = np.searchsorted(ends, at, side="right")
    split = top > 1e-9
    return (
        np.where(split, tried.reshape(-1)[segment], 0),
        np.where(split, at - (ends - width)[segment], np.iinfo(np.int64).max), np.where(split, top, 0.0),
        np.where(split, left[:, at], whole[:, at]), np.where(split, right[:, at], 0),
    )


def _targets(part: Part, fit: int, first: bool) -> np.ndarray:
    """What the next tree is to predict: the label as -1 or 1, then the falling slope of the log-loss."""
    label = 2.0 * part.label - 1
    return label if first else 4 * label / (1 + np.exp(2 * label * part.scores[fit]))


def _target_sums(part: Part, trees: Trees, level: int, sizes: np.ndarray, first: bool) -> np.ndarray:
    """Rows and targets in each bin of all features, for each fit and node of a level."""
    rows, groups = np.arange(part.bins.shape[1]), feature_groups(sizes)
    tables = [np.empty((len(part.counts), 2, 2**level * int(sizes[group].prod()))) for group in groups]
    for fit, counts in enumerate(part.counts):
        nodes = nodes_at(part.bins, trees.feature[fit], trees.cut[fit], level, rows)
        targets = counts * _targets(part, fit, first)
        for table, joined in zip(tables, part.joined):
            place = nodes * (table.shape[2] >> level) + joined
            for line, weights in enumerate((counts, targets)):
                table[fit, line] = np.bincount(place, weights, table.shape[2])
    sums = []
    for table, group in zip(tables, groups):
        table = table.reshape(len(part.counts), 2, 2**level, *sizes[group])
        features = range(3, table.ndim)
        sums += [table.sum(axis=tuple(other for other in features if other != feature)) for feature in features]
    return np.concatenate(sums, axis=3)


def _scored(part: Part, trees: Trees, depth: int) -> Part:
    rows = np.arange(part.bins.shape[1])
    return part._replace(scores=np.array([
        scores + trees.value[fit].take(nodes_at(part.bins, trees.feature[fit], trees.cut[fit], depth, rows))
        for fit, scores in enumerate(part.scores)
    ]))


def _total(sums: RDD) -> np.ndarray:
    return np.sum(sums.collect(), axis=0)


def boosted_trees(parts: RDD, sizes: np.ndarray, fits: int, stages: int, depth: int, step: float) -> list[Trees]:
    """For each fit, a tree for each stage, whose values add up to half the log-odds of label 1."""
    tried, grown, stored = np.tile(np.arange(len(sizes)), (2**depth, 1)), [], [parts]
    for stage in range(stages):
        trees = unsplit(fits, depth)
        for level in range(depth):
            sums = _total(stored[-1].map(partial(_target_sums, trees=trees, level=level, sizes=sizes, first=not stage)))
            for fit in range(fits):
                put(trees, fit, level, best_splits(tried[: 2**level], sizes, sums[fit].reshape(2, -1)),
                    lambda x: (1.0 if not stage else step) * x[1] / np.maximum(x[0], 1))
            if level == 0:  # scores of this stage are now stored
                for old in stored[:-1]:
                    old.unpersist()
                stored = stored[-1:]
        grown.append(trees)
        stored.append(stored[-1].map(partial(_scored, trees=trees, depth=depth)).persist(StorageLevel.MEMORY_AND_DISK))
        if (stage + 1) % CHECKPOINT_STAGES == 0:
            stored[-1].checkpoint()
    for old in stored:
        old.unpersist()
    return [Trees(*[np.array([lines[fit] for lines in stages]) for stages in zip(*grown)]) for fit in range(fits)]


def put(trees: Trees, tree: int, level: int, splits: tuple, value_of: Callable[[np.ndarray], np.ndarray]) -> None:
    """Enter the splits of a level; those of the last level also give the leaves their values."""
    feature, cut, gain, left, right = splits
    nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
    trees.feature[tree, nodes], trees.cut[tree, nodes], trees.gain[tree, nodes] = feature, cut, gain
    if nodes.stop == trees.feature.shape[1]:
        trees.value[tree, 0::2], trees.value[tree, 1::2] = value_of(left), value_of(right)


#: How often a profile is drawn into a tree's sample: Poisson numbers of mean 1, by a random 16-bit number.
_DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16))


def _features_tried(seed: int, tree: int, level: int, features: int, tried: int) -> np.ndarray:
    order = np.random.default_rng([seed, tree, level]).random((2**level, features)).argsort(axis=1)
    return np.sort(order[:, :tried], axis=1)


def forests(parts: RDD, sizes: np.ndarray, fits: int, count: int, depth: int, tried: int, seed: int) -> list[Trees]:
    """For each fit, ``count`` trees on samples of the profiles, with ``tried`` features at each node.

    Both labels weigh the same in all. A leaf's value is the share of label 1.
    """
    labels = _total(parts.map(lambda part: [np.bincount(part.label, counts, 2) for counts in part.counts]))
    weights = labels.sum(axis=1, keepdims=True) / (np.maximum(labels, 1) * np.maximum((labels > 0).sum(axis=1, keepdims=True), 1))
    grown = [unsplit(count, depth) for _ in range(fits)]

    def label_sums(index: int, found: Iterable[Part], level: int, known: Broadcast) -> Iterator[tuple]:
        for part in found:
            for tree in range(count):
                features = _features_tried(seed, tree, level, len(sizes), tried)
                width = sizes[features]
                starts = (np.cumsum(width) - width.reshape(-1)).reshape(width.shape)
                drawn = _DRAWS[np.random.default_rng([seed, tree, index]).integers(0, 1 << 16, len(part.label), np.uint16)]
                for fit, counts in enumerate(part.counts):
                    rows = np.flatnonzero(drawn * counts)
                    often = (drawn * counts)[rows]
                    place = nodes_at(part.bins, known.value[fit].feature[tree], known.value[fit].cut[tree], level, rows)
                    first = np.where(part.label[rows] == 1, width.sum(), 0)
                    sums = np.zeros(2 * int(width.sum()))
                    for feature, start in zip(features.T, starts.T):
                        bins = part.bins.reshape(-1).take((feature * part.bins.shape[1]).take(place) + rows)
                        sums += np.bincount(first + start.take(place) + bins, often, len(sums))
                    yield (fit, tree), sums.astype(np.int64)

    def split(found: tuple, level: int) -> tuple:
        (fit, tree), sums = found
        features = _features_tried(seed, tree, level, len(sizes), tried)
        return fit, tree, best_splits(features, sizes, sums.reshape(2, -1), weights[fit])

    for level in range(depth):
        known = parts.context.broadcast(grown)
        sums = parts.mapPartitionsWithIndex(partial(label_sums, level=level, known=known))
        for fit, tree, splits in sums.reduceByKey(np.add).map(partial(split, level=level)).collect():
            put(grown[fit], tree, level, splits,
                lambda x: x[1] * weights[fit, 1] / np.maximum((x * weights[fit][:, None]).sum(axis=0), 1e-300))
        known.unpersist()
    return grown


class TreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Trees that give rows a ``probability`` vector, as other classifiers do."""

    inputCols = Param(Params._dummy(), "inputCols", "features in the order of their numbers")
    feature = Param(Params._dummy(), "feature", "feature of each node, for each tree")
    threshold = Param(Params._dummy(), "threshold", "highest value that goes left, for each node")
    value = Param(Params._dummy(), "value", "value of each leaf, for each tree")
    importances = Param(Params._dummy(), "importances", "share of each feature in the gains of all splits")

    @classmethod
    def of(cls, trees: Trees, features: Sequence[str], points: list[np.ndarray]) -> TreesModel:
        edges = [np.append(x, np.inf) for x in points]
        threshold = [[float(edges[f][min(c, len(edges[f]) - 1)]) for f, c in zip(*tree)] for tree in zip(trees.feature, trees.cut)]
        gains = np.array([np.bincount(f, g, len(features)) for f, g in zip(trees.feature, trees.gain)])
        gains = cls.gains(gains).sum(axis=0)
        return cls()._set(
            inputCols=list(features), feature=trees.feature.tolist(), threshold=threshold, value=trees.value.tolist(),
            importances=(gains / (gains.sum() or 1)).tolist(),
        )

    @staticmethod
    def gains(by_tree: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    @staticmethod
    def probability(values: np.ndarray, trees: int) -> np.ndarray:
        """Probability of label 1 from the sum of a row's leaves."""
        raise NotImplementedError

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault("importances"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature, threshold, value = (np.array(self.getOrDefault(name)) for name in ("feature", "threshold", "value"))
        level, probability = value.shape[1].bit_length() - 1, self.probability

        @F.pandas_udf("double")
        def of_label_1(features: pd.DataFrame) -> pd.Series:
            table, rows = features.to_numpy(float).T.copy(), np.arange(len(features))
            leaves = sum(v.take(nodes_at(table, f, t, level, rows)) for f, t, v in zip(feature, threshold, value))
            return pd.Series(probability(leaves, len(value)))

        found = of_label_1(F.struct(*[F.col(c).cast("double") for c in self.getOrDefault("inputCols")]))
        return dataset.withColumn("probability", array_to_vector(F.array(1 - found, found)))


class ForestModel(TreesModel):
    """Mean of the trees' shares of label 1."""

    @staticmethod
    def gains(by_tree: np.ndarray) -> np.ndarray:
        return by_tree / np.maximum(by_tree.sum(axis=1, keepdims=True), 1e-300)

    @staticmethod
    def probability(values: np.ndarray, trees: int) -> np.ndarray:
        return values / trees


class BoostedTreesModel(TreesModel):
    """Trees whose values add up to half the log-odds of label 1."""

    @staticmethod
    def gains(by_tree: np.ndarray) -> np.ndarray:
        return by_tree

    @staticmethod
    def probability(values: np.ndarray, trees: int) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * values))
