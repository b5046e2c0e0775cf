"""Feature importances of a random forest, grown from binned rows on any number of tasks.

Values are put into at most 256 bins by quantile, and equal binned rows are kept once with their number
(*cells*). Each tree draws its bootstrap rows from the cells. While a node has more than ``NODE_CELLS``
cells, tasks count its classes by bin and the counts are added up to find its split. Nodes with fewer
cells are sent to one task each, which grows what lies below them. Draws and the features tried at a node
are seeded by tree, block of cells and node, and counts are whole numbers, so the forest depends neither
on the cluster nor on ``NODE_CELLS``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.learners.pattern_logistic import compute_partitions
from casegrain.operators.ordered import uniform_hash
from casegrain.session import ship_package, shuffles_deleted

NODE_CELLS = 1_000_000
BLOCK_CELLS = 1 << 14
#: Rows from which the bounds of bins are found. All rows are counted in the bins.
BOUND_ROWS = 1 << 17
#: Trees that are grown together draw this many bytes of cells, or make up at least ``LEAST_TREES``.
GROUP_BYTES = 1 << 28
LEAST_TREES = 16
#: Groups of trees that are grown at the same time, so that cores don't wait for the last node of a group.
GROUPS_AT_ONCE = 2
#: Nodes of one tree whose counts are held at the same time.
NODES_AT_ONCE = 1024
#: Cells that are looked at together; what is made from them fits a core's cache.
SLICE_CELLS = 1 << 14
#: What the leaves below a node predict, as a sum.
ZERO, ONE = 1, 2
COUNTS_SCHEMA = "tree int, node int, counts binary"
DRAWN_SCHEMA = "tree int, node int, cells binary, positive binary, drawn binary"
GROWN_SCHEMA = "tree int, node int, leaves int, gains array<double>"


def thresholds(rows: DataFrame, features: list[str], key: str, bins: int) -> list[np.ndarray]:
    """Upper bounds of all bins but the last, per feature; a feature of few values has a bin for each.

    Where there are more than ``BOUND_ROWS`` rows, the quantiles are those of about as many, chosen by a hash of
    ``key``. Unlike estimates over all rows, they don't depend on the order in which tasks end.
    """
    share = min(1.0, BOUND_ROWS / max(1, rows.count()))
    found = rows.where(uniform_hash(0, "bounds", key) < share) \
        .agg(*[F.percentile(F.col(f).cast("double"), F.array(*[F.lit(k / bins) for k in range(1, bins)])) for f in features]).first()
    distinct = rows.agg(*[F.approx_count_distinct(f) for f in features]).first()
    few = [f for f, values in zip(features, distinct, strict=True) if values <= 2 * bins]
    listed = dict(zip(few, rows.agg(*[F.collect_set(F.col(f).cast("double")) for f in few]).first(), strict=True)) if few else {}
    return [np.unique(listed[f])[:-1] if f in listed and len(listed[f]) <= bins else np.unique(quantiles or [])
            for f, quantiles in zip(features, found, strict=True)]


def _binned(bounds: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.searchsorted(b, batch.column(i).to_numpy(zero_copy_only=False)) for i, b in enumerate(bounds)]
            packed = np.ascontiguousarray(np.stack(columns, axis=1).astype(np.uint8))
            cells = pa.Array.from_buffers(pa.binary(len(bounds)), len(packed), [None, pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([cells.cast(pa.binary()), batch.column(len(bounds))], ["cell", "positive"])
    return run


def _block(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["cell", "positive"])
    return pd.DataFrame({"block": cells["block"].head(1), "cells": [b"".join(cells["cell"])],
                         "positive": [cells["positive"].to_numpy(bool).tobytes()],
                         "rows": [cells["rows"].to_numpy(np.int64).tobytes()]})


def tried_features(seed: int, tree: int, nodes: np.ndarray, size: int) -> np.ndarray:
    """The features tried at each of ``nodes``: the square root of their number, drawn without replacement.

    The first of equally good features is taken, so their order counts. As in MLlib, a feature drawn later
    takes the place of an earlier one, which leaves the first features in front.
    """
    with np.errstate(over="ignore"):
        x = (nodes.astype(np.uint64)[:, None] << np.uint64(8)) + np.arange(size, dtype=np.uint64)
        x += np.uint64(tree) << np.uint64(32)
        x += np.uint64(seed) << np.uint64(48)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(32)
    number = math.ceil(math.sqrt(size))
    tried = np.tile(np.arange(number), (len(nodes), 1))
    for later in range(number, size):
        place = ((x[:, later] >> np.uint64(11)) * 2.0 ** -53 * (later + 1)).astype(int)
        taken = np.flatnonzero(place < number)
        tried[taken, place[taken]] = later
    return tried


def picked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values`` at ``places``, which are known to exist: not checking them takes half the time."""
    return values.take(places, mode="clip")


def class_counts(cells: np.ndarray, positive: np.ndarray, drawn: np.ndarray, at: np.ndarray,
                 tried: np.ndarray, bins: int) -> np.ndarray:
    """Drawn rows and positive ones by (node, tried feature, bin); ``at`` is each cell's place in ``tried``, in order."""
    (nodes, features), width = tried.shape, cells.shape[1]
    counts, starts = np.zeros((2, nodes, features, bins)), np.arange(0, SLICE_CELLS * width, width)
    for first in range(0, len(cells), SLICE_CELLS):
        part = slice(first, first + SLICE_CELLS)
        values, here, rows = cells[part].reshape(-1), at[part].astype(np.int64), drawn[part]
        low, high = here[0], here[-1] + 1
        ones = np.flatnonzero(positive[part])
        positive_rows, base = rows[ones], (here - low) * bins
        for j in range(features):
            where = base + picked(values, starts[:len(here)] + picked(tried[:, j], here))
            counts[0, low:high, j] += np.bincount(where, rows, (high - low) * bins).reshape(-1, bins)
            counts[1, low:high, j] += np.bincount(where[ones], positive_rows, (high - low) * bins).reshape(-1, bins)
    return counts


def best_splits(counts: np.ndarray, tried: np.ndarray) -> dict[str, np.ndarray]:
    """Each node's split with the largest fall of Gini impurity times rows, and the counts of its two sides."""
    left = np.cumsum(counts, axis=3)
    whole = left[..., -1:]
    right = whole - left

    def purity(side: np.ndarray) -> np.ndarray:
        rows, ones = side[0], side[1]
        return (ones ** 2 + (rows - ones) ** 2) / np.maximum(rows, 1)

    gains = np.where((left[0] > 0) & (right[0] > 0), purity(left) + purity(right) - purity(whole), 0.0)
    nodes, _, bins = gains.shape
    best = gains.reshape(nodes, -1).argmax(axis=1)
    every, feature, bound = np.arange(nodes), best // bins, best % bins
    gain = gains[every, feature, bound]
    return {"feature": tried[every, feature], "bound": bound,
            "gain": np.where(gain > 1e-9 * whole[0, :, 0, 0], gain, 0.0),
            "sides": np.stack([left[:, every, feature, bound], right[:, every, feature, bound]], axis=2),
            "whole": whole[:, :, 0, 0]}


def majority(counts: np.ndarray) -> np.ndarray:
    """What a leaf with these counts predicts."""
    return np.where(2 * counts[1] > counts[0], ONE, ZERO)


def next_places(cells: np.ndarray, at: np.ndarray, split: dict[str, np.ndarray], place: np.ndarray) -> np.ndarray:
    """Each cell's place among the nodes of the next level; ``place`` has those of the two sides of each split."""
    width, found = cells.shape[1], np.empty_like(at)
    starts = np.arange(0, SLICE_CELLS * width, width)
    for first in range(0, len(cells), SLICE_CELLS):
        part = slice(first, first + SLICE_CELLS)
        here = at[part].astype(np.int64)
        value = picked(cells[part].reshape(-1), starts[:len(here)] + picked(split["feature"], here))
        found[part] = picked(place.reshape(-1), 2 * here + (value > picked(split["bound"], here)))
    return found


def grow(cells: np.ndarray, positive: np.ndarray, drawn: np.ndarray, tree: int, node: int,
         depth: int, bins: int, seed: int) -> tuple[int, np.ndarray]:
    """What the leaves below ``node`` predict, and each feature's total gain there.

    Nodes are numbered from 1; those below node i are 2 i and 2 i + 1. As in MLlib, splits whose leaves
    all predict the same are taken back.
    """
    size = cells.shape[1]
    # Cells of whole 8 bytes are moved as numbers. There are too few nodes to exceed 16 bits, which sort fastest.
    cells, drawn = np.pad(cells, ((0, 0), (0, -size % 8))), drawn.astype(float)
    nodes, at, levels = np.array([node]), np.zeros(len(cells), np.uint16), []
    while len(nodes):
        tried = tried_features(seed, tree, nodes, size)
        parts = []
        for first in range(0, len(nodes), NODES_AT_ONCE):
            part = slice(*np.searchsorted(at, (first, first + NODES_AT_ONCE)))
            some = tried[first:first + NODES_AT_ONCE]
            parts.append(best_splits(class_counts(cells[part], positive[part], drawn[part], at[part] - np.uint16(first), some, bins), some))
        split = {k: np.concatenate([p[k] for p in parts], axis=1 if k in ("sides", "whole") else 0) for k in parts[0]}
        sides = split["sides"]
        mixed = (sides[1] > 0) & (sides[1] < sides[0])
        deeper = mixed & (split["gain"] > 0)[:, None] & (int(nodes[0]).bit_length() < depth)
        levels.append((split, deeper))
        nodes = (2 * nodes[:, None] + [0, 1])[deeper]
        at = next_places(cells, at, split, np.where(deeper, np.cumsum(deeper).reshape(deeper.shape) - 1, len(nodes)))
        # Cells stay in order of their nodes.
        kept = np.argsort(at, kind="stable")[:np.count_nonzero(at < len(nodes))]
        cells = cells.view(np.uint64).take(kept, axis=0, mode="clip").view(np.uint8)
        positive, drawn, at = picked(positive, kept), picked(drawn, kept), picked(at, kept)
    gains, below = np.zeros(size), np.empty(0, int)
    for split, deeper in reversed(levels):
        leaves = majority(split["sides"])
        leaves[deeper] = below
        below = np.where(split["gain"] > 0, leaves[:, 0] | leaves[:, 1], majority(split["whole"]))
        np.add.at(gains, split["feature"], np.where(below == ZERO | ONE, split["gain"], 0.0))
    return int(below[0]), gains


Splits = dict[int, dict[int, tuple[int, int]]]


def _draws(trees: range, splits: Splits, size: int, seed: int) -> Callable:
    """A function that gives (tree, cells, positive, drawn, node) of a block for each tree; nodes follow ``splits``."""
    def draw(block: int, cells: bytes, positive: bytes, rows: bytes):
        cells = np.frombuffer(cells, np.uint8).reshape(-1, size)
        positive, rows = np.frombuffer(positive, bool), np.frombuffer(rows, np.int64)
        for tree in trees:
            drawn = np.random.default_rng([seed, tree, block]).poisson(rows)
            taken = np.flatnonzero(drawn)
            x, nodes = cells.take(taken, axis=0, mode="clip"), np.ones(len(taken), np.int64)
            for node, (feature, bound) in sorted(splits.get(tree, {}).items()):
                here = np.flatnonzero(nodes == node)
                nodes[here] = 2 * node + (x[here, feature] > bound)
            yield tree, x, picked(positive, taken), picked(drawn, taken), nodes
    return draw


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for pdf in batches:
        yield from pdf[["block", "cells", "positive", "rows"]].itertuples(index=False, name=None)


def _count_large(draw: Callable, large: dict[int, list[int]], bins: int, size: int, seed: int):
    def run(batches):
        totals: dict[tuple[int, int], np.ndarray] = {}
        for block in _blocks(batches):
            for tree, cells, positive, drawn, nodes in draw(*block):
                for node in large.get(tree, ()):
                    here = np.flatnonzero(nodes == node)
                    at, tried = np.zeros(len(here), np.int64), tried_features(seed, tree, np.array([node]), size)
                    rows = class_counts(cells[here], positive[here], drawn[here], at, tried, bins)
                    # The number of cells on each side tells whether a task can take it.
                    number = class_counts(cells[here], positive[here], np.ones(len(at)), at, tried, bins)[:1]
                    totals[tree, node] = totals.get((tree, node), 0) + np.concatenate([rows, number])
        yield pd.DataFrame([(*k, v.tobytes()) for k, v in totals.items()], columns=["tree", "node", "counts"])
    return run


def _add_counts(parts: pd.DataFrame) -> pd.DataFrame:
    return parts.head(1).assign(counts=[np.sum([np.frombuffer(c) for c in parts["counts"]], axis=0).tobytes()])


def _send_small(draw: Callable, small: dict[int, set[int]]):
    def run(batches):
        for block in _blocks(batches):
            out = []
            for tree, cells, positive, drawn, nodes in draw(*block):
                for node in small.get(tree, ()):
                    here = np.flatnonzero(nodes == node)
                    if len(here):
                        out.append((tree, node, cells[here].tobytes(), positive[here].tobytes(), drawn[here].astype(np.int32).tobytes()))
            yield pd.DataFrame(out, columns=["tree", "node", "cells", "positive", "drawn"])
    return run


def _grow_small(size: int, depth: int, bins: int, seed: int):
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        cells, positive, drawn = (np.frombuffer(b"".join(parts[c]), t)
                                  for c, t in (("cells", np.uint8), ("positive", bool), ("drawn", np.int32)))
        tree, node = int(parts["tree"].iloc[0]), int(parts["node"].iloc[0])
        leaves, gains = grow(cells.reshape(-1, size), positive, drawn, tree, node, depth, bins, seed)
        return pd.DataFrame({"tree": [tree], "node": [node], "leaves": [leaves], "gains": [gains]})
    return run


def importances(rows: DataFrame, features: list[str], label: str, key: str, trees: int, depth: int, bins: int,
                seed: int, node_cells: int = NODE_CELLS) -> list[float]:
    """Mean fall of Gini impurity by feature, with a sum of 1, over ``trees`` trees that predict ``label`` (0 or 1).

    ``rows`` has no nulls in ``features`` and is read several times. All importances are 0 if no tree splits.
    """
    spark, size = rows.sparkSession, len(features)
    ship_package(spark)
    bounds = thresholds(rows, features, key, bins)
    with shuffles_deleted(spark):
        cells = rows.select(*[F.col(f).cast("double") for f in features], (F.col(label) == 1).alias("positive")) \
            .mapInArrow(_binned(bounds), "cell binary, positive boolean") \
            .groupBy("cell", "positive").agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
        total = cells.count()
        count = math.ceil(total / BLOCK_CELLS)
        blocks = cells.withColumn("block", F.pmod(F.xxhash64("cell", "positive"), F.lit(max(1, count))).cast("int")) \
            .repartition(compute_partitions(spark, count), "block").groupBy("block") \
            .applyInPandas(_block, "block int, cells binary, positive binary, rows binary").checkpoint(eager=True)
        at_once = max(LEAST_TREES, GROUP_BYTES // max(1, total * (size + 5)))
        sums = np.zeros(size)
        groups = [range(first, min(trees, first + at_once)) for first in range(0, trees, at_once)]
        with ThreadPoolExecutor(max_workers=GROUPS_AT_ONCE) as pool:
            grown = pool.map(lambda group: _grow_trees(blocks, group, total, size, depth, bins, seed, node_cells), groups)
            for gains in chain.from_iterable(grown):
                sums += gains / (gains.sum() or 1.0)
    return (sums / (sums.sum() or 1.0)).tolist()


def _grow_trees(blocks: DataFrame, trees: range, total: int, size: int, depth: int, bins: int, seed: int,
                node_cells: int) -> list[np.ndarray]:
    """Each tree's gain by feature."""
    spark = blocks.sparkSession
    splits: Splits = {t: {} for t in trees}
    gained: dict[int, dict[int, float]] = {t: {} for t in trees}
    leaves: dict[tuple[int, int], int] = {}
    small: dict[int, set[int]] = {t: set() if total > node_cells else {1} for t in trees}
    large = {t: [1] for t in trees} if total > node_cells else {}
    while large:
        counted = blocks.mapInPandas(_count_large(_draws(trees, splits, size, seed), large, bins, size, seed), COUNTS_SCHEMA) \
            .groupBy("tree", "node").applyInPandas(_add_counts, COUNTS_SCHEMA)
        following: dict[int, list[int]] = {}
        # A few nodes per tree, each with its counts by bin.
        for tree, node, counts in counted.collect():
            tried = tried_features(seed, tree, np.array([node]), size)
            split = best_splits(np.frombuffer(counts).reshape(3, 1, -1, bins), tried)
            if split["gain"][0] <= 0:
                leaves[tree, node] = int(majority(split["whole"])[0])
                continue
            splits[tree][node] = int(split["feature"][0]), int(split["bound"][0])
            gained[tree][node] = float(split["gain"][0])
            for child, side in ((2 * node, split["sides"][:, 0, 0]), (2 * node + 1, split["sides"][:, 0, 1])):
                if not 0 < side[1] < side[0] or child.bit_length() > depth:
                    leaves[tree, child] = int(majority(side))
                elif side[2] > node_cells:
                    following.setdefault(tree, []).append(child)
                else:
                    small[tree].add(child)
        large = following
    sent = blocks.mapInPandas(_send_small(_draws(trees, splits, size, seed), small), DRAWN_SCHEMA)
    tasks = compute_partitions(spark, sum(map(len, small.values())))
    grown = sent.repartition(tasks, "tree", "node").groupBy("tree", "node").applyInPandas(_grow_small(size, depth, bins, seed), GROWN_SCHEMA)
    gains = {t: np.zeros(size) for t in trees}
    for row in grown.collect():
        leaves[row.tree, row.node] = row.leaves
        gains[row.tree] += np.array(row.gains)
    for tree in trees:
        for node in sorted(splits[tree], reverse=True):
            leaves[tree, node] = leaves[tree, 2 * node] | leaves[tree, 2 * node + 1]
            if leaves[tree, node] == ZERO | ONE:
                gains[tree][splits[tree][node][0]] += gained[tree][node]
    return [gains[t] for t in trees]
