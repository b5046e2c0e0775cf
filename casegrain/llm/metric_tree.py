"""Exact nearest vectors by inner product with M-trees searched best-first.

Vectors are dealt to blocks, and each block is indexed as an M-tree: pages of routing vectors with
covering radii, above pages of data vectors, every entry with its distance to the page's own routing
vector. One more coordinate makes all vectors of a block equally long, so the largest inner product
is the smallest distance. A search opens the page that may hold the nearest vector first, and passes
over entries that the triangle inequality rules out by their stored distances.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrain.llm.text import settle
from casegrain.session import ship_package

#: Vectors in a block, queries that are held against a block at a time, and entries in a page.
BLOCK, QUERIES, PAGE = 16_384, 4_096, 128


class MetricTree:
    """An M-tree over integer vectors; built from the top by splitting a page around spread pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors.astype(float) ** 2).sum(1)
        self.longest = float(squares.max(initial=0.0))
        self.points = np.hstack([vectors.astype(float), np.sqrt(self.longest - squares)[:, None]])
        #: Per page: whether it is a leaf, its entries (pages or vectors), their routing vectors, their
        #: distances to the page's routing vector, and the radii that cover what lies below them.
        self.pages: list[tuple] = []
        self.root = self._build(np.arange(len(ids)), 0) if len(ids) else None

    def _distance(self, rows: np.ndarray, center: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[center]) ** 2).sum(1))

    def _build(self, rows: np.ndarray, center: int) -> int:
        if len(rows) > PAGE:
            pivots, nearest = [], np.full(len(rows), np.inf)
            owner = np.zeros(len(rows), int)
            while len(pivots) < min(PAGE, -(-2 * len(rows) // PAGE)) and nearest.max() > 0:
                pivots.append(rows[int(nearest.argmax())])
                far = self._distance(rows, pivots[-1])
                owner[far < nearest] = len(pivots) - 1
                nearest = np.minimum(nearest, far)
            if len(pivots) > 1:
                parts = [(p, rows[owner == k], float(nearest[owner == k].max())) for k, p in enumerate(pivots)]
            else:  # all alike: nothing to tell apart, so pages are filled in turn
                size = max(PAGE, -(-len(rows) // PAGE))
                parts = [(rows[k], rows[k:k + size], 0.0) for k in range(0, len(rows), size)]
            routing = np.array([p for p, _, _ in parts])
            entry = (False, np.array([self._build(part, p) for p, part, _ in parts]), routing,
                     self._distance(routing, center), np.array([radius for _, _, radius in parts]))
        else:
            entry = (True, rows, rows, self._distance(rows, center), np.zeros(len(rows)))
        self.pages.append(entry)
        return len(self.pages) - 1

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) but for id ``own``: largest scores, among equals smallest ids."""
        if self.root is None:
            return []
        length = float((query.astype(float) ** 2).sum()) + self.longest
        slack = 1e-6 * (1 + length**0.5)  # distances are rounded, scores are not
        far = lambda rows: np.sqrt(np.maximum(length - 2.0 * (self.vectors[rows] @ query), 0))
        best: list[tuple[int, int]] = []  # a heap of (score, -id) with the worst on top
        limit = np.inf
        queue = [(0.0, self.root, float(far(np.array([0]))[0]))]
        while queue:
            nearest, page, here = heapq.heappop(queue)
            if nearest > limit + slack:
                break
            leaf, entries, routing, above, radius = self.pages[page]
            open_ = np.flatnonzero(np.abs(here - above) - radius <= limit + slack)
            if leaf:
                rows = entries[open_]
                rows = rows[self.ids[rows] != own]
                scores, ids = self.vectors[rows] @ query, self.ids[rows]
                order = np.lexsort((ids, -scores))[:k]
                for score, i in zip(scores[order].tolist(), ids[order].tolist(), strict=True):
                    if len(best) < k:
                        heapq.heappush(best, (score, -i))
                    elif (score, -i) > best[0]:
                        heapq.heapreplace(best, (score, -i))
                if len(best) == k:
                    limit = max(length - 2.0 * best[0][0], 0) ** 0.5
            else:
                distance = far(routing[open_])
                for low, child, d in zip(np.maximum(distance - radius[open_], 0).tolist(), entries[open_].tolist(), distance.tolist(), strict=True):
                    if low <= limit + slack:
                        heapq.heappush(queue, (low, child, d))
        return sorted(((s, -i) for s, i in best), key=lambda b: (-b[0], b[1]))


def scaled(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def _stack(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    wide = max(map(len, vectors), default=0)
    if all(len(v) == wide for v in vectors):
        return np.stack(vectors.to_list()).astype(np.int64)
    return np.stack([np.pad(np.asarray(v, np.int64), (0, wide - len(v))) for v in vectors])


def _pack(rows: DataFrame, part: str, index: bool) -> DataFrame:
    """One row per value of ``part``, with its vectors in binary: a tree, or ids and vectors."""
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", kind="stable")
        ids, vectors = frame["id"].to_numpy(np.int64), _stack(frame["vector"])
        made = MetricTree(ids, vectors) if index else (ids, vectors)
        return pd.DataFrame({part: [int(frame[part].iloc[0])], "packed": [pickle.dumps(made, protocol=5)]})

    return rows.groupBy(part).applyInPandas(pack, f"{part} int, packed binary")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query its ``k`` best matches among all other rows: ``query_id``, ``rank``, ``id``, ``score``.

    ``vectors(id, vector)`` holds whole numbers below about 2^24, whose products are exact. ``is_query``
    picks the queries. Ties go to the smaller id; a row is not matched with rows of its own id. Null
    ids or vectors take no part, and vectors shorter than others end in zeros. Queries meet every
    block, in batches, so neither side has to fit into one task.
    """
    ship_package(vectors.sparkSession)
    rows = settle(vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
                  .withColumn("asks", F.coalesce(is_query, F.lit(False))), "vectors")
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, batches = -(-count // BLOCK) or 1, -(-asking // QUERIES) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    trees = _pack(rows.withColumn("block", deal(blocks)), "block", True)
    queries = _pack(rows.where("asks").withColumn("batch", deal(batches)), "batch", False)
    meetings = (trees.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
                .join(queries.withColumnRenamed("packed", "queries"), "batch")
                .repartition(blocks * batches, "block", "batch"))

    def search(parts: Iterator) -> Iterator:
        import pyarrow as pa

        for part in parts:
            for packed, asked in zip(part.column(0), part.column(1), strict=True):
                tree, (ids, asking) = pickle.loads(packed.as_py()), pickle.loads(asked.as_py())
                wide = max(tree.vectors.shape[1], asking.shape[1])
                if tree.vectors.shape[1] < wide:
                    tree.vectors = np.pad(tree.vectors, ((0, 0), (0, wide - tree.vectors.shape[1])))
                asking = np.pad(asking, ((0, 0), (0, wide - asking.shape[1])))
                found = [(q, i, s) for q, v in zip(ids.tolist(), asking, strict=True) for s, i in tree.search(v, q, k)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], [], []))],
                                                 names=["query_id", "id", "score"])

    found = meetings.select("packed", "queries").mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
