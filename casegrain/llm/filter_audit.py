"""What document filters remove, alone and together, in every order in which they could run.

Each part of a corpus keeps a sorted posting list per filter: the documents that fail it. The lists are cut
into ranges of ids, so that a part of any size spreads over many tasks. Galloping merges of several lists
give the size of each union; sizes add up over the ranges. What a filter removes after others is the union
with it less the union without it, so all orders follow from the sizes, without another look at a document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrain.llm.text import settle
from casegrain.session import ship_package

#: The filters by letter; a document's failures are a number with a bit for each.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
CAPITALS, MARKS = bytes(range(65, 91)), b"#$%&*|"


def failures(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits.

    A: too few words. B: too few distinct ones. C: too many capitals. D: marks of code or tables.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.decode())
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS * characters) << 2 | (len(text.translate(None, MARKS)) < len(text)) << 3)


def failing(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id``, ``part`` and ``failed`` (bits of all filters) of every row; null texts and parts count as empty.

    A text fails E if a row with a smaller id has the same; null ids are neither smaller nor larger.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = [t.as_py() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([failures(t) for t in texts], pa.int32()),
                                              pa.array([sha256(t).digest() for t in texts], pa.binary())], names=["id", "part", "failed", "digest"])

    own = settle(rows.mapInArrow(work, rows.select("id", "part", F.lit(0).alias("failed"), F.lit(b"").alias("digest")).schema), "own-failures")
    # Written out, so the join reads two plain tables and Spark can split a text with very many copies.
    first = settle(own.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "first-copies")
    copy = F.when(F.col("id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    return own.join(first.drop("copies"), "digest", "left").select("id", "part", (F.col("failed") + copy).alias("failed"))


def gallop(ids: Sequence[int], at: int, target: int) -> int:
    """The first place after ``at`` where sorted ``ids`` reach ``target``: steps that double, then a binary search."""
    step = 1
    while at + step < len(ids) and ids[at + step] < target:
        step *= 2
    return bisect_left(ids, target, at + step // 2, min(at + step, len(ids)))


def union_size(lists: Sequence[Sequence[int]]) -> int:
    """Number of different ids in sorted lists. The list that is behind runs up to where the next one stands."""
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if len(ids)]
    heapify(heads)
    size = 0
    while heads:
        head, k, at = heappop(heads)
        if heads and heads[0][0] == head:  # counted with the other list
            end = at + 1
        else:
            end = gallop(lists[k], at, heads[0][0]) if heads else len(lists[k])
            size += end - at
        if end < len(lists[k]):
            heappush(heads, (lists[k][end], k, end))
    return size


def survivors(failed: DataFrame, classes: Sequence[str]) -> DataFrame:
    """``part``, ``filters`` (bits) and how many documents pass all of them: in the whole part and in each of ``classes``.

    ``failed(id, part, failed, *classes)`` has a row per document; the classes are boolean. A document is its
    place in the order of ids, so repeated and null ids count.
    """
    names = ["documents", *classes]

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            parts = batch.column(1).to_numpy(zero_copy_only=False)
            bits = batch.column(2).to_numpy()
            members = [np.ones(len(bits), bool), *(c.to_numpy(zero_copy_only=False) for c in batch.columns[3:])]
            for part in sorted(set(parts)):
                left = []
                for member in members:
                    chosen = member & (parts == part)
                    postings = [np.flatnonzero(chosen & (bits >> f & 1 > 0)).tolist() for f in range(len(FILTERS))]
                    left.append([int(chosen.sum()) - union_size([ids for f, ids in enumerate(postings) if filters >> f & 1])
                                 for filters in range(1 << len(FILTERS))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(left[0]), pa.string()), pa.array(range(len(left[0])), pa.int32()), *(pa.array(x, pa.int64()) for x in left)],
                    names=["part", "filters", *names])

    # A batch of a sorted partition is a range of ids.
    ranges = failed.repartitionByRange("id").sortWithinPartitions("id").select("id", "part", "failed", *classes)
    sizes = ranges.mapInArrow(work, f"part string, filters int, {', '.join(f'{n} long' for n in names)}")
    return sizes.groupBy("part", "filters").agg(*(F.sum(n).alias(n) for n in names))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """One row per part, ``filter_order`` and ``step``: what the filter at that step does after those before it.

    ``kept`` documents are left after the step and ``removed`` go in it, ``good_lost`` and ``toxic_lost`` of
    them by ``labels`` (``quality`` 1, ``toxic`` 1; documents without a label are neither). ``redundant`` ones fail
    the filter but are gone already, and ``unique_fails`` fail no other. ``shapley`` is what the filter removes,
    summed over all orders. An empty table gives no rows. ``columns`` are those of :func:`failing`.
    """
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failing(docs, id_col, **columns).join(marks, "id", "left").fillna(False, ["good", "toxic"])
    left = survivors(settle(marked, "failures"), ["good", "toxic"]).groupBy("part").agg(F.map_from_entries(
        F.collect_list(F.struct("filters", F.struct("documents", "good", "toxic")))).alias("left"))

    bit = lambda letter: F.pow(F.lit(2), F.ascii(letter) - ord(FILTERS[0])).cast("int")
    steps = (left.withColumn("filter_order", F.explode(F.array(*(F.lit("".join(o)) for o in permutations(FILTERS)))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)")).withColumn("own", bit(F.col("filter")))
             .withColumn("done", F.aggregate(F.sequence(F.lit(1), F.col("step")), F.lit(0),
                                             lambda done, k: done + bit(F.substring("filter_order", k, F.lit(1))))))
    after = lambda filters, what="documents": F.element_at("left", filters)[what]
    own, done, every = F.col("own"), F.col("done"), F.lit((1 << len(FILTERS)) - 1)
    lost = lambda what: after(done - own, what) - after(done, what)
    return steps.select(
        "part", "filter_order", "step", after(done).alias("kept"), lost("documents").alias("removed"),
        (after(F.lit(0)) - after(own) - lost("documents")).alias("redundant"), (after(every - own) - after(every)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        F.sum(lost("documents")).over(Window.partitionBy("part", "filter")).alias("shapley"))
