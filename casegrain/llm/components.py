"""Connected components of a graph whose edges lie in a DataFrame.

Two steps alternate until nothing changes: every node sends its larger neighbours to its smallest
neighbour, then its smaller ones. Nodes end up linked to the smallest node of their component, after
a number of rounds that grows with the logarithm of the graph's size. Both steps need only a minimum
per node and a join. The minima are written out first, so the join reads two plain tables and Spark
can split a node that has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.text import passing_tables, settle


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``edges(a, b)``.

    Null ends, loops and repeated edges are ignored. No edges give an empty result.
    """
    with passing_tables(edges.sparkSession) as drop_earlier:
        pairs = settle(edges.where(F.col("a") != F.col("b"))
                       .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
        state = _state(pairs)
        while state[0]:
            both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
                pairs.select(F.col("low").alias("node"), F.col("high").alias("other")))
            least = settle(both.groupBy("node").agg(F.min("other").alias("least"))
                           .select("node", F.least("node", "least").alias("least")), "least")
            large = settle(both.where("other > node").join(least, "node")
                           .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct(), "large-star")
            least = settle(large.groupBy("high").agg(F.min("low").alias("least")), "least")
            small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            pairs = settle(small.union(least.select("high", F.col("least").alias("low"))).distinct(), "small-star")
            drop_earlier()
            before, state = state, _state(pairs)
            if state == before:
                break
    return (pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(pairs.select("low", "low").distinct()))
