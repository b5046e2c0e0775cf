"""Which model-table features repeat each other: rank correlations of all pairs in one pass.

Every value is replaced by its rank among the training cases that have the feature. A task then keeps a few
sums per pair of features, whatever the number of cases, and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.operators.ordered import running_totals
from casegrain.plans.features import long_features
from casegrain.plans.model_table import FEATURES, assemble

#: What is added up for each ordered pair (a, b), over cases that have both: their number, the sums of a, of
#: its square and of a times b. The least and largest a tell whether it varies at all.
SUMS, EXTREMES = ("cases", "total", "squares", "products"), ("least", "largest")


def ranks(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``ranks``: per row an array of each feature's rank, from -0.5 to 0.5; equal values share their mean rank.

    Even steps between -0.5 and 0.5 keep sums of squares exact enough for any number of rows.
    """
    values = long_features(rows.withColumn("__row", F.monotonically_increasing_id()), list(features), "__row").checkpoint(eager=True)
    counts = values.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("position").agg(F.sum("n").alias("size"))
    ranked = running_totals(counts, ["position"], "value", sums={"below": "n"}).join(sizes, "position").select(
        "position", "value", ((F.col("below") + (F.col("n") + 1) / 2) / F.col("size") - 0.5).alias("rank")).checkpoint(eager=True)
    own = values.join(ranked, ["position", "value"]).groupBy("__row").agg(F.map_from_entries(F.collect_list(F.struct("position", "rank"))).alias("own"))
    return own.select(F.array(*(F.try_element_at("own", F.lit(k + 1)) for k in range(len(features)))).alias("ranks"))


def pair_sums(ranked: DataFrame, size: int) -> DataFrame:
    """``a``, ``b``, ``SUMS`` and ``EXTREMES`` of every ordered pair of the ``size`` entries of ``ranks``."""
    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        sums = [np.zeros((size, size)) for _ in SUMS]
        least, largest = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            has = ~np.isnan(x)
            given, filled = has.astype(float), np.where(has, x, 0.0)
            for total, left, right in zip(sums, (given, filled, filled**2, filled), (given, given, given, filled), strict=True):
                total += left.T @ right
            for b in range(size):
                both = np.where(has & has[:, b:b + 1], x, np.nan)
                least[:, b] = np.fmin(least[:, b], np.fmin.reduce(both, axis=0, initial=np.inf))
                largest[:, b] = np.fmax(largest[:, b], np.fmax.reduce(both, axis=0, initial=-np.inf))
        a, b = np.indices((size, size), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (a, b, *sums, least, largest)], names=["a", "b", *SUMS, *EXTREMES])

    found = ranked.mapInArrow(work, f"a int, b int, {', '.join(f'{n} double' for n in (*SUMS, *EXTREMES))}")
    return found.groupBy("a", "b").agg(*(F.sum(n).alias(n) for n in SUMS), F.min("least").alias("least"), F.max("largest").alias("largest"))


def correlate(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature``, ``other_feature``, ``rows`` and ``correlation`` of each pair of ``features`` over ``rows``.

    The correlation is that of the two features' ranks over the rows that have both, null where there are
    fewer than two of these or a feature doesn't vary among them. No rows give 0 and null for every pair.
    """
    spark = rows.sparkSession
    sums = pair_sums(ranks(rows, features), len(features)).checkpoint(eager=True)
    turned = sums.select(F.col("b").alias("a"), F.col("a").alias("b"), *(F.col(n).alias(f"other_{n}") for n in ("total", "squares", *EXTREMES)))
    n = F.col("cases")
    spread = lambda side: F.col(f"{side}squares") - F.col(f"{side}total") ** 2 / n
    shared = F.col("products") - F.col("total") * F.col("other_total") / n
    varied = (n >= 2) & (F.col("least") < F.col("largest")) & (F.col("other_least") < F.col("other_largest"))
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shared / F.sqrt(spread("") * spread("other_"))))
    pairs = spark.createDataFrame([(a, b, features[a], features[b]) for a in range(len(features)) for b in range(a + 1, len(features))],
                                  "a int, b int, feature string, other_feature string")
    return pairs.join(sums.join(turned, ["a", "b"]), ["a", "b"], "left").select(
        "feature", "other_feature", F.coalesce(n, F.lit(0)).cast("long").alias("rows"), F.when(varied, value).alias("correlation"))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of every pair of model-table features over the training cases."""
    return correlate(assemble(spark, tables_dir, "train"), FEATURES)
