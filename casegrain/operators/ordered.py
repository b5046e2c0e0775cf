"""Order-dependent aggregates and exact ranks computed without one global or per-group window.

A window ordered over a whole table (or over one huge group) runs in one task. Here rows
are cut into contiguous ranges of the order value (range partitions, or fixed slices of a
uniform hash), each range is scanned in parallel, the small per-range summary is scanned in
order, and the total before each range is joined back. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 1024
_UNIT = float(1 << 53)


def uniform_hash(seed: int, salt: str, *cols: str | Column) -> Column:
    """A double in [0, 1) from a seeded 64-bit hash of the columns.

    It depends only on the seed, the salt and the values, never on partitioning or order.
    """
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def running_totals(per_value: DataFrame, group_cols: Sequence[str], order_col: str,
                   sums: dict[str, str] | None = None, maxes: dict[str, str] | None = None,
                   ranges: int | None = None) -> DataFrame:
    """Add to each row the sum (``sums``) or max (``maxes``) over the group's rows of smaller order value.

    ``per_value`` has one row per group and order value. Output names map to input columns; sums
    over no rows are 0 and maxes null. Rows are range partitioned once, each partition is totalled,
    and the totals of the partitions before it are added. ``ranges`` sets the number of partitions.
    """
    sums, maxes = sums or {}, maxes or {}
    order = [*group_cols, order_col]
    ranged = per_value.repartitionByRange(ranges, *order) if ranges else per_value.repartitionByRange(*order)
    # The partition number stands for the range, so it must not be computed a second time.
    ranged = ranged.withColumn("__range", F.spark_partition_id()).checkpoint(eager=True)
    keys = [*group_cols, "__range"]
    summary = ranged.groupBy(*keys).agg(
        *[F.sum(c).alias(f"__bs_{o}") for o, c in sums.items()],
        *[F.max(c).alias(f"__bm_{o}") for o, c in maxes.items()])
    # At most one row per group and partition, so this ordered window is cheap.
    earlier = Window.partitionBy(*group_cols).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(
        *keys,
        *[F.coalesce(F.sum(f"__bs_{o}").over(earlier), F.lit(0)).alias(f"__ps_{o}") for o in sums],
        *[F.max(f"__bm_{o}").over(earlier).alias(f"__pm_{o}") for o in maxes])
    within = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    matched = [F.col(f"v.{c}").eqNullSafe(F.col(f"p.{c}")) for c in keys]
    joined = ranged.alias("v").join(prior.alias("p"), matched).select(
        "v.*", *[f"p.__ps_{o}" for o in sums], *[f"p.__pm_{o}" for o in maxes])
    return joined.select(
        *per_value.columns,
        *[(F.col(f"__ps_{o}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(o) for o, c in sums.items()],
        *[F.greatest(F.col(f"__pm_{o}"), F.max(c).over(within)).alias(o) for o, c in maxes.items()])


def running_totals_before(df: DataFrame, group_cols: Sequence[str], order_col: str,
                          sums: dict[str, str] | None = None, maxes: dict[str, str] | None = None,
                          ranges: int | None = None) -> DataFrame:
    """:func:`running_totals` for rows that may tie on the order value; tying rows do not see each other.

    Rows are first collapsed per distinct order value, so a heavily repeated value is one row in the scan.
    """
    sums, maxes = sums or {}, maxes or {}
    value_keys = [*group_cols, order_col]
    per_value = df.groupBy(*value_keys).agg(
        *[F.sum(c).alias(f"__vs_{o}") for o, c in sums.items()],
        *[F.max(c).alias(f"__vm_{o}") for o, c in maxes.items()])
    totals = running_totals(per_value, group_cols, order_col, {o: f"__vs_{o}" for o in sums},
                            {o: f"__vm_{o}" for o in maxes}, ranges)
    return df.join(totals.select(*value_keys, *sums, *maxes), value_keys, "left")


def grouped_rank(df: DataFrame, group_cols: Sequence[str], u_col: str, id_col: str,
                 rank_col: str = "__rank", buckets: int = HASH_BUCKETS) -> DataFrame:
    """Exact 1-based rank by ``(u_col, id_col)`` within each group, for ``u_col`` uniform in [0, 1).

    Rows are sliced by ``u`` into ``buckets`` parts; the slice counts give each slice's
    offset and a window ranks rows only inside their (group, slice).
    """
    group_cols = list(group_cols)
    bucket = F.least(F.floor(F.col(u_col) * buckets), F.lit(buckets - 1)).cast("int")
    sliced = df.withColumn("__slice", bucket)
    keys = [*group_cols, "__slice"]
    counts = sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    offset_w = Window.partitionBy(*group_cols).orderBy("__slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(offset_w), F.lit(0))
                            .alias("__offset"))
    inner_w = Window.partitionBy(*keys).orderBy(u_col, id_col)
    return sliced.join(offsets, keys, "left") \
        .withColumn(rank_col, F.col("__offset") + F.row_number().over(inner_w)) \
        .drop("__slice", "__offset")
