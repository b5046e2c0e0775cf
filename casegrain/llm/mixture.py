"""Mix sources to target weights along a time-varying curriculum.

Every source has a target number of words and a schedule: how strongly it is drawn at each moment
of training (time 0 to 1). The integral of the schedule is the source's cumulative demand. A
document's place in its source's shuffled, repeated word stream is looked up in that demand, which
gives its training position; sorting by position by range yields the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrain.llm.text import free_name, settle, word_count

#: Weights that sources take in turn, in code point order of their names.
WEIGHTS = (1.0, 2.0, 3.0)
#: For each weight, the schedule's strength at evenly spaced times from start to end of training:
#: light sources fade out, heavy ones grow.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
MAX_REPEATS = 3
#: Slices of the shuffled order in which running totals are made, per source.
SLICES = 1024
#: Documents of each source that are taken once more or less to meet its target.
CORRECTED = 2


def _name_key(source: str) -> Column:
    """The source's name as a join key that is never null."""
    return F.when(F.col(source).isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col(source)))


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``turn`` (place in the cycle of weights) and ``target`` to ``totals(name, source_size)``.

    The sources share the sum of all sizes by weight. A target stops at ``max_repeats`` times its
    source's size, and the excess goes to the others by weight until no target is above. In order
    of size per weight, a source stops if the level at which it does needs no more than the sum.
    ``totals`` has one row per source, so its windows stay small whatever the corpus holds.
    """
    by_name = Window.orderBy(F.col("name") == "-", "name")
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", "name").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(by_level), F.lit(0.0))
    ranked = totals.withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights)).select(
        "*", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most"))
    levels = ranked.withColumn("level", F.col("most") / F.col("weight")).withColumns({
        "total": F.sum("source_size").over(everything).cast("double"),
        "needed": before("most") + F.col("level") * (F.sum("weight").over(everything) - before("weight")),
    }).withColumn("stops", F.col("needed") <= F.col("total"))
    rest = levels.withColumns({
        "spent": F.sum(F.when(F.col("stops"), F.col("most")).otherwise(0.0)).over(everything),
        "sharing": F.sum(F.when(F.col("stops"), 0.0).otherwise(F.col("weight"))).over(everything)})
    return rest.select("name", "source_size", "turn", F.when(F.col("stops"), F.col("most")).otherwise(
        F.col("weight") * (F.col("total") - F.col("spent")) / F.col("sharing")).alias("target"))


def _time_at(share: Column, schedule: Sequence[float]) -> Column:
    """The time by which a source has met ``share`` (0 to 1) of its demand: the inverse integral.

    The schedule is linear between its points, so the demand of each piece is quadratic.
    """
    step = 1.0 / (len(schedule) - 1)
    pieces = [(a + b) / 2 * step for a, b in zip(schedule, schedule[1:], strict=False)]
    wanted, out = share * sum(pieces), F.lit(1.0)
    for k in reversed(range(len(pieces))):
        start, slope = schedule[k], (schedule[k + 1] - schedule[k]) / step
        left = F.greatest(wanted - sum(pieces[:k]), F.lit(0.0))
        inside = 2 * left / (start + F.sqrt(F.greatest(start * start + 2 * slope * left, F.lit(1e-12))))
        out = F.when(wanted < sum(pieces[:k + 1]), k * step + inside).otherwise(out)
    return out


def corrections(first: DataFrame, max_repeats: int) -> DataFrame:
    """The document of each source that is best taken once more or once less to meet the target.

    ``first(name, slice, order, size, target, copies, alone)`` has a row per document. Gives ``name``,
    ``slice`` and ``change``: the document's ``order`` and a ``step`` of 1 or -1. Sources that no
    document brings nearer to their target are left out, as are documents that share their order.
    """
    missed = (first.groupBy("name", "slice").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"))
              .select("name", "slice", (F.col("target") - F.sum("taken").over(Window.partitionBy("name"))).alias("missed")))
    step = F.signum("missed").cast("int")
    left = F.abs(F.abs("missed") - F.col("size"))
    able = F.col("alone") & (F.col("copies") + step).between(0, max_repeats) & (left < F.abs("missed"))
    return (first.join(missed, ["name", "slice"]).where(able).groupBy("name")
            .agg(F.min(F.struct(left.alias("left"), "order", "slice", step.alias("step"))).alias("best"))
            .select("name", "best.slice", F.struct("best.order", "best.step").alias("change")))


def assign_positions(docs: DataFrame, size: Column, source_col: str = "source", id_col: str = "doc_id",
                     weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES,
                     max_repeats: int = MAX_REPEATS, seed: int = 17,
                     slices: int = SLICES) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its share in the mix, and the names of the added columns.

    Added are ``size``, ``source_size``, ``target``, ``copies`` (how often the mix takes the
    document) and ``positions`` (one training time per copy). A copy is taken if its middle lies
    within the target, which misses it by half a document at most; then ``CORRECTED`` times the document of
    each source whose size comes nearest to what is missed is taken once more or once less. Documents of a null source form a source of their own. A hash of the id
    orders each source; running totals are made in slices of that order, and slice totals are added up
    first, so no task gets a source. ``docs`` is written out on the way, so join long texts afterwards.
    """
    new = {n: free_name(docs, n) for n in ("size", "source_size", "target", "copies", "positions",
                                           "name", "slice", "order", "offset", "turn", "alone", "change")}
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.withColumns({new["size"]: size, new["name"]: _name_key(source_col), new["order"]: order,
                             new["slice"]: F.pmod(F.shiftrightunsigned(order, 40), F.lit(slices))})
    sums = (rows.groupBy(F.col(new["name"]).alias("name"), F.col(new["slice"]).alias("slice"))
            .agg(F.sum(new["size"]).alias("slice_size")))
    earlier = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sums.groupBy("name").agg(F.sum("slice_size").alias("source_size"))
    offsets = (sums.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
               .join(source_targets(totals, weights, max_repeats), "name").drop("slice_size")
               .withColumnsRenamed({k: new[k] for k in ("name", "slice", "offset", "source_size", "turn", "target")}))

    in_slice = Window.partitionBy(new["name"], new["slice"]).orderBy(new["order"], id_col, new["size"])
    before = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    same = lambda other: other.over(in_slice).eqNullSafe(F.col(new["order"]))
    placed = rows.join(offsets, [new["name"], new["slice"]]).withColumns({
        new["offset"]: F.col(new["offset"]) + F.coalesce(F.sum(new["size"]).over(before), F.lit(0)),
        new["alone"]: ~same(F.lag(new["order"])) & ~same(F.lead(new["order"]))})
    whole, target = F.col(new["source_size"]), F.col(new["target"])
    middle = F.col(new["offset"]) + F.col(new["size"]) / 2
    copies = F.when(whole > 0, F.greatest(F.lit(0), F.least(
        F.lit(max_repeats), F.ceil((target - middle) / whole)))).otherwise(0).cast("int")
    placed = placed.withColumn(new["copies"], copies)
    for _ in range(CORRECTED):
        placed = settle(placed, "copies")
        first = placed.select(*(F.col(new[n]).alias(n) for n in ("name", "slice", "order", "size", "target", "copies", "alone")))
        changes = corrections(first, max_repeats).withColumnsRenamed({k: new[k] for k in ("name", "slice", "change")})
        changed = F.when(F.col(new["order"]) == F.col(new["change"])["order"], F.col(new["change"])["step"]).otherwise(0)
        placed = (placed.join(changes, [new["name"], new["slice"]], "left")
                  .withColumn(new["copies"], F.col(new["copies"]) + changed).drop(new["change"]))
    share = lambda k: (k * whole + middle) / target
    time = lambda k: F.element_at(F.array(*(_time_at(share(k), s) for s in schedules)), F.col(new["turn"]) + 1)
    # One expression for all copies: several would grow beyond what Spark compiles.
    positions = F.transform(F.slice(F.array(*map(F.lit, range(max_repeats))), F.lit(1), F.col(new["copies"])), time)
    keep = ("size", "source_size", "target", "copies", "positions")
    return (placed.withColumn(new["positions"], positions)
            .select(*docs.columns, *(new[n] for n in keep))), {n: new[n] for n in keep}


def mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
        in_order: bool = True, **options) -> tuple[DataFrame, str]:
    """The training mix: ``docs`` with each document as often as it is taken, by position, and that column's name.

    Places are found from ids, sources and word counts alone; then the texts are joined once. A null text
    counts as empty. Rows that are equal in id, source and text share their places. Putting the mix in order
    shuffles all texts once more; without ``in_order`` that is left to the caller, who may have shorter rows by then.
    """
    at = free_name(docs, "position")
    keys = {free_name(docs, n): of(F.isnull(source_col), F.col(id_col), F.col(source_col), F.col(text_col))
            for n, of in (("row_key", F.xxhash64), ("row_check", F.hash))}
    keyed = docs.withColumns(keys)
    sizes = settle(keyed.groupBy(*keys).agg(F.first(source_col).alias("source"), F.sum(word_count(F.col(text_col))).alias("words")), "word-counts")
    placed, new = assign_positions(sizes, F.col("words"), "source", next(iter(keys)), **options)
    places = placed.select(*keys, F.explode(new["positions"]).alias(at))
    mixed = keyed.join(settle(places, "places"), list(keys)).select(*docs.columns, at)
    return (mixed.orderBy(at) if in_order else mixed), at
