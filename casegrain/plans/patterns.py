"""Pattern-wise modelling without fitting: patterns, covering sets, guard, samples, folds, routing.

Every case is routed to a model fitted only on the features it has. These jobs fix which
patterns exist, how many training rows cover each one, which patterns pass the minimum
class guard, which rows each pattern model trains on, and which model scores each case.
All counts are computed between distinct masks (see ``operators.patterns``), and ranks
with the sliced exact rank (see ``operators.ordered``), so no pattern or class is ever
gathered into one task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casegrain.operators.ordered import grouped_rank, uniform_hash
from casegrain.operators.patterns import (covering_counts, covering_pairs, mask_histogram,
                                          pattern_mask, pattern_names, pattern_size)
from casegrain.plans.model_table import FEATURES, LABEL, assemble
from casegrain.session import scratch_path
from casegrain.sources.tables import KEY

SEED = 10
MIN_CLASS_ROWS = 4
NEGATIVES_PER_POSITIVE = 7
FOLDS = 4
BROADCAST_BYTES = 64 << 20
# The last hash of a draw is looked for within this many square roots of its size and 64 rows more.
SPARE_DEVIATIONS = 4
SPARE_ROWS = 64
# Share of those rows that is looked at first.
SPARE_FRACTION = 1.0
# Below this estimate, patterns are counted exactly.
FEW_PATTERNS = 100
# Rows are stored by how often their hash can be doubled before it reaches 1, up to this many times.
TOP_LEVEL = 30


def with_mask(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    return df.withColumn("mask", pattern_mask(features))


def input_fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    """Size and modification time of every input table, read through the Hadoop file system."""
    from casegrain.plans.model_table import MODEL_TABLES
    from casegrain.sources.tables import table_path

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in MODEL_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(conf)
        status = fs.getContentSummary(path)
        out.append((name, int(status.getLength()), int(fs.getFileStatus(path).getModificationTime())))
    return tuple(out)


def model_rows(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Model-table rows of one split with their pattern mask, materialised to cut lineage."""
    return with_mask(assemble(spark, tables_dir, split)).checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a compressed table below the checkpoint folder, for tables too large to keep as checkpoints."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join, broadcasting ``small`` (numbers only) after finding it no larger than ``limit_bytes``.

    Above the limit a shuffle join is used and AQE splits skewed partitions.
    """
    small = stored(small, "joined")
    # A hashed row takes about 16 bytes and 8 for each column.
    if small.count() * (16 + 8 * len(small.columns)) <= limit_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def _named(df: DataFrame, mask_col: str = "pattern_mask", features: list[str] = FEATURES) -> DataFrame:
    return df.withColumn("pattern", pattern_names(features, mask_col))


def missingness_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pattern of the training rows with its row and class counts."""
    hist = mask_histogram(model_rows(spark, tables_dir, "train"))
    return hist.select(
        pattern_names(FEATURES, "mask").alias("pattern"),
        pattern_size("mask").alias("feature_count"),
        F.col("rows").cast("long"), F.col("positives").cast("long"),
        F.col("negatives").cast("long"))


def guard_status(positives: str = "covering_positives", negatives: str = "covering_negatives"):
    """'fit' when both classes have at least ``MIN_CLASS_ROWS`` covering rows, else 'fallback'."""
    ok = (F.col(positives) >= MIN_CLASS_ROWS) & (F.col(negatives) >= MIN_CLASS_ROWS)
    return F.when(ok, F.lit("fit")).otherwise(F.lit("fallback"))


def sample_size(positives: str = "covering_positives", negatives: str = "covering_negatives"):
    """Negatives drawn for a fitted pattern: ``min(negatives, 7 * positives)``."""
    return F.least(F.col(negatives), F.col(positives) * NEGATIVES_PER_POSITIVE)


def catalog(train: DataFrame, score: DataFrame) -> DataFrame:
    """(pattern_mask, scoring_rows, covering counts, status, sample_rows) per scoring pattern."""
    patterns = score.groupBy(F.col("mask").alias("pattern_mask")) \
        .agg(F.count(F.lit(1)).alias("scoring_rows"))
    counts = covering_counts(patterns, mask_histogram(train), len(FEATURES))
    out = patterns.join(counts, "pattern_mask", "left").na.fill(
        0, ["covering_rows", "covering_positives", "covering_negatives"])
    status = guard_status()
    return out.withColumn("status", status).withColumn(
        "sample_rows",
        F.when(status == "fit", F.col("covering_positives") + sample_size()).otherwise(F.lit(0))
        .cast("long"))


def pattern_model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring pattern: covering training rows by class, guard status and sample size."""
    train = model_rows(spark, tables_dir, "train")
    score = model_rows(spark, tables_dir, "score")
    return _named(catalog(train, score)).select(
        "pattern", F.col("scoring_rows").cast("long"), "covering_rows", "covering_positives",
        "covering_negatives", "status", "sample_rows")


def hash_level(u: Column) -> Column:
    """How often ``u`` (0 to 1) can be doubled before it exceeds 1; larger for smaller values."""
    return F.least(F.coalesce(F.floor(-F.log2(u)), F.lit(TOP_LEVEL)), F.lit(TOP_LEVEL)).cast("int")


def sample_limits(expand, pairs: DataFrame, want: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group..., __limit, __last): each model takes the negatives up to this hash and, at this hash, this case.

    ``want`` gives each model's draw ``__k`` and its covering negatives ``__neg``. The k-th smallest hash lies
    near k / negatives, so rows well below that are only counted, and just those around it are put in order.
    """
    near = F.sqrt("__k") * SPARE_DEVIATIONS
    want = want.withColumns({
        "__thr": F.least(F.lit(1.0), ((F.col("__k") + near) * SPARE_FRACTION + SPARE_ROWS) / F.col("__neg")),
        "__low": (F.col("__k") - near - SPARE_ROWS) / F.col("__neg")}).drop("__neg").checkpoint(eager=True)
    u, case = F.col("__u"), F.col(KEY)
    met = expand(pairs.join(want.where("__thr > 0"), group_cols), hash_level(F.col("__thr"))) \
        .filter((F.col(LABEL) == 0) & (u < F.col("__thr")))
    ordered = u >= F.col("__low")
    counted = met.groupBy(*group_cols, "__k", F.when(ordered, u).alias("__limit"), F.when(ordered, case).alias("__last")) \
        .agg(F.count(F.lit(1)).alias("__n"))
    so_far = F.sum("__n").over(Window.partitionBy(*group_cols).orderBy("__limit", "__last"))
    found = counted.withColumn("__rank", so_far) \
        .filter(F.col("__limit").isNotNull() & (F.col("__rank") >= F.col("__k")) & (F.col("__rank") - F.col("__n") < F.col("__k"))) \
        .select(*group_cols, "__limit", "__last").checkpoint(eager=True)
    short = want.join(found, group_cols, "left_anti").select(*group_cols, "__k").checkpoint(eager=True)
    if short.isEmpty():
        return found
    rows = expand(pairs.join(short, group_cols)).filter(F.col(LABEL) == 0).select(*group_cols, KEY, "__u", "__k")
    redrawn = grouped_rank(rows, group_cols, "__u", KEY).filter(F.col("__rank") == F.col("__k")) \
        .select(*group_cols, u.alias("__limit"), case.alias("__last"))
    return found.unionByName(redrawn).checkpoint(eager=True)


class SampleDraw:
    """The samples of many models: all covering positives and the drawn negatives of each.

    ``fitted`` has one row per model: ``pattern_mask``, the other ``group_cols`` and any
    columns ``member_filter`` needs (for example the case a model must not train on, or
    the fold it must leave out). Negatives are the ``min(negatives, 7 * positives)``
    covering negatives with the smallest seeded hash of ``case_id``, so the draw depends
    only on the seed and the data. ``class_counts`` names ``fitted``'s columns of covering
    positives and negatives where these are known already.

    A case can be in the samples of thousands of models, so samples are never stored or shuffled here:
    :func:`sample_limits` finds where each model's draw ends, and :meth:`rows` is one join of the training
    rows with the models that take them. Rows are joined by mask and by the size of their hash in powers of
    two, so a model meets its positives and at most twice the negatives that it takes: the work follows the
    sample size, not the covering-set size.
    """

    def __init__(self, train: DataFrame, fitted: DataFrame, seed: int = SEED,
                 group_cols: tuple[str, ...] = ("pattern_mask",),
                 member_filter: Column | None = None, class_counts: tuple[str, str] | None = None):
        self.group_cols, self.member_filter = list(group_cols), member_filter
        hashed = train.withColumn("__u", uniform_hash(seed, "sample", KEY))
        self.train = hashed.withColumn("__level", F.when(F.col(LABEL) == 1, TOP_LEVEL).otherwise(hash_level(F.col("__u"))))
        masks = self.train.groupBy("mask").agg(F.collect_set("__level").alias("__levels"))
        pairs = stored(covering_pairs(fitted.drop(*(class_counts or ())), masks, len(FEATURES)), "covering-pairs")
        if class_counts is None:
            counts = self.expand(pairs).groupBy(*group_cols).agg(
                F.count_if(F.col(LABEL) == 1).alias("__pos"),
                F.count_if(F.col(LABEL) == 0).alias("__neg"))
        else:
            counts = fitted.select(*group_cols, *(F.col(c).alias(n) for c, n in zip(class_counts, ("__pos", "__neg"), strict=True)))
        want = counts.select(*group_cols, sample_size("__pos", "__neg").alias("__k"), "__neg").checkpoint(eager=True)
        # A model that takes all its negatives needs no search for the last one; hashes are below 1.
        everything = want.where("__k = __neg").select(*group_cols, F.lit(1.0).alias("__limit"), F.lit(None).cast("long").alias("__last"))
        limits = everything.unionByName(sample_limits(self.expand, pairs, want.where("__k < __neg"), self.group_cols))
        self.pairs = pairs.join(limits, self.group_cols)

    def expand(self, pairs: DataFrame, least: Column | int = 0, carried: tuple[str, ...] = ()) -> DataFrame:
        """The rows of each pair's mask from level ``least`` on; only levels that the mask has are joined."""
        reached = pairs.withColumn("__level", F.explode(F.filter("__levels", lambda x: x >= least))).drop("__levels")
        fold = [c for c in ("fold",) if c in self.train.columns]
        members = join_small(self.train.select(KEY, LABEL, "mask", *fold, *carried, "__u", "__level"), reached, ["mask", "__level"])
        return members.filter(self.member_filter) if self.member_filter is not None else members

    def rows(self, models: DataFrame | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
        """(group..., case_id, target) of the samples, or of those of ``models`` only, with columns ``carried`` from the training rows."""
        u, limit = F.col("__u"), F.col("__limit")
        taken = (F.col(LABEL) == 1) | (u < limit) | ((u == limit) & (F.col(KEY) <= F.col("__last")))
        pairs = self.pairs if models is None else self.pairs.join(models.select(*self.group_cols), self.group_cols, "left_semi")
        return self.expand(pairs, hash_level(limit), carried).filter(taken).select(*self.group_cols, KEY, LABEL, *carried)


def draw_samples(train: DataFrame, fitted: DataFrame, **options) -> DataFrame:
    """Rows of each fitted model's sample; ``options`` as for :class:`SampleDraw`."""
    return SampleDraw(train, fitted, **options).rows()


def downsample_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fitted scoring pattern's training sample: (pattern, case_id, target)."""
    train = model_rows(spark, tables_dir, "train")
    score = model_rows(spark, tables_dir, "score")
    fitted = catalog(train, score).filter(F.col("status") == "fit").select(
        "pattern_mask", "covering_positives", "covering_negatives")
    sample = draw_samples(train, fitted, class_counts=("covering_positives", "covering_negatives"))
    return _named(sample).select("pattern", KEY, F.col(LABEL).cast("long"))


def assign_folds(rows: DataFrame, seed: int = SEED, folds: int = FOLDS,
                 label: str = LABEL, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``fold``: a seeded shuffle within each class (and group), dealt round-robin.

    Fold sizes within a class differ by at most one, and the assignment depends only on
    the seed and the keys.
    """
    ranked = grouped_rank(rows.withColumn("__uf", uniform_hash(seed, "fold", KEY)),
                          [*group_cols, label], "__uf", KEY, "__fold_rank")
    return ranked.withColumn("fold", ((F.col("__fold_rank") - 1) % folds).cast("int")) \
        .drop("__uf", "__fold_rank")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four class-balanced folds of the training cases."""
    rows = assemble(spark, tables_dir, "train", ()).select(KEY, LABEL)
    return assign_folds(rows).select(KEY, F.col(LABEL).cast("long"), "fold")


def routing(train: DataFrame) -> DataFrame:
    """Per training row: covering counts without itself and the case whose fit serves it.

    A pattern's model case is its first row, in case_id order, whose covering rows
    (itself excluded) hold at least four of each class; rows before it fall back to 0.
    """
    hist = mask_histogram(train)
    patterns = hist.select(F.col("mask").alias("pattern_mask"))
    counts = covering_counts(patterns, hist, len(FEATURES)).withColumnRenamed("pattern_mask", "mask")
    rows = join_small(train.select(KEY, LABEL, "mask"), counts, "mask")
    rows = rows.withColumns({
        "covering_positives": F.col("covering_positives") - (F.col(LABEL) == 1).cast("long"),
        "covering_negatives": F.col("covering_negatives") - (F.col(LABEL) == 0).cast("long"),
    })
    eligible = (F.col("covering_positives") >= MIN_CLASS_ROWS) & \
        (F.col("covering_negatives") >= MIN_CLASS_ROWS)
    first = rows.groupBy("mask").agg(F.min(F.when(eligible, F.col(KEY))).alias("__model_case"))
    out = join_small(rows, first, "mask")
    return out.withColumn("model_case_id",
                          F.when(F.col("__model_case") <= F.col(KEY), F.col("__model_case"))) \
        .drop("__model_case", "covering_rows")


def self_evaluation_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pattern model scores each training case in self-evaluation, or none."""
    train = model_rows(spark, tables_dir, "train")
    return routing(train).select(KEY, pattern_names(FEATURES, "mask").alias("pattern"),
                                 "covering_positives", "covering_negatives", "model_case_id")


def approx_pattern_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact training-row count and an estimate of the number of distinct patterns, exact for few."""
    return count_patterns(with_mask(assemble(spark, tables_dir, "train")))


def count_patterns(train: DataFrame) -> DataFrame:
    """``training_rows`` and ``patterns_approx`` of rows with a ``mask``.

    The sketch can be off by one for a few dozen patterns, so where it says that few they are counted.
    """
    masks = train.select("mask").checkpoint(eager=True)
    rows, patterns = masks.agg(F.count(F.lit(1)), F.approx_count_distinct("mask", 0.005)).first()
    if patterns < FEW_PATTERNS:
        patterns = masks.distinct().count()
    return train.sparkSession.createDataFrame([(rows, patterns)], "training_rows long, patterns_approx long")
