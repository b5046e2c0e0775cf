"""Single-feature statistics of the model table: exact and binned AUC, quantiles, drift, lender reach.

Features are stacked into long form (feature, value, label) once, so every statistic is
one grouped aggregate over all 36 features instead of 36 separate jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casegrain.operators.auc import binned_roc_auc, roc_auc
from casegrain.operators.ordered import running_totals
from casegrain.plans.model_table import FEATURES, LABEL, assemble
from casegrain.sources.tables import read_table

QUANTILE_ACCURACY = 10_000


def long_features(train: DataFrame, features: list[str] = FEATURES, beside: str = LABEL) -> DataFrame:
    """(feature, position, value) and the column ``beside`` for every present feature value."""
    stacked = train.select(beside, *[F.col(f).cast("double").alias(f) for f in features]) \
        .unpivot([beside], features, "feature", "value")
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature")).cast("int")
    return stacked.filter(F.col("value").isNotNull()).withColumn("position", order)


def _ranked(aucs: DataFrame, auc_col: str) -> DataFrame:
    # 36 rows, one per feature: an unpartitioned window over them is small by construction.
    w = Window.orderBy(F.col(auc_col).desc_nulls_last(), F.col("position"))
    return aucs.withColumn("rank", F.row_number().over(w).cast("int"))


def _per_feature(train: DataFrame) -> DataFrame:
    names = train.sparkSession.createDataFrame(
        [(f, i + 1) for i, f in enumerate(FEATURES)], "feature string, position int")
    counts = long_features(train).groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives"))
    return names.join(counts, "feature", "left").na.fill(0, ["rows", "positives"])


def feature_auc_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of each raw feature against the label, ranked."""
    train = assemble(spark, tables_dir, "train").checkpoint(eager=True)
    aucs = roc_auc(long_features(train), "value", LABEL, ["feature"]).select("feature", "auc")
    out = _per_feature(train).join(aucs, "feature", "left")
    return _ranked(out, "auc").select("feature", F.col("rows").cast("long"),
                                      F.col("positives").cast("long"), "auc", "rank")


def approx_feature_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of each feature from counts between approximate quantiles of its values."""
    train = assemble(spark, tables_dir, "train").checkpoint(eager=True)
    aucs = binned_roc_auc(long_features(train), "value", LABEL, ["feature"]) \
        .select("feature", F.col("auc").alias("auc_approx"))
    out = _per_feature(train).join(aucs, "feature", "left")
    return out.select("feature", F.col("rows").cast("long"), F.col("positives").cast("long"),
                      "auc_approx")


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate 10th, 50th and 90th percentiles of every feature, in one pass."""
    train = assemble(spark, tables_dir, "train")
    qs = long_features(train).groupBy("feature", "position").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    names = spark.createDataFrame([(f, i + 1) for i, f in enumerate(FEATURES)],
                                  "feature string, position int")
    out = names.join(qs.drop("position"), "feature", "left").na.fill(0, ["rows"])
    return out.select("feature", F.col("rows").cast("long"),
                      F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def approx_lender_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an estimate of distinct cases per bureau lender (HyperLogLog, 1% deviation).

    Sketches are merged map-side, so a lender reporting on most cases costs one sketch.
    """
    bureau = read_table(spark, tables_dir, "credit_bureau_a_1")
    lender = "financialinstitution_382M"
    return bureau.filter(F.col(lender).isNotNull()).groupBy(F.col(lender).alias("lender")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("case_id", 0.01).alias("cases_approx"))


def distribution_drift(training: DataFrame, scoring: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: each side's null share, and the largest gap between the two value distributions."""
    def values(side: DataFrame, name: str) -> DataFrame:
        return side.select([F.col(f).cast("double").alias(f) for f in features]) \
            .unpivot([], features, "feature", "value").groupBy("feature", "value") \
            .agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit(name))

    def rows(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0))

    counts = values(training, "t").unionByName(values(scoring, "s")).groupBy("feature", "value") \
        .agg(rows("t").alias("t"), rows("s").alias("s")).checkpoint(eager=True)
    present = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in "ts"],
        *[F.coalesce(F.sum(F.when(present, F.col(c))), F.lit(0)).alias(f"{c}_filled") for c in "ts"])
    below = running_totals(counts.where(present), ["feature"], "value", {"t_below": "t", "s_below": "s"})
    gap = F.abs((F.col("t_below") + F.col("t")) / F.nullif("t_filled", F.lit(0))
                - (F.col("s_below") + F.col("s")) / F.nullif("s_filled", F.lit(0)))
    gaps = below.join(totals, "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    names = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")

    def null_share(c: str) -> Column:
        return 1 - F.col(f"{c}_filled") / F.nullif(f"{c}_rows", F.lit(0))

    return names.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", null_share("t").alias("training_null_share"), null_share("s").alias("scoring_null_share"), "distance")


def training_scoring_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model-table feature of the scoring cases differs from the training cases."""
    return distribution_drift(assemble(spark, tables_dir, "train"), assemble(spark, tables_dir, "score"), FEATURES)
