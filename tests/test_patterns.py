"""Laws of the pattern jobs that have no fixed output: samples, folds and estimates."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casegrain.plans import features, patterns
from casegrain.plans.model_table import FEATURES
from casegrain.sources.tables import read_stored
from conftest import tables_dir


@pytest.fixture(scope="module")
def sf001():
    return tables_dir("sf0.01")


def _tiny_train(spark, positives, negatives):
    rows = [(i, 1, 1) for i in range(positives)] + \
        [(1000 + i, 0, 1) for i in range(negatives)]
    return spark.createDataFrame(rows, "case_id long, target long, mask long")


@pytest.mark.parametrize("pos,neg,expected_neg", [(4, 100, 28), (4, 10, 10)])
def test_sample_takes_seven_negatives_per_positive(spark, pos, neg, expected_neg):
    train = _tiny_train(spark, pos, neg)
    fitted = spark.createDataFrame([(1,)], "pattern_mask long")
    rows = patterns.draw_samples(train, fitted).collect()
    assert sum(r.target == 1 for r in rows) == pos
    assert sum(r.target == 0 for r in rows) == expected_neg
    again = patterns.draw_samples(train.repartition(5), fitted).collect()
    assert sorted(r.case_id for r in rows) == sorted(r.case_id for r in again)


def test_folds_keep_class_balance(spark):
    rows = _tiny_train(spark, 4, 28).drop("mask")
    folds = patterns.assign_folds(rows).collect()
    for fold in range(4):
        members = [r for r in folds if r.fold == fold]
        assert sum(r.target == 1 for r in members) == 1
        assert sum(r.target == 0 for r in members) == 7


def test_downsample_laws(spark, sf001):
    catalog = patterns.pattern_model_catalog(spark, sf001).filter("status = 'fit'")
    want = {tuple(r.pattern): r.sample_rows for r in catalog.collect()}
    sample = patterns.downsample_training_rows(spark, sf001)
    got = {tuple(r.pattern): r["count"] for r in sample.groupBy("pattern").count().collect()}
    assert got == want
    assert sample.count() == sample.select("pattern", "case_id").distinct().count()
    train = patterns.model_rows(spark, sf001).select("case_id", *FEATURES)
    joined = sample.join(train, "case_id")
    # Every chosen row has every feature of its pattern.
    checks = [F.when(F.array_contains("pattern", f), F.col(f).isNull()).otherwise(F.lit(False))
              for f in FEATURES]
    bad = joined.filter(F.greatest(*checks)).count()
    assert bad == 0


def test_stratified_folds_laws(spark, sf001):
    folds = patterns.stratified_folds(spark, sf001)
    sizes = folds.groupBy("target", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r.target == label]
        assert len(counts) == 4 and max(counts) - min(counts) <= 1
    again = patterns.assign_folds(folds.select("case_id", "target").repartition(3))
    assert folds.join(again.withColumnRenamed("fold", "f2"), ["case_id", "target"]) \
        .filter("fold != f2").count() == 0


def test_pattern_count_estimate(spark, sf001):
    exact = patterns.missingness_patterns(spark, sf001).count()
    row = patterns.approx_pattern_count(spark, sf001).first()
    assert row.training_rows == patterns.model_rows(spark, sf001).count()
    assert abs(row.patterns_approx - exact) <= max(0, 0.02 * exact) or \
        (exact < 50 and row.patterns_approx == exact)


def test_lender_reach_estimate(spark, sf001):
    got = features.approx_lender_reach(spark, sf001)
    bureau = read_stored(spark, sf001, "credit_bureau_a_1")
    exact = bureau.filter(F.col("financialinstitution_382M").isNotNull()) \
        .groupBy(F.col("financialinstitution_382M").alias("lender")) \
        .agg(F.count(F.lit(1)).alias("rows_exact"), F.countDistinct("case_id").alias("cases"))
    for r in got.join(exact, "lender").collect():
        assert r.rows == r.rows_exact
        tolerance = 1 if r.cases < 20 else 0.05 * r.cases
        assert abs(r.cases_approx - r.cases) <= tolerance


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r.feature: r.auc for r in features.feature_auc_ranking(spark, sf001).collect()}
    for r in features.approx_feature_auc(spark, sf001).collect():
        if exact[r.feature] is None:
            assert r.auc_approx is None
        else:
            assert abs(r.auc_approx - exact[r.feature]) <= 0.01


def test_quantile_ranks(spark, sf001):
    train = patterns.model_rows(spark, sf001)
    for r in features.approx_feature_quantiles(spark, sf001).collect():
        values = sorted(x[0] for x in train.select(r.feature).dropna().collect())
        n = len(values)
        assert r.rows == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.feature, got)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_known_counts_and_redraws_give_the_same_sample(spark, sf001):
    train = patterns.model_rows(spark, sf001)
    score = patterns.model_rows(spark, sf001, "score")
    fitted = patterns.catalog(train, score).filter("status = 'fit'").select(
        "pattern_mask", "covering_positives", "covering_negatives")
    counted = patterns.draw_samples(train, fitted.select("pattern_mask"))
    known = patterns.draw_samples(train, fitted,
                                  class_counts=("covering_positives", "covering_negatives"))
    old = patterns.SPARE_FRACTION, patterns.SPARE_ROWS
    try:
        # A threshold far too low leaves every model short, so all are redrawn in full.
        patterns.SPARE_FRACTION, patterns.SPARE_ROWS = 0.3, 0
        redrawn = patterns.draw_samples(train, fitted,
                                        class_counts=("covering_positives", "covering_negatives"))
        rows = lambda df: sorted((r.pattern_mask, r.case_id, r.target) for r in df.collect())
        assert rows(counted) == rows(known) == rows(redrawn)
    finally:
        patterns.SPARE_FRACTION, patterns.SPARE_ROWS = old


def test_sampling_meets_few_rows_above_the_threshold(spark, monkeypatch):
    """A mask with 20,000 negatives and four positives needs 28 of them; the join yields a few dozen."""
    train = _tiny_train(spark, 4, 20_000)
    fitted = spark.createDataFrame([(1, 4, 20_000)], "pattern_mask long, p long, n long")
    met, join = [], patterns.join_small

    def counted(*args):
        met.append(join(*args))
        return met[-1]

    monkeypatch.setattr(patterns, "join_small", counted)
    assert patterns.draw_samples(train, fitted, class_counts=("p", "n")).count() == 32
    assert met[0].count() < 4 + 4 * (28 * patterns.SPARE_FRACTION + patterns.SPARE_ROWS)


def test_samples_are_neither_shuffled_nor_stored(spark):
    """A case may be in thousands of samples, so only models and the rows near a draw's end may be kept."""
    train = _tiny_train(spark, 2_000, 40_000)
    fitted = spark.createDataFrame([(1, m, 2_000, 40_000) for m in range(50)], "pattern_mask long, model_key long, p long, n long")
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    kept = size()
    sample = patterns.draw_samples(train, fitted, group_cols=("pattern_mask", "model_key"), class_counts=("p", "n"))
    assert size() - kept < 500_000
    assert "Exchange hashpartitioning(model_key" not in sample._jdf.queryExecution().executedPlan().toString()
    assert {r["count"] for r in sample.groupBy("model_key").count().collect()} == {16_000}


@pytest.mark.parametrize("size", [1, 49, 2000])
def test_few_patterns_are_counted_exactly(spark, size):
    for start in (0, 7919):
        row = patterns.count_patterns(spark.range(start, start + 2 * size).selectExpr(f"id % {size} + {start} mask")).first()
        assert row.training_rows == 2 * size
        assert row.patterns_approx == size if size < 50 else abs(row.patterns_approx - size) <= 0.02 * size
