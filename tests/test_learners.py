"""The learners and the laws of pattern-routed scoring."""

from __future__ import annotations

import threading

import numpy as np
import pytest

from casegrain.learners import forest, pattern_logistic
from casegrain.plans import screening
from casegrain.plans.patterns import assign_folds, model_rows
from conftest import tables_dir


def _two_models(spark):
    """Rows for model 1 on features a and b, and for model 2 on a alone, made up for the test."""
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=600), 1e4 * rng.normal(size=600)
    y = rng.random(600) < 1 / (1 + np.exp(1 - 1.5 * a + 1e-4 * b))
    rows = spark.createDataFrame([(i, float(a[i]), float(b[i])) for i in range(600)], "case_id long, a double, b double")
    samples = spark.createDataFrame([(m, m_mask, i, int(y[i])) for m, m_mask, n in ((1, 3, 600), (2, 1, 250))
                                     for i in range(n)], "model_key long, pattern_mask long, case_id long, target long")
    return samples, rows, a, b, y


@pytest.mark.parametrize("block_rows", [1000, 300, 37])
def test_pattern_models_reach_the_penalised_optimum_with_any_block_size(spark, block_rows):
    samples, rows, a, b, y = _two_models(spark)
    models = {m.model_key: m for m in
              pattern_logistic.fit(samples, rows, ["a", "b"], block_rows=block_rows).collect()}
    assert set(models) == {1, 2} and models[2].weights[1] == 0
    for key, columns, n in ((1, [a, b], 600), (2, [a], 250)):
        x = np.column_stack(columns)[:n].astype(np.float32).astype(float)
        w = np.array(models[key].weights[:x.shape[1]])
        p = 1 / (1 + np.exp(-(models[key].intercept + x @ w)))
        gradient = np.r_[np.sum(p - y[:n]), w + x.T @ (p - y[:n])]
        assert np.max(np.abs(gradient) / np.r_[1, np.abs(x).max(axis=0)]) < 1e-6


def test_fit_of_no_samples_gives_no_models(spark):
    samples, rows, *_ = _two_models(spark)
    assert pattern_logistic.fit(samples.limit(0), rows, ["a", "b"]).count() == 0


@pytest.mark.parametrize("source", ["tax_registry_a", "credit_bureau_b_1"])
def test_screening_laws(spark, source):
    ranking = screening.screen(spark, tables_dir("sf0.01"), source).collect()
    total = sum(r.importance for r in ranking)
    assert total == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in ranking)
    week = [r for r in ranking if r.feature == "WEEK_NUM"][0]
    assert week.ratio == pytest.approx(1.0)
    assert sorted(r.rank for r in ranking) == list(range(1, len(ranking) + 1))


def test_forest_is_the_same_wherever_its_nodes_are_grown(spark):
    rng = np.random.default_rng(1)
    useful, noise = rng.normal(size=3000), rng.normal(size=3000)
    y = rng.random(3000) < 1 / (1 + np.exp(2 - 3 * useful))
    rows = spark.createDataFrame([(i, float(a), float(b), i % 4, int(t)) for i, (a, b, t) in enumerate(zip(useful, noise, y))],
                                 "case_id long, useful double, noise double, few int, target int").checkpoint()
    names = ["useful", "noise", "few"]
    whole = forest.importances(rows, names, "target", "case_id", 6, 15, 128, 10)
    assert sum(whole) == pytest.approx(1) and whole[0] > whole[1] > whole[2] > 0
    assert forest.importances(rows.repartition(7), names, "target", "case_id", 6, 15, 128, 10, node_cells=400) == pytest.approx(whole, abs=1e-12)
    assert forest.importances(rows.limit(0), names, "target", "case_id", 2, 15, 128, 10) == [0, 0, 0]


def test_forest_grows_groups_of_trees_at_the_same_time(spark, monkeypatch):
    together = threading.Barrier(2, timeout=60)

    def grown(blocks, trees, *rest):
        together.wait()
        return [np.ones(1)] * len(trees)

    monkeypatch.setattr(forest, "LEAST_TREES", 1)
    monkeypatch.setattr(forest, "GROUP_BYTES", 1)
    monkeypatch.setattr(forest, "_grow_trees", grown)
    rows = spark.createDataFrame([(1, 0.5, 0), (2, 1.5, 1)], "case_id long, x double, target int")
    assert forest.importances(rows, ["x"], "target", "case_id", 2, 15, 128, 10) == [1]


def test_class_counts_add_up_over_slices_of_cells():
    rng = np.random.default_rng(2)
    number = 2 * forest.SLICE_CELLS + 5
    cells, positive, drawn = rng.integers(0, 4, (number, 3)).astype(np.uint8), rng.random(number) < 0.3, rng.integers(1, 4, number)
    at, tried = np.sort(rng.integers(0, 2, number)), np.array([[0, 2], [1, 0]])
    counts = forest.class_counts(cells, positive, drawn, at, tried, 4)
    for node, feature, value in np.ndindex(2, 2, 4):
        here = (at == node) & (cells[:, tried[node, feature]] == value)
        assert counts[:, node, feature, value].tolist() == [drawn[here].sum(), drawn[here & positive].sum()]


def test_forest_splits_by_the_largest_fall_of_impurity():
    # Rows by bin are 2, 2, 4; of these 0, 1, 4 are positive.
    cells = np.array([0, 0, 1, 1, 2, 2, 2, 2], np.uint8)[:, None]
    positive = np.array([0, 0, 0, 1, 1, 1, 1, 1], bool)
    leaves, gains = forest.grow(cells, positive, np.ones(8, int), 0, 1, 1, 3, 10)
    assert leaves == forest.ZERO | forest.ONE
    # Gini impurity times rows: 3.75 at the root, then 1.5 and 0.
    assert gains == pytest.approx([2.25])
