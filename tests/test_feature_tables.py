"""Drift between two sets of rows, exported tables, and values of chosen features."""

from __future__ import annotations

import numpy as np
import pytest

from casegrain.plans import assembly, screening
from casegrain.plans.features import distribution_drift
from conftest import tables_dir


def test_drift_equals_the_largest_gap_of_two_distributions(spark):
    rng = np.random.default_rng(3)
    left = [(float(v), None) for v in rng.integers(0, 20, 300)] + [(None, None)] * 100
    right = [(float(v), 1.0) for v in rng.integers(5, 30, 200)]
    a, b = (spark.createDataFrame(rows, "x double, y double") for rows in (left, right))
    got = {r.feature: r for r in distribution_drift(a, b, ["x", "y"]).collect()}
    u, v = np.array([r[0] for r in left[:300]]), np.array([r[0] for r in right])
    assert got["x"].distance == pytest.approx(max(abs((u <= t).mean() - (v <= t).mean()) for t in range(30)))
    assert got["x"].training_null_share == pytest.approx(0.25) and got["x"].scoring_null_share == 0
    assert got["y"].distance is None and got["y"].training_null_share == 1
    empty = distribution_drift(a, b.limit(0), ["x"]).first()
    assert empty.scoring_null_share is None and empty.distance is None


def test_manifest_describes_the_assembled_tables(spark):
    folder = tables_dir("sf0.01")
    manifest = {(r.file, r.field): r for r in assembly.export_feature_tables(spark, folder).collect()}
    training = assembly.assemble_training_table(spark, folder).toPandas()
    for name, rows in training.groupby("segment"):
        for field in training.columns.drop("segment"):
            entry = manifest[name, field]
            assert (entry.rows, entry.filled) == (len(rows), rows[field].notna().sum())
            assert entry.total == pytest.approx(float(rows[field].astype(float).sum()))
    assert ("scoring", "target") not in manifest


def test_chosen_features_have_rows_for_all_cases_with_a_value(spark):
    folder = tables_dir("sf0.01")
    values = screening.feature_values(spark, folder, {"deposit": ["deposit"], "tax_registry_b": ["amount_4917619A"]})
    reduced, _ = screening.reduced_source(spark, folder, screening.SPECS["deposit"])
    assert values.where("source = 'deposit'").count() == reduced.where("deposit IS NOT NULL").count() > 0
    assert values.count() == values.select("case_id", "source", "feature").distinct().count()
