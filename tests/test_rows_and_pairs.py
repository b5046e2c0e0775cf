"""Row choice, category checks and rank correlations, over small rows made up for the tests."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from casegrain.functions.columns import encode_categories
from casegrain.plans.correlations import correlate
from casegrain.plans.features import long_features
from casegrain.sources.tables import first_rows


def test_conflicting_rows_give_the_same_row_for_any_partitioning(spark):
    rows = [(1, 2, None, "b"), (1, 2, 5.0, "z"), (1, 2, 5.0, "a"), (1, 1, 9.0, "q"), (2, 7, None, None), (None, 3, 1.0, "n"), (None, 3, 1.0, "n")]
    df = spark.createDataFrame(rows, "k long, at int, x double, t string")
    for parts in (1, 3, 7):
        assert sorted(map(tuple, first_rows(df.repartition(parts), ["k"], ["x"]).collect()), key=str) == [(1, 2, 5.0, "a"), (2, 7, None, None), (None, 3, 1.0, "n")]
        assert (1, 1, 9.0, "q") in map(tuple, first_rows(df.repartition(parts), ["k"]).collect())


def test_unknown_categories_are_counted_or_stop_the_job(spark, tmp_path):
    df = spark.createDataFrame([("A", "x"), ("b", None), ("?", "y"), (None, "y")], "c string, d string")
    codes = {"c": {"A": 1, "B": 2}, "d": {"x": 0}}
    seen = Observation("unknown")
    encode_categories(df, codes, seen).write.parquet(f"{tmp_path}/coded")
    assert seen.get == {"c": 2, "d": 2}
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/coded").select("c", "d").collect())) == sorted(map(str, encode_categories(df, codes).collect()))
    with pytest.raises(Exception, match="c has no code for b"):
        encode_categories(df.where("d is null"), codes, stop=True).collect()
    assert encode_categories(df.where("c = 'A'"), codes, stop=True).first()[0] == 1.0


def test_correlations_equal_those_of_ranks(spark):
    draw = random.Random(2)
    made = []
    for k in range(500):
        a = draw.choice([None, draw.random(), draw.randint(0, 3)])
        made.append((k % 2, a, -(a or 0.0) + draw.random() * 0.1, 1.0 if draw.random() < 0.5 else None, None if a is None or k > 2 else 3.0 + k, None))
    names = ["a", "b", "same", "few", "none"]
    df = spark.createDataFrame([(t, *(None if x is None else float(x) for x in r)) for t, *r in made], "target long, " + ", ".join(f"{n} double" for n in names))
    ranks = pd.DataFrame([r[1:] for r in made], columns=names, dtype=float).rank()
    found = {(r.feature, r.other_feature): (r.rows, r.correlation) for r in correlate(df.repartition(5), names).collect()}
    assert len(found) == 10
    for (x, y), (rows, value) in found.items():
        both = ranks[[x, y]].dropna()
        assert rows == len(both)
        varied = len(both) > 1 and both[x].nunique() > 1 and both[y].nunique() > 1
        assert value == pytest.approx(both[x].corr(both[y]), abs=1e-9) if varied else value is None
    assert correlate(df.limit(0), names).where(F.col("rows") == 0).count() == 10
    assert long_features(df, names).columns == ["target", "feature", "value", "position"]
