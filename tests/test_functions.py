"""Edge cases of the column expressions, reductions, AUC and ranking helpers on small built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from casegrain.functions.codes import FAMILY_STATE_CODES
from casegrain.functions.columns import (cumulative_to_buckets, encode_text, is_unknown_text,
                                         reconcile, strict_iso_date, wrap_period)
from casegrain.functions.suffix import cast_by_suffix, suffix_types
from casegrain.operators.ordered import grouped_rank, running_totals_before, uniform_hash
from casegrain.operators.reduce import attach_group_totals, rollup_all, rollup_primary, star_join
from casegrain.sources.tables import TableSpec


def test_wrap_period(spark):
    df = spark.createDataFrame([(w,) for w in (0, 51, 52, 91, 104, -60, None)], "w long")
    got = [r[0] for r in df.select(wrap_period("w")).collect()]
    assert got == [0, 51, 0, 39, 0, -60, None]


def test_reconcile_is_a_coalesce(spark):
    pairs = [(None, 5.0), (4.0, None), (4.0, 0.0), (0.0, 5.0), (4.0, 5.0), (0.0, 0.0), (None, None)]
    df = spark.createDataFrame(pairs, "a double, b double")
    assert [r[0] for r in df.select(reconcile("a", "b")).collect()] == [5, 4, 4, 0, 4, 0, None]


def test_encode_known_unknown_and_null(spark):
    df = spark.createDataFrame([("MARRIED",), (None,), ("UNKNOWN",), ("married",), (" SINGLE",)], "s string")
    rows = df.select(encode_text("s", FAMILY_STATE_CODES).alias("c"),
                     is_unknown_text("s", FAMILY_STATE_CODES).alias("u")).collect()
    assert [r.c for r in rows] == [1.0, None, None, None, None]
    assert [r.u for r in rows] == [False, False, True, True, True]


@pytest.mark.parametrize("text,valid", [
    ("2020-01-31", True), ("2020-02-29", True), ("2019-02-29", False), ("2020-13-01", False),
    ("0000-00-00", False), ("0000-01-01", False), ("31.12.2015", False), ("", False),
    (" 2020-01-01", False), ("2020-1-01", False), ("1900-02-30", False), ("0001-01-01", True),
])
def test_strict_iso_date(spark, text, valid):
    row = spark.createDataFrame([(text,)], "d string").select(strict_iso_date("d").alias("v")).first()
    assert (row.v is not None) == valid


def test_cumulative_buckets_keep_nulls_and_negatives(spark):
    df = spark.createDataFrame([(1.0, 3.0, 3.0, None, 9.0), (5.0, 2.0, 4.0, 6.0, 8.0)], "a double, b double, c double, d double, e double")
    out = cumulative_to_buckets(df, ["a", "b", "c", "d", "e"]).collect()
    assert [out[0]["a-b"], out[0]["b-c"], out[0]["c-d"], out[0]["d-e"]] == [2.0, 0.0, None, None]
    assert out[1]["a-b"] == -3.0


def test_suffix_rule(spark):
    df = spark.createDataFrame([(1, 2, 3, "2020-01-02", True, 4, "x", None, 7)],
                               "case_id long, a_1A long, b_2M long, c_3D string, f_4L boolean, "
                               "n_5L long, t_6L string, e_7L long, WEEK_NUM long")
    types = {k: v.simpleString() for k, v in suffix_types(df, exclude=("case_id", "WEEK_NUM")).items()}
    assert types == {"case_id": "bigint", "a_1A": "double", "b_2M": "string", "c_3D": "date",
                     "f_4L": "boolean", "n_5L": "double", "t_6L": "string", "e_7L": "bigint",
                     "WEEK_NUM": "bigint"}
    row = cast_by_suffix(df, exclude=("case_id", "WEEK_NUM")).first()
    assert str(row.c_3D) == "2020-01-02" and row.a_1A == 2.0


def _ordinal_rows(spark):
    # (case, ordinal, amount): case 1 has a primary and another record, case 2 a null primary,
    # case 3 only a later ordinal, case 4 no rows at all.
    rows = [(1, 0, 10.0), (1, 1, 5.0), (2, 0, None), (3, 1, 7.0)]
    return spark.createDataFrame(rows, "case_id long, num_group1 long, amount double")


def test_rollup_primary_and_all_after_join(spark):
    base = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "case_id long")
    spec = TableSpec("t", ("num_group1",), may_repeat=True)
    primary = star_join(base, [rollup_primary(_ordinal_rows(spark), spec, {"total": "amount"})])
    total = {r.case_id: r.total for r in primary.collect()}
    assert total == {1: 15.0, 2: 0.0, 3: None, 4: None}
    every = star_join(base, [rollup_all(_ordinal_rows(spark), spec, {"total": "amount"})])
    assert {r.case_id: r.total for r in every.collect()} == {1: 15.0, 2: 0.0, 3: 7.0, 4: None}


def test_group_totals_are_shared_by_all_rows(spark):
    spec = TableSpec("t", ("num_group1",), may_repeat=True)
    out = attach_group_totals(_ordinal_rows(spark), spec, "amount", "case_total").collect()
    assert {(r.case_id, r.num_group1): r.case_total for r in out} == \
        {(1, 0): 15.0, (1, 1): 15.0, (2, 0): 0.0, (3, 1): 7.0}


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_running_max_before_is_strict(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 9), (4, 2), (5, 9), (6, 1)], "k long, v long")
    out = running_totals_before(df, [], "k", maxes={"m": "v"}, ranges=3)
    assert {r.k: r.m for r in out.collect()} == {1: None, 2: 5, 3: 5, 4: 9, 5: 9, 6: 9}


def test_grouped_rank_is_exact_and_order_free(spark):
    df = spark.range(5000).withColumn("g", (F.col("id") % 3).cast("int")) \
        .withColumn("u", uniform_hash(10, "t", "id"))
    a = {r.id: r.r for r in grouped_rank(df, ["g"], "u", "id", "r", buckets=16).collect()}
    b = {r.id: r.r for r in grouped_rank(df.repartition(7), ["g"], "u", "id", "r", buckets=3).collect()}
    assert a == b
    for g in range(3):
        ranks = sorted(a[i] for i in a if i % 3 == g)
        assert ranks == list(range(1, len(ranks) + 1))


def test_uniform_hash_in_unit_interval(spark):
    values = [r.u for r in spark.range(2000).select(uniform_hash(10, "x", "id").alias("u")).collect()]
    assert all(0 <= v < 1 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.05
    assert not math.isnan(values[0])
