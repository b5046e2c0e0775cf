"""The bucketed upsert table: the same rows as a plain keyed merge, touching only its buckets."""

from __future__ import annotations

import os

from casegrain.session import scratch_path
from casegrain.sources.bucketed import BYTES_CONF, BucketedTable

SCHEMA = "case_id long, week long, amount double"


def _merge(state: dict, rows: list[tuple]) -> dict:
    out = dict(state)
    out.update({r[0]: r for r in rows})
    return out


def _rows(df) -> dict:
    return {r.case_id: tuple(r) for r in df.collect()}


def test_upserts_match_a_keyed_merge_and_rewrite_only_touched_buckets(spark):
    root = scratch_path(spark, "bucketed")
    table = BucketedTable(spark, root, ["case_id"], buckets=4)
    assert table.read() is None
    batches = [
        [(i, i % 7, float(i)) for i in range(40)],
        # Replaces two cases (one with a null amount) and adds one.
        [(3, 9, None), (17, 1, -1.5), (100, 2, 0.0)],
        [(5, 5, float("nan"))],
    ]
    expected: dict = {}
    for version, batch in enumerate(batches, start=1):
        table.upsert(version, spark.createDataFrame(batch, SCHEMA))
        expected = _merge(expected, batch)
        got = _rows(table.read())
        assert got.keys() == expected.keys()
        for key, row in expected.items():
            assert got[key][:2] == row[:2]
            a, b = got[key][2], row[2]
            assert (a is None and b is None) or (a != a and b != b) or a == b
    # The last batch touched one key, so one bucket folder was written for it.
    written = [n for n in os.listdir(os.path.join(root, "v=3")) if n.startswith("__bucket=")]
    assert len(written) == 1
    assert table.versions() == [1, 2, 3]
    # Each earlier version stays readable as it was.
    assert _rows(table.read(1)) == {r[0]: r for r in batches[0]}


def test_replayed_and_interrupted_versions_apply_once(spark):
    root = scratch_path(spark, "bucketed-replay")
    table = BucketedTable(spark, root, ["case_id"], buckets=3)
    first = spark.createDataFrame([(1, 1, 1.0), (2, 1, 2.0)], SCHEMA)
    table.upsert(1, first)
    # A run that stopped after writing version 2's data but before its commit.
    spark.createDataFrame([(1, 9, 9.0)], SCHEMA).write.mode("overwrite") \
        .parquet(os.path.join(root, "v=2", "__bucket=0"))
    second = spark.createDataFrame([(2, 2, 20.0)], SCHEMA)
    table.upsert(2, second)
    table.upsert(2, spark.createDataFrame([(2, 3, 30.0)], SCHEMA))
    assert _rows(table.read()) == {1: (1, 1, 1.0), 2: (2, 2, 20.0)}


def test_replaced_keys_without_new_rows_are_dropped(spark):
    root = scratch_path(spark, "bucketed-drop")
    table = BucketedTable(spark, root, ["case_id"], buckets=2)
    table.upsert(1, spark.createDataFrame([(1, 1, 1.0), (2, 1, 2.0)], SCHEMA))
    keys = spark.createDataFrame([(1,), (2,)], "case_id long")
    table.upsert(2, spark.createDataFrame([], SCHEMA), keys)
    assert table.read().count() == 0
    assert table.read().columns == ["case_id", "week", "amount"]


def test_a_changed_setting_does_not_split_keys(spark):
    root = scratch_path(spark, "bucketed-count")
    BucketedTable(spark, root, ["case_id"], buckets=3).upsert(
        1, spark.createDataFrame([(i, 1, float(i)) for i in range(20)], SCHEMA))
    reopened = BucketedTable(spark, root, ["case_id"], buckets=5)
    reopened.upsert(2, spark.createDataFrame([(i, 2, -float(i)) for i in range(10, 30)], SCHEMA))
    got = _rows(reopened.read())
    assert len(got) == 30
    assert all(got[i][1] == (1 if i < 10 else 2) for i in range(30))


def test_full_buckets_are_dealt_out_to_more(spark):
    root = scratch_path(spark, "bucketed-growth")
    spark.conf.set(BYTES_CONF, "2000")
    try:
        table = BucketedTable(spark, root, ["case_id"], buckets=1)
    finally:
        spark.conf.unset(BYTES_CONF)
    expected: dict = {}
    for version in (1, 2, 3):
        batch = [(i, version, float(i)) for i in range(900 * (version - 1), 1000 * version)]
        table.upsert(version, spark.createDataFrame(batch, SCHEMA))
        expected = _merge(expected, batch)
        assert _rows(table.read()) == expected
    used = [n for n in os.listdir(os.path.join(root, "v=3")) if n.startswith("__bucket=")]
    assert len(used) > 4
    assert len(_rows(table.read(1))) == 1000


def test_rows_of_one_case_share_a_bucket_and_are_read_alone(spark):
    root = scratch_path(spark, "bucketed-lookup")
    table = BucketedTable(spark, root, ["case_id", "week"], buckets=6, bucket_by=["case_id"])
    table.upsert(1, spark.createDataFrame([(i % 30, i // 30, float(i)) for i in range(120)], SCHEMA))
    table.upsert(2, spark.createDataFrame([(7, 0, -1.0)], SCHEMA))
    wanted = spark.createDataFrame([(7,), (99,)], "case_id long")
    found = table.read(having=wanted)
    assert sorted((r.week, r.amount) for r in found.collect()) == [(0, -1.0), (1, 37.0), (2, 67.0), (3, 97.0)]
    assert len({os.path.dirname(f) for f in found.inputFiles()}) <= 2
    assert table.read(0) is None
