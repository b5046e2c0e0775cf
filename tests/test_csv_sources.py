"""Headered CSV files made up for the tests: headers, types and published tables."""

from __future__ import annotations

import datetime
import uuid

import pytest

from casegrain.sources import csv


def write(folder, name: str, text: str) -> str:
    (folder / name).write_text(text, encoding="utf-8")
    return str(folder / name)


def jobs_of(spark, action) -> int:
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    action()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_headers_bind_by_file(spark, tmp_path):
    paths = [write(tmp_path, "a b.csv", 'case_id,"x, y"\n1,2\n'), write(tmp_path, "c.csv", "﻿case_id\n"), write(tmp_path, "long.csv", "v\n" + "1\n" * 5000)]
    assert csv.headers(spark, paths) == {paths[0]: ["case_id", "x, y"], paths[1]: ["case_id"], paths[2]: ["v"]}


@pytest.mark.parametrize("read", [csv.stack_shards, lambda s, p: csv.read_typed_csv(s, p)[0]])
def test_jobs_do_not_grow_with_the_files(spark, tmp_path, read):
    paths = [write(tmp_path, f"{k}.csv", ("case_id,a_1A,b_1L\n{0},1.5,true\n" if k % 2 else "b_1L,a_1A,case_id\nfalse,2,{0}\n").format(k)) for k in range(30)]
    assert jobs_of(spark, lambda: read(spark, paths[:3])) == jobs_of(spark, lambda: read(spark, paths))
    assert sorted(r.case_id for r in read(spark, paths).collect()) == list(range(30))


def test_types_widen_over_shards(spark, tmp_path):
    paths = [write(tmp_path, "1.csv", "flag,whole,part,day,mixed,gone\ntrue,1,1,2020-01-02,2020-01-02,\n"),
             write(tmp_path, "2.csv", "gone,mixed,day,part,whole,flag\n,7,2021-02-03,2.5,true,false\n,,,,,\n"),
             write(tmp_path, "3.csv", "flag,whole,part,day,mixed,gone\n,,,,,\n")]
    rows = csv.stack_shards(spark, paths)
    assert dict(rows.dtypes) == {"flag": "boolean", "whole": "bigint", "part": "double", "day": "date", "mixed": "string", "gone": "string"}
    assert [tuple(r) for r in rows.where("part is not null").orderBy("part").collect()] == [
        (True, 1, 1.0, datetime.date(2020, 1, 2), "2020-01-02", None), (False, 1, 2.5, datetime.date(2021, 2, 3), "7", None)]


def test_a_later_ingest_leaves_the_first_result(spark, tmp_path):
    first = csv.ingest_typed_csv(spark, [write(tmp_path, "1.csv", "case_id,day_1D\n1,2020-01-02\n2,2020-13-01\n")], "made_up")
    second = csv.ingest_typed_csv(spark, [write(tmp_path, "2.csv", "case_id,day_1D\n3,2020-01-02\n")], "made_up")
    assert (first.count(), second.count()) == (2, 1)
    assert sorted((r.case_id, r.day_1D) for r in first.collect()) == [(1, datetime.date(2020, 1, 2)), (2, None)]


def test_files_with_other_columns_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="expected the set"):
        csv.stack_shards(spark, [write(tmp_path, "1.csv", "a\n1\n"), write(tmp_path, "2.csv", "b\n1\n")])
