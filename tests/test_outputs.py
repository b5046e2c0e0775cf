"""Written results: order, independence of runs, and screenings of single sources."""

from __future__ import annotations

import pytest
from conftest import tables_dir

from casegrain.plans import model_table, screening


def test_written_table_comes_back_sorted_from_many_files(spark, tmp_path):
    table = spark.range(5000).selectExpr("(id * 37) % 5000 AS case_id", "repeat('x', cast(id % 700 AS int)) AS padding")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 300)
    try:
        back = model_table.write_sorted(table, str(tmp_path / "table"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(list((tmp_path / "table").glob("part-*"))) > 1
    assert [r.case_id for r in back.collect()] == list(range(5000))


def test_a_later_run_leaves_earlier_results_alone(spark):
    first = model_table.assemble_model_table(spark, tables_dir("sf0.001"))
    count = first.count()
    model_table.assemble_model_table(spark, tables_dir("odd"))
    assert first.count() == count


@pytest.mark.parametrize("job, sources, features", [
    (screening.screen_tax_registries, {"tax_registry_b", "tax_registry_c"}, {"WEEK_NUM", "amount_4917619A", "pmtamount_36A"}),
    (screening.screening_with_buckets, {None}, {"WEEK_NUM", "days30_165L", "days30-90", "days90-120", "days120-180", "days180-360"}),
])
def test_rankings_follow_their_laws(spark, monkeypatch, job, sources, features):
    monkeypatch.setattr(screening, "FOREST_TREES", 10)
    rows = [r.asDict() for r in job(spark, tables_dir("sf0.001")).collect()]
    assert {r.get("source") for r in rows} == sources
    assert {r["feature"] for r in rows} <= features
    for source in sources:
        own = sorted((r for r in rows if r.get("source") == source), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert sum(r["importance"] for r in own) == pytest.approx(1)
        assert next(r for r in own if r["feature"] == "WEEK_NUM")["ratio"] == pytest.approx(1)
