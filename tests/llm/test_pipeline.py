"""The corpus pipeline as a whole, over rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from casegrain.llm.text import passing_tables, settle
from casegrain.session import checkpoint_dir


def stored(spark) -> set[str]:
    """Tables in the checkpoint folder, without the code that is shipped to workers."""
    return set(os.listdir(checkpoint_dir(spark))) - {"pyfiles"}


def test_all_stages_from_documents_to_token_ids(spark, tmp_path):
    """Every fourth text is junk and labelled so; the good ones hold a copy and a near copy."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(3000)]
    good = lambda: " ".join(draw.choices(vocabulary, k=200)).capitalize() + "."
    rows = [(k, good() if k % 4 else "### $$$ " * draw.randint(20, 60), "en", draw.choice(["a", "b", None]), k) for k in range(300)]
    long = " ".join(draw.choices(vocabulary, k=3000))
    rows += [(300, rows[1][1].upper(), "en", "a", 0), (301, long, "en", "a", 0), (302, f"{long} end", "en", "a", 0), (303, None, None, "b", 0), (304, "", "en", "b", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    before = stored(spark)
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [name.split("-")[:2] for name in stored(spark) - before] == [["token", "ids"]]
    ids = {r.doc_id for r in found}
    assert found and not any(k % 4 == 0 for k in ids if k < 300)
    assert 1 not in ids and not {301, 302} <= ids
    assert [r.position for r in found] == sorted(r.position for r in found)
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in found)
    assert set(corpus_pipeline.run(spark, str(tmp_path)).collect()) == set(found)


def test_mixing_shuffles_texts_once(spark):
    """Made-up documents; putting them in order is left until they are encoded."""
    rows = spark.createDataFrame([(k, f"word {k}", "en", "a") for k in range(20)], "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, rows, "")
    assert mixed.columns == [*rows.columns, "position"] and {r.doc_id for r in mixed.collect()} == set(range(20))
    assert "rangepartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_passing_tables_leave_the_newest_and_nothing_after_an_error(spark):
    before = stored(spark)
    with passing_tables(spark) as drop_earlier:
        first = settle(spark.range(5), "first")
        with passing_tables(spark):
            second = settle(first.where("id > 1"), "second")
        last = settle(second.where("id > 2"), "last")
        drop_earlier()
    assert last.count() == 2
    assert [name.split("-")[0] for name in stored(spark) - before] == ["last"]
    before = stored(spark)
    with pytest.raises(ValueError), passing_tables(spark):
        settle(spark.range(5), "lost")
        raise ValueError
    assert stored(spark) == before
