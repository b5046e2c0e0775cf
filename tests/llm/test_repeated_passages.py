"""Repeated passages against plain Python, over rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from casegrain.llm import repeated_passages

SCHEMA = "doc_id long, n_words string, text string, shard int"


def plain(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    words = [(t or "").split(" ") if (t or "").strip() else [] for t in texts]
    words = [[w for w in " ".join(ws).replace("\n", " ").replace("\t", " ").split(" ") if w] for ws in words]
    seen = Counter(tuple(ws[k:k + window]) for ws in words for k in range(len(ws) - window + 1))
    out = []
    for ws in words:
        gone = {j for k in range(len(ws) - window + 1) if seen[tuple(ws[k:k + window])] > 1 for j in range(k, k + window)}
        out.append((" ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone)))
    return out


def texts(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    vocabulary = ["a", "b", "ab", "é", "École", " x", "the", *map(str, range(60))]
    passages = [draw.choices(vocabulary, k=draw.randint(8, 60)) for _ in range(12)]
    made = []
    for _ in range(150):
        words = []
        for _ in range(draw.randint(0, 4)):
            passage = draw.choice(passages)
            start = draw.randint(0, len(passage) - 1)
            words += draw.choices(vocabulary, k=draw.randint(0, 30)) + passage[start:start + draw.randint(5, 60)]
        made.append(draw.choice([" ", "  ", "\n", "\t "]).join(words))
    return made + [None, "", " \n", made[3], made[3], "same " * 300, "one", "x " * 12 + "y"]


@pytest.mark.parametrize("window,phrase,shard", [(12, 4, 2000), (35, 8, 1 << 20), (9, 9, 500)])
def test_every_repeated_window_is_cut(spark, window, phrase, shard):
    made = texts(window)
    docs = spark.createDataFrame([(k, "own", t, 5) for k, t in enumerate(made)], SCHEMA).repartition(3)
    cut, new = repeated_passages.drop_repeated_passages(docs, window=window, phrase=phrase, shard_bytes=shard)
    found = {r.doc_id: (r.text, r[new["n_words"]], r[new["n_removed"]]) for r in cut.collect()}
    assert [found[k] for k in range(len(made))] == plain(made, window)
    assert {(r["n_words"], r["shard"]) for r in cut.collect()} == {("own", 5)}


def test_long_texts_and_repeated_rows(spark):
    long = " ".join(map(str, range(300_000)))
    docs = spark.createDataFrame([(1, long), (2, "new " + long), (3, " ".join(map(str, range(50)))), (None, "alone " * 3), (None, "alone " * 3)], "doc_id long, text string")
    cut, _ = repeated_passages.drop_repeated_passages(docs)
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect()) == [(0, "alone alone alone"), (0, "alone alone alone"), (1, ""), (2, "new"), (3, "")]


def test_an_empty_table_stays_empty(spark):
    assert repeated_passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string"))[0].count() == 0
