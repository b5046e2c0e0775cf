"""Exact and near duplicates against brute force, over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import permutations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from casegrain.llm import exact_duplicates, near_duplicates
from casegrain.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, keep_id long"
ROWS = [(1, "Same text", "a", 0), (2, "same TEXT", "b", 0), (2, "same TEXT", "b", 0), (3, "École", "c", 0), (4, "école", "d", 0),
        (5, None, "e", 0), (6, "", "f", 0), (None, "no id", "g", 0), (7, "long " * 30_000, "h", 0)]


def test_equal_texts_keep_the_largest_id(spark):
    marked = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates.mark_duplicates(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert marked == {(1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True),
                      (None, None, 1, True), (7, 7, 1, True)}


def test_dropping_leaves_one_row_of_each_text_with_its_columns(spark):
    kept = exact_duplicates.drop_duplicates(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "digest", "keep_id"]
    assert sorted((r.doc_id or 0, r.digest) for r in kept.collect()) == [(0, "g"), (2, "b"), (3, "c"), (4, "d"), (6, "f"), (7, "h")]


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_copies_are_found_however_many_marks_there_are(spark, monkeypatch, words):
    """With a single word of marks, most texts without a copy are compared too."""
    monkeypatch.setattr(exact_duplicates, "WORDS", words)
    draw = random.Random(words)
    texts = {k: draw.choice(["the same", "The Same", f"text {draw.randint(0, 400)}", "", None]) for k in range(900)}
    groups: dict[str, list[int]] = {}
    for k, text in texts.items():
        groups.setdefault((text or "").lower(), []).append(k)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    marked = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates.mark_duplicates(docs).collect()}
    assert marked == {k: (max(g), len(g)) for g in groups.values() for k in g}
    assert sorted(r.doc_id for r in exact_duplicates.drop_duplicates(docs).collect()) == sorted(map(max, groups.values()))


def test_digest_is_of_the_folded_text(spark):
    row = exact_duplicates.mark_duplicates(spark.createDataFrame([(1, "ÀB c")], "doc_id long, text string")).first()
    assert row.text_sha256 == hashlib.sha256("Àb c".encode()).hexdigest()


@pytest.mark.parametrize("text", ["", " \t\n", "one", "a b c", "a b c d", "The cat sat on the mat and the cat sat on the hat", "é É x " * 9000])
def test_fingerprint_follows_its_definition(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text)
    words = folded.split()
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = np.array([xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    wanted = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes)) if words else 0
    assert near_duplicates.fingerprint(text.encode(), 4) % 2**64 == wanted


def classes(prints: list[int], radius: int, group: list[int] | None = None) -> list[int]:
    """First member of each fingerprint's class, by comparing all pairs."""
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and (not group or group[i] == group[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("radius", [1, 4, 7])
def test_bit_sliced_comparison_finds_every_link(radius):
    draw = random.Random(radius)
    centers = [draw.getrandbits(64) for _ in range(25)]
    prints = [draw.choice(centers) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))) for _ in range(400)]
    group = sorted(draw.randint(0, 3) for _ in prints)
    found = near_duplicates.link_groups(np.array(group), np.array(prints, "<u8"), radius)
    assert found.tolist() == classes(prints, radius, group)


@pytest.mark.parametrize("prints", list(permutations([0x0, 0x1, 0x100000000000001E])))
def test_pairs_beyond_the_radius_are_not_linked_in_any_order(prints):
    found = near_duplicates.link_groups(np.zeros(3, int), np.array(prints, "<u8"), 4)
    assert found.tolist() == classes(list(prints), 4)


def test_full_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 16)
    draw = random.Random(5)
    center = draw.getrandbits(63)
    prints = sorted({center ^ sum(1 << b for b in draw.sample(range(63), draw.randint(0, 7))) for _ in range(250)})
    edges = near_duplicates.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert [found.get(p, p) for p in prints] == [prints[k] for k in classes(prints, 4)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 180)] + [(5, 5), (None, 3), (7, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 180), 100)}


def test_one_of_each_near_duplicate_group_stays(spark):
    base = " ".join(f"word{k}" for k in range(3000))
    rows = [(3, base, 1), (2, base + " end", 2), (2, base + " end", 2), (9, "Something else altogether is said here", 3), (None, "without id", 4), (5, None, 5), (6, " ", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = near_duplicates.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 4, 5]


def test_texts_without_near_copies_are_not_shuffled(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        rows = [(k, f"text {k % 90} has these words {k % 90 * 7} and {k % 90 * 13} more") for k in range(100)]
        kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 0)
        assert sorted(r.doc_id for r in kept.collect()) == list(range(90))
        certain = kept._jdf.queryExecution().sparkPlan().children().head().toString()
        assert "BroadcastHashJoin" in certain and "SortMergeJoin" not in certain
    finally:
        spark.conf.set(name, before)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates.drop_duplicates(none).count() == 0
    assert near_duplicates.drop_near_duplicates(none, 4, 4).count() == 0
