"""Source divergence and filter interactions against plain Python, over rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from casegrain.llm import filter_audit, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value long, rank int"


def corpus() -> list[tuple]:
    draw = random.Random(3)
    words = ["Haus", "haus", "wird", "é", "École", "it's", "x1y", "ÀB", "the", "of"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = []
    for k in range(400):
        source = draw.choice(["a", "b", "é", "", None])
        some = words[:draw.choice([5, 15, 30])]
        text = draw.choice([" ", ", ", "\n", "-"]).join(draw.choices(some, k=draw.randint(0, 40)))
        rows.append((k, text, draw.choice(["en", "en", "de", None]), source, 1, 1))
    return rows + [(400, None, "en", "empty", 1, 1), (401, "rare words only", "fr", "a", 1, 1), (402, "", "fr", "b", 1, 1),
                   (403, "Haus " * 60_000, "de", "long", 1, 1), (403, "Haus " * 60_000, "de", "long", 1, 1)]


def plain_divergence(rows: list[tuple], least: int, listed: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = set()
    for lang, docs in held.items():
        kept = sorted(t for t, n in docs.items() if n >= least)
        groups = {s: c for (at, s), c in counts.items() if at == lang}
        groups_and_all = {**groups, "whole language": sum(groups.values(), Counter())}
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept} for s, c in groups_and_all.items()}
        for s in groups:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(share[s][t] - share["whole language"][t], t) for t in kept if groups[s][t] and share[s][t] > share["whole language"][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, listed)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ordered)}
    return out


def test_divergence_follows_its_definition(spark):
    rows = corpus()
    found = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), 30, 4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_divergence(rows, 30, 4)


def test_shares_stay_exact_for_huge_counts(spark):
    row = spark.createDataFrame([(8 * 10**15, 9 * 10**15, 3)], "n long, total long, terms long")
    assert row.select(source_divergence._share("n", "total")).first()[0] == 1 + 10**9 * (8 * 10**15 + 5) // (9 * 10**15 + 15)


def test_gallop_and_unions():
    draw = random.Random(1)
    for _ in range(300):
        lists = [sorted(draw.sample(range(60), draw.randint(0, 40))) for _ in range(draw.randint(0, 5))]
        assert filter_audit.union_size(lists) == len(set().union(*lists))
    assert filter_audit.gallop(range(1000), 3, 700) == 700


def filter_rows() -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(9)
    rows = []
    for k in range(300):
        words = draw.choices(["ab", "Cd", "é", "EFG", "x#", "plain", *map(str, range(150))], k=draw.choice([0, 3, 199, 200, 260]))
        rows.append((k, " ".join(words), draw.choice(["en", "en", "de", None, ""]), "s", 1, 1))
    rows += [(300 + k, rows[draw.randrange(300)][1], "de", "s", 1, 1) for k in range(80)] + [(500, None, "fr", "s", 1, 1), (7, rows[7][1], "en", "s", 1, 1)]
    return rows, [(k, draw.choice([0, 1, None]), draw.choice([0, 1])) for k in range(0, 380, 2)]


def test_filters_interact_as_when_each_order_is_run(spark):
    rows, marks = filter_rows()
    labels = {k: (q, t) for k, q, t in marks}
    first = {}
    for k, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", k), k)

    def fails(k: int, text: str) -> str:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return "".join(f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), first[text] < k), strict=True) if bad)

    parts = defaultdict(list)
    for k, text, lang, *_ in rows:
        parts[lang or ""].append((k, fails(k, text or "")))
    wanted, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[part, f] += len(gone)
                failing = sum(f in d[1] for d in docs)
                wanted[part, order, step] = [len(left), len(gone), failing - len(gone), sum(d[1] == f for d in docs),
                                             sum(labels.get(d[0], (0, 0))[0] == 1 for d in gone), sum(labels.get(d[0], (0, 0))[1] == 1 for d in gone)]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(marks, "doc_id long, quality int, toxic int"))
    assert found.columns[:3] == ["part", "filter_order", "step"]
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == {key: [*x, shapley[key[0], key[1][key[2] - 1]]] for key, x in wanted.items()}


@pytest.mark.parametrize("audit", [source_divergence.source_divergence, lambda d: filter_audit.audit_filters(d, d.selectExpr("doc_id", "1 quality", "0 toxic"))])
def test_empty_tables_give_no_rows(spark, audit):
    assert audit(spark.createDataFrame([], SCHEMA)).count() == 0
