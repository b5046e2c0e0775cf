"""Mixing, encoding, quality, personal data, urls, vectors, pages and licenses, over rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import struct
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casegrain.llm import (bpe, host_reputation, jobs, license_scan, line_quality, main_text, metric_tree, mixture,
                           personal_data)

DOCS = "doc_id long, text string, source string, size int, score double, spans string"


def docs(spark, texts, source="a"):
    """Rows with columns whose names the operators would like to use."""
    return spark.createDataFrame([(k, t, source, 1, 0.5, "x") for k, t in enumerate(texts)], DOCS)


# --- mixing


def test_targets_share_by_weight_and_stop_at_three_times_the_size(spark):
    totals = spark.createDataFrame([("+a", 100), ("+b", 1000), ("+c", 10), ("-", 0)], "name string, source_size long")
    found = {r.name: r.target for r in mixture.source_targets(totals).collect()}
    assert found["+c"] == 30 and found["-"] == 0
    assert found["+a"] == pytest.approx(300) and found["+b"] == pytest.approx(780)


def test_mix_comes_near_every_target_and_reruns_agree(spark):
    draw = random.Random(3)
    rows = [(k, draw.choice(["a", "b", "b", "b", None]), draw.randint(0, 40)) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, words long")
    placed, new = mixture.assign_positions(table, F.col("words"))
    got = placed.collect()
    for name in ("a", "b", None):
        own = [r for r in got if r.source == name]
        assert abs(sum(r[new["size"]] * r[new["copies"]] for r in own) - own[0][new["target"]]) <= 1
    assert all(0 <= r[new["copies"]] <= 3 and len(r[new["positions"]]) == r[new["copies"]] for r in got)
    assert all(0 <= p <= 1 for r in got for p in r[new["positions"]])
    again = mixture.assign_positions(table.repartition(7), F.col("words"))[0].collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_one_document_corrects_what_a_source_misses(spark):
    first = spark.createDataFrame(
        [("+a", 0, k, size, 100.0, copies, alone) for k, (size, copies, alone) in enumerate(
            [(70, 1, True), (28, 0, True), (30, 0, False), (31, 3, True)])]
        + [("+b", 1, 9, 50, 50.0, 1, True), ("+c", 0, 5, 40, 61.0, 2, True), ("+c", 2, 6, 19, 61.0, 0, True)],
        "name string, slice int, order long, size long, target double, copies int, alone boolean")
    # Source a takes 70 + 3 * 31 words of 100, b meets its target, c takes 80 of 61 and would miss by more without its first document.
    found = {r.name: (r.slice, r.change.order, r.change.step) for r in mixture.corrections(first, 3).collect()}
    assert found == {"+a": (0, 0, -1)}


def test_time_inverts_the_integral_of_the_schedule(spark):
    shares = spark.createDataFrame([(k / 20,) for k in range(21)], "share double")
    for schedule in mixture.SCHEDULES:
        times = [r[0] for r in shares.select(mixture._time_at(F.col("share"), schedule)).collect()]
        grid = np.linspace(0, 1, 20_001)
        demand = np.concatenate([[0], np.cumsum(np.interp((grid[1:] + grid[:-1]) / 2, np.linspace(0, 1, len(schedule)), schedule))])
        assert np.allclose(np.interp(times, grid, demand / demand[-1]), [k / 20 for k in range(21)], atol=1e-4)


def test_mix_of_odd_tables(spark):
    rows = docs(spark, ["a b c", None, "", "d " * 50_000]).withColumn("position", F.lit("own"))
    mixed, at = mixture.mix(rows.union(rows.limit(1)))
    assert mixed.columns == [*rows.columns, "_position"] and at == "_position"
    assert mixture.mix(docs(spark, [None]))[0].count() == 0 == mixture.mix(docs(spark, []))[0].count()


def test_the_mix_of_whole_texts_meets_every_target(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    words = F.size(F.expr("filter(split(text, '[ \\\\t-\\\\r]+'), w -> w <> '')"))
    mixed, at = mixture.mix(table)
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(words)).collect()}
    own = {r[0]: r[1] for r in table.groupBy("source").agg(F.sum(words)).collect()}
    weights = dict(zip(sorted(own), [1, 2, 3] * len(own), strict=False))
    targets, left = {}, dict(weights)
    while left:
        unit = (sum(own.values()) - sum(targets.values())) / sum(left.values())
        full = {s: 3 * own[s] for s, w in left.items() if w * unit > 3 * own[s]}
        targets |= full or {s: w * unit for s, w in left.items()}
        left = {s: w for s, w in left.items() if s not in full} if full else {}
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())
    places = [r[0] for r in mixed.select(at).collect()]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1


# --- byte-pair encoding


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["Hello WORLD's  été 123 x!!!", "<|endoftext|>a<|StartOfText|>", None, "", " \x1c\x1f ", "ΟΔΟΣ İ 漢字 😀", "aaaa" * 3000, "thing " * 20_000]
    coded = bpe.encode_decode(docs(spark, texts).withColumn("token_ids", F.lit(1)), path)
    for row in coded.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row._token_ids) // 4}I", row._token_ids)) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


# --- quality


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(1)
    lines = line_quality.Lines.join(draw.random((5, line_quality.FEATURES)), np.ones(5), np.array([4, 1]))
    model = draw.normal(size=lines.x.shape[1] + 2)
    unary, (good, bad) = lines.x @ model[:-2], model[-2:]
    weight = {}
    for k in range(16):
        y = [k >> t & 1 for t in range(4)]
        weight[tuple(y)] = np.exp(unary[:4] @ y + sum(good * (a & b) + bad * (1 - a) * (1 - b) for a, b in zip(y, y[1:], strict=False)))
    total = sum(weight.values())
    found, goods, bads = line_quality.marginals(lines, model)
    assert np.allclose(found[:4], [sum(w for y, w in weight.items() if y[t]) / total for t in range(4)])
    assert np.allclose(goods, [sum(w for y, w in weight.items() if y[t] and y[t + 1]) / total for t in range(3)])
    assert np.allclose(bads, [sum(w for y, w in weight.items() if not y[t] and not y[t + 1]) / total for t in range(3)])


def test_quality_is_learnt_and_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    scored, score = line_quality.score(table, line_quality.train(table, labels))
    right = scored.join(labels, "doc_id").where(line_quality.held_out(F.col("doc_id"))).agg(
        F.avg(((F.col(score) >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_training_lines_are_bounded(spark):
    """A document with very many lines is not trained on, and the others stop at the bound."""
    texts = ["### $$$ 999" if k % 2 else "A calm sentence of plain words." for k in range(60)]
    labels = lambda count: spark.createDataFrame([(k, 1 - k % 2) for k in range(count)], "doc_id long, quality int")
    few = line_quality.train(docs(spark, texts), labels(60), most_lines=1000)
    assert np.allclose(few, line_quality.train(docs(spark, [*texts, "x\n" * 101]), labels(61), most_lines=1000))
    assert not np.allclose(few, line_quality.train(docs(spark, texts), labels(60), most_lines=11))
    assert not line_quality.train(docs(spark, texts), labels(60), most_lines=0).any()


def test_every_text_has_a_score(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored, name = line_quality.score(docs(spark, [None, "", "\n\n", "x" * 200_000]), line_quality.train(docs(spark, ["a"]), none))
    assert name == "_score" and [r[name] for r in scored.collect()] == [0.5] * 4


# --- personal data


def found_spans(spark, texts):
    found, new = personal_data.find_personal_data(docs(spark, texts))
    assert new["spans"] == "_spans"
    kinds = list(personal_data.PATTERNS)
    return [[(kinds[s["place"]], texts[r.doc_id][s["start"]:s["end"]]) for s in r[new["base"]]] for r in found.orderBy("doc_id").collect()]


def test_checked_spans(spark):
    # Addresses and numbers are made up; the card number is a well-known test number.
    texts = ["é mail a.b@x.org, x@y or a@b.co_c@d.ef.", "1.2.3.4.5.6.7.8 and 1.2.3.256 or 12.3.4", "4111 1111-1111 1111 and 4111111111111112",
             "call +1 (202) 555-0147 now, +12 34", None, "", "9" * 100_000, "a" * 100_000]
    assert found_spans(spark, texts) == [
        [("email", "a.b@x.org"), ("email", "a@b.co"), ("email", "_c@d.ef")], [("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        [("card", "4111 1111-1111 1111")], [("phone", "+1 (202) 555-0147")], [], [], [], []]


def test_reliable_labelers_outvote_a_random_one():
    draw = random.Random(2)
    counts: dict = {}
    for _ in range(4000):
        true = draw.random() < 0.4
        votes = tuple((1 if true == (draw.random() < right) else -1) for right in (0.95, 0.9, 0.5))
        counts[votes] = counts.get(votes, 0) + 1
    chance = personal_data.estimate(sorted(counts.items()))
    assert chance[1, 1, -1] > 0.9 and chance[-1, -1, 1] < 0.1


def test_base_spans_equal_a_plain_search(spark):
    """Patterns without possessive repetition or lookbehind, on made-up text full of near misses."""
    draw = random.Random(6)
    pieces = ["a@b.co", "x.y+1@m-1.org.uk", "@", "1.2.3.4", "10.0.0.256", "4111 1111 1111 1111", "4111111111111112", "+1 (202) 555-0147", "+44", "é", " ", "\n", ".", "-", "7", "00", "(", ")", "+"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(400)]

    def luhn(digits: str) -> bool:
        return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0

    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)}
    wanted = [[(k, m[0]) for _, _, k, m in sorted((m.start(), place, k, m) for place, (k, (p, good)) in enumerate(plain.items())
                                                  for m in re.finditer(p, t) if good(m[0]))] for t in texts]
    assert found_spans(spark, texts) == wanted


def test_secrets_are_found_and_checksums_are_not(spark):
    # The values are made up for this test.
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [f'word token = "{secret}" word', f"api_key: '{secret[:32]}'", f'sha1 = "{secret}"', 'title = "a-perfectly-normal-title"', 'href="https"'] * 20
    found, new = personal_data.find_personal_data(docs(spark, texts))
    got = [[texts[r.doc_id][s["start"]:s["end"]] for s in r[new["spans"]]] for r in found.orderBy("doc_id").collect()]
    assert got == [[secret], [secret[:32]], [], [], []] * 20


def test_many_matches_take_time_in_proportion(spark):
    # Addresses and numbers are made up.
    def seconds(n: int) -> float:
        text = " ".join(f"user{k}@mail.example.org (212) 634-{k % 10_000:04d}" for k in range(n))
        start = time.monotonic()
        found, new = personal_data.find_personal_data(docs(spark, [text]))
        assert [len(r[new["base"]]) for r in found.collect()] == [n]
        return time.monotonic() - start

    seconds(10)
    assert seconds(20_000) < 10 * max(1, seconds(4000))


# --- urls


def test_url_parts_and_longest_rule(spark):
    rules = (("net/", "block"), ("example.net/en/", "allow"))
    urls = ["http://WWW.Example.NET/en/x?y#z", "https://a.example.net/de", "http://example.net", "x://notexample.net/en/", None, "no scheme", "http://example.net?a://b/c"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged, new = host_reputation.judge_urls(rows, spark.createDataFrame([], "host string, bad boolean"), rules)
    assert [(r.host, r.path, r.rule, r.verdict) for r in judged.orderBy("page_id").collect()] == [
        ("www.example.net", "/en/x", "example.net/en/", "allow"), ("a.example.net", "/de", "net/", "block"), ("example.net", "", None, "allow"),
        ("notexample.net", "/en/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("example.net", "", None, "allow")]


def test_bad_hosts_are_blocked_and_new_ones_take_their_domain_into_account(spark):
    outcomes = [("bad.one.com", True)] * 60 + [("good.two.com", False)] * 200 + [("rare.two.com", True)]
    rows = spark.createDataFrame([(h,) for h in ("http://bad.one.com/", "http://new.one.com/", "http://good.two.com/", "http://rare.two.com/", "http://new.two.com/")], "url string")
    judged, _ = host_reputation.judge_urls(rows, spark.createDataFrame(outcomes, "host string, bad boolean"), ())
    found = {r.host: r for r in judged.collect()}
    assert found["bad.one.com"].verdict == "block"
    assert found["good.two.com"].verdict == found["rare.two.com"].verdict == "allow"
    assert found["new.one.com"].bad_share > found["new.two.com"].bad_share


# --- vectors


def test_pages_of_any_markup_count_for_their_host(spark, tmp_path):
    """Pages and documents are made up for the test."""
    text = [f"Sentence {k} says something about subject {k}, and then it says a little more of it." for k in range(4)]
    pages = [("http://A.org/1", f"<article><h1>Title</h1><p>{text[0]}</p></article>"), ("http://b.org/", f"<body><h2>Title</h2><div><p>{text[1]}</p></div></body>"),
             ("http://c.org/", f"<main><p>{text[2]}</p></main>"), ("http://d.org/", "<p>Not a labelled text, but long enough to be a page's article.</p>"),
             (None, f"<p>{text[3]}</p>"), ("http://e.org/", None), ("http://f.org/", "")]
    spark.createDataFrame(pages, "url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    docs(spark, [*text, "", None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 0), (2, 1, 1), (3, 1, 0), (4, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.labelled_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("", False), ("a.org", False), ("b.org", True), ("c.org", True)]


@pytest.mark.parametrize("alike", [False, True])
def test_search_equals_brute_force(spark, monkeypatch, alike):
    monkeypatch.setattr(metric_tree, "BLOCK", 300)
    monkeypatch.setattr(metric_tree, "QUERIES", 5)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(900, 8)) * (0 if alike else 1) + draw.integers(0, 3, (900, 1)) * (not alike)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "id long, v array<double>").select("id", metric_tree.scaled(F.col("v")).alias("vector"))
    found = metric_tree.top_inner_products(table, F.col("id") % 100 == 0, 4)
    whole = np.floor(vectors * 1024).astype(int)
    wanted = set()
    for q in range(0, 900, 100):
        scores = whole @ whole[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:4]
        wanted |= {(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == wanted


# --- pages


def test_article_without_its_surroundings(spark):
    body = "<p>First, with some words, and an &amp; sign.<br>More\n text</p><p>Second <a href=x>link</a> part, too.</p>"
    page = (f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a>Home</a></ul></nav><div class='ad'>{'Buy, now. ' * 40}</div>"
            f"<article><h1>Head</h1>{body}<aside>Side</aside></article><div id=comments><p>{'Nice, very nice. ' * 30}</p></div><footer>Foot</footer>")
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "plain & simple", "x")], "page_id long, html string, text string")
    texts, name = main_text.extract_main_text(pages)
    assert [r[name] for r in texts.orderBy("page_id").collect()] == [
        "Head\n\nFirst, with some words, and an & sign. More text\n\nSecond link part, too.", "", "", "plain & simple"]


@pytest.mark.parametrize("tag", ["section", "div"])
def test_short_parts_of_an_article_stay(tag):
    long = "".join(f"<p>Part {k}, {'with many words, ' * 12}</p>" for k in range(20))
    page = (f"<body><nav>Menu</nav><article><h2>Start</h2><ul><li>One<li>Two</ul><{tag}>{long}</{tag}><div class=share>Share</div>"
            f"<{tag}><h2>More</h2><p>Short end.</p></{tag}><p>Bye.</p></article><footer>Foot</footer>")
    blocks = main_text.extract(page).split("\n\n")
    assert blocks[:3] == ["Start", "One", "Two"] and blocks[-3:] == ["More", "Short end.", "Bye."] and len(blocks) == 26


@pytest.mark.parametrize("html", ["<", "<p", "</p></b>", "<div>" * 20_000 + "deep", '<a title="open>text', "<!-- never closed", "&#99999999; &amp"])
def test_broken_markup_never_fails(html):
    assert isinstance(main_text.extract(html), str)


@pytest.mark.parametrize("page", [
    '<div class="content with-sidebar"><article>{}</article></div>', '<div class="has-sidebar">{}</div>', "<form action=x><div>{}</div></form>",
    '<div class="page-sidebar-wrapper"><article>{}</article></div>', '<article>{}<article class="comment"><p>Nice, very nice.</p></article></article>',
    "<article>{}</article><p>We use cookies, and more of them, for all that you do here, always and everywhere, whatever you say.</p>",
    '<main>{}</main><div class="comments">' + "<p>Nice, very nice.</p>" * 500 + "</div>"])
def test_articles_are_whole_whatever_stands_around(page):
    body = "<h2 id=side-effects>Side effects</h2>" + "<p>Some words, of an article.</p>" * 20 + '<h2 id="related-work" class="menu">Related work</h2>'
    assert main_text.extract(page.format(body)).split("\n\n") == ["Side effects", *["Some words, of an article."] * 20, "Related work"]


# --- licenses


def test_phrases_and_templates(spark):
    texts = ["cc by cc by", "The MIT-License\nand the Apache License.", "Permission is granted, free of charge, to any person obtaining a copy of this software and the associated documentation files",
             "license mit", None, "", "word " * 50_000 + "mit license"]
    found, new = license_scan.scan_licenses(docs(spark, texts))
    got = [tuple(r[new[n]] for n in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")) for r in found.orderBy("doc_id").collect()]
    assert got == [(4, 2, 0, 2, "cc-by", "cc-by"), (7, 2, 1, 5, "apache,mit", "apache,mit"), (20, 0, None, None, "", "mit"), (2, 0, None, None, "", ""),
                   (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (50_002, 1, 50_000, 50_000, "mit", "mit")]


def test_set_similarity_join_equals_comparing_all_blocks(spark):
    draw = random.Random(8)
    vocabulary = sorted({w for t, *_ in license_scan.TEMPLATES for w in t.split()})
    texts = []
    for _ in range(300):
        notice = [w for w in draw.choice(license_scan.TEMPLATES)[0].split() if draw.random() < 0.92]
        for _ in range(draw.choice([0, 0, 3, 12])):
            notice.insert(draw.randint(0, len(notice)), draw.choice(["other", *vocabulary]))
        texts.append(" ".join(draw.choices(["far", "away", "the"], k=draw.randint(0, 30)) + notice))
    found, new = license_scan.scan_licenses(docs(spark, texts), phrases={})

    def matches(words: list[str], template: str, _: str, names: str, others: str) -> bool:
        own, span = set(template.split()), -int(-len(template.split()) / 0.8 // 1)
        blocks = [set(words[k:k + span]) for k in range(len(words)) if words[k] in own]
        return any(len(b & own) >= 0.8 * len(own) - 1e-9 and set(names.split()) <= b and not set(others.split()) & b for b in blocks)

    wanted = [",".join(sorted({t[1] for t in license_scan.TEMPLATES if matches(text.split(), *t)})) for text in texts]
    assert [r[new["labels"]] for r in found.orderBy("doc_id").collect()] == wanted
    assert len(set(wanted)) > 8


def test_sentences_that_only_look_like_notices(spark):
    texts = ["Released under the GPL license", "Released under the BSD license", "The report, released on Monday, says the driver's license system is under review",
             "The MIT report, released on Monday after a long delay, says the driver's license system is under review", "Licensed under CC BY 4.0",
             "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
             "This work is licensed under a Creative Commons Attribution 4.0 International License", "Released under the MIT license"]
    found, new = license_scan.scan_licenses(docs(spark, texts))
    assert [r[new["labels"]] for r in found.orderBy("doc_id").collect()] == ["", "", "", "", "cc-by", "cc-by-nc-4.0", "cc-by-4.0", "mit"]


def test_notices_wrapped_over_lines(spark):
    texts = ["# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal",
             "/* Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met: */",
             "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this",
             "Permission is hereby granted, free of charge\n" + "and so on " * 20 + "\nto any person obtaining a copy of this software", "the\n" * 20_000 + "software"]
    found, new = license_scan.scan_licenses(docs(spark, texts))
    got = [(r[new["labels"]], r[new["score"]]) for r in found.orderBy("doc_id").collect()]
    assert got == [("mit", 1.0), ("bsd", 1.0), ("mpl-2.0", 1.0), ("", 0.0), ("", 0.0)]
