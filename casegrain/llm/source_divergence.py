"""How far the sources of each language differ in their use of words.

A translate table lower-cases A-Z and turns every separator into a space in one pass over a text's bytes;
a split and a counter per document give its terms. Only sums per language, source and term leave the tasks.
A language keeps the terms that enough of its documents hold. From then on every sum runs over those terms,
and all shares are whole parts of a billion, so results don't depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrain.llm.text import settle
from casegrain.session import ship_package

#: Letters stay or become small; ASCII marks, digits and control characters part the terms. Bytes from 128
#: on belong to letters beyond ASCII.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Documents of a language that must hold a term, what is added to every count, and terms listed per source.
LEAST_DOCUMENTS, SMOOTHING, LISTED = 30, 5, 50
PARTS = 1_000_000_000
#: Counted terms that a task gathers before it sums them up.
GATHERED = 500_000


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` (occurrences) and ``docs`` (documents that hold it).

    Null languages, sources and texts count as empty. Every pair of language and source also has a row
    with the empty term and counts of zero, so groups without terms are known too.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def summed(groups: dict, of: list, terms: list, counts: list) -> pa.RecordBatch:
            sums = (pa.table({"group": pa.array(of, pa.int32()), "term": pa.array(terms, pa.binary()), "count": pa.array(counts, pa.int64())})
                    .group_by(["group", "term"]).aggregate([("count", "sum"), ("count", "count")]).combine_chunks())
            place = sums["group"].to_numpy()
            names = [pa.array([g[k] for g in groups], pa.string()).take(pa.array(place)) for k in (0, 1)]
            held = pa.array(np.where(sums["count_sum"].to_numpy() > 0, sums["count_count"].to_numpy(), 0))
            return pa.RecordBatch.from_arrays([*names, sums["term"].combine_chunks().cast(pa.string()), sums["count_sum"].combine_chunks(), held],
                                              names=["lang", "source", "term", "count", "docs"])

        for batch in batches:
            groups, of, terms, counts = {}, [], [], []
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (lang, source) not in groups:
                    groups[lang, source] = len(groups)
                    of.append(groups[lang, source])
                    terms.append(b"")
                    counts.append(0)
                found = Counter(text.translate(TABLE).split())
                of.extend(repeat(groups[lang, source], len(found)))
                terms.extend(found)
                counts.extend(found.values())
                if len(terms) > GATHERED:
                    yield summed(groups, of, terms, counts)
                    of, terms, counts = [], [], []
            if terms:
                yield summed(groups, of, terms, counts)

    found = rows.mapInArrow(work, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: str, total: str, terms: str = "terms") -> Column:
    """A smoothed count in parts of its total, rounded down, plus one. Decimals hold the product whatever the corpus' size."""
    return F.expr(f"1L + (cast({count} + {SMOOTHING} as decimal(20, 0)) * cast({PARTS} as decimal(10, 0)))"
                  f" div cast({total} + {SMOOTHING} * {terms} as decimal(20, 0))")


def _distances(shares: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b`` and ``value``: differences between columns a and b, summed over the rows of ``shares(lang, shares)``.

    A task keeps one sum for each pair of a language's sources, as many as there are rows in the result.
    """
    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in set(langs):
                rows = batch.column(1).filter(pa.array(langs == lang))
                table = rows.flatten().to_numpy().reshape(len(rows), -1)
                total = sums.setdefault(lang, np.zeros((table.shape[1],) * 2, np.int64))
                for a in range(table.shape[1]):
                    total[a] += np.abs(table - table[:, a:a + 1]).sum(0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size, pa.string()), *map(pa.array, (a.ravel(), b.ravel(), total.ravel()))],
                                             names=["lang", "a", "b", "value"])

    return shares.mapInArrow(work, "lang string, a int, b int, value long")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED, **columns: str) -> DataFrame:
    """For every language and source: its distance to each other source, and the terms it overuses most.

    Rows with ``part`` "pair" hold in ``value`` the summed difference of shares to the source ``item``, 0 if
    the language keeps no term. Rows with ``part`` "term" hold by how much the share of the term ``item``
    exceeds that in the whole language, for the first ``listed`` terms. ``rank`` counts from 1, largest value
    first, ties by ``item``. An empty table gives no rows. ``columns`` are those of :func:`term_counts`.
    """
    counted = settle(term_counts(docs, **columns), "term-counts")
    kept = settle(counted.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
                  .where(F.col("docs") >= least).drop("docs"), "kept-terms")
    used = settle(counted.drop("docs").join(kept, ["lang", "term"]), "used-terms")
    whole = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = settle(counted.where("term = ''").select("lang", "source")
                    .join(used.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
                    .join(whole, "lang", "left").fillna(0, ["total", "terms", "lang_total"]), "source-totals")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("count", "total").alias("share"), _share("lang_count", "lang_total").alias("expected"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = (shares.where("share > expected").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                     (F.col("share") - F.col("expected")).alias("value"))
             .withColumn("rank", rank).where(F.col("rank") <= listed))

    # A language's sources in order, each with the share of a term that it never uses.
    unused = F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0)
    members = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", unused.alias("share")))).alias("members"))
    by_term = shares.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "share"))).alias("own"))
    full = by_term.join(members, "lang").select("lang", F.transform(
        "members", lambda m: F.coalesce(F.try_element_at("own", m["source"]), m["share"])).alias("shares"))
    place = F.explode(F.sequence(F.lit(0), F.size("members") - 1))
    nothing = members.withColumn("a", place).select("lang", "a", place.alias("b"), F.lit(0).cast("long").alias("value"))
    name = lambda at: F.get("members", F.col(at))["source"]
    pairs = (_distances(full).union(nothing).where("a <> b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
             .join(members, "lang").select("lang", name("a").alias("source"), F.lit("pair").alias("part"), name("b").alias("item"), "value")
             .withColumn("rank", rank))
    return pairs.union(terms)
