"""Near-duplicate documents by SimHash, compared bit-sliced.

Each bit of a 64-bit fingerprint says whether most shingle hashes have that bit. Fingerprints within
``radius`` bits agree on some of ``radius + m`` stretches of bits, so equal stretches name the buckets
in which to compare. In a bucket, fingerprints are stored as bit planes: word *b* holds bit *b* of 64
fingerprints. One exclusive-or per plane compares a fingerprint with 64 others, carry-save counters
add up all 64 distances at once, and a block is left once every distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.components import connected_components
from casegrain.llm.exact_duplicates import bitmap, split_marked
from casegrain.llm.text import free_name, settle
from casegrain.session import ship_package

#: Fingerprints a bucket may expect before longer stretches are matched, and how many are compared in
#: one group; fuller buckets are dealt out to groups that hold every pair of their parts.
EXPECTED, PART = 2048, 1024
#: Comparisons of a fingerprint with a block that are made at a time.
CHUNK = 32_768


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of UTF-8 ``text``: A-Z lower-cased, words joined by spaces, every shingle counted.

    A text shorter than a shingle is one shingle; one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle, len(words))
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip([0, *ends], ends[size - 1:], strict=False)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (signed long) of every row; a null text counts as empty."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    return rows.mapInArrow(work, rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """One row per 64 fingerprints; word *b* of a row holds their bits *b*."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    columns = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(columns).view("<u8")[:, :, 0]


def _exceeds(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Which of the distances in bit-sliced ``counters`` are above ``radius``."""
    above, equal = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def within_radius(planes: np.ndarray, prints: np.ndarray, query: np.ndarray, block: np.ndarray,
                  valid: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (query, other) within ``radius`` bits, for queries held against blocks.

    ``valid`` has a bit for each row of the block that the query is to meet.
    """
    counters = [np.zeros(len(query), "<u8") for _ in range(radius.bit_length())]
    over = np.zeros(len(query), "<u8")
    for bit in range(64):
        carry = planes[block, bit] ^ -(prints[query] >> np.uint64(bit) & np.uint64(1))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if bit % 8 == 7:
            valid = valid & ~_exceeds(counters, over, radius)
            left = np.flatnonzero(valid)
            if len(left) < len(query):
                query, block, valid, over = query[left], block[left], valid[left], over[left]
                counters = [c[left] for c in counters]
                if not len(left):
                    break
    where, bit = np.nonzero(np.unpackbits(valid.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return query[where], block[where] * 64 + bit


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of each a and b; a row's label is the smallest row of its class."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def link_groups(group: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the first row linked to it within its group, directly or through others.

    ``group`` is sorted. What is kept is linear in the rows, even where all of them are alike.
    """
    n = len(prints)
    label, planes = np.arange(n), bit_planes(prints)
    end = np.searchsorted(group, group, side="right")
    first = np.arange(n) // 64
    blocks = np.where(end > np.arange(n) + 1, (end - 1) // 64 - first + 1, 0)
    done = np.concatenate([[0], np.cumsum(blocks)])
    for low in range(0, int(done[-1]), CHUNK):
        at = np.arange(low, min(low + CHUNK, int(done[-1])))
        query = np.searchsorted(done, at, side="right") - 1
        block = first[query] + at - done[query]
        ones, start = np.uint64(2**64 - 1), np.clip(query + 1 - block * 64, 0, 64)
        stop = np.clip(end[query] - block * 64, 0, 64)
        below = lambda k: np.where(k >= 64, ones, (np.uint64(1) << (k % 64).astype("<u8")) - np.uint64(1))
        _merge(label, *within_radius(planes, prints, query, block, below(stop) & ~below(start), radius))
    return label


def _stretches(radius: int, expected: int) -> list[int]:
    """Masks of which two fingerprints within ``radius`` bits agree on one at least.

    More fingerprints need more bits in a mask to keep buckets small; any choice finds all pairs.
    """
    for matched in range(1, 64 - radius):
        parts = radius + matched
        edges = [round(64 * k / parts) for k in range(parts + 1)]
        if expected <= EXPECTED << (64 * matched // parts) or matched == 4:
            break
    own = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(c) for c in combinations(own, matched)]


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all ``fingerprint`` values within ``radius`` bits of each other."""
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    masks = _stretches(radius, distinct.count())
    keyed = distinct.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(signed(m)).cast("long")) for m in masks))).alias("mask", "bits"))
    full = (keyed.groupBy("mask", "bits").count().where(F.col("count") > PART)
            .select("mask", "bits", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    # Part i of a full bucket goes to the groups (i, j) and (j, i) of every other part j.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = keyed.join(settle(full, "full-buckets"), ["mask", "bits"], "left").select(
        "fingerprint", "mask", "bits", own.alias("own"), F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1))).otherwise(
            F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: j != own))).alias("other"))
    grouped = dealt.select("fingerprint", F.xxhash64(
        "mask", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("group"))

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        group, prints = np.empty(0, "<i8"), np.empty(0, "<u8")
        for batch in _and_end(batches):
            if batch is not None:
                group = np.concatenate([group, batch.column(1).to_numpy()])
                prints = np.concatenate([prints, batch.column(0).to_numpy().view("<u8")])
            # The last group may go on in the next batch.
            cut = len(group) if batch is None else int(np.searchsorted(group, group[-1])) if len(group) else 0
            if cut:
                label = link_groups(group[:cut], prints[:cut], radius)
                linked = np.flatnonzero(label != np.arange(cut))
                yield pa.RecordBatch.from_arrays([pa.array(prints[linked].view("<i8")), pa.array(prints[label[linked]].view("<i8"))], names=["a", "b"])
                group, prints = group[cut:], prints[cut:]

    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(work, "a long, b long")


def _and_end(batches: Iterator) -> Iterator:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and links carry on
    from one document to the next. ``component_id`` is the smallest id that can be reached; null ids
    never count, so it is null only where all ids are. Texts without words have fingerprint zero and
    are linked like any other.
    """
    prints = settle(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    found = connected_components(linked_fingerprints(distinct.select("fingerprint"), radius))
    rooted = settle(distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")), "components")
    least = settle(rooted.groupBy("component").agg(F.min("least_id").alias("component_id")), "component-ids")
    named = settle(rooted.join(least, "component").select("fingerprint", "component_id"), "named-components")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group, the one with the smallest id.

    Rows without an id cannot be told apart and all stay. Of rows that repeat id and text, one stays. Documents
    that stay for certain are told by a bitmap of the other ids, so only the texts of the others are shuffled.
    """
    groups = near_duplicate_groups(docs, shingle, radius, id_col, text_col).where("id IS NOT NULL")
    ids = groups.groupBy("id").agg(F.count("*").alias("rows"), F.count_if(F.col("id") == F.col("component_id")).alias("own"))
    doubtful = settle(ids.where("rows > 1 OR own = 0"), "doubtful-documents")
    marks = settle(bitmap(doubtful.select(F.xxhash64("id").alias("check"))), "doubtful-marks")
    check = free_name(docs, "check")
    certain, marked = split_marked(docs.withColumn(check, F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))), check, marks)
    # An id that is marked by chance isn't among the doubtful ones.
    left = marked.join(doubtful.where("own <> 1").select(F.col("id").alias(id_col)), id_col, "left_anti")
    again = marked.join(doubtful.where("own > 1").select(F.col("id").alias(id_col)), id_col, "left_semi")
    return (certain.select(*docs.columns).unionByName(left.select(*docs.columns))
            .unionByName(again.select(*docs.columns).dropDuplicates([id_col, text_col])))
