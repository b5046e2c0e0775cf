"""Passages that several documents share, or one repeats: every copy is found and cut out.

Any two equal windows of words share their least phrase, by a hash of the phrase. So the least phrases of all
windows are counted first, and those that recur are sent to the shards of documents that hold them. Each shard
compiles its phrases into an Aho-Corasick automaton and streams its documents through it, which finds every
occurrence. The windows around these places are the only ones that can recur; digests confirm which do.

Shards follow the amount of text, and an automaton holds only what occurs in its shard. Both stay small however
large the corpus is, and no document meets another's automaton.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.text import free_name
from casegrain.session import ship_package

#: Words in a window, and in the phrases by which windows are found.
WINDOW, PHRASE = 35, 5
#: Bytes of text in a shard of documents, and bytes hashed at a time.
SHARD, CHUNK = 8 << 20, 1 << 20
#: An odd random number whose powers weigh the places in a sequence, and random values of the bytes.
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(8)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``base`` and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))


def _hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A hash of each stretch ``values[start:end]`` that depends on its content only."""
    power, inverse = _powers(1 << max(10, int(len(values)).bit_length()), base)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * inverse[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _extreme(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """The least or largest of every ``width`` neighbours, from stretches that double."""
    done, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        done, reach = of(done[:-step], done[step:]), reach + step
    return done


class Words:
    """The words of some texts in a row: where they start and end in ``joined``, their hashes, and whose they are."""

    def __init__(self, texts: Sequence[bytes]):
        """``texts`` have their words parted by single spaces."""
        self.counts = np.array([t.count(b" ") + 1 if t else 0 for t in texts], np.int64)
        self.joined = b" ".join(filter(None, texts))
        data = np.frombuffer(self.joined, np.uint8)
        gaps = np.flatnonzero(data == 32)
        self.starts, self.ends = np.r_[0, gaps + 1][:self.counts.sum()], np.r_[gaps, len(data)][:self.counts.sum()]
        self.hashes = _hashes(_BYTES[data], self.starts, self.ends)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def windows(self, size: int, base: int = _BASE) -> np.ndarray:
        """A hash of every ``size`` neighbouring words, also where two texts meet."""
        first = np.arange(max(0, len(self.hashes) - size + 1))
        return _hashes(self.hashes, first, first + size, base)

    def whole(self, size: int) -> np.ndarray:
        """Which of these windows lie in one text."""
        return self.owner[size - 1:] == self.owner[:max(0, len(self.owner) - size + 1)]

    def phrases(self, window: int, size: int) -> np.ndarray:
        """The first word of each phrase that is the least of a window."""
        around = window - size + 1
        if len(self.hashes) < window:
            return np.zeros(0, np.int64)
        every = self.windows(size)
        least = np.where(self.whole(window), _extreme(every, around, np.minimum), 0)
        edge = np.zeros(around - 1, np.uint64)
        return np.flatnonzero(_extreme(np.r_[edge, least, edge], around, np.maximum) == every)


def chunks(texts: Sequence[bytes | None]) -> Iterator[Words]:
    """``texts`` a few at a time, with their white space made even; a longer text comes alone."""
    held, size = [], 0
    for text in texts:
        held.append(b" ".join((text or b"").split()))
        size += len(held[-1])
        if size > CHUNK:
            yield Words(held)
            held, size = [], 0
    if held:
        yield Words(held)


def _spread(at: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie from ``before`` places ahead of one in ``at`` to ``after`` places behind it."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(at - before, 0), 1)
    np.add.at(change, np.minimum(at + after + 1, size), -1)
    return np.cumsum(change[:-1]) > 0


def occurrences(words: Words, automaton) -> np.ndarray:
    """The first word of every phrase that the automaton finds. Finds that begin or end inside a word don't count."""
    found = np.array(list(automaton.iter(words.joined.decode("latin-1"))), np.int64).reshape(-1, 2)
    end, start = found[:, 0] + 1, found[:, 0] + 1 - found[:, 1]
    first = np.searchsorted(words.starts, start)
    last = np.searchsorted(words.ends, end)
    exact = (words.starts[np.minimum(first, len(words.starts) - 1)] == start) & (words.ends[np.minimum(last, len(words.ends) - 1)] == end)
    return first[exact]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                           phrase: int = PHRASE, shard_bytes: int = SHARD) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` without the words of passages that recur, and the names of the added columns.

    A word goes if ``window`` neighbouring words of its document with it among them also stand anywhere else,
    in the same document or another. Words are told apart by white space and compared as they are. The words
    that stay are joined by single spaces. Added are ``n_words`` and ``n_removed``. A null text counts as empty;
    repeated rows are copies of each other like any others.
    """
    ship_package(docs.sparkSession)
    new = {n: free_name(docs, n) for n in ("n_words", "n_removed", "shard")}
    shards = (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // shard_bytes + 1
    split = docs.withColumn(new["shard"], F.pmod(F.xxhash64(id_col, text_col), F.lit(shards)))
    place = docs.columns.index(text_col)

    def list_phrases(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            shard, row = batch.column(0).to_numpy(), 0
            for words in chunks(t.as_py() for t in batch.column(1)):
                first = words.phrases(window, phrase)
                spans = zip(words.starts[first].tolist(), words.ends[first + phrase - 1].tolist(), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([words.joined[a:b] for a, b in spans], pa.binary()),
                                                  pa.array(shard[row + words.owner[first]])], names=["phrase", "shard"])
                row += len(words.counts)

    def find_candidates(phrases, texts):
        import ahocorasick
        import pyarrow as pa

        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for p in phrases.column("phrase"):
            automaton.add_word(p.as_py().decode("latin-1"))
        digests, checks = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        if len(automaton):
            automaton.make_automaton()
            for words in chunks(t.as_py() for t in texts.column(place).cast(pa.binary())):
                whole = words.whole(window)
                if whole.any():
                    near = np.flatnonzero(_spread(occurrences(words, automaton), window - phrase, 0, len(whole)) & whole)
                    digests.append(words.windows(window)[near])
                    checks.append(words.windows(window, _BASE ^ 0x5555_5550)[near])
        _, first, count = np.unique(np.concatenate(digests), return_index=True, return_counts=True)
        digest, check = (np.concatenate(x)[first].view(np.int64) for x in (digests, checks))
        shard = phrases.column("shard")[0].as_py() if len(phrases) else 0
        return pa.table({"digest": digest, "check": (check & 0x7FFF_FFFF).astype(np.int32), "shard": np.full(len(first), shard, np.int64),
                         "many": count > 1})

    def cut(confirmed, texts):
        import pyarrow as pa

        recurring = confirmed.column("digest").to_numpy().view(np.uint64)
        kept, total, removed = [], [], []
        for words in chunks(t.as_py() for t in texts.column(place).cast(pa.binary())):
            gone = np.zeros(len(words.hashes), bool)
            if len(recurring) and len(gone) >= window:
                gone = _spread(np.flatnonzero(np.isin(words.windows(window), recurring) & words.whole(window)), 0, window - 1, len(gone))
            ends = np.cumsum(words.counts)
            for a, b in zip((ends - words.counts).tolist(), ends.tolist(), strict=True):
                text = words.joined[words.starts[a]:words.ends[b - 1]] if b > a else b""
                if gone[a:b].any():
                    text = b" ".join(compress(text.split(b" "), ~gone[a:b]))
                kept.append(text)
                total.append(b - a)
                removed.append(int(gone[a:b].sum()))
        columns = texts.drop_columns([new["shard"]])
        columns = columns.set_column(place, text_col, pa.array(kept, pa.binary()).cast(pa.string()))
        return columns.append_column(new["n_words"], pa.array(total, pa.int64())).append_column(new["n_removed"], pa.array(removed, pa.int64()))

    by_shard = split.groupBy(new["shard"])
    phrases = (split.select(new["shard"], F.col(text_col).cast("binary")).mapInArrow(list_phrases, "phrase binary, shard long")
               .groupBy("phrase").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards"))
               .where("n > 1").select("phrase", F.explode("shards").alias("shard")))
    candidates = phrases.groupBy("shard").cogroup(by_shard).applyInArrow(find_candidates, "digest long, check int, shard long, many boolean")
    confirmed = (candidates.groupBy("digest", "check").agg(F.count("*").alias("n"), F.max("many").alias("many"), F.collect_list("shard").alias("shards"))
                 .where("many or n > 1").select("digest", F.explode("shards").alias("shard")))
    schema = docs.withColumns({new["n_words"]: F.lit(0).cast("long"), new["n_removed"]: F.lit(0).cast("long")}).schema
    found = confirmed.groupBy("shard").cogroup(by_shard).applyInArrow(cut, schema)
    return found, {n: new[n] for n in ("n_words", "n_removed")}
