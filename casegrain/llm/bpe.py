"""Byte-pair encoding with a ready-made vocabulary, and decoding.

A word's symbols form a doubly linked list. A heap holds the rank of every mergeable neighbouring
pair; the best pair merges, its new neighbours enter the heap, and entries whose symbols have
changed since are skipped when they come up. Words recur, so each worker remembers recent ones.
"""

from __future__ import annotations

import heapq
import json
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.text import free_name
from casegrain.session import ship_package

#: Runs of text, and words, that a worker remembers; a full memory is emptied, which changes no result.
REMEMBERED = 400_000
#: Bytes after which a worker hands finished rows over.
BATCH_BYTES = 8_000_000


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others take code points from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordEncoder(dict):
    """Maps a run without white space to its packed ids and its tokens' texts, filling itself on demand."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        letters = _byte_letters()
        self.inner, self.last = [ids[c] for c in letters], [ids[c + end] for c in letters]
        self.tokens = {i: token for token, i in ids.items()}
        self.base = max(ids.values()) + 1
        #: Rank of each mergeable pair, by first id * base + second id; and the id each rank makes.
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            first, second = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[ids[first] * self.base + ids[second]] = rank
            self.made.append(ids[first + second])
        self.special = {t["content"]: (struct.pack("<I", t["id"]), t["content"]) for t in spec["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split_words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.words: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        n, ranks, base = len(data), self.ranks, self.base
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        if n == 1:
            return symbols
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is rank * n + place, so the smallest has the best rank and, among equals, comes first.
        heap = [ranks[pair] * n + i for i in range(n - 1) if (pair := symbols[i] * base + symbols[i + 1]) in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            j = after[i]
            if j == n or symbols[i] < 0 or ranks.get(symbols[i] * base + symbols[j]) != rank:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = self.made[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := symbols[i] * base + symbols[k]) in ranks:
                    heapq.heappush(heap, ranks[pair] * n + i)
            h = before[i]
            if h >= 0 and (pair := symbols[h] * base + symbols[i]) in ranks:
                heapq.heappush(heap, ranks[pair] * n + h)
        return [s for s in symbols if s >= 0]

    def word(self, word: str) -> tuple[bytes, str]:
        """Packed ids and tokens of one word."""
        if not (found := self.words.get(word)):
            ids = self.merge(word)
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            found = self.words[word] = struct.pack(f"<{len(ids)}I", *ids), " ".join([self.tokens[i] for i in ids])
        return found

    def __missing__(self, run: str) -> tuple[bytes, str]:
        parts = [self.word(w) for w in ([run] if run.isascii() and run.isalpha() else self.split_words(run))]
        made = parts[0] if len(parts) == 1 else (b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts]))
        if len(self) >= REMEMBERED:
            self.clear()
        self[run] = made
        return made

    def encode(self, text: str) -> tuple[bytes, str]:
        """Packed ids of ``text``, and the text they decode to: its tokens joined by spaces."""
        found: list[tuple[bytes, str]] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                # Letters are lower-cased one by one, so a capital sigma never takes its final form.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found.extend(map(self.__getitem__, _runs(plain)))
        return b"".join([ids for ids, _ in found]), " ".join([tokens for _, tokens in found])


def _runs(text: str) -> list[str]:
    """``text`` split at white space, which no word crosses."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to split(), but not to Unicode
        return [run for run in regex.split(r"\p{White_Space}+", text) if run]
    return text.split()


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> WordEncoder:
    """One encoder per worker and definition, so what it remembers serves all tasks of the worker."""
    return WordEncoder(definition)


def encode_decode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with each text's ``token_ids`` and the ``decoded`` text those ids give back.

    ``tokenizer_file`` is a tokenizer definition (JSON) with lower-casing, word-splitting BPE and an
    end-of-word suffix, readable where this is called; tasks get its content by broadcast (a few MB).
    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers. ``decoded`` joins the
    vocabulary's strings by spaces, as the definition names no decoder. Null or empty texts have no
    ids and decode to an empty text. Names that ``docs`` already has get an underscore in front.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    ids, decoded = free_name(docs, "token_ids"), free_name(docs, "decoded")
    out = docs.withColumns({ids: F.lit(b""), decoded: F.lit("")}).schema
    place = docs.columns.index(text_col)

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = encoder_for(definition.value)
        for batch in batches:
            first, size, made = 0, 0, []
            for i, text in enumerate(batch.column(place)):
                made.append(encoder.encode(text.as_py() or ""))
                size += len(made[-1][0]) + len(made[-1][1])
                if size >= BATCH_BYTES or i + 1 == batch.num_rows:
                    part = batch.slice(first, len(made))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array([m[0] for m in made], pa.binary()), pa.array([m[1] for m in made], pa.string())],
                        names=[*part.schema.names, ids, decoded])
                    first, size, made = i + 1, 0, []

    return docs.mapInArrow(encode, out)
