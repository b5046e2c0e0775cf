"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are the line's own features and those of the lines
before and after it; a line also tends to be like its neighbours. Training takes a document's label
for all its lines. A document's score is the mean of its lines' marginal probabilities of being good,
weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrain.llm.text import free_name
from casegrain.session import ship_package

#: Labelled documents to train on at most: those with the smallest hashes of their ids.
TRAINING_DOCUMENTS = 4000
#: Lines that these documents have at most, all together.
TRAINING_LINES = 500_000
STEPS, RATE, PENALTY = 400, 0.15, 1e-4

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_MARKS = b"#$%&*+/<=>@[\\]^_`{|}~!"
#: Features of one line; three lines and a constant make up what the model sees.
FEATURES = 9


def line_features(line: bytes, seen: bool) -> tuple[float, ...]:
    """Features between 0 and 1 of a line in UTF-8; ``seen`` says that it repeats an earlier line."""
    words = line.split()
    size, count = max(len(line), 1), len(words)
    marks = size - len(line.translate(None, _MARKS)) if line else 0
    again = sum(map(bytes.__eq__, words, words[1:])) / (count - 1) if count > 1 else 0.0
    return (min(1.0, 12 * marks / size),
            min(1.0, 3 * (size - len(line.translate(None, _UPPER))) / size) if line else 0.0,
            min(1.0, 5 * (size - len(line.translate(None, _DIGITS))) / size) if line else 0.0,
            min(1.0, 3 * again),
            1 - len(set(words)) / count if count > 4 else 0.0,
            float(line.endswith((b".", b"!", b"?", b":"))),
            min(1.0, count / 40),
            float(not words),
            float(seen and count > 2))


@dataclass
class Lines:
    """The lines of many documents: ``x`` has a row per line, ``start`` and ``count`` one per document."""

    x: np.ndarray
    weight: np.ndarray
    start: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Lines:
        """Split ``texts`` into lines; an empty text has one empty line."""
        own, weight, count = [], [], []
        for text in texts:
            lines, seen = text.split(b"\n"), set()
            for line in lines:
                own.append(line_features(line, line in seen))
                seen.add(line)
                weight.append(len(line) + 1)
            count.append(len(lines))
        return cls.join(np.array(own, np.float64).reshape(-1, FEATURES), np.array(weight, float), np.array(count, int))

    @classmethod
    def join(cls, own: np.ndarray, weight: np.ndarray, count: np.ndarray) -> Lines:
        """Set each line's features beside those of its neighbours."""
        start = np.cumsum(count) - count
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[start], after[start + count - 1] = 0, 0
        return cls(np.hstack([own, before, after, np.ones((len(own), 1))]), weight, start, count)


def marginals(lines: Lines, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once, in log odds of good against bad.

    ``model`` ends with what two good and two bad neighbours add. Gives every line's probability of
    being good, and for every line but a document's first the probabilities that it and the line
    before are both good, and both bad.
    """
    good, bad = model[-2:]
    unary = lines.x @ model[:-2]
    order = np.argsort(-lines.count, kind="stable")
    start, count = lines.start[order], lines.count[order]
    reach = np.searchsorted(-count, -np.arange(count.max(initial=0)), side="left")  # documents with over t lines
    forward, backward = unary.copy(), np.zeros_like(unary)
    for t in range(1, len(reach)):
        now = start[:reach[t]] + t
        m = forward[now - 1]
        forward[now] += np.logaddexp(m + good, 0) - np.logaddexp(m, bad)
    for t in reversed(range(1, len(reach))):
        now = start[:reach[t]] + t
        v = unary[now] + backward[now]
        backward[now - 1] = np.logaddexp(v + good, 0) - np.logaddexp(v, bad)
    later = np.ones(len(unary), bool)
    later[lines.start] = False
    now = np.flatnonzero(later)
    m, v = forward[now - 1], unary[now] + backward[now]
    whole = np.logaddexp(np.logaddexp(m + v + good, bad), np.logaddexp(m, v))
    odds = np.clip(forward + backward, -500, 500)
    return 1 / (1 + np.exp(-odds)), np.exp(m + v + good - whole), np.exp(bad - whole)


def document_scores(lines: Lines, model: np.ndarray) -> np.ndarray:
    """Mean probability of each document's lines, weighted by length."""
    good = marginals(lines, model)[0]
    return np.add.reduceat(good * lines.weight, lines.start) / np.add.reduceat(lines.weight, lines.start)


def fit(lines: Lines, label: np.ndarray) -> np.ndarray:
    """Maximum penalised likelihood by gradient steps of adaptive size; ``label`` is per document."""
    truth = np.repeat(label.astype(float), lines.count)
    pairs = max(int((lines.count - 1).sum()), 1)
    later = np.ones(len(truth), bool)
    later[lines.start] = False
    both = truth[later]
    model, mean, spread = np.zeros(lines.x.shape[1] + 2), 0.0, 0.0
    for step in range(1, STEPS + 1):
        good, goods, bads = marginals(lines, model)
        slope = np.append(lines.x.T @ (truth - good) / len(truth),
                          [(both - goods).sum() / pairs, (1 - both - bads).sum() / pairs]) - PENALTY * model
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        model = model + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, as text, divides by five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = TRAINING_DOCUMENTS,
          most_lines: int = TRAINING_LINES) -> np.ndarray:
    """Fit on up to ``most`` labelled documents that are not held out, with up to ``most_lines`` lines in all.

    Only line features of that bounded sample reach the driver. A document with over a tenth of
    ``most_lines`` is never part of it. Null ids and labels are left out. If no document is labelled,
    the model says 0.5 of everything.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # One row per chosen id, so the running total is over ``most`` rows at most.
    earlier = Window.orderBy(F.xxhash64("id"), "id")
    fitting = (texts.join(F.broadcast(chosen), "id").groupBy("id", "label")
               .agg(F.sum(F.regexp_count("text", F.lit("\n")) + 1).alias("lines")).where(F.col("lines") <= most_lines / 10)
               .withColumn("total", F.sum("lines").over(earlier)).where(F.col("total") <= most_lines).select("id", "label"))
    sample = texts.select("id", F.col("text").cast("binary").alias("text")).join(F.broadcast(fitting), "id")

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            made = [Lines.of([t.as_py()]) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([m.x[:, :FEATURES].astype("<f4").tobytes() for m in made], pa.binary())],
                names=["id", "label", "lines"])

    rows = sorted(map(tuple, sample.mapInArrow(work, sample.select("id", "label", F.lit(b"").alias("lines")).schema).collect()))
    if not rows:
        return np.zeros(3 * FEATURES + 3)
    own = [np.frombuffer(r[2], "<f4").reshape(-1, FEATURES).astype(float) for r in rows]
    every = np.vstack(own)
    return fit(Lines.join(every, np.ones(len(every)), np.array([len(o) for o in own])), np.array([r[1] for r in rows]))


def score(docs: DataFrame, model: np.ndarray, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a quality score from 0 to 1, and that column's name.

    A null text counts as empty; an empty text is one empty line and has a score like any other.
    """
    ship_package(docs.sparkSession)
    name = free_name(docs, "score")
    place = docs.columns.index(text_col)

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                lines = Lines.of([(t.as_py() or "").encode() for t in part.column(place)])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(document_scores(lines, model), pa.float64())],
                                                 names=[*part.schema.names, name])

    return docs.mapInArrow(work, docs.withColumn(name, F.lit(0.0)).schema), name
