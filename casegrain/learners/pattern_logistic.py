"""L2 logistic regressions of many missingness patterns, fitted together in bounded blocks of rows.

Each model minimises ``0.5 * |w|^2 + sum(log-loss)`` with an unpenalised intercept on unscaled
features rounded to 32-bit floats. Its sample is split into blocks of about ``BLOCK_ROWS`` rows.
A pass over the blocks adds up loss, gradient and Hessian per model, and a Newton step with
backtracking follows from the totals, so no task ever holds more than one block. A model with a
single block has its totals at hand and takes all its steps in one pass; the steps are the same.

A row can be in the samples of thousands of models. :func:`fit_shared` therefore sends it once to each
team of models with similar patterns, and each model of the team takes its sample from the team's rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.session import ship_package

BLOCK_ROWS = 50_000
MAX_PASSES = 200
#: A Newton step that promises to lower the loss by less than this is the last one.
LAST_GAIN = 1e-10
TASKS_PER_CORE = 4
MODEL_SCHEMA = "model_key long, intercept double, weights array<double>"
#: Column of all features as one array of 32-bit floats.
PACKED = "packed_features"
SEARCH_SCHEMA = "model_key long, blocks int, search binary, sums binary"
#: Rows whose sums are made at a time where a task holds the whole sample; they fit a core's cache.
SLICE_ROWS = 4096


class Search:
    """Where a model's minimisation stands: the last point accepted and the step being tried from it."""

    def __init__(self, size: int):
        self.beta, self.step = np.zeros(size), np.zeros(size)
        self.loss, self.gain, self.scale, self.done = math.inf, 0.0, 1.0, False

    @classmethod
    def unpack(cls, data: bytes) -> Search:
        values = np.frombuffer(data)
        search = cls((len(values) - 4) // 2)
        search.loss, search.gain, search.scale = (float(v) for v in values[:3])
        search.done = bool(values[3])
        search.beta, search.step = np.split(values[4:], 2)
        return search

    def pack(self) -> bytes:
        return np.concatenate([[self.loss, self.gain, self.scale, self.done], self.beta, self.step]).tobytes()

    @property
    def point(self) -> np.ndarray:
        return self.beta - self.scale * self.step

    def advance(self, sums: np.ndarray) -> None:
        """Judge the point tried by its totals over all rows, and choose the next one."""
        size = len(self.beta)
        point, penalty = self.point, np.r_[0.0, np.ones(size - 1)]
        loss = sums[0] + 0.5 * float(penalty @ point ** 2)
        enough = self.loss - 1e-4 * self.scale * self.gain + 1e-13 * abs(loss)
        if not loss <= enough and self.scale > 1e-10:
            self.scale /= 2
            return
        gradient = sums[1:size + 1] + penalty * point
        hessian = sums[size + 1:].reshape(size, size) + np.diag(penalty)
        # Columns differ by many orders of magnitude, so the system is solved on a unit diagonal.
        unit = 1 / np.sqrt(np.maximum(np.diag(hessian), 1e-300))
        system = hessian * unit[:, None] * unit + 1e-13 * np.eye(size)
        step = unit * np.linalg.solve(system, unit * gradient)
        self.beta, self.step, self.loss, self.scale = point, step, loss, 1.0
        self.gain = float(gradient @ step)
        if self.gain <= LAST_GAIN:
            self.beta, self.done = self.point, True


def block_sums(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Loss, gradient and Hessian of the log-loss at ``beta``, in one vector; ``x`` starts with ones."""
    z = x @ beta
    p = 0.5 * (1.0 + np.tanh(0.5 * z))
    loss = np.sum(np.logaddexp(0.0, z) - y * z)
    return np.concatenate([[loss], x.T @ (p - y), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def _block_pass(features: list[str], label: str, key: str):
    def run(rows: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or searches.empty:
            return pd.DataFrame({"model_key": [], "blocks": [], "search": [], "sums": []})
        # Rows arrive in shuffle order; sorting makes a retried task add them up alike.
        rows = rows.sort_values(key, kind="stable")
        mask, blocks = int(rows["pattern_mask"].iloc[0]), int(rows["blocks"].iloc[0])
        present = [i for i in range(len(features)) if mask >> i & 1]
        x = np.ones((len(rows), 1 + len(present)))
        x[:, 1:] = np.stack(rows[PACKED].to_numpy())[:, present]
        y = rows[label].to_numpy(np.float64)
        packed = searches["search"].iloc[0]
        search = Search(x.shape[1]) if packed is None else Search.unpack(packed)
        sums = block_sums(x, y, search.point)
        passes = 1
        while blocks == 1 and not search.done and passes < MAX_PASSES:
            search.advance(sums)
            sums = block_sums(x, y, search.point)
            passes += 1
        return pd.DataFrame({"model_key": [int(rows["model_key"].iloc[0])], "blocks": [blocks],
                             "search": [search.pack()], "sums": [sums.tobytes()]})
    return run


def _advance(parts: pd.DataFrame) -> pd.DataFrame:
    search = Search.unpack(parts["search"].iloc[0])
    search.advance(np.sum([np.frombuffer(s) for s in sorted(parts["sums"])], axis=0))
    return parts.head(1).assign(search=[search.pack()], sums=None)


def _models(features: list[str]):
    def run(batches):
        for pdf in batches:
            out = []
            for key, mask, data in zip(pdf["model_key"], pdf["pattern_mask"], pdf["search"]):
                beta = Search.unpack(data).beta
                weights = np.zeros(len(features))
                weights[[i for i in range(len(features)) if int(mask) >> i & 1]] = beta[1:]
                out.append((key, beta[0], weights))
            yield pd.DataFrame(out, columns=["model_key", "intercept", "weights"])
    return run


def compute_partitions(spark: SparkSession, groups: int) -> int:
    """Tasks for ``groups`` CPU-bound groups: a few per core, but never more than there are groups."""
    return max(1, min(int(groups or 1), TASKS_PER_CORE * spark.sparkContext.defaultParallelism))


def packed(features: list[str]) -> Column:
    """The features of a row as one array of 32-bit floats; missing ones are 0."""
    return F.array(*[F.coalesce(F.col(f).cast("float"), F.lit(0.0).cast("float")) for f in features])


def fit(samples: DataFrame, rows: DataFrame, features: list[str], label: str = "target",
        key: str = "case_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(model_key, intercept, weights): one model per key, with a weight of 0 for features it lacks.

    ``samples`` holds (model_key, pattern_mask, ``key``, ``label``), where bit i of the mask says that
    the model uses feature i; ``rows`` holds the features. The result doesn't depend on ``block_rows``.
    """
    samples = samples.checkpoint(eager=True)
    models = samples.groupBy("model_key", "pattern_mask").agg(F.count(F.lit(1)).alias("sample_rows"))
    return fit_packed(samples.join(rows.select(key, packed(features).alias(PACKED)), key), models, features, label, key, block_rows)


def fit_packed(samples: DataFrame, models: DataFrame, features: list[str], label: str = "target",
               key: str = "case_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """:func:`fit` for samples that hold their features in ``PACKED`` and are shuffled just once.

    ``models`` gives each model's (model_key, pattern_mask, sample_rows).
    """
    spark = samples.sparkSession
    ship_package(spark)
    models = models.select("model_key", "pattern_mask", F.ceil(F.col("sample_rows") / block_rows).cast("int").alias("blocks")) \
        .checkpoint(eager=True)
    total, most = models.agg(F.sum("blocks"), F.max("blocks")).first()
    if not total:
        return spark.createDataFrame([], MODEL_SCHEMA)
    tasks = max(compute_partitions(spark, total), math.ceil(total / 100))
    blocked = samples.join(F.broadcast(models.select("model_key", "blocks")), "model_key") \
        .withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")) \
        .repartition(tasks, "model_key", "block").sortWithinPartitions("model_key", "block")
    if most > 1:  # only then are rows read again
        blocked = blocked.persist()
    # Renamed to themselves, which tells the two sides of the cogroup apart.
    searches = models.select(F.col("model_key").alias("model_key"), F.col("blocks").alias("blocks"),
                             F.lit(None).cast("binary").alias("search"))
    finished = None
    for _ in range(MAX_PASSES):
        wanted = searches.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
            .repartition(tasks, "model_key", "block")
        # Only models of several blocks need a second pass.
        left = blocked if finished is None else blocked.where("blocks > 1")
        passed = left.groupBy("model_key", "block").cogroup(wanted.groupBy("model_key", "block")) \
            .applyInPandas(_block_pass(features, label, key), SEARCH_SCHEMA).checkpoint(eager=True)
        if finished is None:
            finished = passed.where("blocks = 1").select("model_key", "search")
        open_models = passed.where("blocks > 1")
        if open_models.isEmpty():
            break
        moved = open_models.groupBy("model_key").applyInPandas(_advance, SEARCH_SCHEMA) \
            .withColumn("done", F.substring("search", 25, 8) != F.lit(bytes(8))).checkpoint(eager=True)
        finished = finished.unionByName(moved.where("done").select("model_key", "search"))
        searches = moved.where("NOT done").select("model_key", "blocks", "search")
        if searches.isEmpty():
            break
    else:
        finished = finished.unionByName(searches.select("model_key", "search"))
    fitted = finished.join(models, "model_key").select("model_key", "pattern_mask", "search") \
        .mapInPandas(_models(features), MODEL_SCHEMA).checkpoint(eager=True)
    blocked.unpersist()
    return fitted


def minimise(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The intercept and weights of the model of a whole sample; ``x`` starts with ones."""
    search = Search(x.shape[1])
    for _ in range(MAX_PASSES):
        search.advance(sum(block_sums(x[k:k + SLICE_ROWS], y[k:k + SLICE_ROWS], search.point) for k in range(0, len(x), SLICE_ROWS)))
        if search.done:
            break
    return search.beta


def first_drawn(candidates: np.ndarray, u: np.ndarray, case: np.ndarray, number: int) -> np.ndarray:
    """The first ``number`` of ``candidates``, which are in order of hash ``u`` and ``case``, and rows of the last one's case."""
    end = number
    while 0 < end < len(candidates) and (u[candidates[end]], case[candidates[end]]) == (u[candidates[end - 1]], case[candidates[end - 1]]):
        end += 1
    return candidates[:end]


def _fit_team(size: int):
    def run(rows: pa.Table, models: pa.Table) -> pa.Table:
        u, mask = rows["u"].to_numpy(), rows["mask"].to_numpy()
        case = pc.fill_null(rows["case"], np.iinfo(np.int64).max).to_numpy()
        order = np.lexsort((case, u))
        u, mask, case = u[order], mask[order], case[order]
        positive, apart = rows["positive"].to_numpy()[order], rows["apart"].to_numpy()[order]
        values = rows[PACKED].combine_chunks().flatten().to_numpy().reshape(-1, size)
        out = []
        for model in models.select(["model_key", "pattern_mask", "negatives", "left_out"]).to_pylist():
            pattern = model["pattern_mask"]
            covering = (mask & pattern) == pattern
            if model["left_out"] is not None:
                covering &= apart != model["left_out"]
            others = np.flatnonzero(covering & ~positive)
            if len(others) < model["negatives"]:
                out.append((model["model_key"], None, None))
                continue
            taken = np.concatenate([np.flatnonzero(covering & positive), first_drawn(others, u, case, model["negatives"])])
            present = [i for i in range(size) if pattern >> i & 1]
            x = np.ones((len(taken), 1 + len(present)))
            x[:, 1:] = values[np.ix_(order[taken], present)]
            beta, weights = minimise(x, positive[taken].astype(float)), np.zeros(size)
            weights[present] = beta[1:]
            out.append((model["model_key"], beta[0], weights))
        keys, intercepts, weights = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"model_key": pa.array(keys, pa.int64()), "intercept": pa.array(intercepts, pa.float64()),
                         "weights": pa.array(weights, pa.list_(pa.float64()))})
    return run


def fit_shared(rows: DataFrame, models: DataFrame, size: int, teams: int) -> DataFrame:
    """Models of ``size`` features whose teams share their rows; all are null where a team has too few negatives.

    ``rows`` holds (team, case, positive, mask, u, apart) and the features in ``PACKED``. ``models`` holds (team, model_key,
    pattern_mask, negatives, left_out): a model takes its team's rows that have all its features, without those whose ``apart``
    is ``left_out``: all positive ones, and as many ``negatives`` with the smallest ``u``.
    """
    ship_package(rows.sparkSession)
    tasks = max(1, teams)
    return rows.repartition(tasks, "team").groupBy("team").cogroup(models.repartition(tasks, "team").groupBy("team")) \
        .applyInArrow(_fit_team(size), MODEL_SCHEMA).checkpoint(eager=True)


def probability(features: list[str]) -> Column:
    """P(label = 1) of a row joined with its model; features are rounded as in the fit."""
    z = F.col("intercept")
    for i, name in enumerate(features):
        z = z + F.coalesce(F.col(name).cast("float").cast("double"), F.lit(0.0)) * F.col("weights")[i]
    return 1 / (1 + F.exp(-z))
