"""Feature screening: rank each source's features by random-forest importance against the week.

One parameterised job covers every source. A source spec says how the satellite reaches
case grain, which candidate columns it offers, and where the one-third null-share cut is
measured (``before`` the join on the reduced rows, ``after`` it on the joined case rows,
or ``none``). The kept columns are left-joined to the training cases, incomplete rows are
dropped, and a random forest (``learners.forest``: 250 trees, depth 15, seed 10, square root
of the feature count per split, bootstrap rows, Gini) is fitted on the label. Each
feature's importance is divided by the importance of ``WEEK_NUM``, the decision week, so a
ratio above 1 means the feature ranks above pure time drift.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casegrain.learners import forest
from casegrain.operators.reduce import primary_record, rollup_all, rollup_primary
from casegrain.plans.assembly import ENQUIRY_BUCKETS, enquiry_buckets
from casegrain.plans.model_table import LABEL, WEEK, prepared_base, typed_satellite
from casegrain.plans.patterns import stored
from casegrain.plans.reductions import current_debt, encode_person, encode_status
from casegrain.session import run_path
from casegrain.sources.tables import KEY, TABLES

FOREST_TREES = 250
FOREST_DEPTH = 15
FOREST_SEED = 10
FOREST_BINS = 128
RANKING_SCHEMA = "feature string, importance double, ratio double, rank int"


@dataclass(frozen=True)
class ScreenSpec:
    """One source's screening settings."""

    source: str
    table: str
    reducer: str                       # primary, rollup_primary, rollup_all, static, enquiry_buckets
    candidates: tuple[str, ...] = ()   # empty: the table's stored double columns
    sums: dict = field(default_factory=dict)
    prune: str = "before"              # before, after, none
    encode: Callable[[DataFrame], DataFrame] | None = None
    with_current_debt: bool = False


def _static_doubles(spark: SparkSession, tables_dir: str) -> list[str]:
    df = typed_satellite(spark, tables_dir, "static_0")
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.DoubleType) and f.name != KEY]


SPECS: dict[str, ScreenSpec] = {spec.source: spec for spec in (
    ScreenSpec("applprev", "applprev_1", "primary",
               ("annuity_853A", "credamount_590A", "mainoccupationinc_437A", "status_219L"),
               encode=encode_status),
    ScreenSpec("credit_bureau_a", "credit_bureau_a_1", "primary",
               ("debtoutstand_525A", "debtoverdue_47A", "dpdmax_139P", "monthlyinstlamount_332A",
                "numberofoverdueinstlmax_1039L", "overdueamountmax2_14A", "overdueamountmax_155A",
                "totaloutstanddebtvalue_39A")),
    ScreenSpec("credit_bureau_b_1", "credit_bureau_b_1", "primary",
               ("dpdmax_851P", "totalamount_881A")),
    ScreenSpec("credit_bureau_b_2", "credit_bureau_b_2", "rollup_all",
               sums={"all_pmts_dpdvalue_108P": "pmts_dpdvalue_108P",
                     "all_pmts_pmtsoverdue_635A": "pmts_pmtsoverdue_635A"}),
    ScreenSpec("debitcard", "debitcard_1", "rollup_primary", prune="none",
               sums={"all_last180dayaveragebalance_704A": "last180dayaveragebalance_704A",
                     "all_last180dayturnover_1134A": "last180dayturnover_1134A",
                     "all_last30dayturnover_651A": "last30dayturnover_651A"}),
    ScreenSpec("deposit", "deposit_1", "rollup_primary", sums={"deposit": "amount_416A"}),
    ScreenSpec("other", "other_1", "primary",
               ("amtdebitincoming_4809443A", "amtdebitoutgoing_4809440A",
                "amtdepositbalance_4809441A", "amtdepositincoming_4809444A")),
    ScreenSpec("person", "person_1", "primary",
               ("familystate_447L", "incometype_1044T", "mainoccupationinc_384A",
                "safeguarantyflag_411L"),
               encode=lambda df: encode_person(df).drop("unknown_values")),
    ScreenSpec("static_all", "static_0", "static", prune="after", with_current_debt=True),
    ScreenSpec("static_cb", "static_cb_0", "static",
               ("days30_165L", "days90_310L", "days120_123L", "days180_256L", "days360_512L")),
    ScreenSpec("tax_registry_a", "tax_registry_a_1", "primary", ("amount_4527230A",)),
)}

#: Screened on their own, not with all sources.
FURTHER_SPECS: dict[str, ScreenSpec] = {spec.source: spec for spec in (
    ScreenSpec("tax_registry_b", "tax_registry_b_1", "primary", ("amount_4917619A",)),
    ScreenSpec("tax_registry_c", "tax_registry_c_1", "primary", ("pmtamount_36A",)),
    ScreenSpec("enquiry_buckets", "static_cb_0", "enquiry_buckets"),
)}


def training_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training cases with the wrapped week and the label."""
    return prepared_base(spark, tables_dir).filter(F.col(LABEL).isNotNull())


def reduced_source(spark: SparkSession, tables_dir: str, spec: ScreenSpec) -> tuple[DataFrame, list[str]]:
    """The source at case grain and its candidate columns, in listed order."""
    df = typed_satellite(spark, tables_dir, spec.table)
    if spec.reducer == "enquiry_buckets":
        return enquiry_buckets(spark, tables_dir), ["days30_165L", *ENQUIRY_BUCKETS]
    table = TABLES[spec.table]
    if spec.reducer == "primary":
        out = primary_record(df, table, list(spec.candidates))
        candidates = list(spec.candidates)
    elif spec.reducer == "rollup_primary":
        out, candidates = rollup_primary(df, table, spec.sums), list(spec.sums)
    elif spec.reducer == "rollup_all":
        out, candidates = rollup_all(df, table, spec.sums), list(spec.sums)
    else:
        candidates = list(spec.candidates) or _static_doubles(spark, tables_dir)
        out = df.select(KEY, *candidates)
        out = out.dropDuplicates([KEY]) if table.may_repeat else out
        if spec.with_current_debt:
            out = current_debt(out)
            candidates = [*candidates, "current_debt"]
    if spec.encode is not None:
        out = spec.encode(out)
    return out.select(KEY, *candidates), candidates


def kept_columns(df: DataFrame, candidates: list[str]) -> list[str]:
    """Candidates whose null share over ``df`` is at most one third (exact integer test)."""
    if not candidates:
        return []
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in candidates]).first()
    n = row["__n"]
    return [c for c in candidates if n == 0 or 3 * row[c] <= n]


def forest_ranking(rows: DataFrame, features: list[str]) -> DataFrame:
    """Fit the screening forest and rank features by importance relative to the week."""
    spark = rows.sparkSession
    # One importance per feature: model metadata, not data.
    importances = forest.importances(stored(rows, "screening-rows"), features, LABEL, KEY,
                                     FOREST_TREES, FOREST_DEPTH, FOREST_BINS, FOREST_SEED)
    week = importances[features.index(WEEK)]
    rows_out = []
    for position, (name, value) in enumerate(zip(features, importances)):
        ratio = value / week if week > 0 else None
        rows_out.append((name, float(value), ratio, position))
    ordered = sorted(rows_out, key=lambda r: (r[2] is None, -(r[2] or 0.0), r[3]))
    ranked = [(n, v, r, i + 1) for i, (n, v, r, _) in enumerate(ordered)]
    return spark.createDataFrame(ranked, RANKING_SCHEMA)


def screening_rows(spark: SparkSession, tables_dir: str, spec: ScreenSpec) -> tuple[DataFrame, list[str]]:
    """Complete training rows and the forest's features for one source."""
    reduced, candidates = reduced_source(spark, tables_dir, spec)
    if spec.prune == "before":
        candidates = kept_columns(reduced, candidates)
    joined = training_cases(spark, tables_dir).join(reduced.select(KEY, *candidates), KEY, "left")
    if spec.prune == "after":
        candidates = kept_columns(joined, candidates)
    features = [WEEK, *candidates]
    return joined.select(KEY, LABEL, *features).na.drop("any", subset=features), features


def screen(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """(feature, importance, ratio, rank) of one source."""
    rows, features = screening_rows(spark, tables_dir, SPECS.get(source) or FURTHER_SPECS[source])
    return forest_ranking(rows, features)


def screen_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application-level features ranked separately with ('base') and without ('special') a rate."""
    spec = ScreenSpec("static_segments", "static_0", "static", prune="none", with_current_debt=True)
    reduced, candidates = reduced_source(spark, tables_dir, spec)
    joined = training_cases(spark, tables_dir).join(reduced, KEY, "left").checkpoint(eager=True)
    parts = []
    for segment, condition, drop in (("base", F.col("eir_270L").isNotNull(), ()),
                                     ("special", F.col("eir_270L").isNull(), ("eir_270L",))):
        seg = joined.filter(condition)
        cols = [c for c in candidates if c not in drop]
        kept = kept_columns(seg, cols)
        features = [WEEK, *kept]
        rows = seg.select(KEY, LABEL, *features).na.drop("any", subset=features)
        parts.append(forest_ranking(rows, features).withColumn("segment", F.lit(segment)))
    out = parts[0].unionByName(parts[1])
    return out.select("segment", "feature", "importance", "ratio", "rank")


def _screen_job(source: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return screen(spark, tables_dir, source)
    job.__name__ = f"screen_{source}"
    job.__doc__ = f"Forest-importance ranking of the {source} features relative to the week."
    return job


screen_applprev = _screen_job("applprev")
screen_credit_bureau_a = _screen_job("credit_bureau_a")
screen_credit_bureau_b_1 = _screen_job("credit_bureau_b_1")
screen_credit_bureau_b_2 = _screen_job("credit_bureau_b_2")
screen_debitcard = _screen_job("debitcard")
screen_deposit = _screen_job("deposit")
screen_other = _screen_job("other")
screen_person = _screen_job("person")
screen_static_all = _screen_job("static_all")
screen_static_cb = _screen_job("static_cb")
screen_tax_registry_a = _screen_job("tax_registry_a")
screen_static_segments = screen_segments
screening_with_buckets = _screen_job("enquiry_buckets")


def screen_tax_registries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rankings of the second and third tax registry's payment amounts, tagged by source."""
    parts = [screen(spark, tables_dir, s).withColumn("source", F.lit(s)) for s in ("tax_registry_b", "tax_registry_c")]
    return parts[0].unionByName(parts[1]).select("source", "feature", "importance", "ratio", "rank")


def screen_all_sources(spark: SparkSession, tables_dir: str, parallel: int = 4) -> DataFrame:
    """Every source's ranking tagged by source; the combined table is written."""
    def one(source: str) -> DataFrame:
        ranking = screen(spark, tables_dir, source)
        return ranking.withColumn("source", F.lit(source))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        parts = list(pool.map(one, SPECS))
        segments = screen_segments(spark, tables_dir).withColumn(
            "source", F.concat(F.lit("static_"), F.col("segment"))).drop("segment")
    out = parts[0]
    for part in [*parts[1:], segments]:
        out = out.unionByName(part)
    out = out.select("source", "feature", "importance", "ratio", "rank")
    path = run_path(spark, "screening/rankings")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_values(spark: SparkSession, tables_dir: str, chosen: dict[str, list[str]]) -> DataFrame:
    """(case_id, source, feature, value) of the ``chosen`` features, for every case that has a value."""
    parts = [spark.createDataFrame([], "case_id long, source string, feature string, value double")]
    for source, features in chosen.items():
        reduced, _ = reduced_source(spark, tables_dir, SPECS.get(source) or FURTHER_SPECS[source])
        parts.append(reduced.select(KEY, *[F.col(f).cast("double").alias(f) for f in features])
                     .unpivot([KEY], features, "feature", "value").where("value IS NOT NULL")
                     .withColumn("source", F.lit(source)))
    return reduce(DataFrame.unionByName, parts).join(prepared_base(spark, tables_dir).select(KEY), KEY, "left_semi")


def screened_feature_table(spark: SparkSession, tables_dir: str, parallel: int = 4) -> DataFrame:
    """Values of all features that matter more than the decision week; the marked ranking is written."""
    def one(source: str) -> DataFrame:
        return screen(spark, tables_dir, source).withColumn("source", F.lit(source))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rankings = list(pool.map(one, [*SPECS, "tax_registry_b", "tax_registry_c"]))
    selected = (F.col("feature") != WEEK) & F.coalesce(F.col("ratio") > 1, F.lit(False))
    path = run_path(spark, "screened_features/ranking")
    reduce(DataFrame.unionByName, rankings).withColumn("selected", selected).write.parquet(path)
    chosen: dict[str, list[str]] = {}
    # One row per column of the sources: metadata, not data.
    for row in spark.read.parquet(path).where("selected").orderBy("source", "rank").collect():
        chosen.setdefault(row.source, []).append(row.feature)
    return feature_values(spark, tables_dir, chosen)
