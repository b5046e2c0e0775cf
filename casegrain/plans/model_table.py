"""The model table: one feature row per case, assembled from the base and eleven satellites.

A declarative spec lists, per satellite, how it reaches case grain (as stored, primary
record, or sums over records) and which columns it contributes. The same spec builds the
training table (cases with a label) and the scoring table (cases without one), so both
splits always carry the same features.

Plan shape: every satellite is reduced by one aggregate keyed on ``case_id``; the base is
shuffled once; the left joins then reuse that hash partitioning (or AQE broadcasts a
satellite whose reduced size it measured small).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.functions.columns import wrap_period
from casegrain.functions.suffix import cast_by_suffix
from casegrain.operators.reduce import primary_record, rollup_all, rollup_primary, star_join
from casegrain.sources import csv
from casegrain.sources.tables import KEY, TABLES, first_rows, nan_as_null, read_table
from casegrain.session import run_path

LABEL = "target"
WEEK = "WEEK_NUM"


@dataclass(frozen=True)
class SatelliteFeatures:
    """How one satellite contributes features: ``static``, ``primary``, ``rollup_primary`` or ``rollup_all``."""

    table: str
    reducer: str
    columns: tuple[str, ...] = ()
    sums: Mapping[str, str] = field(default_factory=dict)

    @property
    def outputs(self) -> list[str]:
        return list(self.columns) if self.reducer in ("static", "primary") else list(self.sums)


# The chosen features of the model table, in output order.
MODEL_SPEC: tuple[SatelliteFeatures, ...] = (
    SatelliteFeatures("static_0", "static", (
        "price_1097A", "numrejects9m_859L", "pctinstlsallpaidlate1d_3546856L",
        "totalsettled_863A", "maxannuity_159A", "disbursedcredamount_1113A",
        "maxdpdlast24m_143P", "maxdpdlast12m_727P", "avgdpdtolclosure24_3658938P",
        "numinstlswithdpd10_728L", "annuity_780A", "maxdpdtolerance_374P",
        "credamount_770A", "maxdebt4_972A")),
    SatelliteFeatures("person_1", "primary", ("mainoccupationinc_384A",)),
    SatelliteFeatures("other_1", "primary", (
        "amtdepositbalance_4809441A", "amtdebitincoming_4809443A", "amtdebitoutgoing_4809440A")),
    SatelliteFeatures("deposit_1", "rollup_primary", sums={"deposit": "amount_416A"}),
    SatelliteFeatures("credit_bureau_a_1", "primary", (
        "debtoutstand_525A", "totaloutstanddebtvalue_39A", "overdueamountmax2_14A",
        "overdueamountmax_155A", "monthlyinstlamount_332A", "dpdmax_139P",
        "numberofoverdueinstlmax_1039L")),
    SatelliteFeatures("credit_bureau_b_1", "primary", ("totalamount_881A", "dpdmax_851P")),
    SatelliteFeatures("credit_bureau_b_2", "rollup_all", sums={
        "all_pmts_dpdvalue_108P": "pmts_dpdvalue_108P",
        "all_pmts_pmtsoverdue_635A": "pmts_pmtsoverdue_635A"}),
    SatelliteFeatures("tax_registry_a_1", "primary", ("amount_4527230A",)),
    SatelliteFeatures("debitcard_1", "rollup_primary", sums={
        "all_last180dayaveragebalance_704A": "last180dayaveragebalance_704A",
        "all_last180dayturnover_1134A": "last180dayturnover_1134A"}),
    SatelliteFeatures("applprev_1", "primary", ("annuity_853A", "mainoccupationinc_437A")),
)

SATELLITE_FEATURES: list[str] = [c for part in MODEL_SPEC for c in part.outputs]
FEATURES: list[str] = [WEEK, *SATELLITE_FEATURES]


def typed_satellite(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A satellite read with NaN as null and typed by the column-name suffix rule."""
    return type_satellite(read_table(spark, tables_dir, name))


def type_satellite(df: DataFrame) -> DataFrame:
    """Suffix typing of a satellite already read (NaN as null)."""
    return cast_by_suffix(df, exclude=(KEY,))


def reduce_satellite(df: DataFrame, part: SatelliteFeatures) -> DataFrame:
    """One satellite at case grain, holding only the spec's output columns."""
    spec = TABLES[part.table]
    if part.reducer == "static":
        rows = df.select(KEY, *part.columns)
        return rows.dropDuplicates([KEY]) if spec.may_repeat else rows
    if part.reducer == "primary":
        return primary_record(df, spec, part.columns)
    if part.reducer == "rollup_primary":
        return rollup_primary(df, spec, part.sums)
    if part.reducer == "rollup_all":
        return rollup_all(df, spec, part.sums)
    raise ValueError(f"unknown reducer {part.reducer!r}")


def prepare_base(base: DataFrame) -> DataFrame:
    """The week wrapped into a 52-week cycle; date and month dropped."""
    return base.select(KEY, wrap_period(WEEK).alias(WEEK), LABEL)


def prepared_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case base with the week wrapped into a 52-week cycle, date and month dropped."""
    return prepare_base(read_table(spark, tables_dir, "case_base"))


def assemble_frames(base: DataFrame, satellites: Mapping[str, DataFrame], split: str = "train",
                    spec: tuple[SatelliteFeatures, ...] = MODEL_SPEC) -> DataFrame:
    """The feature table of one split from a prepared base and typed satellite frames."""
    if split == "train":
        base = base.filter(F.col(LABEL).isNotNull())
        head = [KEY, WEEK, LABEL]
    elif split == "score":
        base = base.filter(F.col(LABEL).isNull()).drop(LABEL)
        head = [KEY, WEEK]
    else:
        raise ValueError("split is 'train' or 'score'")
    reduced = [reduce_satellite(satellites[part.table], part) for part in spec]
    outputs = [c for part in spec for c in part.outputs]
    return star_join(base, reduced).select(*head, *outputs)


def assemble(spark: SparkSession, tables_dir: str, split: str = "train",
             spec: tuple[SatelliteFeatures, ...] = MODEL_SPEC) -> DataFrame:
    """The lazy feature table of one split: ``train`` (label present) or ``score`` (no label)."""
    satellites = {part.table: typed_satellite(spark, tables_dir, part.table) for part in spec}
    return assemble_frames(prepared_base(spark, tables_dir), satellites, split, spec)


def write_sorted(df: DataFrame, path: str, key: str = KEY) -> DataFrame:
    """Write a table range-partitioned and sorted by its key, and read it back in that order.

    Spark packs files into partitions by size, so the order has to be asked for again.
    """
    df.orderBy(key).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).orderBy(key)


def assemble_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the training model table, write it sorted by case_id, and return it."""
    path = run_path(spark, "model_table")
    return write_sorted(assemble(spark, tables_dir, "train"), path)


def assemble_scoring_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the same features for the scoring cases, write them, and return them."""
    path = run_path(spark, "scoring_model_table")
    return write_sorted(assemble(spark, tables_dir, "score"), path)


def prepare_case_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case with its wrapped week and label (null for scoring cases)."""
    return prepared_base(spark, tables_dir)


MODEL_TABLES = ("case_base", *[part.table for part in MODEL_SPEC])

_REGISTRY_A = next(i for i, part in enumerate(MODEL_SPEC) if part.table == "tax_registry_a_1")
#: The model table of deliveries that also hold the second and third tax registry.
FULL_SPEC = (*MODEL_SPEC[:_REGISTRY_A + 1],
             SatelliteFeatures("tax_registry_b_1", "primary", ("amount_4917619A",)),
             SatelliteFeatures("tax_registry_c_1", "primary", ("pmtamount_36A",)),
             *MODEL_SPEC[_REGISTRY_A + 1:])


def model_table_from_csv(spark: SparkSession, shards: Mapping[str, list[str]]) -> DataFrame:
    """The training model table with all tax registries, straight from headered CSV shards.

    ``shards`` lists each table's files. Their columns may come in any order, and rows may repeat
    within and across them, also with other values: then the smallest ones stay. The table is written as headered CSV and returned sorted by case_id.
    """
    def table(name: str, columns: list[str], types: dict[str, str]) -> DataFrame:
        keys = TABLES[name].key_columns
        rows = first_rows(csv.read_columns(spark, shards[name], [*keys, *columns]), keys)
        return nan_as_null(rows.withColumns({c: F.col(c).try_cast(types.get(c, "double")) for c in columns}))

    base = table("case_base", [WEEK, LABEL], {WEEK: "long", LABEL: "long"})
    satellites = {part.table: table(part.table, list(part.columns or part.sums.values()), {}) for part in FULL_SPEC}
    out = assemble_frames(prepare_base(base), satellites, "train", FULL_SPEC)
    path = run_path(spark, "model_table_csv")
    out.orderBy(KEY).write.option("header", True).csv(path)
    return spark.read.schema(out.schema).option("header", True).csv(path).orderBy(KEY)
