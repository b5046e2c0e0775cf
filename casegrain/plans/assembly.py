"""The seven-satellite assembly tables of the training and scoring splits.

This is the assembly that feeds segment-wise screening: application-level columns with the
reconciled current debt, bureau-enquiry counts turned into the first count and adjacent
differences, the coded main applicant, the primary previous application with the case's
approved-application count, the deposit total, the primary other-account amounts and the
primary bureau debts. One spec serves both splits; its options carry the two ways the
scoring split differs (approved count left null when a case has none, raw debt columns
dropped). The training table is split into the ``base`` segment (interest rate present) and
the ``special`` segment (absent), each written sorted by case_id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.functions.codes import APPROVED_STATUS
from casegrain.functions.columns import cumulative_to_buckets
from casegrain.operators.reduce import case_rollup, primary_record, rollup_primary, star_join
from casegrain.plans.model_table import LABEL, prepared_base, typed_satellite
from casegrain.plans.reductions import current_debt, encode_person
from casegrain.session import run_path
from casegrain.sources.tables import KEY, ORDINAL, SATELLITES

ENQUIRY_COUNTS = ["days30_165L", "days90_310L", "days120_123L", "days180_256L", "days360_512L"]
# Names of the enquiry-count differences, from each window to the next.
ENQUIRY_BUCKETS = ["days30-90", "days90-120", "days120-180", "days180-360"]
STATIC_COLUMNS = ["actualdpdtolerance_344P", "amtinstpaidbefduel24m_4187115A", "annuity_780A",
                  "credamount_770A", "disbursedcredamount_1113A", "eir_270L", "currdebt_22A",
                  "currdebtcredtyperange_828A", "current_debt", "totalsettled_863A", "pmtnum_254L"]
RAW_DEBT = ["currdebt_22A", "currdebtcredtyperange_828A"]
OTHER_COLUMNS = ["amtdebitincoming_4809443A", "amtdebitoutgoing_4809440A",
                 "amtdepositbalance_4809441A", "amtdepositincoming_4809444A"]


@dataclass(frozen=True)
class AssemblySpec:
    split: str = "train"
    fill_approved: bool = True
    keep_raw_debt: bool = True


TRAINING = AssemblySpec("train", True, True)
SCORING = AssemblySpec("score", False, False)


def enquiry_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: the 30-day enquiry count and the counts between consecutive windows."""
    cb = typed_satellite(spark, tables_dir, "static_cb_0").select(KEY, *ENQUIRY_COUNTS)
    if SATELLITES["static_cb_0"].may_repeat:
        cb = cb.dropDuplicates([KEY])
    return cumulative_to_buckets(cb, ENQUIRY_COUNTS, ENQUIRY_BUCKETS) \
        .select(KEY, "days30_165L", *ENQUIRY_BUCKETS)


def _parts(spark: SparkSession, tables_dir: str, spec: AssemblySpec) -> list[DataFrame]:
    static = typed_satellite(spark, tables_dir, "static_0")
    static = static.select(KEY, *[c for c in STATIC_COLUMNS if c != "current_debt"]) \
        .dropDuplicates([KEY])
    static = current_debt(static).select(KEY, *STATIC_COLUMNS)
    if not spec.keep_raw_debt:
        static = static.drop(*RAW_DEBT)
    person = encode_person(primary_record(
        typed_satellite(spark, tables_dir, "person_1"), SATELLITES["person_1"],
        ["familystate_447L", "incometype_1044T", "mainoccupationinc_384A", "safeguarantyflag_411L"])
    ).drop("unknown_values")
    approved = F.count_if(F.col("status_219L") == APPROVED_STATUS)
    apps = case_rollup(typed_satellite(spark, tables_dir, "applprev_1"), SATELLITES["applprev_1"], {
        "mainoccupationinc_437A": F.max(F.when(F.col(ORDINAL) == 0, F.col("mainoccupationinc_437A"))),
        "approved_applications": approved if spec.fill_approved else
        F.when(approved > 0, approved)}, ["mainoccupationinc_437A", "status_219L"])
    deposit = rollup_primary(typed_satellite(spark, tables_dir, "deposit_1"),
                             SATELLITES["deposit_1"], {"deposit": "amount_416A"})
    other = primary_record(typed_satellite(spark, tables_dir, "other_1"), SATELLITES["other_1"],
                           OTHER_COLUMNS)
    bureau = primary_record(typed_satellite(spark, tables_dir, "credit_bureau_a_1"),
                            SATELLITES["credit_bureau_a_1"], ["debtoutstand_525A", "debtoverdue_47A"])
    return [static, enquiry_buckets(spark, tables_dir), person, apps, deposit, other, bureau]


def assembly_table(spark: SparkSession, tables_dir: str, spec: AssemblySpec) -> DataFrame:
    """The lazy assembly table of one split."""
    base = prepared_base(spark, tables_dir)
    if spec.split == "train":
        base = base.filter(F.col(LABEL).isNotNull())
    else:
        base = base.filter(F.col(LABEL).isNull()).drop(LABEL)
    return star_join(base, _parts(spark, tables_dir, spec))


def assemble_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training assembly, written as two sorted segments; returned with a segment column."""
    table = assembly_table(spark, tables_dir, TRAINING).checkpoint(eager=True)
    out = []
    for segment, condition in (("base", F.col("eir_270L").isNotNull()),
                               ("special", F.col("eir_270L").isNull())):
        path = run_path(spark, f"assembly/train_{segment}")
        table.filter(condition).orderBy(KEY).write.mode("overwrite").parquet(path)
        out.append(spark.read.parquet(path).withColumn("segment", F.lit(segment)))
    return out[0].unionByName(out[1]).select("segment", *table.columns)


def assemble_scoring_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring-split assembly with its two differences, written as one table."""
    path = run_path(spark, "assembly/score")
    assembly_table(spark, tables_dir, SCORING).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_feature_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both training segments and the scoring table as headered CSV; returns the manifest.

    The manifest is taken from the files as written: rows, filled values and their sum per file and field.
    """
    training = assembly_table(spark, tables_dir, TRAINING).checkpoint(eager=True)
    tables = {"base": training.where("eir_270L IS NOT NULL"), "special": training.where("eir_270L IS NULL"),
              "scoring": assembly_table(spark, tables_dir, SCORING)}
    root = run_path(spark, "feature_export")
    manifest = []
    for name, table in tables.items():
        table.orderBy(KEY).write.option("header", True).csv(f"{root}/{name}")
        written = spark.read.schema(table.schema).option("header", True).csv(f"{root}/{name}")
        fields = F.array(*[F.struct(
            F.lit(c).alias("field"), F.count(F.lit(1)).alias("rows"), F.count(f"`{c}`").alias("filled"),
            F.coalesce(F.sum(F.col(f"`{c}`").cast("double")), F.lit(0.0)).alias("total")) for c in table.columns])
        manifest.append(written.agg(fields.alias("fields")).select(F.lit(name).alias("file"), F.inline("fields")))
    out = reduce(DataFrame.unionByName, manifest).checkpoint(eager=True)
    out.coalesce(1).write.option("header", True).csv(f"{root}/manifest")
    return out
