"""Case-grain reductions of single satellites, as assembly and screening prepare them.

Each job reads one satellite, drops repeated rows by key where the table may hold them,
and reduces it with one aggregate keyed on ``case_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casegrain.functions.codes import (APPLICATION_STATUS_CODES, APPROVED_STATUS,
                                       FAMILY_STATE_CODES, INCOME_TYPE_CODES)
from casegrain.functions.columns import (encode_categories, encode_flag, encode_text, is_unknown_text,
                                         reconcile)
from casegrain.operators.reduce import (attach_group_totals, case_rollup, primary_record,
                                        rollup_all, rollup_primary)
from casegrain.plans.model_table import typed_satellite
from casegrain.sources.tables import KEY, ORDINAL, SATELLITES

BUREAU_A_COLUMNS = ("debtoutstand_525A", "debtoverdue_47A", "totaloutstanddebtvalue_39A",
                    "overdueamountmax2_14A", "overdueamountmax_155A", "monthlyinstlamount_332A",
                    "dpdmax_139P", "numberofoverdueinstlmax_1039L")


def current_debt(static: DataFrame) -> DataFrame:
    """Add ``current_debt``: the primary debt when present, else the credit-type-range debt."""
    return static.withColumn("current_debt", reconcile("currdebt_22A", "currdebtcredtyperange_828A"))


def reconcile_current_debt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's current debt with both debt inputs."""
    static = typed_satellite(spark, tables_dir, "static_0") \
        .select(KEY, "currdebt_22A", "currdebtcredtyperange_828A").dropDuplicates([KEY])
    return current_debt(static)


def encode_person(df: DataFrame, observation: Observation | None = None, stop: bool = False) -> DataFrame:
    """Code family state, income type and the guaranty flag; count unknown text per row.

    ``observation`` and ``stop`` are those of :func:`~casegrain.functions.columns.encode_categories`.
    """
    family, income = "familystate_447L", "incometype_1044T"
    unknown = is_unknown_text(family, FAMILY_STATE_CODES).cast("int") + \
        is_unknown_text(income, INCOME_TYPE_CODES).cast("int")
    coded = encode_categories(df.withColumn("unknown_values", unknown), {family: FAMILY_STATE_CODES, income: INCOME_TYPE_CODES}, observation, stop)
    return coded.select(KEY, family, income, "mainoccupationinc_384A",
                        encode_flag("safeguarantyflag_411L").alias("safeguarantyflag_411L"), "unknown_values")


def encode_person_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main applicant's record with fixed numeric codes."""
    person = typed_satellite(spark, tables_dir, "person_1")
    primary = primary_record(person, SATELLITES["person_1"],
                             ["familystate_447L", "incometype_1044T", "mainoccupationinc_384A",
                              "safeguarantyflag_411L"])
    return encode_person(primary)


def approved_application_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary application income and the case's count of approved applications."""
    apps = typed_satellite(spark, tables_dir, "applprev_1")
    aggs = {
        "mainoccupationinc_437A": F.max(F.when(F.col(ORDINAL) == 0, F.col("mainoccupationinc_437A"))),
        "approved_applications": F.count_if(F.col("status_219L") == APPROVED_STATUS),
    }
    return case_rollup(apps, SATELLITES["applprev_1"], aggs,
                       ["mainoccupationinc_437A", "status_219L"])


def deposit_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit total per case with a primary deposit record."""
    deposits = typed_satellite(spark, tables_dir, "deposit_1")
    return rollup_primary(deposits, SATELLITES["deposit_1"], {"deposit": "amount_416A"})


def debitcard_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit-card balance and turnover totals per case with a primary card record."""
    cards = typed_satellite(spark, tables_dir, "debitcard_1")
    sums = {f"all_{c}": c for c in ("last180dayaveragebalance_704A", "last180dayturnover_1134A",
                                    "last30dayturnover_651A")}
    return rollup_primary(cards, SATELLITES["debitcard_1"], sums)


def bureau_b_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-bureau monthly payment totals per case, across both ordinals."""
    payments = typed_satellite(spark, tables_dir, "credit_bureau_b_2")
    sums = {"all_pmts_dpdvalue_108P": "pmts_dpdvalue_108P",
            "all_pmts_pmtsoverdue_635A": "pmts_pmtsoverdue_635A"}
    return rollup_all(payments, SATELLITES["credit_bureau_b_2"], sums)


def primary_bureau_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's primary bureau contract on the largest, most skewed table."""
    bureau = typed_satellite(spark, tables_dir, "credit_bureau_a_1")
    return primary_record(bureau, SATELLITES["credit_bureau_a_1"], BUREAU_A_COLUMNS)


def encode_status(df: DataFrame, column: str = "status_219L") -> DataFrame:
    return df.withColumn(column, encode_text(column, APPLICATION_STATUS_CODES))


def primary_previous_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's primary previous application, numeric columns and coded status."""
    apps = typed_satellite(spark, tables_dir, "applprev_1")
    primary = primary_record(apps, SATELLITES["applprev_1"],
                             ["annuity_853A", "credamount_590A", "mainoccupationinc_437A",
                              "status_219L"])
    return encode_status(primary)


def attach_deposit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deposit record with its case's deposit total."""
    deposits = typed_satellite(spark, tables_dir, "deposit_1") \
        .select(KEY, ORDINAL, "amount_416A")
    return attach_group_totals(deposits, SATELLITES["deposit_1"], "amount_416A", "case_total") \
        .select(KEY, ORDINAL, "amount_416A", "case_total")
