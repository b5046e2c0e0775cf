"""Features from the records a case had before its decision, so that no later record leaks in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.functions.codes import APPROVED_STATUS
from casegrain.functions.columns import strict_iso_date
from casegrain.sources.tables import KEY, read_table

WINDOW_DAYS = 365


def _window(records: DataFrame, date: str, decisions: DataFrame, daily: dict[str, Column],
            totals: dict[str, Column]) -> DataFrame:
    """``totals`` per case over the ``daily`` values of its records in the window before the decision.

    Records are summed per case and day first, so a case with a very long history joins as a few rows.
    """
    days = records.dropDuplicates().withColumn("day", strict_iso_date(date)).where("day IS NOT NULL") \
        .groupBy(KEY, "day").agg(*[value.alias(name) for name, value in daily.items()])
    return days.join(decisions, KEY).withColumn("age", F.datediff("decision", "day")) \
        .where(F.col("age").between(1, WINDOW_DAYS)) \
        .groupBy(KEY).agg(*[value.alias(name) for name, value in totals.items()])


def history_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's applications and bureau contracts from the year before its decision."""
    cases = read_table(spark, tables_dir, "case_base").select(
        KEY, strict_iso_date(F.col("date_decision").cast("string")).alias("decision"))
    applications = _window(
        read_table(spark, tables_dir, "applprev_1"), "creationdate_885D", cases,
        {"n": F.count(F.lit(1)), "ok": F.count_if(F.col("status_219L") == APPROVED_STATUS),
         "amount": F.sum("credamount_590A")},
        {"applications": F.sum("n"), "approved": F.sum("ok"), "applied_amount": F.sum("amount"),
         "days_since_application": F.min("age")})
    contracts = _window(
        read_table(spark, tables_dir, "credit_bureau_a_1"), "dateofcredstart_739D", cases,
        {"n": F.count(F.lit(1)), "debt": F.sum("debtoutstand_525A"), "dpd": F.max("dpdmax_139P")},
        {"contracts": F.sum("n"), "contract_debt": F.sum("debt"), "max_dpd": F.max("dpd")})
    return cases.select(KEY).join(applications, KEY, "left").join(contracts, KEY, "left") \
        .na.fill(0, ["applications", "approved", "applied_amount", "contracts", "contract_debt"]) \
        .select(KEY, "applications", "approved", "applied_amount", "days_since_application",
                "contracts", "contract_debt", F.col("max_dpd").cast("double").alias("max_dpd"))
