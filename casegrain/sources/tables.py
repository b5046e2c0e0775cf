"""The case tables: their grain, key columns and what may repeat, and how to read them.

A satellite's grain is its number of ordinal columns: depth 0 holds one row per case,
depth 1 numbers a case's records with ``num_group1`` (0 is the primary record) and
depth 2 adds ``num_group2``. Rows that agree on the key columns are exact copies, as
overlapping source shards produce them, so a reduction may drop repeats by key alone.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "case_id"
ORDINAL = "num_group1"
ORDINAL2 = "num_group2"


@dataclass(frozen=True)
class TableSpec:
    """Grain of one stored table."""

    name: str
    ordinals: tuple[str, ...] = ()
    may_repeat: bool = True

    @property
    def key_columns(self) -> list[str]:
        return [KEY, *self.ordinals]

    @property
    def depth(self) -> int:
        return len(self.ordinals)


BASE = TableSpec("case_base", (), may_repeat=False)

SATELLITES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec("static_0", (), may_repeat=True),
        TableSpec("static_cb_0", (), may_repeat=False),
        TableSpec("person_1", (ORDINAL,), may_repeat=False),
        TableSpec("applprev_1", (ORDINAL,), may_repeat=True),
        TableSpec("other_1", (ORDINAL,), may_repeat=False),
        TableSpec("deposit_1", (ORDINAL,), may_repeat=False),
        TableSpec("debitcard_1", (ORDINAL,), may_repeat=False),
        TableSpec("credit_bureau_a_1", (ORDINAL,), may_repeat=True),
        TableSpec("credit_bureau_b_1", (ORDINAL,), may_repeat=False),
        TableSpec("credit_bureau_b_2", (ORDINAL, ORDINAL2), may_repeat=False),
        TableSpec("tax_registry_a_1", (ORDINAL,), may_repeat=False),
    )
}

#: Registries that only some deliveries have; the reports over all satellites leave them out.
REGISTRIES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec("tax_registry_b_1", (ORDINAL,), may_repeat=True),
        TableSpec("tax_registry_c_1", (ORDINAL,), may_repeat=True),
    )
}

TABLES: dict[str, TableSpec] = {BASE.name: BASE, **SATELLITES, **REGISTRIES}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table exactly as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Floating NaN means missing: turn it into SQL NULL in one projection."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
                         .alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with NaN normalised to NULL; filters and projections still reach the scan."""
    return nan_as_null(read_stored(spark, tables_dir, name))


def drop_repeats(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep one copy of repeated rows, identified by the table's key columns.

    Hashing on the key and ordinals spreads a case with a very long history over many
    tasks, and the map-side partial aggregate removes most copies before the shuffle.
    """
    if not spec.may_repeat:
        return df
    return df.dropDuplicates(spec.key_columns)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the first by ``order``, then by all other columns, smallest first and nulls last.

    Rows with one key may disagree; which one stays depends on their values only, not on partitioning. One
    aggregate does it, so copies go before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(*(x.alias(f"{k}_{c}") for c in [*order, *(c for c in rest if c not in order)] for k, x in (("n", F.isnull(c)), ("v", F.col(c)))))
    if not rest:
        return df.dropDuplicates(list(keys))
    chosen = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), ranked).alias("__row"))
    return chosen.select(*keys, *(F.col(f"__row.{c}").alias(c) for c in rest)).select(*df.columns)
