"""Reductions of one-to-many satellites to one row per case, and their join onto the base.

Each reduction is a single ``groupBy`` on the case key (after an optional drop of repeated
rows), so its output is hash partitioned by the key and the star join that follows reuses
that partitioning instead of shuffling the satellites again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.functions.columns import zero_if_null
from casegrain.sources.tables import KEY, ORDINAL, TableSpec, drop_repeats


def primary_record(df: DataFrame, spec: TableSpec, columns: Sequence[str],
                   ordinal: str = ORDINAL) -> DataFrame:
    """The case's ordinal-0 record, ordinal dropped; a case without one is absent.

    The filter reaches the Parquet scan, so only primary rows are read and shuffled, and a
    case with a very long history costs no more than any other.
    """
    primary = df.filter(F.col(ordinal) == 0).select(KEY, *columns)
    return primary.dropDuplicates([KEY]) if spec.may_repeat else primary


def case_rollup(df: DataFrame, spec: TableSpec, aggs: Mapping[str, Column],
                inputs: Sequence[str], require_primary: bool = True,
                ordinal: str = ORDINAL) -> DataFrame:
    """One row per case from aggregate expressions over all of its records.

    With ``require_primary`` only cases that have an ordinal-0 record are kept. Repeated
    rows are dropped first (by key) when the table may hold them.
    """
    rows = drop_repeats(df.select(*spec.key_columns, *inputs), spec)
    exprs = [expr.alias(name) for name, expr in aggs.items()]
    if require_primary:
        exprs.append(F.bool_or(F.col(ordinal) == 0).alias("__has_primary"))
    out = rows.groupBy(KEY).agg(*exprs)
    return out.filter("__has_primary").drop("__has_primary") if require_primary else out


def rollup_primary(df: DataFrame, spec: TableSpec, sums: Mapping[str, str],
                   ordinal: str = ORDINAL) -> DataFrame:
    """Sums over all of a case's records, for cases that have an ordinal-0 record.

    ``sums`` maps output name to source column; nulls count as 0, so a case with records
    gets a number.
    """
    aggs = {out: F.sum(zero_if_null(src)) for out, src in sums.items()}
    return case_rollup(df, spec, aggs, list(dict.fromkeys(sums.values())), True, ordinal)


def rollup_all(df: DataFrame, spec: TableSpec, sums: Mapping[str, str]) -> DataFrame:
    """Sums over all of a case's records at any depth; no primary record is needed."""
    aggs = {out: F.sum(zero_if_null(src)) for out, src in sums.items()}
    return case_rollup(df, spec, aggs, list(dict.fromkeys(sums.values())), False)


def attach_group_totals(df: DataFrame, spec: TableSpec, column: str, total: str) -> DataFrame:
    """Every record with the total of ``column`` over its case (nulls as 0).

    A window over the case would put a very long history into one task; a pre-aggregated
    total joined back on the key keeps the partial aggregate map-side instead.
    """
    rows = drop_repeats(df, spec)
    totals = rows.groupBy(KEY).agg(F.sum(zero_if_null(column)).alias(total))
    return rows.join(totals, KEY, "left")


def star_join(base: DataFrame, satellites: Sequence[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join case-grain satellites onto the base; unmatched cases get nulls."""
    out = base
    for sat in satellites:
        out = out.join(sat, key, "left")
    return out

