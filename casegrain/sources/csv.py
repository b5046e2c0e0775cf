"""Headered CSV sources: typed reads by the suffix rule, and stacking of disagreeing shards.

Files bind by header name, never by position. One job reads the first line of all files.
Files are grouped by their header, each group is read once with a schema in that header's
order, and the groups are stacked with ``unionByName``. Where types have to be found from the
values, one more job does so for all files. So the number of jobs doesn't depend on the
number of files.
"""

from __future__ import annotations

import csv as text_format
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casegrain.functions.columns import strict_iso_date
from casegrain.functions.suffix import cast_by_suffix
from casegrain.session import run_path

KEY_COLUMNS = ("case_id", "num_group1", "num_group2")
_WIDENING = ["boolean", "bigint", "double", "string"]


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """The CSV part files below a folder, in name order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [str(s.getPath()) for s in fs.listStatus(path)]
    return sorted(f for f in files if f.endswith(".csv") or ".csv" in f.rsplit("/", 1)[-1])


def _location(path: str) -> str:
    """A path without its scheme and escapes, as Spark may report it in another form than it was given."""
    return re.sub(r"^\w+:/*", "/", unquote(path))


def headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Column names of each headered CSV file, from one job over all of them. An empty file has none."""
    lines = (spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")
             .where("start = 0").withColumn("line", F.monotonically_increasing_id()))
    first = {_location(r.path): r.value for r in lines.groupBy("path").agg(F.min_by("value", "line").alias("value")).collect()}
    return {p: next(text_format.reader([first.get(_location(p), "").removeprefix("\ufeff")]), []) for p in paths}


def check_same_columns(found: dict[str, list[str]]) -> list[str]:
    """The common column set (in the first file's order); raise when files disagree."""
    first = next(iter(found.values()))
    for path, cols in found.items():
        if sorted(cols) != sorted(first):
            raise ValueError(f"{path} has columns {cols}, expected the set {first}")
    return first


def declared_type(name: str) -> T.DataType:
    """Schema type read from the text: keys long, A and P double, everything else text first."""
    if name in KEY_COLUMNS:
        return T.LongType()
    if name[-1:] in ("A", "P"):
        return T.DoubleType()
    return T.StringType()


def _read_by_header(spark: SparkSession, found: dict[str, list[str]], types: dict[str, T.DataType],
                    columns: list[str | Column]) -> DataFrame:
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, cols in found.items():
        groups.setdefault(tuple(cols), []).append(path)
    parts = []
    for cols, paths in groups.items():
        schema = T.StructType([T.StructField(c, types[c], True) for c in cols])
        df = spark.read.schema(schema).option("header", True).option("enforceSchema", False) \
            .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False).csv(paths)
        parts.append(df.select(*columns))
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_columns(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """Some columns of headered CSV files, bound by name; text that the suffix doesn't type stays text."""
    found = headers(spark, paths)
    return _read_by_header(spark, found, {c: declared_type(c) for c in check_same_columns(found)}, columns)


def _loose_targets(df: DataFrame, loose: list[str]) -> dict[str, T.DataType]:
    """Type of each text ``L`` column by its values: boolean, double or string (one pass)."""
    if not loose:
        return {}
    flags = []
    for c in loose:
        v = F.lower(F.trim(F.col(c)))
        flags += [F.count_if(F.col(c).isNotNull() & ~v.isin("true", "false")).alias(f"b_{c}"),
                  F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull())
                  .alias(f"n_{c}"),
                  F.count(c).alias(f"c_{c}")]
    row = df.agg(*flags).first()
    out = {}
    for c in loose:
        if row[f"c_{c}"] == 0:
            out[c] = T.StringType()
        elif row[f"b_{c}"] == 0:
            out[c] = T.BooleanType()
        elif row[f"n_{c}"] == 0:
            out[c] = T.DoubleType()
        else:
            out[c] = T.StringType()
    return out


def read_typed_csv(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, raw text rows) of headered CSV files, typed by the suffix rule.

    ``D`` text that is not a strict ISO calendar date becomes null in the typed rows; the
    raw rows keep the text for quarantine.
    """
    found = headers(spark, paths)
    columns = check_same_columns(found)
    raw = _read_by_header(spark, found, {c: declared_type(c) for c in columns}, columns)
    loose = [c for c in columns if c.endswith("L") and c not in KEY_COLUMNS]
    loose_types = _loose_targets(raw, loose)
    exprs = []
    for c in columns:
        if c.endswith("D"):
            exprs.append(strict_iso_date(c).alias(c))
        elif c in loose_types:
            target = loose_types[c]
            value = F.lower(F.trim(F.col(c))) == "true" if isinstance(target, T.BooleanType) \
                else F.col(c).cast(target)
            exprs.append(F.when(F.col(c).isNotNull(), value).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs), raw


def malformed_date_rows(raw: DataFrame) -> DataFrame:
    """Rows whose date text fails strict parsing, as (column_name, raw_value, record)."""
    dates = [c for c in raw.columns if c.endswith("D")]
    parts = [raw.filter(F.col(c).isNotNull() & strict_iso_date(c).isNull()).select(
        F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
        F.to_json(F.struct(*[F.col(x).cast("string") for x in raw.columns])).alias("record"))
        for c in dates]
    if not parts:
        return raw.sparkSession.createDataFrame([], "column_name string, raw_value string, record string")
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of this run and read it back; tables that earlier runs published stay as they are."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_typed_csv(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read CSV files by header with a declared schema and publish the typed table as ``ingest/name``.

    Rows with malformed dates are published beside it, as ``quarantine/name``.
    """
    typed, raw = read_typed_csv(spark, paths)
    publish(malformed_date_rows(raw), f"quarantine/{name}")
    return publish(typed, f"ingest/{name}")


# ----------------------------------------------------------------------------- shards


def widen(types: list[str | None]) -> str:
    """Common type: boolean < bigint < double < string; a date with anything else is string.

    ``None`` marks a shard where the column is null throughout and takes the others' type.
    """
    known = [t for t in types if t is not None]
    if not known:
        return "string"
    if all(t == "date" for t in known):
        return "date"
    if any(t == "date" for t in known):
        return "string"
    ranks = [(_WIDENING.index(t) if t in _WIDENING else len(_WIDENING) - 1) for t in known]
    return _WIDENING[max(ranks)]


def _text_type(value: Column) -> Column:
    """The narrowest type that holds a text: its place in ``_WIDENING``, or -1 for a date."""
    return (F.when(value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(), 1)
            .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$") & value.try_cast("date").isNotNull(), -1)
            .when(F.lower(value).isin("true", "false"), 0)
            .when(value.try_cast("double").isNotNull(), 2).otherwise(3))


def shard_types(rows: DataFrame, columns: list[str], shard: str) -> dict[str, list[str | None]]:
    """Each column's type in every shard, from one pass over all of them; null throughout gives ``None``.

    ``rows`` has text columns. Within a shard only whole numbers and others mix; any other mix is text.
    """
    kinds = lambda c: F.collect_set(F.when(F.col(c).isNotNull(), _text_type(F.col(c)))).alias(c)

    def common(found: list[int]) -> str | None:
        if not found:
            return None
        if len(found) == 1:
            return "date" if found[0] == -1 else _WIDENING[found[0]]
        return "double" if set(found) == {1, 2} else "string"

    found = rows.groupBy(shard).agg(*map(kinds, columns)).collect()
    return {c: [common(r[c]) for r in found] for c in columns}


def _as_type(name: str, target: str) -> Column:
    """A text column as ``target``; flags count as 1 and 0 among numbers."""
    value, flag = F.col(name), F.lower(name)
    if target == "boolean":
        return flag == "true"
    if target in ("bigint", "double"):
        return F.when(flag == "true", F.lit(1)).when(flag == "false", F.lit(0)).otherwise(value.try_cast(target)).cast(target)
    return value.cast(target)


def stack_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Union of shards aligned by header name with their types widened to a common schema."""
    found = headers(spark, paths)
    columns = check_same_columns(found)
    rows = _read_by_header(spark, found, dict.fromkeys(columns, T.StringType()), [*columns, F.col("_metadata.file_path").alias("__shard")])
    types = shard_types(rows, columns, "__shard")
    return rows.select(*(_as_type(c, widen(types[c])).alias(c) for c in columns))


def ingest_shards(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Stack disagreeing shards, type the result by suffix, and publish one table as ``ingest/name``."""
    return publish(cast_by_suffix(stack_shards(spark, paths), exclude=KEY_COLUMNS), f"ingest/{name}")
