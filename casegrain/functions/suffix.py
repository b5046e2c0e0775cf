"""The naming convention that types raw columns by the last letter of their name.

``D`` is a date, ``M`` and ``T`` text, ``P`` and ``A`` double; ``L`` ("loose") takes the type
its values have: boolean, double for numbers, string for text, and its stored type when it
holds only nulls. Any other ending keeps the stored type. The match is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casegrain.functions.columns import strict_iso_date

_FIXED = {"D": T.DateType(), "M": T.StringType(), "T": T.StringType(),
          "P": T.DoubleType(), "A": T.DoubleType()}


def _loose_type(stored: T.DataType) -> T.DataType:
    if isinstance(stored, T.BooleanType):
        return T.BooleanType()
    if isinstance(stored, T.NumericType):
        return T.DoubleType()
    if isinstance(stored, T.StringType):
        return T.StringType()
    return stored


def all_null_columns(df: DataFrame, cols: list[str]) -> set[str]:
    """Columns holding only nulls, found with one aggregate over all of them."""
    if not cols:
        return set()
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first()
    return {c for c in cols if row[c] == 0}


def suffix_types(df: DataFrame, exclude: tuple[str, ...] = (),
                 empty_columns: set[str] | None = None) -> dict[str, T.DataType]:
    """Target type of every column; ``empty_columns`` are loose columns holding only nulls."""
    if empty_columns is None:
        # Only a loose column whose type would change needs the all-null probe.
        loose = [f.name for f in df.schema.fields
                 if f.name.endswith("L") and f.name not in exclude
                 and _loose_type(f.dataType) != f.dataType]
        empty_columns = all_null_columns(df, loose)
    types: dict[str, T.DataType] = {}
    for field in df.schema.fields:
        last = field.name[-1:]
        if field.name in exclude:
            types[field.name] = field.dataType
        elif last in _FIXED:
            types[field.name] = _FIXED[last]
        elif last == "L":
            types[field.name] = field.dataType if field.name in empty_columns \
                else _loose_type(field.dataType)
        else:
            types[field.name] = field.dataType
    return types


def cast_by_suffix(df: DataFrame, exclude: tuple[str, ...] = (),
                   empty_columns: set[str] | None = None) -> DataFrame:
    """Apply the suffix rule in one projection; malformed date text becomes null."""
    types = suffix_types(df, exclude, empty_columns)
    exprs = []
    for field in df.schema.fields:
        target = types[field.name]
        c = F.col(field.name)
        if target == field.dataType:
            exprs.append(c)
        elif isinstance(target, T.DateType):
            source = c if isinstance(field.dataType, T.StringType) else c.cast("string")
            exprs.append(strict_iso_date(source).alias(field.name))
        else:
            exprs.append(c.cast(target).alias(field.name))
    return df.select(*exprs)
