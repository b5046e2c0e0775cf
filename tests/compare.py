"""Comparison of a Spark DataFrame with rows from a reference statement."""

from __future__ import annotations

import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist"):
        return value.tolist()
    return value


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)):
        return list(a) == list(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    """Same column names, same row count and equal values row by row after sorting."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    order = key or cols

    def sort_key(row):
        return tuple((v is None, str(type(v)), v if v is not None else 0) for v in
                     (row[cols.index(k)] for k in order))

    a = sorted(rows_of(got, cols), key=sort_key)
    b = sorted(rows_of(expected, cols), key=sort_key)
    for ra, rb in zip(a, b):
        for name, va, vb in zip(cols, ra, rb):
            assert _close(va, vb, rel), (name, ra, rb)
