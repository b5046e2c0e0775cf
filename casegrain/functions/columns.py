"""Column expressions: week wrapping, debt reconciliation, category codes, dates, buckets.

All are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_period(c: Column | str, period: int = 52) -> Column:
    """``w % period`` when ``w >= period``, else ``w``: negatives stay, null stays null."""
    c = _col(c)
    return F.when(c >= period, c % period).otherwise(c)


def reconcile(primary: Column | str, fallback: Column | str) -> Column:
    """The primary value when present (even 0), else the fallback; null when both are."""
    return F.coalesce(_col(primary), _col(fallback))


def code_map(mapping: Mapping[str, int]) -> Column:
    """A literal map from text to a double code."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(float(value))])
    return F.create_map(*pairs)


def encode_text(c: Column | str, mapping: Mapping[str, int]) -> Column:
    """Code exact text through the dictionary; null and unknown text give null."""
    return F.try_element_at(code_map(mapping), _col(c))


def is_unknown_text(c: Column | str, mapping: Mapping[str, int]) -> Column:
    """True for non-null text that the dictionary does not know."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(mapping))


def encode_categories(df: DataFrame, codes: Mapping[str, Mapping[str, int]], observation: Observation | None = None,
                      stop: bool = False) -> DataFrame:
    """``df`` with the text columns in ``codes`` coded through their dictionaries.

    Text that a dictionary doesn't know becomes null. ``observation`` counts it per column while the result is
    written. With ``stop``, the first such text ends the job with an error that names it and its column.
    """
    if observation:
        df = df.observe(observation, *(F.count_if(is_unknown_text(c, known)).alias(c) for c, known in codes.items()))

    def coded(c: str, known: Mapping[str, int]) -> Column:
        fail = F.raise_error(F.concat(F.lit(f"{c} has no code for "), F.col(c))).cast("double")
        return F.when(is_unknown_text(c, known), fail).otherwise(encode_text(c, known)) if stop else encode_text(c, known)

    return df.withColumns({c: coded(c, known) for c, known in codes.items()})


def encode_flag(c: Column | str) -> Column:
    """A boolean flag as 0.0 / 1.0, null staying null."""
    return _col(c).cast("double")


def strict_iso_date(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text naming a real calendar date (years 0001-9999), else null."""
    c = _col(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    ok = c.rlike(ISO_DATE_PATTERN) & parsed.isNotNull() & (F.year(parsed) >= 1) & \
        (F.date_format(parsed, "yyyy-MM-dd") == c)
    return F.when(ok, parsed)


def is_valid_iso_date(c: Column | str) -> Column:
    """True when the text is a strict ISO calendar date; false for any other non-null text."""
    return strict_iso_date(c).isNotNull()


def cumulative_to_buckets(df: DataFrame, cols: list[str], names: list[str] | None = None) -> DataFrame:
    """Turn cumulative window counts into the first count and the adjacent differences.

    ``names`` gives the output name of each difference (default ``b-a``). Null propagates
    and negative differences stay, so inconsistent counts remain visible.
    """
    names = names or [f"{prev}-{cur}" for prev, cur in zip(cols, cols[1:])]
    diffs = {name: F.col(cur) - F.col(prev) for name, prev, cur in zip(names, cols, cols[1:])}
    return df.withColumns(diffs)


def zero_if_null(c: Column | str) -> Column:
    """Null counts as zero, as in sums over a case's records."""
    c = _col(c)
    return F.coalesce(c.cast(T.DoubleType()), F.lit(0.0))
