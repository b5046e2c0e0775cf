"""Helpers the corpus operators share: ASCII case folding, word counts, scratch tables, free names."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.session import checkpoint_dir

#: A word is a run of characters other than space and the control characters tab to return.
WORD = r"[^\x20\x09-\x0D]+"
#: Tables that :func:`settle` wrote within the innermost block of :func:`passing_tables`, newest last.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    ``lower`` does just that for pure ASCII and is much faster than ``translate``.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _LOWER)))


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (long); null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts lineage, survives lost executors, and keeps costly columns from being computed again.
    """
    spark: SparkSession = df.sparkSession
    checkpoint_dir(spark)  # sets a folder in local sessions that have none
    path = f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Gives a function that deletes all tables :func:`settle` wrote within the block, but the newest.

    Call it once nothing reads the older tables any more. What is left at the end belongs to the block
    around this one, if any. After an error nothing is left.
    """
    around, written = _PASSING.get(), []
    mark = _PASSING.set(written)

    def delete_first(count: int) -> None:
        for path in written[:count]:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        del written[:count]

    try:
        yield lambda: delete_first(len(written) - 1)
    except BaseException:
        delete_first(len(written))
        raise
    finally:
        _PASSING.reset(mark)
        if around is not None:
            around.extend(written)
