"""Exact duplicates: equal texts are combined in tasks, then per salted digest, then globally.

Every stage groups by the digest *and* the text itself, so two texts never merge because their
digests collide. Copies of one text shrink to one row in each task before anything is shuffled,
and salting bounds what one task gets of a text that is found in most partitions.

Most texts have no copy. Digests are counted first, and those that repeat are marked in a bitmap of
bounded size; a text whose mark is not set is alone for certain and is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.llm.text import ascii_lower, free_name, settle

#: Words of 64 marks in the bitmap of repeated digests: some 20 MB to broadcast, whatever the corpus holds.
#: With more repeated digests than marks, more texts without a copy are compared; the result is the same.
WORDS = 1 << 20


def _key(text: str) -> tuple[Column, Column, Column]:
    """Folded text, its digest and its check sum; the last two name a group in narrow rows."""
    folded = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    return folded, F.unhex(F.sha2(folded, 256)), F.xxhash64(folded)


def _mark(check: str) -> tuple[Column, Column]:
    """Word of the bitmap in which a check sum is marked, and its bit there."""
    bit = F.col(check).bitwiseAND(F.lit(63))
    return F.pmod(F.shiftright(check, 6), F.lit(WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))


def bitmap(checks: DataFrame) -> DataFrame:
    """``word`` and ``marks`` of the bitmap that marks every ``check`` of ``checks``."""
    word, bit = _mark("check")
    return checks.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marks"))


def repeated_marks(members: DataFrame) -> DataFrame:
    """The :func:`bitmap` of every digest found more than once in ``members(digest, check)``."""
    return bitmap(members.groupBy("digest", "check").count().where("count > 1"))


def split_marked(rows: DataFrame, check: str, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose check sum is null or not marked for certain, and those whose check sum is marked."""
    new = {n: free_name(rows, n) for n in ("word", "marks")}
    word, bit = _mark(check)
    found = rows.withColumn(new["word"], word).join(F.broadcast(marks.withColumnsRenamed(new)), new["word"], "left")
    is_set = F.coalesce(F.col(new["marks"]).bitwiseAND(bit) != 0, F.lit(False))
    return found.where(~is_set).select(*rows.columns), found.where(is_set).select(*rows.columns)


def _digests(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``id``, ``digest`` and ``check`` of every row, and the bitmap of repeated digests."""
    _, digest, check = _key(text_col)
    members = settle(docs.select(F.col(id_col).alias("id"), digest.alias("digest"), check.alias("check")), "digests")
    return members, settle(repeated_marks(members), "repeated-digests")


def _groups(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str, salts: int) -> DataFrame:
    """One row per distinct marked text: ``digest``, ``check``, ``keep_id`` (largest id) and ``group_size``."""
    folded, digest, check = _key(text_col)
    rows = docs.select(F.col(id_col).alias("id"), folded.alias("folded"), digest.alias("digest"), check.alias("check"))
    salted = (split_marked(rows, "check", marks)[1].withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "check", "folded", "salt").agg(F.max("id").alias("id"), F.count("*").alias("copies")))
    return (salted.groupBy("digest", "check", "folded")
            .agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
            .select("digest", "check", "keep_id", "group_size"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. The largest id
    of a group is kept; a group whose ids are all null has a null ``keep_id``. Rows that repeat both the
    text and the largest id are all marked as kept; :func:`drop_duplicates` leaves one of them.
    """
    members, marks = _digests(docs, id_col, text_col)
    alone, several = split_marked(members, "check", marks)
    grouped = several.join(_groups(docs, marks, id_col, text_col, salts), ["digest", "check"])
    every = (alone.withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
             .unionByName(grouped.select(*alone.columns, "keep_id", "group_size")))
    return every.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """``docs`` with one row left of every group of equal texts, the one with the largest id.

    Texts without a copy pass straight through; only marked ones are shuffled.
    """
    names = {n: free_name(docs, n) for n in ("digest", "check", "keep_id", "group_size")}
    _, marks = _digests(docs, id_col, text_col)
    _, digest, check = _key(text_col)
    alone, several = split_marked(docs.withColumns({names["digest"]: digest, names["check"]: check}), names["check"], marks)
    groups = _groups(docs, marks, id_col, text_col, salts).withColumnsRenamed(names)
    pair = [names["digest"], names["check"]]
    winners = several.join(settle(groups, "groups"), pair).where(F.col(id_col).eqNullSafe(F.col(names["keep_id"])))
    return alone.select(*docs.columns).unionByName(winners.dropDuplicates(pair).select(*docs.columns))
