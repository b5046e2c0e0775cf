"""From raw documents to token ids: filter, deduplicate, mix and encode a text corpus.

Each stage takes the documents that the stage before it kept; :func:`run` writes what a stage returns to
the shared checkpoint folder, so a lost executor costs one stage at most, and deletes what the stage read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.llm import bpe, exact_duplicates, jobs, line_quality, mixture, near_duplicates
from casegrain.llm.text import passing_tables, settle

#: When in training, from 0 to 1, a document of the mix is seen.
POSITION = "position"


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labels in ``tables``. Empty texts are scored too."""
    scored, score = line_quality.score(docs, line_quality.train(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return scored.where(F.col(score) >= jobs.GOOD).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts; null and empty texts are equal."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates; texts without words form one group."""
    return near_duplicates.drop_near_duplicates(docs, **jobs.SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for, with their ``position`` from 0 to 1.

    Null and empty texts count no words. A column that is called position already is replaced. :func:`run` puts
    the documents in order once they are encoded, which shuffles their tokens instead of their texts.
    """
    return mixture.mix(docs.drop(POSITION), in_order=False)[0]


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's id, language and source with its packed token ids, their number and its position in training.

    The text and all other columns end here. A null or empty text has no tokens.
    """
    coded = bpe.encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    return coded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), POSITION)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; the result is in training order."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    with passing_tables(spark) as drop_earlier:
        for name, stage in STAGES:
            docs = settle(stage(spark, docs, tables), name.replace(" ", "-"))
            drop_earlier()
    return docs.orderBy(POSITION)
