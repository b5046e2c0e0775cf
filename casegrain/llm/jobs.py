"""Jobs that apply the corpus operators to the tables of a folder, with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.llm import (bpe, exact_duplicates, filter_audit, host_reputation, license_scan, line_quality, main_text,
                           metric_tree, mixture, near_duplicates, personal_data, repeated_passages, source_divergence)
from casegrain.llm.text import settle, word_count

#: Words in a shingle and differing bits that still link two fingerprints.
SIMHASH = {"shingle": 4, "radius": 4}

#: File in the folder ``TOKENIZER_DIR`` that defines the lower-casing word tokenizer.
TOKENIZER = "word_bpe_49k.json"
#: From this quality score on, a document counts as good.
GOOD = 0.3
#: Hosts and starts of paths with a fixed verdict.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables, "documents"), **SIMHASH)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of equal texts, and which document of the group stays."""
    return exact_duplicates.mark_duplicates(_table(spark, tables, "documents"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the training mix takes, and when they are first seen."""
    docs = _table(spark, tables, "documents")
    sizes = settle(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "word-counts")
    placed, new = mixture.assign_positions(sizes, F.col("words"))
    column = {k: F.col(v) for k, v in new.items()}
    return placed.select("doc_id", column["size"].alias("size"), column["source_size"].alias("source_size"),
                         column["target"].alias("target"), (column["size"] * column["copies"]).alias("taken"),
                         F.get(column["positions"], F.lit(0)).alias("first_position")).orderBy(
                             # Ids part the many documents that are never taken and so have no position.
                             F.asc_nulls_last("first_position"), "doc_id")


def token_digests(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    ``tokenizer_file`` defaults to ``TOKENIZER`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    coded = bpe.encode_decode(_table(spark, tables, "documents").select("doc_id", "text"), path)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """How much personal data of each kind a document holds, and where."""
    found, new = personal_data.find_personal_data(_table(spark, tables, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["place"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    base, spans = F.col(new["base"]), F.col(new["spans"])
    count = lambda place: F.size(F.filter(base, lambda s: s["place"] == place)).cast("long")
    counts = [count(place).alias(f"n_{kind}") for place, kind in enumerate(personal_data.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score, and whether the model could have seen its label."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    scored, score = line_quality.score(docs, line_quality.train(docs, _table(spark, tables, "labels")))
    return scored.select("doc_id", line_quality.held_out(F.col("doc_id")).alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= GOOD).cast("int").alias("predicted"))


def labelled_pages(spark: SparkSession, tables: str) -> DataFrame:
    """``host`` and ``bad`` of the pages whose main text is a labelled document's text, with or without its title.

    Page and document are matched on their letters and digits, so markup and white space don't count.
    A page is bad if its text is toxic or of low quality.
    """
    letters = lambda text: F.sha2(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""), 256)
    labels = (_table(spark, tables, "labels").groupBy("doc_id")
              .agg(((F.max("toxic") == 1) | (F.min("quality") == 0)).alias("bad")))
    texts = (_table(spark, tables, "documents").where("text <> ''").select("doc_id", letters(F.col("text")).alias("letters"))
             .join(labels, "doc_id").groupBy("letters").agg(F.max("bad").alias("bad")))
    found, text = main_text.extract_main_text(_table(spark, tables, "pages").select("url", "html"))
    pages = settle(found.where(F.col(text) != "").select(
        host_reputation.split_url(F.col("url"))[0].alias("host"), letters(F.col(text)).alias("whole"),
        letters(F.regexp_replace(text, r"(?s)^.*?\n\n", "")).alias("untitled")), "page-texts")
    texts = settle(texts, "labelled-texts")
    for part in ("whole", "untitled"):
        pages = pages.join(texts.select(F.col("letters").alias(part), F.col("bad").alias(f"{part}_bad")), part, "left")
    return pages.select("host", F.coalesce("whole_bad", "untitled_bad").alias("bad")).where("bad IS NOT NULL")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    pages = _table(spark, tables, "pages").select("page_id", "url")
    judged, new = host_reputation.judge_urls(pages, labelled_pages(spark, tables), URL_RULES)
    return judged.select("page_id", *(F.col(v).alias(k) for k, v in new.items()))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten rows most like every hundredth vector, by inner product of scaled components."""
    vectors = _table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), metric_tree.scaled(F.col("embedding")).alias("vector"))
    found = metric_tree.top_inner_products(vectors, F.col("id") % 100 == 0, 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Each page's article as plain text."""
    texts, name = main_text.extract_main_text(_table(spark, tables, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", F.col(name).alias("text"), F.char_length(name).cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that each document names."""
    found, new = license_scan.scan_licenses(_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(F.col(v).alias(k) for k, v in new.items()))


def divergent_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each overuses."""
    return source_divergence.source_divergence(_table(spark, tables, "documents"))


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document recurs elsewhere, and a digest of what is left."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    cut, new = repeated_passages.drop_repeated_passages(docs)
    return cut.select("doc_id", *(F.col(v).alias(k) for k, v in new.items()), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each document filter removes per language, at every place in every order of the filters."""
    return filter_audit.audit_filters(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
