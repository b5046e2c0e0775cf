"""What the corpus jobs return: columns, types, and values against plain Python on the smallest tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from casegrain.llm import jobs

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def documents():
    return pq.read_table(f"{TABLES}/documents.parquet").to_pylist()


@pytest.mark.parametrize("job,columns", [
    (jobs.near_duplicate_documents, "doc_id bigint, fingerprint string, component_id bigint"),
    (jobs.personal_data_spans, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"),
    (jobs.quality_scores, "doc_id bigint, held_out boolean, score double, predicted int"),
    (jobs.nearest_vectors, "query_id bigint, rank int, vec_id bigint, score bigint"),
    (jobs.page_texts, "page_id bigint, url string, text string, n_chars bigint"),
    (jobs.token_digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"),
    (jobs.license_notices, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"),
    (jobs.divergent_sources, "lang string, source string, part string, item string, value bigint, rank int"),
    (jobs.filter_interactions, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
                               "good_lost bigint, toxic_lost bigint, shapley bigint"),
])
def test_columns_and_types(spark, job, columns):
    found = job(spark, TABLES)
    kinds = dict(found.dtypes)
    assert {c: kinds.get(c) for c in kinds} == dict(c.split() for c in columns.split(", "))


def test_exact_duplicates_of_stored_documents(spark, documents):
    folded = {r["doc_id"]: "".join(c.lower() if c.isascii() else c for c in r["text"] or "") for r in documents}
    groups = defaultdict(list)
    for doc_id, text in folded.items():
        groups[text].append(doc_id)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.exact_duplicate_documents(spark, TABLES).collect()}
    assert found == {k: (max(groups[t]), len(groups[t]), k == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for k, t in folded.items()}


def test_repeated_passages_of_stored_documents(spark, documents):
    words = {r["doc_id"]: re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "") for r in documents}
    seen = Counter(hash(tuple(w[k:k + 35])) for w in words.values() for k in range(len(w) - 34))
    wanted = {}
    for doc_id, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[hash(tuple(w[k:k + 35]))] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        wanted[doc_id] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.texts_without_repeats(spark, TABLES).collect()} == wanted
    assert any(removed for _, removed, _ in wanted.values())
