"""Each pipeline stage on small odd tables, and the corpus queries over a folder. All texts are made up for the tests."""

import os
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.conftest import sf_folder
from tidemart.llm import queries

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def fold(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


@pytest.mark.parametrize("query, column", [(queries.language_model_scores, 10), (queries.quality_scores, 4)])
def test_held_out_folds(spark, query, column):
    rows = query(spark, sf_folder("sf0.001")).collect()
    assert all(r.held_out == (fold(r.doc_id, column) == {10: 0, 4: 2}[column]) for r in rows)
    if column == 4:
        assert all(r.predicted == (r.score >= 0.7) for r in rows)


def test_query_results_have_one_row_per_document(spark):
    folder = sf_folder("sf0.001")
    ids = Counter(r.doc_id for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id").collect())
    for query in (queries.balanced_shards, queries.secret_spans, queries.encoded_documents, queries.exact_duplicates,
                  queries.simhash_components, queries.contaminated_documents):
        assert Counter(r.doc_id for r in query(spark, folder).collect()) == ids
    found = queries.search_results(spark, folder).collect()
    assert found and max(r["rank"] for r in found) <= 50
