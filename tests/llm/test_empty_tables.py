"""Every training-data query on empty tables, and the classifiers without anything to learn from."""

import os

import pytest

from nestload.llm import (embedding_links, fingerprints, hard_negatives, html_text, jaccard_join, language, language_model,
                          mixing, packing, quality, url_filter, warc, whitening)

TABLES = {"documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
          "pages": "page_id bigint, url string, html string", "labels": "doc_id bigint, quality int, toxic int",
          "embeddings": "vec_id bigint, embedding array<float>, label int"}
DOCS = [(1, "some words in a row", None, None, 19), (2, None, None, "s", 0)]
PAGES = [(1, "http://a.example/", "<p>some words</p>"), (2, None, None)]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("query", [
    packing.packed_documents, mixing.mixed_documents, language.identified_pages, fingerprints.fingerprinted_documents,
    url_filter.judged_pages, warc.archived_pages, quality.scored_documents, embedding_links.linked_embeddings,
    jaccard_join.linked_documents, language_model.scored_documents, html_text.page_texts, hard_negatives.embedding_negatives,
    whitening.whitened_embeddings], ids=lambda q: q.__module__.split(".")[-1])
def test_empty_tables_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_texts_without_labels(spark):
    docs = spark.createDataFrame(DOCS, TABLES["documents"])
    scores = quality.score(docs, quality.fit_quality(docs, spark.createDataFrame([], TABLES["labels"]))).collect()
    assert [r.score for r in scores] == [0.5, 0.5]
    found = language.page_languages(spark.createDataFrame(PAGES, TABLES["pages"]), language.fit(docs)).collect()
    assert len(found) == 2
