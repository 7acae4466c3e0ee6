"""Every stage of the corpus pipeline, over odd rows and no rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tirelire.llm.tables import corpus_table


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """Tables made for the test: odd documents, a few labels, one benchmark item."""
    out = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_stages_keep_the_columns(spark, docs, no_docs, folder):
    before = docs
    for _, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, folder)
        assert after.columns == docs.columns
        assert stage(spark, no_docs, folder).count() == 0


def test_mix_has_no_benchmark_text_and_no_copies_of_other_documents(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    texts = [r["text"] for r in mixed.dropDuplicates(["doc_id"]).collect()]
    assert texts and len(set(texts)) == len(texts) and "a b" not in texts
    assert mixed.count() <= 3 * corpus_table(spark, folder, "documents").count()
