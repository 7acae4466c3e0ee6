"""Held-out accuracy of the toxicity model, on labelled documents and on a pure interaction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tirelire.llm import toxicity
from tirelire.llm.tables import corpus_table

from tests.conftest import data_root


def test_held_out_documents_are_recognised(spark):
    folder = f"{data_root()}/sf0.1"  # smaller tables hold out too few toxic documents to judge by
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    scored = toxicity.scored_documents(docs, labels)
    assert scored.count() == docs.count() and scored.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
    judged = scored.filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("p"), F.count("*"))
    share = {r["toxic"]: r["p"] for r in judged.collect()}
    assert share[0] <= 0.02 and share[1] >= 0.8


def test_pairs_of_terms_count_where_single_terms_do_not():
    rng = np.random.default_rng(0)
    examples, labels = [], []
    for _ in range(3000):
        a, b = rng.integers(0, 2, 2)
        examples.append(np.array([2, *[0] * a, *[1] * b], np.int64))
        labels.append(int(a == b))  # no additive model can tell these apart
    model = toxicity.FactorizationMachine(np.arange(3), 0.0)
    model.fit(examples, np.array(labels))
    assert model.raw(np.array([2])) > 0 > model.raw(np.array([2, 0])) and model.raw(np.array([2, 0, 1])) > 0 > model.raw(np.array([2, 1]))


def test_pairs_are_learned_from_texts_where_no_word_says_anything_alone(spark):
    # Made-up texts: toxic if they hold both or neither of two words.
    rng = np.random.default_rng(4)
    filler = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(300)]
    texts, marks = [], []
    for _ in range(3000):
        a, b = rng.integers(0, 2, 2)
        texts.append(" ".join([*rng.choice(filler, 12), *["those"] * a, *["vermin"] * b]))
        marks.append(int(a == b))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    scored = toxicity.scored_documents(docs, labels).filter("held_out").join(labels, "doc_id")
    right = scored.select(F.avg(((F.col("score") > 0.5).cast("int") == F.col("toxic")).cast("int")).alias("share")).first()
    assert right["share"] >= 0.9


def test_terms_that_act_separately_are_no_pair():
    rng = np.random.default_rng(0)
    present = rng.random((8000, 40)) < 0.3
    odds = -2 + 2.0 * present[:, 0] + 1.5 * present[:, 1] + 3.0 * (present[:, 2] & present[:, 3])
    marks = (rng.random(8000) < toxicity.sigmoid(odds)).astype(int)
    found = toxicity.paired_terms([np.flatnonzero(p) for p in present], marks, 40)
    assert found.tolist() == [2, 3]


def test_odd_rows_and_missing_labels(spark, docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(40)], "doc_id long, toxic int")
    assert toxicity.scored_documents(docs, labels).filter("score IS NULL").isEmpty()
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.scored_documents(no_docs, labels).count() == 0
