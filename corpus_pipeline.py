"""Turns raw documents into a training mix.

Each stage takes all documents that the one before it kept. Run it with
``run(spark, folder)``, where ``folder`` holds the tables ``documents``,
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelire.llm.decontamination import without_contaminated
from tirelire.llm.lines import without_repeated_lines
from tirelire.llm.mixing import mixed_documents
from tirelire.llm.simhash import without_near_duplicates
from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Toxic documents go.

    NULL and empty texts are scored as texts without words; rows that repeat go or stay together.
    """
    return without_toxic(docs, corpus_table(spark, location, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Passages of lines that an earlier document has go; texts keep their other lines.

    NULL texts stay NULL; rows equal in id and text keep the same lines.
    """
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near copies stays.

    Texts without words, NULL ones included, form one group; rows without an id all stay.
    """
    return without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents with a passage of the benchmark go.

    Texts without words stay, as nothing can be found in them; rows that repeat go or stay together.
    """
    return without_contaminated(docs, corpus_table(spark, location, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents repeat, or go, until every source has its share of all words.

    Texts without words are taken once. A NULL source is a source of its own.
    """
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """The training mix made from ``documents``: each stage is stored and read by the next."""
    docs = corpus_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
