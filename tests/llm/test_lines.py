"""Removal of repeated runs of lines against a direct search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tirelire.llm import lines


def plain_removal(rows, least: int) -> dict[int, str | None]:
    """Cuts, from every line on, the longest run that also starts earlier, if it has ``least`` bytes."""
    texts = {i: text.split("\n") for i, text in rows if text is not None}
    # One place more per text: its end, which equals no other.
    places = [(i, k) for i, split in texts.items() for k in range(len(split) + 1)]
    known: dict = {}
    ids = np.array([known.setdefault(texts[i][k] if k < len(texts[i]) else (i, k), len(known)) for i, k in places])
    shared, gone = np.zeros(len(places) + 1, int), set()
    for at in reversed(range(len(places))):
        shared[:-1] = (ids == ids[at]) * (shared[1:] + 1)
        (i, k), longest = places[at], shared[:at].max(initial=0)
        if sum(len(x.encode()) for x in texts[i][k : k + longest]) >= least:
            gone |= {(i, x) for x in range(k, k + longest)}
    left = {i: "\n".join(x for k, x in enumerate(split) if (i, k) not in gone) for i, split in texts.items()}
    return {i: left.get(i) for i, _ in rows}


@pytest.fixture(scope="module")
def line_rows():
    """Texts of made-up lines, many of them short and frequent, so that runs of several lines repeat."""
    rng = random.Random(9)
    pool = ["", "yes", "no", "it is", "somewhat longer line", "a line that is long enough to be removed by itself, surely"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 25))) for _ in range(40)]
    return list(enumerate([*texts, texts[0], None, "", "\n" * 300 + "end " * 20, "\n" * 300 + "end " * 20]))


def test_removal_matches_a_direct_search(spark, line_rows):
    docs = spark.createDataFrame([(t, i, 1) for i, t in line_rows], "text string, doc_id long, line long").repartition(4)
    cleaned = lines.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == plain_removal(line_rows, lines.MIN_RUN_BYTES)


def test_passages_of_other_texts(docs, rows, no_docs):
    expected = plain_removal(sorted((i, t) for i, t, _ in rows), lines.MIN_RUN_BYTES)
    assert {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()} == expected
    assert lines.without_repeated_lines(no_docs).count() == 0


def test_equal_rows_are_treated_alike(spark):
    text = "a line that is long enough to be removed by itself, surely"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    found = lines.without_repeated_lines(docs).orderBy("doc_id").select(F.length("text")).collect()
    assert [r[0] for r in found] == [len(text), len(text), 0]


def test_short_last_lines_go_with_their_passage(spark):
    passage = "a line that is long enough to be removed by itself, surely\nSo.\n\nYes."
    docs = spark.createDataFrame([(1, passage), (2, passage), (3, f"{passage}\nNo."), (4, "So.\n\nYes.")], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()}
    assert found == {1: passage, 2: "", 3: "No.", 4: "So.\n\nYes."}
