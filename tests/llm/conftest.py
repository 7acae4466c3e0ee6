"""Small tables of documents that the tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, document string, place string"


def made_up_text(rng: random.Random, words: int) -> str:
    """Random words with assorted white space; invented for the tests."""
    return "".join(
        "".join(rng.choices("abcdeéAB", k=rng.randint(2, 6))) + rng.choice([" ", " ", " ", "\n", "\t ", ". "])
        for _ in range(words)
    )


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None, str | None]]:
    """``(doc_id, text, source)``: copies, near copies, shared passages, NULL, empty and long texts."""
    rng = random.Random(3)
    texts: list[str | None] = [made_up_text(rng, rng.randint(1, 150)) for _ in range(60)]
    passage = made_up_text(rng, 45)
    texts += [texts[3], texts[3], texts[5] + " one", texts[5] + " two more", texts[8].upper()]
    texts += [t + "\n" + passage + "\n" + t for t in texts[10:16]]
    texts += [None, None, "", "", "   \n\n ", "word", "word", "a b", "a b", "same " * 100, passage + passage]
    texts += [made_up_text(rng, 9000), "x" * 50_000]
    out = [(i, t, [None, "a", "b", "c", "é", "a"][i % 6]) for i, t in enumerate(texts)]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table, with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "en", s, "s", "d", "p") for i, t, s in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
