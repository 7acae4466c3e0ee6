"""Scoring texts for toxicity with a factorization machine over hashed terms.

Terms are words and word beginnings, hashed. Besides a weight per term, the
model learns a short vector per term; the product of two vectors weighs their
meeting in one text, so an insult beside the mention of a group can count for
more than both alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.words import LETTERS, pieces, rolling, word_bounds

# Labelled documents to learn from, about: a sample by id if there are more.
MAX_LABELLED = 20_000
# Terms are hashed to this many bits; those that say most about the label are used.
TERM_BITS = 20
MODEL_TERMS = 4096
# Least chi-squared value of a used term: chance gives it to one in 2**24, so
# hardly to any of all hashed terms.
MIN_CHI_SQUARED = 29.7
# Frequent terms of which every two are tried together, for pairs that say more than both terms alone.
PAIRED_TERMS = 2048
PREFIX_BYTES = (4, 5, 6, 7, 8)

VECTOR_SIZE = 8
STEPS = 1000
BATCH_ROWS = 256
LEARNING_RATE = 0.02
PENALTY = 1e-5

TOXIC_SCORE = 0.7


def text_terms(text: bytes) -> np.ndarray:
    """Hashed terms of a text: each lower-cased word and its first few bytes, with repeats."""
    out = []
    for piece in pieces(text):
        data, starts, ends = word_bounds(piece.lower(), LETTERS)
        values = data.astype(np.uint64) + np.uint64(1)
        out.append(rolling(values, starts, ends) ^ np.uint64(1 << 63))
        for n in PREFIX_BYTES:
            longer = ends - starts >= n
            out.append(rolling(values, starts[longer], starts[longer] + n))
    terms = np.concatenate(out) if out else np.zeros(0, np.uint64)
    return (terms & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)


def term_places(terms: np.ndarray) -> np.ndarray:
    """For every hashed term its place in ``terms``, or -1."""
    out = np.full(1 << TERM_BITS, -1, np.int32)
    out[terms] = np.arange(len(terms))
    return out


class FactorizationMachine:
    """``score = sigmoid(bias + sum of weights + sum over pairs of vector products)``."""

    def __init__(self, terms: np.ndarray, bias: float) -> None:
        self.terms = terms
        self.bias = bias
        # First column: the weight of a term. Others: its vector.
        self.table = np.random.default_rng(11).normal(0, 0.01, (len(terms), 1 + VECTOR_SIZE)).astype(np.float32)
        self.table[:, 0] = 0

    def raw(self, rows: np.ndarray) -> float:
        """The score before the sigmoid of a text with the terms of these table rows."""
        part = self.table[rows]
        vectors = part[:, 1:]
        return float(self.bias + part[:, 0].sum() + 0.5 * (vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum())

    def fit(self, examples: list[np.ndarray], labels: np.ndarray) -> None:
        """Minimises the logistic loss by Adam steps over shuffled batches."""
        rng = np.random.default_rng(5)
        mean, square, step = np.zeros_like(self.table), np.zeros_like(self.table), 0
        while step < STEPS:
            for batch in np.array_split(rng.permutation(len(examples)), max(1, len(examples) // BATCH_ROWS)):
                x = np.zeros((len(batch), len(self.terms)), np.float32)
                for i, example in enumerate(batch):
                    x[i, examples[example]] = 1
                w, v = self.table[:, 0], self.table[:, 1:]
                sums = x @ v
                raw = self.bias + x @ w + 0.5 * (sums**2 - x @ v**2).sum(1)
                error = ((sigmoid(raw) - labels[batch]) / len(batch)).astype(np.float32)
                slope = np.empty_like(self.table)
                slope[:, 0] = x.T @ error
                slope[:, 1:] = x.T @ (error[:, None] * sums) - slope[:, :1] * v
                slope += PENALTY * self.table
                step += 1
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                self.table -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                self.bias -= LEARNING_RATE * float(error.sum())


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, safe for large negative values."""
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _term_counts(labelled: DataFrame) -> DataFrame:
    """``(term, docs, toxic_docs)``: documents with each term, and toxic ones."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros((2, 1 << TERM_BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                docs[toxic, np.unique(text_terms(text.as_py() or b""))] += 1
        terms = np.flatnonzero(docs.sum(0))
        yield pa.record_batch(
            [pa.array(terms), pa.array(docs.sum(0)[terms]), pa.array(docs[1, terms])], ["term", "docs", "toxic_docs"]
        )

    counts = labelled.select("text", "toxic").mapInArrow(count, "term long, docs long, toxic_docs long")
    return counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic_docs").alias("toxic_docs"))


def _candidate_terms(labelled: DataFrame, rows: int, toxic_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms whose presence departs most from chance between the labels (chi-squared), and other frequent ones."""
    expected = F.col("docs") * (toxic_rows / rows)
    spread = expected * (1 - toxic_rows / rows) * (1 - F.col("docs") / (rows + 1))
    departure = (F.col("toxic_docs") - expected) ** 2 / spread
    counts = stored(_term_counts(labelled).withColumn("departure", departure), "term-counts")
    telling = counts.filter(F.col("departure") >= MIN_CHI_SQUARED).orderBy(F.desc("departure"), "term").limit(MODEL_TERMS)
    # A term that nearly every text holds says as little beside another as one that hardly any does.
    frequent = counts.orderBy(F.desc(F.col("docs") * (rows - F.col("docs"))), "term").limit(PAIRED_TERMS)
    telling, frequent = (np.array([r["term"] for r in t.select("term").collect()], np.int64) for t in (telling, frequent))
    return telling, frequent[~np.isin(frequent, telling)]


def paired_terms(examples: list[np.ndarray], labels: np.ndarray, n_terms: int) -> np.ndarray:
    """Those of the terms 0 to ``n_terms - 1`` that say something about the label beside another one.

    Where two terms act separately, the odds of the label where they meet follow
    from the odds where each occurs. Pairs whose meetings depart from that by
    more than chance (likelihood ratio) are kept, whether or not a term alone
    says anything.
    """
    met, met_toxic = np.zeros((2, n_terms, n_terms), np.float32)
    for batch in np.array_split(np.arange(len(examples)), len(examples) // 2048 + 1):
        x = np.zeros((len(batch), n_terms), np.float32)
        for i, example in enumerate(batch):
            x[i, examples[example]] = 1
        met += x.T @ x
        toxic = x[labels[batch] == 1]
        met_toxic += toxic.T @ toxic

    def log_odds(toxic: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.log((toxic + 0.5) / (rows - toxic + 0.5))

    alone = log_odds(met_toxic.diagonal(), met.diagonal()) - log_odds(labels.sum(), len(labels))
    telling = np.zeros(n_terms, bool)
    for i in range(n_terms):
        rows, toxic = met[i].astype(np.float64), met_toxic[i].astype(np.float64)
        share = sigmoid(alone[i] + alone + log_odds(labels.sum(), len(labels)))
        ratio = 0
        for seen, expected in ((toxic, rows * share), (rows - toxic, rows * (1 - share))):
            ratio = ratio + 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
        ratio[i] = 0
        telling[i] = ratio.max() >= MIN_CHI_SQUARED
    return np.flatnonzero(telling)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> FactorizationMachine:
    """A model of ``labels`` (``doc_id``, ``toxic`` 0 or 1) from the texts of ``docs``.

    About ``max_labelled`` documents are used, chosen by a hash of their id, so
    that what reaches the driver stays bounded. Labels that are NULL count as
    absent. Without both kinds of labels the model gives every text one score.
    """
    known = labels.filter("toxic IN (0, 1)").select(F.col("doc_id").alias("of"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("of"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = stored(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
            F.broadcast(chosen), F.col("doc_id") == F.col("of")
        ).select("text", "toxic"), "labelled-texts",
    )
    size = labelled.agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic")).first()
    rows, toxic = size["rows"], size["toxic"] or 0
    bias = float(np.log((toxic + 1) / (rows - toxic + 1)))
    if not 0 < toxic < rows:
        return FactorizationMachine(np.zeros(0, np.int64), bias)
    telling, frequent = _candidate_terms(labelled, rows, toxic)
    # Frequent terms come first, so that their numbers serve for the search of pairs.
    places = term_places(np.concatenate([frequent, telling]))

    def used(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(places[text_terms(t.as_py() or b"")]) for t in batch.column(0)]
            packed = [f[f >= 0].astype(np.int32).tobytes() for f in found]
            yield pa.record_batch([pa.array(packed, pa.binary()), batch.column(1)], ["terms", "toxic"])

    # Sorted, so that a rerun learns the same model whatever order the rows arrive in.
    rows = sorted(labelled.mapInArrow(used, "terms binary, toxic int").collect())
    examples, marks = [np.frombuffer(r["terms"], np.int32) for r in rows], np.array([r["toxic"] for r in rows])
    # Copies of a text count once: their terms would all seem to belong together.
    once = [i for i in range(len(rows)) if i == 0 or rows[i] != rows[i - 1]]
    paired = paired_terms([examples[i][examples[i] < len(frequent)] for i in once], marks[once], len(frequent))
    chosen = np.concatenate([paired, np.arange(len(frequent), len(frequent) + len(telling))]).astype(np.int64)
    model = FactorizationMachine(np.concatenate([frequent, telling])[chosen], bias)
    number = np.full(len(frequent) + len(telling), -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    model.fit([n[n >= 0] for n in (number[e] for e in examples)], marks)
    return model


def toxicity_score(model: FactorizationMachine) -> Callable[[Column], Column]:
    """A function that scores a text column from 0 to 1, higher for texts more likely toxic."""
    places = term_places(model.terms)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        raw = []
        for text in texts:
            rows = np.unique(places[text_terms(text.as_py() or b"")])
            raw.append(model.raw(rows[rows >= 0]))
        return pa.array(sigmoid(np.array(raw, np.float64)))

    return lambda text: score(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Marks the third of all documents that is kept for measuring the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` per row of ``docs``.

    The model learns from labelled rows that are not held out. NULL and empty
    texts get the score of a text without terms. Rows that repeat are scored
    alike; other columns are ignored.
    """
    model = learn_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model)(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below ``TOXIC_SCORE``."""
    model = learn_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.filter(toxicity_score(model)(docs["text"]) < TOXIC_SCORE)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, learned from ``labels``."""
    return scored_documents(corpus_table(spark, location, "documents"), corpus_table(spark, location, "labels"))
