"""Exact token totals of a corpus for every context length.

Documents are counted by encoded length. Sums over this histogram, from the
longest length down, then answer for any context length how many tokens remain
when texts are cut there, without another look at the texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.words import pieces

VOCABULARY = "byte_bpe_50k.tiktoken"

# How texts are split before byte pairs are merged, as this vocabulary expects.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The tokenizer of a file with one base64 token and its rank per line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded_length(encoding: tiktoken.Encoding, text: bytes) -> int:
    """Number of tokens of ``text``, encoded a piece at a time.

    Pieces end between a visible character and white space, where the split
    pattern always separates, so the sum is that of the whole text.
    """
    return sum(len(encoding.encode_ordinary(p.decode("utf-8", "replace"))) for p in pieces(text))


def token_counts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``(doc_id, tokens)`` per row of ``docs``; 0 for a NULL or empty text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            lengths = [encoded_length(encoding, t.as_py() or b"") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64())], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        count, "doc_id long, tokens long"
    )


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per encoded length that occurs, with totals for texts cut at that length.

    ``context`` is the length, ``documents`` the texts of exactly that length,
    ``longer`` those that are cut there, ``kept_tokens`` all tokens that remain
    and ``quantile`` the share of texts that fit whole. Between two rows,
    ``kept_tokens`` rises by ``longer`` of the lower row per token of context.
    """
    # One row per distinct length from here on, at most as many as the longest text has tokens.
    lengths = stored(counts.groupBy(F.col("tokens").alias("context")).agg(F.count("*").alias("documents")), "lengths")
    longer, upto = (
        Window.orderBy(F.desc("context")).rowsBetween(Window.unboundedPreceding, -1),
        Window.orderBy("context").rowsBetween(Window.unboundedPreceding, 0),
    )
    everything = Window.partitionBy()
    return lengths.select(
        "context", "documents", F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("longer"),
        F.sum(F.col("documents") * F.col("context")).over(upto).alias("whole_tokens"),
        (F.sum("documents").over(upto) / F.sum("documents").over(everything)).alias("quantile"),
    ).select(
        "context", "documents", "longer", (F.col("whole_tokens") + F.col("longer") * F.col("context")).alias("kept_tokens"),
        "quantile",
    )


def tokens_at(histogram: DataFrame, context: int) -> int:
    """Tokens that remain when every text is cut at ``context``, from ``length_histogram``."""
    below = histogram.filter(F.col("context") <= context).agg(
        F.max(F.struct("context", "kept_tokens", "longer")).alias("row")
    ).first()["row"]
    if below is None:  # every text is longer
        return context * (histogram.agg(F.sum("documents")).first()[0] or 0)
    return below["kept_tokens"] + (context - below["context"]) * below["longer"]


def context_totals(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """Length histogram of the whole ``documents`` table.

    ``vocabulary`` is a file of token ranks; by default it is looked for in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        ranks = file.read()
    return length_histogram(token_counts(corpus_table(spark, location, "documents"), ranks))
