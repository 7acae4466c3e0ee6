"""Finding benchmark passages in training documents.

The benchmark's word n-grams are few, so they go to every executor as a hash
table. Each document's windows are hashed and looked up there; hits are then
verified word by word. The n-grams of a very large benchmark are joined by a
shuffle instead, to which a document sends the hashes of its windows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.text import ascii_lower, let, windows, words

NGRAM_WORDS = 10

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
NOT_LOWER_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Most n-grams, and most bytes of them, sent whole to every executor; more are joined by a shuffle.
BROADCAST_NGRAMS = 1_000_000
BROADCAST_BYTES = 200_000_000


def benchmark_ngrams(benchmark: DataFrame, ngram_words: int = NGRAM_WORDS) -> DataFrame:
    """``(ngram_hash, ngram, items)`` per distinct run of ``ngram_words`` words in ``benchmark``.

    An item with fewer words is one n-gram as a whole; one without words has none.
    """
    split = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), words(ascii_lower(F.col("text")), NOT_LOWER_WORD).alias("w")
    ).filter("size(w) > 0")
    length = F.least(F.lit(ngram_words), F.size("w"))
    grams = F.transform(F.sequence(F.lit(1), F.size("w") - length + 1), lambda i: F.slice("w", i, length))
    return split.select("item_id", F.explode(grams).alias("ngram")).groupBy("ngram").agg(
        F.collect_set("item_id").alias("items")
    ).select(F.xxhash64("ngram").alias("ngram_hash"), "ngram", "items")


def _document_key() -> Column:
    """Tells rows apart by id and text, so that rows that repeat an id are judged one by one."""
    return F.xxhash64("doc_id", "text")


def _fits_broadcast(ngrams: DataFrame) -> bool:
    size = sum(F.coalesce(F.octet_length(F.array_join(c, " ")), F.lit(0)) for c in ("ngram", "items"))
    rows, total = ngrams.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= BROADCAST_NGRAMS and total <= BROADCAST_BYTES


def _window_hashes(w: Column, lengths: list[int]) -> Column:
    """Hashes of all windows of ``w``, those of each length after those of the longer ones."""
    return windows(w, lengths[0]) if len(lengths) == 1 else F.flatten(F.array(*[windows(w, n) for n in lengths]))


def _window_start(lengths: list[int], n_words: Column, length: Column) -> Column:
    """Where the window number ``place`` begins if it has ``length`` words; out of range if it has not."""
    start, before = F.lit(None).cast("int"), F.lit(0)
    for n in lengths:
        start = F.when(length == n, F.col("place") - before).otherwise(start)
        before = before + F.greatest(F.lit(0), n_words - (n - 1))
    return start


def _is_at(w: Column, start: Column, ngram: Column) -> Column:
    return (start >= 0) & (F.slice(w, F.greatest(F.lit(0), start) + 1, F.size(ngram)) == ngram)


def _hits_by_lookup(docs: DataFrame, ngrams: DataFrame, lengths: list[int]) -> DataFrame:
    """``(document, start, ngram, items)`` per hit; every executor holds all ``ngrams``."""
    hashed = let(
        words(ascii_lower(F.col("text")), NOT_LOWER_WORD),
        lambda w: F.struct(w.alias("w"), _window_hashes(w, lengths).alias("h")),
    )
    split = docs.select(_document_key().alias("document"), hashed.alias("s"))
    # The outer form spares Spark a filter on the array, for which it would compute all hashes twice.
    found = split.select("document", F.col("s.w").alias("w"), F.posexplode_outer("s.h").alias("place", "ngram_hash")).join(
        F.broadcast(ngrams), "ngram_hash"
    )
    return found.withColumn("start", _window_start(lengths, F.size("w"), F.size("ngram"))).filter(
        _is_at(F.col("w"), F.col("start"), F.col("ngram"))
    ).select("document", "start", "ngram", "items")


def window_rows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """``(document, n, place, ngram_hash)`` per window of a document of ``n`` words."""
    hashed = let(
        words(ascii_lower(F.col("text")), NOT_LOWER_WORD),
        lambda w: F.struct(F.size(w).alias("n"), _window_hashes(w, lengths).alias("h")),
    )
    split = docs.select(_document_key().alias("document"), hashed.alias("s"))
    return split.select("document", "s.n", F.posexplode_outer("s.h").alias("place", "ngram_hash"))


def _hits_by_shuffle(docs: DataFrame, ngrams: DataFrame, lengths: list[int]) -> DataFrame:
    """The same hits, for ``ngrams`` of any number.

    Windows travel as a document key, a place and a hash. Only what they hit is
    gathered per document and compared with its text.
    """
    found = window_rows(docs, lengths).join(ngrams, "ngram_hash")
    hits = F.struct(_window_start(lengths, F.col("n"), F.size("ngram")).alias("start"), "ngram", "items")
    per_document = stored(
        found.groupBy("document").agg(F.collect_set(hits).alias("hits")), "window-hits"
    )
    texts = docs.select(_document_key().alias("document"), "text").join(per_document, "document")
    verified = let(words(ascii_lower(F.col("text")), NOT_LOWER_WORD), lambda w: F.filter("hits", lambda h: _is_at(w, h["start"], h["ngram"])))
    return texts.select("document", F.explode(verified).alias("hit")).select("document", "hit.*")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, ngram_words: int = NGRAM_WORDS) -> DataFrame:
    """``(document, hit_words, items)`` per document with a benchmark n-gram.

    ``document`` is the hash of its id and text, ``hit_words`` the numbers
    (from 0) of its words inside such n-grams, ``items`` the benchmark items.
    """
    ngrams = stored(benchmark_ngrams(benchmark, ngram_words), "benchmark-ngrams")
    # At most ngram_words different lengths exist; all but the first come from short items.
    lengths = sorted((r[0] for r in ngrams.select(F.size("ngram")).distinct().collect()), reverse=True) or [ngram_words]
    verified = (_hits_by_lookup if _fits_broadcast(ngrams) else _hits_by_shuffle)(docs, ngrams, lengths)
    inside = F.sequence(F.col("start"), F.col("start") + F.size("ngram") - 1)
    return verified.select("document", inside.alias("inside"), "items").groupBy("document").agg(
        F.array_distinct(F.flatten(F.collect_set("inside"))).alias("hit_words"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame, ngram_words: int = NGRAM_WORDS) -> DataFrame:
    """``(doc_id, n_words, hit_words, items)`` per row of ``docs``.

    Texts are compared by lower-cased words. NULL texts and texts without words
    have no hits, nor does anything if the benchmark is empty. Benchmark items
    without an id mark words but are not listed. Rows that repeat are judged
    each, with equal results. Other columns are ignored.
    """
    hits = benchmark_hits(docs, benchmark, ngram_words)
    counted = docs.select(
        "doc_id", _document_key().alias("document"), F.size(words(F.col("text"), NOT_WORD)).cast("long").alias("n_words")
    )
    return counted.join(hits, "document", "left").select(
        "doc_id", "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, ngram_words: int = NGRAM_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark n-gram."""
    hits = benchmark_hits(docs, benchmark, ngram_words).select("document")
    return docs.join(hits, F.xxhash64(docs["doc_id"], docs["text"]) == hits["document"], "left_anti")


def without_benchmark_spans(docs: DataFrame, benchmark: DataFrame, ngram_words: int = NGRAM_WORDS) -> DataFrame:
    """``docs`` with the words inside benchmark n-grams cut from their texts, the rest unchanged."""
    hits = benchmark_hits(docs, benchmark, ngram_words).select("document", "hit_words")
    joined = docs.join(hits, F.xxhash64(docs["doc_id"], docs["text"]) == hits["document"], "left")
    # Each word with what follows it up to the next word; what precedes the first word stays.
    parts = F.regexp_extract_all(docs["text"], F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    lead = F.regexp_extract(docs["text"], r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    kept = let(parts, lambda p: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p) - 1), "hit_words"), lambda i: F.get(p, i)
    ))
    cut = F.when(F.col("hit_words").isNull(), docs["text"]).otherwise(F.concat(lead, F.array_join(kept, "")))
    return joined.select(*[cut.alias("text") if c == "text" else docs[c] for c in docs.columns])


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Per document of ``documents``: words and items of ``benchmark`` found in it."""
    found = contamination(corpus_table(spark, location, "documents"), corpus_table(spark, location, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
