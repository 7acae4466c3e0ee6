"""Rule-based quality filtering of documents.

Length and repetition are measured for every text. Documents that pass there go
through a cascade of further rules that stops at the first one that rejects.
Each next rule is the one that rejects most documents per second of those left in
a sample, so the costly ones see few documents; the order never changes a verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.text import let, windows, words

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = r"[#*$%&|<>]"

# Documents measured to order the rules.
SAMPLE_ROWS = 2000
# Times that the cost of a rule is measured.
TIMINGS = 3

# A document is kept if all of these hold. They may use its text and measures.
RULES = {
    "few symbols": "n_symbols <= 0.1 * n_words",
    "few repeated lines": "n_dup_lines <= 0.3 * (1 + regexp_count(text, '\\\\n'))",
    "usual word length": "word_chars BETWEEN 2 * n_words AND 12 * n_words",
    "few capitals": "regexp_count(text, '[A-Z]') <= 0.3 * word_chars",
    "few digits": "regexp_count(text, '[0-9]') <= 0.3 * word_chars",
    "few broken characters": "regexp_count(text, '\\\\x{FFFD}') <= 0.01 * word_chars",
}


def _repeated_words(w: Column) -> Column:
    """How many words lie in a run of ``REPEAT_WORDS`` words that the text has twice or more."""

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(order, lambda s: F.filter(
            F.transform(s, lambda x, i: F.when(
                F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)),
                x["i"],
            )),
            lambda x: x.isNotNull(),
        ))
        # Each run adds its words up to the start of the next one.
        return let(F.sort_array(repeated), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(p, i + 1) - x, F.lit(REPEAT_WORDS)))),
            F.lit(0).cast("long"), lambda total, x: total + x,
        ))

    return let(windows(w, REPEAT_WORDS), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)
    ).otherwise(F.lit(0).cast("long")))


def with_measures(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` per row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"),
    ))
    repeated_lines = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )
    measured = docs.select(
        "doc_id", text.alias("text"), of_words.alias("m"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
    )
    return measured.select("doc_id", "text", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words")


def base_failure() -> Column:
    """Whether a text is too short or mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _seconds(measured: DataFrame) -> float:
    """The shortest of a few runs, as everything else that a machine does only adds to it."""
    times = []
    for _ in range(TIMINGS):
        started = time.perf_counter()
        measured.count()
        times.append(time.perf_counter() - started)
    return min(times)


def rule_order(measured: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of ``rules`` in the order of the cascade, for rows like those of ``measured``.

    Next comes the rule that rejects most per second of the rows that all rules before it let pass.
    """
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(F.expr(rule), F.lit(False)), name) for name, rule in rules.items()]))
    # A row per set of rules that are broken together.
    sets = [(set(names), n) for names, n in measured.groupBy(broken.alias("names")).count().collect()]
    overhead = _seconds(measured.filter("text IS NOT NULL"))
    cost = {name: max(1e-3, _seconds(measured.filter(rule)) - overhead) for name, rule in rules.items()}
    order: list[str] = []
    while len(order) < len(rules):
        left = [(names, n) for names, n in sets if not names & set(order)]
        gain = {name: sum(n for names, n in left if name in names) / cost[name] for name in rules if name not in order}
        order.append(max(gain, key=gain.get))
    return order


def judge_quality(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict per row of ``docs``: see ``with_measures``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves.
    ``kept`` is true if that is false and every rule holds. NULL and empty texts
    have no words and fail. Rows that repeat are judged alike; other columns are
    ignored.
    """
    rows = docs.count()
    sample = docs.select("doc_id", "text").sample(min(1.0, sample_rows / max(1, rows)), seed=7)
    # Only rows that pass the base rules reach the cascade.
    order = rule_order(stored(with_measures(sample).filter(~base_failure()), "quality-sample"), rules)
    kept = F.when(F.col("base_failed"), False)
    for name in order:
        kept = kept.when(~F.coalesce(F.expr(rules[name]), F.lit(False)), False)
    return with_measures(docs).withColumn("base_failed", base_failure()).withColumn("kept", kept.otherwise(True))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures and verdict of every document of ``documents``."""
    return judge_quality(corpus_table(spark, location, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
