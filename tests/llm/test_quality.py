"""Quality measures against plain counting, and the cascade against all rules at once."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tirelire.llm import quality


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    counts: dict = {}
    for run in runs:
        counts[run] = counts.get(run, 0) + 1
    covered = {k for i, run in enumerate(runs) if counts[run] > 1 for k in range(i, i + 8)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_and_verdicts(docs, rows):
    texts = {i: t for i, t, _ in rows}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge_quality(docs)
    every_rule = F.lit(True)
    for rule in quality.RULES.values():
        every_rule = every_rule & F.expr(rule)
    for r in judged.withColumn("all_rules", every_rule).collect():
        measures = plain_measures(texts[r["doc_id"]])
        assert tuple(r[n] for n in names) == measures
        failed = measures[0] < 20 or 100 * measures[4] > 30 * measures[0]
        assert r["base_failed"] == failed
        assert r["kept"] == (not failed and r["all_rules"])


def test_rules_that_reject_more_per_second_come_first(docs):
    measured = quality.with_measures(docs).cache()
    rules = {"nothing": "n_words >= 0", "everything": "n_words < 0"}
    assert quality.rule_order(measured, rules) == ["everything", "nothing"]


def test_a_rule_counts_by_what_earlier_ones_let_pass(spark, monkeypatch):
    monkeypatch.setattr(quality, "_seconds", lambda measured: 0.0)  # all rules cost the same
    measured = spark.range(100).selectExpr("id AS n_words", "'text' AS text")
    rules = {"third": "n_words > 40", "first": "n_words > 50", "second": "n_words < 90", "never": "n_words >= 0"}
    assert quality.rule_order(measured, rules)[:2] == ["first", "second"]


def test_empty_table(no_docs):
    assert quality.judge_quality(no_docs).count() == 0
