"""Token totals against encoding every text whole."""

from __future__ import annotations

import os

from tirelire.llm import tokens


def test_totals_at_every_context_length(docs, no_docs, rows, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), "rb") as file:
        ranks = file.read()
    encoding = tokens.load_encoding(ranks)
    real = {i: len(encoding.encode_ordinary(t or "")) for i, t, _ in rows}
    counts = tokens.token_counts(docs, ranks)
    assert {r["doc_id"]: r["tokens"] for r in counts.collect()} == real
    histogram = tokens.length_histogram(counts)
    for context in (0, 1, 2, 50, 777, 10**6):
        assert tokens.tokens_at(histogram, context) == sum(min(context, n) for n in real.values())
    last = histogram.orderBy("context").collect()[-1]
    assert (last["quantile"], last["longer"], last["context"]) == (1.0, 0, max(real.values()))
    assert tokens.length_histogram(tokens.token_counts(no_docs, ranks)).count() == 0
    pieces = tokens.pieces
    monkeypatch.setattr(tokens, "pieces", lambda text: pieces(text, 30))
    assert [tokens.encoded_length(encoding, (t or "").encode()) for _, t, _ in rows] == [real[i] for i, _, _ in rows]
