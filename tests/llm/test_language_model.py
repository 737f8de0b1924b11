"""The attention model's slopes and probabilities, word frequencies by plain counting, and scores on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from voltide.llm import attention, language_model
from voltide.llm.corpus import documents
from voltide.llm.language_model import score_texts
from voltide.llm.tokens import tokenizer_file


def model(n: int = 12):
    weights = attention.new_weights(np.arange(n, 0, -1.0), seed=3)
    rng = np.random.default_rng(4)
    return {k: v.astype(np.float64) + rng.normal(0, 0.2, v.shape) for k, v in weights.items()}


def test_probabilities_sum_to_one():
    weights, text = model(), np.array([3, 1, 4, 1, 5, 9, 2, 6] * 5)
    context, targets = attention.windows(text, 12)
    likelihood = sum(np.exp(attention.log_likelihood(weights, context, np.where(targets >= 0, t, -1))) for t in range(12))
    assert likelihood[targets >= 0] == pytest.approx(1) and (likelihood[targets < 0] == 12).all()


def test_tokens_depend_on_earlier_ones_only():
    weights, text = model(), np.array([3, 1, 4, 1, 5, 9, 2, 6] * 5)
    before = attention.log_likelihood(weights, *attention.windows(text, 12)).ravel()
    text[21] = 8
    after = attention.log_likelihood(weights, *attention.windows(text, 12)).ravel()
    assert (before[:21] == after[:21]).all() and (before[21:24] != after[21:24]).all()


def test_slopes_equal_small_differences():
    weights, text = model(), np.array([3, 1, 4, 1, 5, 9, 2, 6, 11] * 4)
    windows = attention.windows(text, 12)
    for name, (rows, slope) in attention.gradients(weights, *windows).items():
        whole = np.zeros_like(weights[name])
        whole[rows] = slope
        for place in list(np.ndindex(whole.shape))[:: max(1, whole.size // 9)]:
            losses = []
            for step in (1e-5, -1e-5):
                weights[name][place] += step
                losses.append(-attention.log_likelihood(weights, *windows).sum())
                weights[name][place] -= step
            assert whole[place] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3, abs=1e-6), name


def plain(docs: dict) -> dict:
    words = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in docs.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 if i is not None else False for i in docs}
    counts = Counter(w for i, text in words.items() if not held[i] for w in text)
    n, v = sum(counts.values()), len(counts)
    return {i: (held[i], len(text), sum(w in counts for w in text), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in text)) for i, text in words.items()}


def test_scores_of_all_documents(spark, sf_dir):
    docs = documents(spark, sf_dir)
    rows = score_texts(docs, tokenizer_file()).collect()
    want = plain({r.doc_id: r.text for r in docs.collect()})
    assert len(rows) == len(want)
    for r in rows:
        held, tokens, known, n, base = want[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, tokens, known, n) and r.base_score == pytest.approx(base, rel=1e-9)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "One two ONE two É é", "<|endoftext|> \U0001f600", "word " * 30_000, "x" * 50_000]
    rows = [(i if i else None, t, "taken") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows * 2, "doc_id long, text string, words string")
    want = plain({i: t for i, t, _ in rows})
    found = score_texts(table, tokenizer_file()).collect()
    assert len(found) == 2 * len(rows)
    for r in found:
        assert (r.held_out, r.n_tokens) == want[r.doc_id][:2] and math.isfinite(r.score) and r.score < 0
    assert score_texts(table.limit(0), tokenizer_file()).count() == 0
    only_held_out = spark.createDataFrame([(i, "a b", "") for i in range(30) if zlib.crc32(str(i).encode()) % 7 == 2], table.schema)
    assert {(r.n_known, r.train_tokens, r.base_score) for r in score_texts(only_held_out, tokenizer_file()).collect()} == {(0, 0, 0.0)}


def test_large_corpora_are_trained_on_whole(monkeypatch):
    shares = []
    monkeypatch.setattr(language_model, "_trained", lambda rows, kind, number, state, nth, share: shares.append(share) or state)
    language_model.trained(None, "<u2", 4, {1: 50_000_000, 2: 3})
    assert sum(shares) == pytest.approx(1)
