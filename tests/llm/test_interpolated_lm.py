"""Scores of the interpolated model against plain counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.llm import interpolated_lm as lm
from tests.llm.conftest import ODD


def learned_rows():
    return F.col("doc_id") % 7 != 2


def tokens(text):
    return (text or "").lower().encode().split() + [b"\n"]


def chain(seed, count):
    """Texts made up for the test, in which each word mostly determines the next."""
    draw, out = random.Random(seed), []
    for _ in range(count):
        words = [draw.randrange(60)]
        while len(words) < 50:
            words.append((words[-1] * 7 + 3) % 60 if draw.random() < 0.8 else draw.randrange(60))
        out.append(" ".join(f"W{w}" for w in words))
    return out


@pytest.mark.parametrize("section", [12 << 20, 3000])
def test_counts_are_exact_and_context_helps(documents, monkeypatch, section):
    monkeypatch.setattr(lm, "SECTION_BYTES", section)
    rows = list(enumerate(chain(1, 300))) + [(1000 + i, t) for i, t in ODD if i is not None]
    learned = Counter(t for i, text in rows if i % 7 != 2 for t in tokens(text))
    n, v = sum(learned.values()), len(learned)
    found = lm.with_scores(documents(rows).repartition(3), learned_rows()).toPandas().sort_values("doc_id")
    assert found["doc_id"].tolist() == sorted(i for i, _ in rows)
    texts = dict(rows)
    for r in found.itertuples():
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(learned[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((learned[t] + 1) / (n + v + 1)) for t in own))
    unseen = found[(found["doc_id"] < 300) & (found["doc_id"] % 7 == 2)]
    assert unseen["score"].sum() > 0.6 * unseen["base_score"].sum()  # fewer digits for the same words
    assert np.isfinite(found["score"]).all()


def test_the_usual_next_word_is_likeliest(documents):
    """Every word of the vocabulary after the same one, and a word that was never seen."""
    texts = chain(2, 80)
    words = sorted({w for t in texts for w in t.lower().split()})
    rows = [(7 * i, t) for i, t in enumerate(texts)]
    rows += [(7 * i + 2, f"w5 {w}") for i, w in enumerate([*words, "never"])]
    found = {r.doc_id: 10**r.score for r in lm.with_scores(documents(rows), learned_rows()).collect()}
    whole = [found[7 * i + 2] for i in range(len(words) + 1)]
    assert all(p > 0 for p in whole)
    two = {w: p for w, p in zip(words, whole)}
    assert max(two, key=two.get) == "w38"  # 5 * 7 + 3


def test_weights_find_the_better_estimate():
    """Held-back words that the pair predicts well and the word count badly, and the reverse."""
    cell = lambda bucket, single, pair: bucket << 14 | single << 7 | pair
    weights = lm.mixture(np.array([cell(3, 20, 1), cell(9, 4, 60), cell(0, 8, lm.NO_ESTIMATE)]), np.array([10_000, 10_000, 10_000]), 1000)
    assert weights.sum(axis=1) == pytest.approx(np.ones(len(weights)))
    assert weights[3, 2] > 0.9 and weights[9, 1] > 0.9 and weights[0, 2] == 0


def test_no_documents_and_nothing_learned(documents):
    assert lm.with_scores(documents(ODD).where("false"), learned_rows()).count() == 0
    found = lm.with_scores(documents(ODD), F.lit(False)).collect()
    assert len(found) == len(ODD) and all(r.train_tokens == r.n_known == 0 and r.score <= 0 for r in found)
