"""The language model against plain counts, and on held-out texts.  All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from basketry.llm import language_model


def _stories(n, seed):
    """Texts whose words mostly follow one another in a fixed order, some with a rare word."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        at, words = rng.randrange(60), []
        for _ in range(rng.randint(5, 60)):
            at = (at + 1) % 60 if rng.random() < 0.8 else rng.randrange(60)
            words.append(f"Rare{rng.randrange(10**6)}" if rng.random() < 0.02 else f"w{at}")
        texts.append(" ".join(words))
    return texts


def test_model_beats_word_shares_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MIN_EXAMPLES", 1 << 21)
    known, new = _stories(600, 1), [*_stories(100, 2), "", None, "never seen"]
    training = spark.createDataFrame([(t,) for t in known], "text string")
    docs = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    rows = language_model.score_texts(docs, training).collect()

    counts = Counter(w for t in known for w in [*t.lower().split(), "</s>"])
    total = sum(counts.values())
    assert len(rows) == len(new)
    for r in rows:
        tokens = [*(new[r.doc_id] or "").lower().split(), "</s>"]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert r.base_score == pytest.approx(expected)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
    assert sum(r.score for r in rows) > 0.8 * sum(r.base_score for r in rows)


def test_model_grows_with_the_corpus():
    sizes = [language_model.vocabulary_size(16**k) for k in range(2, 10)]
    steps = [b - a for a, b in zip(sizes[:-1], sizes[1:], strict=True)]
    assert all(b == pytest.approx(2 * a, abs=1) for a, b in zip(steps[:-1], steps[1:], strict=True))
    assert language_model.training_tasks(10**12) > 50 * language_model.training_tasks(10**6)


@pytest.mark.parametrize("least", [0, 10**6])
def test_training_uses_every_triple_by_its_count(least):
    counts = np.random.default_rng(1).zipf(1.5, 20_000).clip(max=10**5)
    used = np.zeros(len(counts))
    for turn in range(language_model.ROUNDS):
        for places, weights in language_model.examples(counts, turn, least):
            np.add.at(used, places, weights)
    assert used / used.sum() == pytest.approx(counts / counts.sum()) and used.sum() >= least
