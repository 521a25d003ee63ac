"""The best items of each user, against all scores.  The factors are made up."""

import numpy as np

from basketry.operators import scoring


def test_best_items_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(scoring, "USERS_PER_BLOCK", 300)
    monkeypatch.setattr(scoring, "ITEMS_PER_BLOCK", 400)
    rng = np.random.default_rng(3)
    # Small whole numbers: scores are exact and often equal.
    users, items = rng.integers(-3, 4, (700, 4)), rng.integers(-3, 4, (900, 4))
    held = [sorted(rng.choice(900, rng.integers(1, 30), replace=False).tolist()) for _ in users]
    held[5] = list(range(897))
    left = spark.createDataFrame([(u, x.tolist(), h) for u, (x, h) in enumerate(zip(users.astype(float), held))], "user_code int, features array<float>, held array<int>")
    right = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(items.astype(float))], "item_code int, features array<float>")
    found = {(r.user_code, r.rank): (r.item_code, r.score) for r in scoring.best_items(left, right, 7).collect()}
    expected = {}
    for u, scores in enumerate(users @ items.T):
        free = sorted(set(range(900)) - set(held[u]), key=lambda i: (-scores[i], i))
        expected |= {(u, k): (i, scores[i]) for k, i in enumerate(free[:7], 1)}
    assert found == expected
