"""Purchase sequences and the recommendation backtest against brute force on small made-up tables."""

import math
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.plans import backtest, sequences

HISTORIES = st.lists(st.lists(st.sets(st.sampled_from("abc"), min_size=1), min_size=1, max_size=3), min_size=1, max_size=8)


def _subsequences(history):
    """All sequences of item sets that one history holds."""
    found = {()}
    for day in history:
        sets = [tuple(sorted(c)) for n in range(1, len(day) + 1) for c in combinations(sorted(day), n)]
        found |= {(*s, chosen) for s in found for chosen in sets}
    return found - {()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(HISTORIES, st.sampled_from([0.2, 0.5, 1]))
def test_sequences_match_brute_force(spark, histories, share):
    counts = {}
    for history in histories:
        for s in _subsequences(history):
            counts[s] = counts.get(s, 0) + 1
    rows = [(i, [sorted(day) for day in h]) for i, h in enumerate(histories)]
    found = sequences.frequent_sequences(spark.createDataFrame(rows, "customer_id long, sequence array<array<string>>"), share)
    need = math.ceil(round(share * len(histories), 9))
    assert {tuple(map(tuple, r.sequence)): r.support for r in found.collect()} == {s: n for s, n in counts.items() if n >= need}


def test_histories_join_repeats_and_order_days(spark):
    pairs = spark.sql("""SELECT customer_id, to_date(day) AS txn_day, item FROM VALUES
        ('', '2026-07-12', 'x'), ('', '2026-07-02', 'y'), ('', '2026-07-12', 'x'), ('', '2026-07-12', ''), ('7', '2026-07-01', 'x')
        AS t(customer_id, day, item)""")
    found = {r.customer_id: [sorted(d) for d in r.sequence] for r in sequences.purchase_histories(pairs).collect()}
    assert found == {"": [["y"], ["", "x"]], "7": [["x"]]}
    assert sequences.frequent_sequences(sequences.purchase_histories(pairs.limit(0)), 0.2).count() == 0


def test_backtest_matches_brute_force(spark):
    baskets = {f"u{i}": {f"b{(i * k) % 11}" for k in range(1, 2 + i % 6)} | {"b0"} for i in range(40)}
    later = {(u, f"b{(int(u[1:]) * 3 + k) % 12}") for u in baskets for k in range(2) if int(u[1:]) % 3} | {("new", "b1")}
    support, confidence = 5, 0.3
    sets = {}
    for basket in baskets.values():
        for n in range(1, len(basket) + 1):
            for s in combinations(sorted(basket), n):
                sets[s] = sets.get(s, 0) + 1
    sets = {s: n for s, n in sets.items() if n >= support}
    rules = [(set(z) - {y}, y, n / sets[tuple(sorted(set(z) - {y}))]) for z, n in sets.items() if len(z) > 1 for y in z]
    holders = {b: sum(b in x for x in baskets.values()) for x in baskets.values() for b in x}
    want = {(m, r): [0, 0] for m in ("rules", "popular") for r in range(1, 6)}
    for user, basket in baskets.items():
        new = {b for u, b in later if u == user} - basket
        best = {}
        for x, y, c in rules:
            if x <= basket and y not in basket and c >= confidence:
                best[y] = max(best.get(y, 0), c)
        chosen = {"rules": sorted(best, key=lambda y: (-best[y], y)), "popular": sorted(set(holders) - basket, key=lambda b: (-holders[b], b))}
        for method, businesses in chosen.items():
            for rank, business in enumerate(businesses[:5], 1):
                if new:
                    want[method, rank][0] += 1
                    want[method, rank][1] += business in new
    pairs = [(u, b) for u, basket in baskets.items() for b in basket]
    frames = [spark.createDataFrame(rows, "user_id string, business_id string") for rows in (pairs + pairs[:9], [*later, *later])]
    found = backtest.backtest(*frames, support, confidence, 5).collect()
    assert {(r.method, r.rank): [r.n_users, r.n_hits] for r in found} == want and len(found) == 10
    assert all(r.precision == (r.n_hits / r.n_users if r.n_users else None) for r in found)
