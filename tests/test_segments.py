"""Customer segments: centres, distances and odd profiles.  The customers are made up."""

import math
import random
from collections import defaultdict

import pytest

from basketry.plans import segments
from basketry.plans.segments import customer_profiles, segment_customers


def _profiles(spark, held):
    rows = [(c, f"{s}{i}", s) for c, n in held.items() for s, k in n.items() for i in range(k)]
    return customer_profiles(spark.createDataFrame([*rows, *rows[:5]], "customer_id string, product_id string, subclass string"))


def test_customers_are_with_their_kind(spark):
    rng = random.Random(4)
    held = {f"c{i}": {f"s{i % 4}": rng.randint(5, 9), f"s{rng.randint(0, 9)}x": 1} for i in range(200)}
    found = {r.customer_id: r for r in segment_customers(_profiles(spark, held), 4).collect()}
    assert len(found) == 200
    members, shares = defaultdict(list), {c: {s: n / sum(p.values()) for s, n in p.items()} for c, p in held.items()}
    for c, r in found.items():
        members[r.segment].append(c)
    assert sorted(members) == [0, 1, 2, 3]
    names = {s for p in held.values() for s in p}
    centres = {g: {s: sum(shares[c].get(s, 0) for c in cs) / len(cs) for s in names} for g, cs in members.items()}
    misplaced = 0
    for c, r in found.items():
        far = {g: math.dist([shares[c].get(s, 0) for s in names], [centre[s] for s in names]) for g, centre in centres.items()}
        assert r.distance == pytest.approx(far[r.segment], abs=1e-6)
        misplaced += min(far.values()) < far[r.segment] - 1e-9
    assert misplaced <= 2


def test_few_profiles(spark):
    rows = segment_customers(_profiles(spark, {"1": {"a": 1}, "": {"a": 4}, "3": {"a": 1, "b": 1}, "4": {"a": 2, "b": 2}}), 8).collect()
    assert {frozenset(r.customer_id for r in rows if r.segment == g) for g in {r.segment for r in rows}} == {
        frozenset({"1", ""}), frozenset({"3", "4"})}
    assert segment_customers(_profiles(spark, {"1": {"a": 1}}).limit(0), 8).count() == 0


def test_every_segment_has_customers(spark):
    held = {f"c{i}": {"a": 1} for i in range(50)} | {"x": {"b": 1}, "y": {"a": 1, "b": 1}, "z": {"a": 2, "b": 1}}
    assert len({r.segment for r in segment_customers(_profiles(spark, held), 3).collect()}) == 3


def test_search_does_not_grow_with_subclasses(spark, monkeypatch):
    """Many subclasses are told apart from the start, so few passes over the customers are left."""
    rng = random.Random(8)
    held = {f"c{i}": {f"s{i % 4}-{rng.randint(0, 199)}": 1 for _ in range(6)} | {f"s{i % 4}": 12} for i in range(400)}
    passes, totals = [], segments._totals
    monkeypatch.setattr(segments, "_totals", lambda *a: passes.append(1) or totals(*a))
    found = segment_customers(_profiles(spark, held), 4).collect()
    assert len({(r.segment, int(r.customer_id[1:]) % 4) for r in found}) == 4
    assert len(passes) <= 4
