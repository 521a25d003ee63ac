"""Benchmark items inside texts, against a plain search of every item in every text.  All texts are made up."""

import random
import re

from basketry.llm import contamination


def _shingles(text):
    words = re.sub(r"[^a-z0-9]+", " ", (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_search_equals_plain_containment(spark):
    rng = random.Random(11)

    def text(n):
        return [f"w{rng.randint(1, 400)}" for _ in range(n)]

    items = [text(n) for n in (1, 3, 5, 6, 7, 9, 12, 20, 35, 70, 150, 400) for _ in range(4)]
    items += [items[30], [*items[30], "more"], items[40][:60], ["same"] * 30]
    docs = [[]]
    for item in items:
        docs.append(list(item))
        for changes in (0, 1, 2, 4):
            copy = list(item)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            docs.append(text(rng.randint(0, 900)) + copy + text(rng.randint(0, 900)))
        # The item in two pieces, far apart.
        docs.append(item[: len(item) // 2 + 4] + text(50) + item[len(item) // 2 :])
    rows = [(i, ", ".join(d).upper()) for i, d in enumerate(docs)] + [(None, None), (0, " ".join(items[20]))]
    known = [(i, " ".join(item)) for i, item in enumerate(items)] + [(900, None), (901, " . ")]
    expected = []
    for doc_id, doc in rows:
        held = _shingles(doc)
        for item_id, item in known:
            wanted = _shingles(item)
            if wanted and len(wanted & held) >= 0.8 * len(wanted):
                expected.append((doc_id, item_id, round(len(wanted & held) / len(wanted), 9)))
    found = contamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(known, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, round(r.containment, 9)) for r in found.collect()) == sorted(expected)
    assert len(expected) > 150
