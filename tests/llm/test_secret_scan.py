"""The secret scan against plain pattern searches, and what counts as random.  All secrets are made up for these tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm import secret_scan

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
PARTS = ["password", "API_KEY", "token", "secret", "tokenſ", " ", "=", ": ", '"', "a1b2c3d4", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef" * 2, "é", "\n", "x"]


def _plain(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_known_formats_match_plain_searches(text):
    spans = secret_scan.find_secrets(text, secret_scan.ranks_path())
    assert [(a, secret_scan.KINDS.index(k), b) for k, a, b in spans if k != "random"] == _plain(text)


def test_only_random_strings_compress_badly():
    random, digest = "q7Zt0Xw9Lk3Vb8Rn5Yc2Hd6", "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"
    words = "https://example.com/documentation/getting-started Donaudampfschifffahrtsgesellschaft 123e4567-e89b-12d3-a456-426614174000 4111111111111111111111"
    text = f"{words} {digest} {random} token={digest}"
    found = [text[a:b] for kind, a, b in secret_scan.find_secrets(text, secret_scan.ranks_path()) if kind == "random"]
    assert found == [random, digest]  # once, as the assigned value


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "password=abcdefgh"), (2, "x" * 1_000_000 + " password=abcdefgh"), (2, "kein Geheimnis")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS spans", "1 AS `a.b`")
    found = secret_scan.secret_spans(docs, secret_scan.ranks_path()).collect()
    assert sorted((r.doc_id or 0, [s.kind for s in r.spans if s.kind != "random"]) for r in found) == [(0, ["assign"]), (1, []), (1, []), (2, []), (2, ["assign"])]
    assert secret_scan.secret_spans(docs.limit(0), secret_scan.ranks_path()).count() == 0
