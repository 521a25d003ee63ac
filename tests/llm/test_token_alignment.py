"""Token alignment against a plain alignment of whole texts."""

import hashlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from basketry.llm import token_alignment
from basketry.llm.piece_encoding import model_path

LIBRARY = Tokenizer.from_file(token_alignment.byte_vocabulary_path())
LIBRARY.encode_special_tokens = True

TEXTS = [
    "", None, " ", "a ", "a  ", "\n\n a  b", "a\n  b", "aaaa aaa aa aaa", "<|endoftext|> it's 'll <s>", "日本語 \U0001f600é", "x　y z\x1c a\x85 b",
    "a mark ▁ that can't come back", "unbelievably long-winded words, 12345 of them", "unbelievably long-winded words, 12345 of them",
    "ab" * 3000, " " * 40 + "tabs\tand\r\nlines ",
]


def _ends(parts):
    at, found = 0, []
    for part in parts:
        found.append((at, at + len(part)))
        at += len(part)
    return found


def _aligned(text, aligner):
    """Links and written groups of one text, encoded as a whole."""
    a = LIBRARY.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    parts = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if not text or not all(b"".join(p) == (" " + text).encode() for p in parts):
        return [0] * 4, [], ""
    spans_a, spans_b = map(_ends, parts)
    links, first = [], 0
    for i, (start, end) in zip(a, spans_a, strict=True):
        while spans_b[first][1] <= start:
            first += 1
        for k in range(first, len(b)):
            if spans_b[k][0] >= end:
                break
            links.append((i, b[k]))
    groups, x, y = [], 0, 0
    for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
        i, j = (next(k for k, s in enumerate(spans) if s[1] == end) + 1 for spans in (spans_a, spans_b))
        groups.append(f"{','.join(map(str, a[x:i]))}|{','.join(map(str, b[y:j]))}")
        x, y = i, j
    return [len(a), len(b), len(groups), len(links)], links, ";".join(groups)


@pytest.mark.parametrize("most", [500_000, 5])
def test_alignment_matches_whole_texts(spark, monkeypatch, most):
    monkeypatch.setattr(token_alignment, "MAX_FREQUENT", most)  # few pairs are frequent, or all
    paths = token_alignment.byte_vocabulary_path(), model_path()
    aligner = token_alignment.TokenAligner(*paths)
    want = [_aligned(t or "", aligner) for t in TEXTS]
    counts = Counter(pair for _, links, _ in want for pair in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' AS pairs", "0 AS `n.a`")
    found = {r.doc_id: r for r in token_alignment.align_texts(docs, *paths).collect()}
    for i, (sizes, links, groups) in enumerate(want):
        row = found[i]
        assert [row.n_a, row.n_b, row.n_groups, row.n_links] == sizes, TEXTS[i]
        assert (row.n_best, row.count_sum) == (sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    written = {r.doc_id: r.groups for r in token_alignment.token_groups(docs, *paths).collect()}
    assert written == {i: w[2] for i, w in enumerate(want)}


def test_units_are_forgotten_without_changing_results(monkeypatch):
    monkeypatch.setattr(token_alignment.TokenAligner, "REMEMBERED", 3)
    aligner = token_alignment.TokenAligner(token_alignment.byte_vocabulary_path(), model_path())
    first, _, again = (aligner.align(["some words here", "more words"]) for _ in range(3))
    assert first.written == again.written and (first.totals == again.totals).all()


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_texts(docs, token_alignment.byte_vocabulary_path(), model_path()).count() == 0
