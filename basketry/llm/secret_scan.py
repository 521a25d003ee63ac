"""Secrets in texts: assigned values, cloud access keys, long hexadecimal strings and random strings.

Random strings are found by how badly a tokenizer compresses them.  A byte-pair vocabulary learned
from ordinary text needs few tokens for words, names and paths, but about one token for every one or
two characters of a generated key.

========  ==========================================================================
assign    a password, secret, token or API key with its name in front
access    a cloud access key
hex       32 or more lower-case hexadecimal digits
random    20 or more characters of a key's alphabet, at most two for each token
========  ==========================================================================

Digests (hexadecimal strings as long as a common hash function's result), UUIDs and plain numbers are
random too, but known for what they are.  They count as random only as the value of an assigned secret.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.byte_vocabulary import byte_encoding
from basketry.session import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
CHARS_PER_TOKEN = 2.0

# Each pattern and the shortest text that its last group may have.
_PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]+)"), 32),
}
_VALUE = re.compile(r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""")
_KEY = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)  # MD5, SHA-1 and the SHA-2 family
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
_NUMBER = re.compile(r"[0-9+/_-]+")
_PIECE = 512

Span = tuple[str, int, int]


def ranks_path() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=1)
def _encoding(path: str):
    return byte_encoding(path)


def chars_per_token(text: str, path: str) -> float:
    """Characters for each token; very long strings are measured in pieces, so the time stays linear."""
    encode = _encoding(path).encode_ordinary
    return len(text) / sum(len(encode(text[i : i + _PIECE])) for i in range(0, len(text), _PIECE))


def is_known_identifier(text: str) -> bool:
    """Whether ``text`` looks like a digest, a UUID or a plain number."""
    return bool((len(text) in _DIGEST_LENGTHS and _HEX.fullmatch(text)) or _UUID.fullmatch(text) or _NUMBER.fullmatch(text))


def find_secrets(text: str | None, path: str) -> list[Span]:
    """All (kind, start, end) of a text, by start and then by kind as in KINDS; ends are exclusive.

    Spans of one kind never overlap: the leftmost wins, and its text is not searched again, valid or not.
    Spans of different kinds may: an assigned value can be a random string as well.
    """
    if not text:
        return []
    keys = list(_KEY.finditer(text))
    # Most texts hold neither an assigned value nor a long run of a key's characters.
    possible = {"assign": _VALUE.search(text), "access": "AKIA" in text, "hex": any(len(m[0]) >= 32 for m in keys)}
    spans = [
        (kind, *m.span())
        for kind, (pattern, shortest) in _PATTERNS.items()
        if possible[kind]
        for m in pattern.finditer(text)
        if len(m[1]) >= shortest
    ]
    assigned = [end for kind, _, end in spans if kind == "assign"]
    for m in keys:
        # Words, even long ones, hold neither digits nor capitals after small letters.
        found = m[0]
        if found.isalpha() and (found[1:].islower() or found.isupper()):
            continue
        if (m.end() in assigned or not is_known_identifier(found)) and chars_per_token(found, path) <= CHARS_PER_TOKEN:
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id column and ``spans``, an array of (kind, start, end) in code points.

    Null and empty texts have none.  Repeated rows give repeated results; other columns are not read.
    """
    fields = "array<struct<kind:string,start:int,`end`:int>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(text.as_py(), path)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "spans"])

    id_kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(find, f"id {id_kind}, spans {fields}").withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Secrets of all documents.

    Columns: doc_id; n_assign, n_access, n_hex; base_sha256, the digest of these three kinds' spans
    written as kind:start:end and joined by commas; spans, all kinds written likewise.
    """
    found = secret_spans(read_table(spark, sf_dir, "documents"), path or ranks_path())
    written = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.`end`)))"
    base = f"filter(spans, s -> s.kind IN {BASE_KINDS})"
    return found.select(
        "doc_id",
        *[F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.expr(written.format(base)), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"),
    )
