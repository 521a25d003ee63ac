"""Personal data in texts, by anchor expansion.

One Aho-Corasick pass over a text finds short anchors: at-signs, digits and plus signs, URL schemes
and identifier cues such as ``password=`` or ``IBAN``.  A small parser for each kind expands an
anchor to the left and right and validates what it has found.  Text without anchors costs no more
than the pass.

========  ==========================================================================
email     local part, ``@``, host labels with at least one dot
ip        four dotted numbers up to 255
card      13 to 19 digits, single spaces or hyphens between, valid by Luhn's checksum
phone     ``+`` and 9 to 15 digits with spaces, dots, hyphens and brackets
url       a scheme and a host with a user name or password in front of an at-sign
account   an IBAN after its cue, valid by its checksum
secret    a password, key or token after its cue, or a cloud access key
========  ==========================================================================

Spans of one kind never overlap: the leftmost wins, and its text is not searched again, valid or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.text_blocks import map_rows
from basketry.session import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "secret")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[^\s/]+")
_IBAN = re.compile(r"[\s:=#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_SECRET = re.compile(r"""["']?\s*[:=]\s*["']?([^\s"']{8,})""")
_ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Z0-9])")

_SCHEMES = ("http://", "https://", "ftp://")
_ACCOUNTS = ("IBAN", "iban", "Iban")
_SECRETS = ("password", "Password", "PASSWORD", "passwd", "api_key", "API_KEY", "apikey", "secret", "SECRET", "token", "TOKEN")
_ACCESS_KEYS = ("AKIA", "ASIA")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Luhn's checksum: every second digit from the right counts double, less 9 if over 9."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def _valid_iban(code: str) -> bool:
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("url", _SCHEMES), ("account", _ACCOUNTS), ("secret", _SECRETS), ("key", _ACCESS_KEYS)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[Span]:
    """All (kind, start, end) of a text, by kind as in KINDS and then by start; ends are exclusive."""
    if not text:
        return []
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    after = dict.fromkeys(KINDS, 0)  # where the search for a kind goes on
    for last, (anchor, size) in _anchors().iter(text):
        start, end = last + 1 - size, last + 1
        if anchor == "0":
            # A number starts at its first digit; what stands before it was searched already.
            if start >= after["ip"] and (m := _IP.match(text, start)):
                after["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                    spans["ip"].append(m.span())
            elif start >= after["ip"]:
                after["ip"] = _run_end(text, start)
            if start >= after["card"] and (m := _DIGITS.match(text, start)):
                after["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append(m.span())
        elif anchor == "@":
            local = start
            while local > after["email"] and _LOCAL.match(text, local - 1):
                local -= 1
            if local < start and (m := _HOST.match(text, end)):
                spans["email"].append((local, m.end()))
                after["email"] = m.end()
        elif anchor == "+":
            if start >= after["phone"] and (m := _PHONE.match(text, start)):
                after["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans["phone"].append(m.span())
        elif anchor == "url":
            if start >= after["url"] and (m := _LOGIN.match(text, end)):
                spans["url"].append((start, m.end()))
                after["url"] = m.end()
        elif anchor == "account":
            if start >= after["account"] and (m := _IBAN.match(text, end)):
                after["account"] = m.end()
                if code := _iban_in(m[1]):
                    spans["account"].append((m.start(1), m.start(1) + len(code)))
        else:
            m = _ACCESS_KEY.match(text, end) if anchor == "key" else _SECRET.match(text, end)
            at = start if anchor == "key" else m.start(1) if m else 0
            if m and at >= after["secret"]:
                spans["secret"].append((at, m.end()))
                after["secret"] = m.end()
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def _run_end(text: str, at: int) -> int:
    while at < len(text) and "0" <= text[at] <= "9":
        at += 1
    return at


def _iban_in(found: str) -> str:
    """The longest valid account number at the start of ``found``; words may follow it."""
    return next((found[:n] for n in range(len(found), 14, -1) if found[n - 1] != " " and _valid_iban(found[:n])), "")


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one, named for the first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def personal_data_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id column and ``spans``, an array of (kind, start, end) in code points.

    Null and empty texts have none.  Other columns are not read.
    """
    fields = "array<struct<kind:string,start:int,`end`:int>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "spans"])

    id_kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(find, f"id {id_kind}, spans {fields}").withColumnRenamed("id", id_column)


def redact_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with all personal data in the text replaced by its kind; null stays null."""
    at = docs.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(at))
            cleaned = [redact(t, spans) if (spans := find_spans(t)) else t for t in texts]
            yield batch.set_column(at, batch.schema.field(at), pa.array(cleaned, batch.schema.field(at).type))

    return map_rows(docs, clean)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of all documents.

    Columns: doc_id; n_email, n_ip, n_card, n_phone; base_sha256, the digest of these four kinds'
    spans written as kind:start:end and joined by commas; spans, all kinds written likewise.
    """
    found = personal_data_spans(read_table(spark, sf_dir, "documents"))
    written = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.`end`)))"
    base = f"filter(spans, s -> s.kind IN {BASE_KINDS})"
    return found.select(
        "doc_id",
        *[F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.expr(written.format(base)), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"),
    )
