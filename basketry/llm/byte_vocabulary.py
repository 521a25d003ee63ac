"""Byte-level BPE vocabularies, from a file of ranks or from a tokenizer's JSON file."""

from __future__ import annotations

import base64
import json

#: How the vocabularies' authors split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """JSON files write visible Latin-1 characters as they are, and the n-th other byte as character 256 + n."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


def _json_ranks(path: str) -> dict[bytes, int]:
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    vocabulary, merges = found["model"]["vocab"], found["model"]["merges"]
    joined = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in merges]
    if found["normalizer"] or found["pre_tokenizer"]["type"] != "ByteLevel" or [vocabulary[m] for m in joined] != list(range(256, 256 + len(merges))):
        raise ValueError(f"{path} is no byte-level vocabulary whose ids follow its merges")
    chars, special = _byte_of_char(), {t["content"] for t in found["added_tokens"]}
    return {bytes(map(chars.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}


def byte_encoding(path: str):
    """The encoding of the file at ``path``; strings of special tokens are ordinary text to it."""
    import tiktoken

    if path.endswith(".json"):
        ranks = _json_ranks(path)
    else:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
