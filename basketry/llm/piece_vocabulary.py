"""The vocabulary of a SentencePiece BPE model and its merge rule.

The merge rule joins, again and again, the neighbouring symbols whose union is the piece
of the highest score, the leftmost first.  Both the encoder and the token counter derive
from it.  A piece never runs over certain places (before a space mark that follows another
character, and around characters that no longer piece contains), so a text falls into short
*chunks* that are encoded independently of each other.
"""

from __future__ import annotations

import re
from functools import lru_cache

SPACE = "▁"


class PieceVocabulary:
    """Pieces, scores and the merge rule of the model file at ``path``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        size = self.processor.get_piece_size()
        special = (self.processor.is_control, self.processor.is_byte, self.processor.is_unknown, self.processor.is_unused)
        self.names = [self.processor.id_to_piece(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.names) if not any(f(i) for f in special)}
        self.scores = {p: self.processor.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.names) if self.processor.is_byte(i)}
        self.unknown = self.processor.unk_id()
        self._compatible: dict[tuple[str, str], bool] = {}
        self._chunks = re.compile(self._pattern())

    def _pattern(self) -> str:
        """A chunk is some space marks and then other characters; a newline stands alone if no piece joins it."""
        longer = [p for p in self.ids if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in longer):
            return r"(?s:.+)"
        if any("\n" in p for p in longer):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"

    def chunks(self, text: str) -> list[str]:
        """The chunks of a whole text, after the model's own normalisation."""
        return self._chunks.findall(self.processor.normalize(text))

    def merge(self, text: str) -> list[str]:
        """Apply the merge rule to a short string."""
        symbols = list(text)
        while len(symbols) > 1:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging both tokens' characters anew gives the same two tokens.

        An empty ``left`` asks whether ``right`` survives at the start of a chunk.  A sequence
        is the model's encoding exactly if all its neighbours are compatible.
        """
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) > 500_000:  # forgets, to bound memory
                self._compatible.clear()
            known = self.merge(left + right) == ([left, right] if left else [right])
            self._compatible[left, right] = known
        return known

    def token_ids(self, token: str) -> list[int]:
        """A token's id; a character outside the vocabulary gives its bytes, or the unknown id."""
        if token in self.ids:
            return [self.ids[token]]
        return [self.bytes[b] for b in token.encode()] if self.bytes else [self.unknown]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of ``path``, loaded once in each Python process."""
    return PieceVocabulary(path)
