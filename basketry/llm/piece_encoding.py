"""Exact SentencePiece BPE encoding by backtracking, and decoding.

Instead of merging a text step by step, the encoder takes at each position the longest
piece that an Aho-Corasick automaton finds there, and keeps it if it is compatible with the
token before it.  If not, it tries the piece's next shorter prefix; when none is left, it
marks the position as failed and takes the last token back.  Failed positions are never
tried again, so the time is linear in the text.  The result is the encoding that the merge
rule itself gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.piece_vocabulary import SPACE, load_vocabulary
from basketry.session import read_table

MODEL_FILE = "piece_bpe_32k.model"


def model_path() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceEncoder(dict):
    """Maps a chunk of text to the bytes of its int32 token ids; remembers chunks of ordinary length."""

    REMEMBERED = 400_000

    def __init__(self, path: str):
        import ahocorasick

        super().__init__()
        self.vocabulary = load_vocabulary(path)
        self.automaton = ahocorasick.Automaton()
        for piece in self.vocabulary.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter: dict[str, str] = {}
        spelled = [bytes([int(p[3:5], 16)]) if self.vocabulary.processor.is_byte(i) else b"" if self.vocabulary.processor.is_control(i)
                   else p.replace(SPACE, " ").encode() for i, p in enumerate(self.vocabulary.names)]
        spelled[self.vocabulary.unknown] = " ⁇ ".encode()
        self.spelled = pa.array(spelled, pa.large_binary())

    def __missing__(self, chunk: str) -> bytes:
        ids = [i for token in self.tokens(chunk) for i in self.vocabulary.token_ids(token)]
        found = np.array(ids, np.int32).tobytes()
        if len(chunk) <= 48:
            if len(self) >= self.REMEMBERED:  # forgets, to bound memory
                self.clear()
            self[chunk] = found
        return found

    def _shorten(self, token: str) -> str:
        """The longest piece that is a proper prefix of ``token``, else its first character; empty if there is none."""
        found = self.shorter.get(token)
        if found is None:
            found = next((token[:n] for n in range(len(token) - 1, 0, -1) if n == 1 or token[:n] in self.vocabulary.ids), "")
            self.shorter[token] = found
        return found

    def tokens(self, chunk: str) -> list[str]:
        """The tokens of one chunk."""
        longest = list(chunk)
        for end, piece in self.automaton.iter(chunk):  # ends rise, so the longest piece of a start comes last
            longest[end - len(piece) + 1] = piece
        compatible, n = self.vocabulary.compatible, len(chunk)
        failed, tokens, at, last, token = bytearray(n + 1), [], 0, "", longest[0]
        while at < n:
            end = at + len(token)
            if not failed[end] and compatible(last, token):
                tokens.append(token)
                at, last = end, token
                if end < n:
                    token = longest[end]
            elif shorter := self._shorten(token):
                token = shorter
            else:
                failed[at] = 1
                token = tokens.pop()
                at -= len(token)
                last = tokens[-1] if tokens else ""
        return tokens

    def encode(self, text: str) -> bytes:
        """The int32 ids of a whole text, as bytes."""
        return b"".join(map(self.__getitem__, self.vocabulary.chunks(text)))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """UTF-8 texts of the id runs between ``offsets``, without the space mark that encoding puts first."""
        pieces = self.spelled.take(pa.array(ids))
        _, at, data = pieces.buffers()
        cuts = np.frombuffer(at, np.int64)[pieces.offset :][offsets] if len(ids) else np.zeros(len(offsets), np.int64)
        whole = memoryview(data) if data else memoryview(b"")
        texts = (bytes(whole[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        return [t[1:] if t[:1] == b" " else t for t in texts]


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: the id column, ``piece_ids`` (array<int>) and
    ``decoded`` (string).  A null text counts as empty and gives no ids and an empty text.
    Repeated rows give repeated results; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            # Some hundred texts at a time, since their ids take about twice their bytes.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                encoded = [encoder.encode(t) if t else b"" for t in part.column(1).to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(e) // 4 for e in encoded], dtype=np.int64)))
                ids = np.frombuffer(b"".join(encoded), np.int32)
                decoded = pa.array([t.decode("utf-8", "replace") for t in encoder.decode(ids, offsets)], pa.string())
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded], ["id", "piece_ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, piece_ids array<int>, decoded string").withColumnRenamed("id", id_column)


def encode_documents(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Token ids of all documents as digests, with the digest of what they decode to.

    Columns: doc_id, n_tokens, ids_sha256 (decimal ids joined by commas), decoded_sha256.
    """
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), path or model_path())
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
