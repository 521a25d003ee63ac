"""Token counts of whole texts by a finite-state transducer compiled from a SentencePiece BPE model.

Reading a character can change how the characters just before it are cut into tokens, but
only as far back as some piece could still be growing.  A state therefore holds that growing
suffix and, for each place in it, the last token of the encoding up to there with its token
count.  A transition carries the number of tokens that its character adds (less than zero when
a longer piece swallows earlier ones), so the sum over a text is its token count.  States and
transitions are compiled when a text first needs them.

At a chunk boundary (see ``piece_vocabulary``) every state returns to the start.  The state map
of a chunk is therefore the same for all entry states: go to the start and add the chunk's
count.  Such maps compose by addition, and one prefix scan over all chunks of a batch gives the
counts of all its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.piece_encoding import model_path
from basketry.llm.piece_vocabulary import load_vocabulary
from basketry.session import read_table

TOKEN_LIMIT = 4096


class CountingTransducer(dict):
    """Maps a chunk to its token count; remembers chunks of ordinary length."""

    REMEMBERED = 500_000
    MAX_TRANSITIONS = 1_000_000

    def __init__(self, path: str):
        super().__init__()
        self.vocabulary = load_vocabulary(path)
        pieces = self.vocabulary.ids
        self.growing = {p[:n] for p in pieces for n in range(1, len(p))}
        self._restart()

    def _restart(self) -> None:
        start = ("", (("", 0),))
        self.states = [start]  # of each state: the growing suffix; last token and relative count at each place from its end
        self.numbers = {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.size = 0

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """Add the transition from ``state`` over ``char``: the next state and the tokens it adds."""
        suffix, places = self.states[state]
        suffix += char
        vocabulary = self.vocabulary
        for n in range(len(suffix), 0, -1):
            token, (before, count) = suffix[-n:], places[n - 1]
            if (n == 1 or token in vocabulary.ids) and vocabulary.compatible(before, token):
                break
        added = count + len(vocabulary.token_ids(token))
        while suffix and suffix not in self.growing:
            suffix = suffix[1:]
        kept = ((token, 0), *((t, c - added) for t, c in places[: len(suffix)]))
        target = (suffix, kept)
        number = self.numbers.get(target)
        if number is None:
            number = self.numbers[target] = len(self.states)
            self.states.append(target)
            self.moves.append({})
        self.moves[state][char] = number, added
        self.size += 1
        return number, added

    def __missing__(self, chunk: str) -> int:
        if self.size > self.MAX_TRANSITIONS:  # forgets, to bound memory
            self._restart()
        state = total = 0
        moves = self.moves
        for char in chunk:
            state, added = moves[state].get(char) or self._compile(state, char)
            total += added
        if len(chunk) <= 48:
            if len(self) >= self.REMEMBERED:
                self.clear()
            self[chunk] = total
        return total

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Token counts of whole texts; null counts as empty."""
        chunks = [self.vocabulary.chunks(t) if t else () for t in texts]
        ends = np.cumsum([len(c) for c in chunks], dtype=np.int64)
        scanned = np.concatenate(([0], np.cumsum(np.fromiter(map(self.__getitem__, chain.from_iterable(chunks)), np.int64))))
        return np.diff(scanned[ends], prepend=0)


@lru_cache(maxsize=1)
def _transducer(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every whole text, without begin or end tokens.

    Returns one row per input row: the id column, ``n_bytes`` (UTF-8) and ``n_tokens``.
    A null text counts as empty (0 and 0); other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(path)
        for batch in batches:
            counts = [transducer.count(batch.column(2).slice(i, 500).to_pylist()) for i in range(0, batch.num_rows, 500)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]), pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    rows = docs.select(docs[id_column].alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_column)


def count_document_tokens(spark: SparkSession, sf_dir: str, path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of all documents, and which of them exceed ``limit`` tokens.

    Columns: doc_id, n_bytes, n_tokens, over_limit.
    """
    counted = count_tokens(read_table(spark, sf_dir, "documents"), path or model_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
