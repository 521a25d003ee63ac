"""Which tokens of two tokenizers stand for the same bytes of a text, and how often over a corpus.

Tokenizer A is a byte-level BPE vocabulary, B a SentencePiece BPE model.  Where a token of A and one
of B end at the same byte, the text is cut into *groups*; two tokens are *linked* where their bytes
overlap.

Most groups hold one token of each with the same bytes.  An array gives for each id of A the id of B
with its bytes, so every task counts such links in one vector as long as A's vocabulary and passes on
its entries once.  Only the other, irregular pairs of ids are shuffled as they come.

Neither tokenizer joins a space to what stands before it, so a text falls into *units*: some spaces
and what follows up to the next space.  Each distinct unit is encoded and aligned once by a task and
then remembered; a text is the sum of its units.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.byte_vocabulary import byte_encoding
from basketry.llm.piece_encoding import model_path
from basketry.session import checkpoint, read_table, stored

BYTE_FILE = "byte_bpe_50k.json"
#: Irregular pairs that make up at least one in MAX_FREQUENT of all (pair, text) rows are sent to all tasks.
MAX_FREQUENT = 500_000
_TEXTS = 500
_JOINED = 64
_UNITS = re.compile(r" \S++(?= |\Z)| (?s:.*?)\S(?= )| (?s:.*)")


def byte_vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE)


@dataclass
class AlignedTexts:
    """Token counts of each text, and the pairs of each text with their number of links, by text."""

    totals: np.ndarray  # a row for each text: tokens of A, of B, groups, links
    written: list[str]  # groups by decimal ids
    bounds: np.ndarray  # of each text's pairs
    pairs: np.ndarray  # id of A times B's size, plus id of B
    links: np.ndarray


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[i] to starts[i] + sizes[i] - 1, for all i."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _joined(texts: pa.Array, stops: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], stops)), pa.int32()), texts), separator)


class TokenAligner(dict):
    """Maps a unit to its number; remembers what is known of each unit."""

    REMEMBERED = 400_000
    LONGEST = 64

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.a = byte_encoding(byte_path)
        self.b = SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        probe = "ﬁ  ™ a "
        if self.b.normalize(probe) != "▁" + probe.replace(" ", "▁") or any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the model must leave texts as they are and never join a space to what is before it")
        self.bytes_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        self.size = len(pieces)
        # An ordinary piece takes precedence over the byte with the same value.
        ids = {self.bytes_b[i]: i for i in sorted(range(self.size), key=self.b.is_byte, reverse=True) if not self.b.is_control(i)}
        self.same = np.array([ids.get(x, -1) for x in self.bytes_a])
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.totals = np.zeros((0, 4), np.int64)  # no groups: the unit doesn't come back byte by byte
        self.starts = self.pairs = np.zeros(0, np.int64)
        self.written: list[str] = []

    def _encoded(self, units: list[str]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Units with their ids; many are encoded as one text, since none joins the next if it ends with no space."""
        closed, ending = ([u for u in units if u[-1].isspace() == last] for last in (False, True))
        todo = [closed[i : i + _JOINED] for i in range(0, len(closed), _JOINED)] + [[u] for u in ending]
        for some in todo:
            text = "".join(some)
            a = self.a.encode_ordinary(text)
            b = self.b.encode(text[1:]) if len(text) > 1 else [self.b.piece_to_id("▁")]  # the model puts a space first
            if b"".join(map(self.bytes_b.__getitem__, b)) == text.encode():
                yield some, a, b
            elif len(some) > 1:
                todo += [[u] for u in some]
            else:
                yield some, [], []

    def _learn(self, units: list[str]) -> None:
        """Encode and align units that aren't known yet."""
        encoded = list(self._encoded(units))
        units = [u for some, _, _ in encoded for u in some]
        stops = np.cumsum([len(u.encode()) if a else 0 for some, a, _ in encoded for u in some])
        ids_a, ids_b = (np.fromiter(chain.from_iterable(e[k] for e in encoded), np.int64) for k in (1, 2))
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(self.lengths, (ids_a, ids_b), strict=True))
        # Between two neighbouring ends, of either tokenizer, lies the overlap of exactly one token of each.
        cuts, ending = np.unique(np.concatenate((ends_a, ends_b)), return_counts=True)
        common = cuts[ending == 2]
        pairs = ids_a[np.searchsorted(ends_a, cuts)] * self.size + ids_b[np.searchsorted(ends_b, cuts)]
        tokens_a, tokens_b, groups, links = (np.searchsorted(ends, stops, "right") for ends in (ends_a, ends_b, common, cuts))
        counts = np.diff(np.stack((tokens_a, tokens_b, groups, links), 1), axis=0, prepend=0)
        self.totals = np.concatenate((self.totals, counts))
        self.starts = np.concatenate((self.starts, len(self.pairs) + links - counts[:, 3]))
        self.pairs = np.concatenate((self.pairs, pairs))
        sides = [
            _joined(pa.array(ids).cast(pa.string()), np.searchsorted(ends, common, "right"), ",")
            for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))
        ]
        self.update(zip(units, range(len(self.written), len(self.totals)), strict=True))
        self.written += _joined(pc.binary_join_element_wise(*sides, "|"), groups, ";").to_pylist()

    def align(self, texts: list[str | None]) -> AlignedTexts:
        """Align whole texts; one that a tokenizer doesn't give back byte by byte has no tokens."""
        if len(self.written) > self.REMEMBERED:  # forgets, to bound memory
            self._forget()
        units = [_UNITS.findall(" " + t) if t else [] for t in texts]
        if new := list(set(chain.from_iterable(units)) - self.keys()):
            self._learn(new)
        number = np.fromiter(map(self.__getitem__, chain.from_iterable(units)), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(u) for u in units])
        whole = np.ones(len(texts), bool)
        whole[text[self.totals[number, 2] == 0]] = False
        number, text = number[whole[text]], text[whole[text]]
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        totals = np.diff(np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(self.totals[number], 0)))[bounds], axis=0)
        names = list(map(self.written.__getitem__, number.tolist()))
        written = [";".join(names[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        # Equal units of a text first, then equal pairs.
        known, width = max(len(self.written), 1), len(self.same) * self.size
        found, times = np.unique(text * known + number, return_counts=True)
        text, number = np.divmod(found, known)
        size = self.totals[number, 3]
        keys = np.repeat(text, size) * width + self.pairs[_runs(self.starts[number], size)]
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        links = np.add.reduceat(np.repeat(times, size)[order], first) if len(keys) else keys
        for unit in new:
            if len(unit) > self.LONGEST:  # hardly ever comes again
                self.written[self.pop(unit)] = ""
        text, pairs = np.divmod(keys[first], width)
        return AlignedTexts(totals, written, np.searchsorted(text, np.arange(len(texts) + 1)), pairs, links)


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> TokenAligner:
    return TokenAligner(byte_path, piece_path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, _TEXTS) for b in batches for i in range(0, b.num_rows, _TEXTS))


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def token_groups(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The groups of every whole text: the id column and ``groups``, such as ``a1,a2|b1;a3|b2,b3`` by decimal ids.

    A null or empty text has none, nor has one that a tokenizer doesn't give back byte by byte.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        for part in _slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(aligner.align(part.column(1).to_pylist()).written, pa.string())], ["id", "groups"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(write, f"id {kind}, groups string").withColumnRenamed("id", id_column)


def linked_pairs(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align every whole text: ``row`` (a number), ``id``, the four token counts, ``groups_sha256``, and two
    arrays: ``pairs`` (id of A times B's size, plus id of B; each once) and ``links`` (how often each is linked)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        for part in _slices(batches):
            found = aligner.align(part.column(2).to_pylist())
            digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in found.written]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *map(pa.array, found.totals.T), pa.array(digests, pa.string()),
                 _lists(found.bounds, found.pairs), _lists(found.bounds, found.links)],
                ["row", "id", *_COUNTS, "groups_sha256", "pairs", "links"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in _COUNTS)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(align, f"row bigint, id {kind}, {numbers}, groups_sha256 string, pairs array<bigint>, links array<bigint>")


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass
class PairCounts:
    """In how many texts each pair of ids is linked."""

    regular: np.ndarray  # by id of A: texts with a link to the id of B with the same bytes
    irregular: DataFrame  # all other pairs: pair, texts
    frequent: np.ndarray  # the frequent ones among them, rising
    frequent_texts: np.ndarray
    limit: int  # from how many texts on a pair is frequent
    best: np.ndarray  # by id of A: the texts of its most frequent pair


def count_pairs(linked: DataFrame, same: np.ndarray, size: int) -> PairCounts:
    """Count in how many rows of ``linked`` each pair is; ``same`` gives for each id of A the id of B with its bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regular = np.zeros(len(same), np.int64)
        for batch in batches:
            pairs = batch.column(0).flatten().to_numpy()
            a = pairs // size
            exact = same[a] == pairs % size
            regular += np.bincount(a[exact], minlength=len(regular))
            found, n = np.unique(pairs[~exact], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pair", "texts"])
        seen = np.flatnonzero(regular)
        yield pa.RecordBatch.from_arrays([pa.array(-1 - seen), pa.array(regular[seen])], ["pair", "texts"])

    counted = checkpoint(linked.select("pairs").mapInArrow(count, "pair bigint, texts bigint").groupBy("pair").agg(F.sum("texts").alias("texts")))
    # Negative numbers are the ids of A from the tasks' vectors.
    sums = counted.where("pair < 0").toArrow()
    regular = np.zeros(len(same), np.int64)
    regular[-1 - sums["pair"].to_numpy()] = sums["texts"].to_numpy()
    irregular = counted.where("pair >= 0")
    limit = (irregular.agg(F.sum("texts")).first()[0] or 0) // MAX_FREQUENT + 1
    frequent = irregular.where(F.col("texts") >= limit).orderBy("pair").toArrow()
    highest = irregular.groupBy(F.expr(f"pair DIV {size}").alias("a")).agg(F.max("texts").alias("texts")).toArrow()
    best = regular.copy()
    at = highest["a"].to_numpy()
    best[at] = np.maximum(best[at], highest["texts"].to_numpy())
    return PairCounts(regular, irregular, frequent["pair"].to_numpy(), frequent["texts"].to_numpy(), limit, best)


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align every whole text and weigh its links by the whole corpus.

    Returns one row per input row: the id column; ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``;
    ``n_best``, the links whose pair is in as many texts as any pair of the same id of A; ``count_sum``,
    over all links the number of texts with their pair; ``groups_sha256``, the digest of the text's
    ``token_groups``.  A text without groups has zeros and an empty digest; repeated rows count again.
    """
    aligner = _aligner(byte_path, piece_path)
    same, size = aligner.same, aligner.size
    linked = stored(linked_pairs(docs, byte_path, piece_path, id_column, text_column))
    counts = count_pairs(linked, same, size)
    shared = docs.sparkSession.sparkContext.broadcast((same, counts.regular, counts.frequent, counts.frequent_texts, counts.best))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, regular, frequent, frequent_texts, best = shared.value
        for part in _slices(batches):
            pairs, links = (part.column(k).flatten().to_numpy() for k in (1, 2))
            bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(part.column(1)).to_numpy())))
            a = pairs // size
            exact = same[a] == pairs % size
            at = np.minimum(np.searchsorted(frequent, pairs), max(len(frequent) - 1, 0))
            often = frequent[at] == pairs if len(frequent) else np.zeros(len(at), bool)
            texts = np.where(exact, regular[a], 0)
            texts[often] = frequent_texts[at[often]]
            rare = ~(exact | often)
            best_links, weighted, rares = (
                np.concatenate(([0], np.cumsum(x)))[bounds] for x in (links * ((texts == best[a]) & ~rare), links * texts, rare)
            )
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(best_links)), pa.array(np.diff(weighted)), _lists(rares, pairs[rare]), _lists(rares, links[rare])],
                ["row", "n_best", "count_sum", "pairs", "links"],
            )

    weighed = linked.select("row", "pairs", "links").mapInArrow(weigh, "row bigint, n_best bigint, count_sum bigint, pairs array<bigint>, links array<bigint>")
    weighed = stored(weighed)
    # Rare pairs find their counts by a join; none of them makes up more than one in MAX_FREQUENT rows.
    best = docs.sparkSession.createDataFrame(pa.table({"a": np.arange(len(counts.best)), "best": counts.best}))
    rare = counts.irregular.where(F.col("texts") < counts.limit).withColumn("a", F.expr(f"pair DIV {size}")).join(F.broadcast(best), "a")
    links = weighed.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.links").alias("links"))
    added = links.join(rare, "pair").select("row", F.expr("IF(texts = best, links, 0)").alias("n_best"), (F.col("links") * F.col("texts")).alias("count_sum"))
    weights = weighed.select("row", "n_best", "count_sum").union(added).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.join(weights, "row").select(F.col("id").alias(id_column), *_COUNTS, "n_best", "count_sum", "groups_sha256")


def align_documents(spark: SparkSession, sf_dir: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Alignment of all documents' tokens: the columns of ``align_texts``."""
    return align_texts(read_table(spark, sf_dir, "documents"), byte_path or byte_vocabulary_path(), piece_path or model_path())
