"""Benchmark decontamination: find short test items inside documents of any length.

An item counts as leaked into a text if the text holds at least 80 % of the item's distinct
five-word shingles.  ASCII case and punctuation are ignored.

The search is asymmetric, since an item is tiny beside a long text, so it estimates containment and
not resemblance.  Items are partitioned by size: partition ``p`` has those of ``2 ** p`` to
``2 ** (p + 1) - 1`` shingles.  The MinHash sketch of an item is its ``k`` smallest shingle hashes, and a
text becomes a candidate if it holds at least ``p + 1`` of them, so that one common phrase doesn't
make it compare with a long item.  A text that holds 80 % of an item of ``n`` shingles misses at
most ``n - ceil(0.8 n)``; with ``k = n - ceil(0.8 n) + p + 1`` no leak can be missed.  Candidates are
verified on the item's full shingle set.

The test items are searched in blocks of a bounded size, each sent to all tasks; the texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.text_blocks import Words, map_rows
from basketry.session import read_table

THRESHOLD = 0.8
BLOCK_BYTES = 16 << 20
_TEXTS = 1000


@dataclass
class SizePartition:
    """The sketches of items of similar size: their hashes in rising order, each with its item."""

    hits: int  # sketch hashes that a text must hold
    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, power: int, items: list[np.ndarray], members: np.ndarray, threshold: float) -> SizePartition:
        # An item needs no more hits than the shingles that a leak holds at least.
        hits = min(power + 1, math.ceil(threshold * 2**power))
        sketches = [items[i][: len(items[i]) - math.ceil(threshold * len(items[i])) + hits] for i in members]
        keys, owners = np.concatenate(sketches), np.repeat(members, [len(s) for s in sketches])
        order = np.argsort(keys, kind="stable")
        return cls(hits, keys[order], owners[order])

    def candidates(self, hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Rows (text, item) with enough hits among the distinct shingles of each text."""
        low, high = np.searchsorted(self.keys, hashes, "left"), np.searchsorted(self.keys, hashes, "right")
        met = high - low
        owner = self.owners[np.repeat(low, met) + np.arange(met.sum()) - np.repeat(np.cumsum(met) - met, met)]
        pairs, n = np.unique(np.stack([np.repeat(texts, met), owner], 1), axis=0, return_counts=True)
        return pairs[n >= self.hits]


class ItemIndex:
    """Sketches by size and shingle sets of some test items, searched by the shingles of texts."""

    def __init__(self, texts: pa.Array, threshold: float = THRESHOLD):
        self.threshold = threshold
        hashes, bounds = Words(texts, fold=True).shingles()
        self.items = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        powers = np.array([len(s).bit_length() - 1 for s in self.items], np.int64)  # -1: no words
        self.partitions = [
            SizePartition.of(p, self.items, np.flatnonzero(powers == p), threshold) for p in np.unique(powers[powers >= 0]).tolist()
        ]
        self.seen = np.zeros(1 << 22, bool)  # a fast first test on the hash's upper bits
        for part in self.partitions:
            self.seen[(part.keys >> np.uint64(42)).astype(np.int64)] = True

    def search(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(text, item, shingles found) for every item that a text holds."""
        hashes, bounds = Words(texts, fold=True).shingles()
        at = np.flatnonzero(self.seen[(hashes >> np.uint64(42)).astype(np.int64)])
        met = np.unique(np.rec.fromarrays([np.searchsorted(bounds, at, "right") - 1, hashes[at]], names="text,hash"))
        found = []
        for t, i in (pair for part in self.partitions for pair in part.candidates(met.hash, met.text).tolist()):
            item = self.items[i]
            n = int(np.isin(item, hashes[bounds[t] : bounds[t + 1]]).sum())
            if n >= self.threshold * len(item):
                found.append((t, i, n))
        return found


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[pa.Table]:
    """The test items, in blocks of about BLOCK_BYTES."""
    items = benchmark.select(benchmark[id_column].alias("id"), benchmark[text_column].cast("string").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(size / BLOCK_BYTES)
    for block in range(n):
        yield items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == block).toArrow()


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", threshold: float = THRESHOLD) -> DataFrame:
    """Every pair of a text and a test item that it holds.

    Columns: the id column, the item column, ``containment`` (share of the item's shingles that
    the text holds).  Null and empty texts and items hold nothing and are held by nothing.  An item
    of one to four words is one shingle, which only a text of just these words has.  Repeated rows
    give repeated pairs.  Other columns are not read.
    """
    spark = docs.sparkSession
    doc_kind, item_kind = docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    schema = f"id {doc_kind}, item {item_kind}, containment double"
    found = spark.createDataFrame([], schema)
    for items in _blocks(benchmark, item_column, text_column):
        shared = spark.sparkContext.broadcast((ItemIndex(items["text"], threshold), items["id"].combine_chunks()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, ids = shared.value
            for batch in batches:
                for start in range(0, batch.num_rows, _TEXTS):
                    part = batch.slice(start, _TEXTS)
                    hits = index.search(part.column(1))
                    text, item = pa.array([h[0] for h in hits], pa.int64()), pa.array([h[1] for h in hits], pa.int64())
                    share = pa.array([n / len(index.items[i]) for _, i, n in hits], pa.float64())
                    yield pa.RecordBatch.from_arrays([part.column(0).take(text), ids.take(item), share], ["id", "item", "containment"])

        found = found.unionAll(rows.mapInArrow(search, schema))
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, with all their columns."""
    spark, at = docs.sparkSession, docs.columns.index(text_column)
    for items in _blocks(benchmark, "item_id", "text"):
        shared = spark.sparkContext.broadcast(ItemIndex(items["text"], threshold))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _TEXTS):
                    part = batch.slice(start, _TEXTS)
                    kept = np.ones(part.num_rows, bool)
                    kept[[t for t, _, _ in shared.value.search(part.column(at))]] = False
                    yield part.filter(pa.array(kept))

        docs = map_rows(docs, clean)
    return docs


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pairs of a document and a ``benchmark`` item that it holds: doc_id, item_id, containment."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
