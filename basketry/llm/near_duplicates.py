"""N-gram Jaccard join: classes of documents whose five-word shingle sets are at least 80 % alike.

1. Equal texts are one *text* from the start, known by a 64-bit hash and counted by partial
   aggregation, so no group of exact copies is ever expanded.
2. MinHash banding: the fewest bands of five rows that find a pair at the threshold with the
   target recall.  Texts are shuffled on their band hashes.
3. In a bucket, each text is compared with a leader, another one in each band, and verified on the
   full shingle sets.  A group of n near copies so costs about n comparisons a band, not n squared.
   Texts with too few shingles of their own for the threshold are left out before texts are fetched.
4. Verified links join texts into classes.  Where a bucket still holds several classes, their texts
   are compared in blocks, and the classes that turn out to be linked become one.  So no link that
   could join two classes is left out.
5. To count links, all texts of a class are compared with each other, in blocks as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.text_blocks import Words, mix
from basketry.session import checkpoint, read_table, stored

THRESHOLD = 0.8
RECALL = 0.999
ROWS_PER_BAND = 5
_TEXTS = 500
_BLOCK = 500
# Places in a bitmap of keys (16 MB), kept in parts of the size that Spark builds.
_MARKS = 1 << 27
_PART_BYTES = 4096


def bands_for(threshold: float, recall: float, rows: int = ROWS_PER_BAND) -> int:
    """The fewest bands that find a pair of similarity ``threshold`` with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def _signatures(texts: pa.Array, bands: int, rows: int) -> tuple[pa.Array, pa.Array]:
    """For each text the number of its different shingles, and a list of bucket numbers, one a band; none for a text without words."""
    hashes, bounds = Words(texts).shingles()
    full = np.flatnonzero(np.diff(bounds))
    keys = np.random.default_rng(7).integers(1, 2**63, (bands, rows, 2), dtype=np.uint64) | np.uint64(1)
    found = np.zeros((len(full), bands), np.uint64)
    for band in range(bands) if len(full) else ():
        for add, factor in keys[band]:
            smallest = np.minimum.reduceat((hashes ^ add) * factor, bounds[full])
            found[:, band] = mix(found[:, band] + smallest + np.uint64(band))
    sizes = np.zeros(len(texts), np.int32)
    sizes[full] = bands
    different = [len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    buckets = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(found.ravel().view(np.int64)))
    return pa.array(different, pa.int64()), buckets


def signatures(docs: DataFrame, id_column: str, text_column: str, threshold: float, recall: float) -> DataFrame:
    """One row per document: id, ``node`` (hash of its text), ``size`` (different shingles) and ``buckets``."""
    bands = bands_for(threshold, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                found = _signatures(part.column(2), bands, ROWS_PER_BAND)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *found], ["id", "node", "size", "buckets"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.select("id", _text_hash("text").alias("node"), "text").mapInArrow(sign, f"id {kind}, node bigint, size bigint, buckets array<bigint>")


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of texts whose full shingle sets reach the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                (left, at), (right, to) = (Words(part.column(k)).shingles() for k in (2, 3))
                kept = []
                for i in range(part.num_rows):
                    a, b = np.unique(left[at[i] : at[i + 1]]), np.unique(right[to[i] : to[i + 1]])
                    # Equal values stand side by side once both sets are sorted together.
                    both = np.sort(np.concatenate((a, b)))
                    common = int((both[1:] == both[:-1]).sum())
                    kept.append(common >= threshold * (len(both) - common))
                yield part.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each connected component: node, component.

    Each round gives a node the smallest component among its neighbours', then follows that
    component's own one, so the number of rounds grows with the logarithm of a path's length.
    """
    both = checkpoint(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other"))
    found = checkpoint(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")))
    while True:
        near = both.join(found.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        moved = found.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jumped = moved.join(found.toDF("next", "root"), "next").select("node", F.least("next", "root").alias("next"), "component")
        jumped = checkpoint(jumped)
        changed = not jumped.where("next < component").isEmpty()
        found = jumped.select("node", F.col("next").alias("component"))
        if not changed:
            return found


def _marked(rows: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """The rows with a column that is true if ``key`` is in ``keys``, a frame of one column, and for few others.

    The marks are a bitmap of fixed size, so every task gets them and no row is moved.
    """
    bits = 8 * _PART_BYTES
    at = keys.select(F.pmod(keys[0], F.lit(_MARKS)).alias("at"))
    marks = at.groupBy(F.expr(f"at div {bits}").alias("part")).agg(F.bitmap_construct_agg(F.expr(f"at % {bits}")).alias("marks"))
    names = [f"c{i}" for i in range(len(rows.columns))]
    placed = rows.select("*", F.pmod(key, F.lit(_MARKS))).toDF(*names, "at")
    byte = f"cast(conv(hex(substring(marks, cast(at % {bits} div 8 as int) + 1, 1)), 16, 10) as int)"
    marked = F.expr(f"coalesce(getbit({byte}, cast(at % 8 as int)) = 1, false)")
    return placed.join(F.broadcast(marks), F.expr(f"at div {bits} = part"), "left").select(*names, marked).toDF(*rows.columns, name)


def _texts_of(docs: DataFrame, text_column: str, wanted: DataFrame) -> DataFrame:
    """The text of each wanted node, once: node, text."""
    texts = docs.select(_text_hash(text_column).alias("node"), docs[text_column].cast("string").alias("text"))
    texts = _marked(texts, F.col("node"), wanted, "wanted").where("wanted")
    # Copies are dropped before the shuffle, so no task gets all copies of one text.
    return texts.groupBy("node").agg(F.first("text").alias("text")).join(wanted, "node", "left_semi")


def text_classes(signed: DataFrame, docs: DataFrame, text_column: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The ``component`` of each text that is similar to another one (node, component), and the texts that share a bucket."""
    nodes = signed.groupBy("node").agg(F.first("buckets").alias("buckets"), F.first("size").alias("size"))
    placed = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    # XOR with the bucket number orders the texts of each bucket anew, so leaders differ by band.
    first = F.min(F.struct(F.expr("node ^ bucket").alias("order"), "size")).alias("first")
    leaders = placed.groupBy("bucket").agg(F.count("*").alias("n"), first).where("n > 1")
    leaders = leaders.select("bucket", F.expr("first.order ^ bucket").alias("leader"), F.col("first.size").alias("leader_size"))
    leaders = checkpoint(leaders)
    # Most texts are alone in most of their buckets; those rows stay where they are.
    shared = _marked(placed, F.col("bucket"), leaders.select("bucket"), "shared").where("shared").drop("shared")
    members = stored(shared.join(leaders, "bucket"))
    texts = stored(_texts_of(docs, text_column, members.select("node").distinct()))

    # Two sets can't be more similar than the smaller is large, as a share of the larger.
    possible = F.least("size", "leader_size") >= F.lit(threshold) * F.greatest("size", "leader_size")
    pairs = members.where(possible & (F.col("leader") != F.col("node"))).select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b"))
    found = components(_similar(pairs.distinct(), texts, threshold))

    labelled = members.select("bucket", "node").join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    labelled = stored(labelled)
    several = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    merged = components(_linked_components(labelled.join(several.select("bucket"), "bucket", "left_semi"), texts, threshold))
    labels = labelled.select("node", "component").distinct().join(merged.toDF("component", "whole"), "component", "left")
    return labels.select("node", F.coalesce("whole", "component").alias("component")), texts


def _in_blocks(groups: DataFrame, key: str, texts: DataFrame) -> DataFrame:
    """The texts of each group dealt to all pairs (i, j) of its blocks of some hundred texts."""
    blocks = groups.groupBy(key).agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    dealt = groups.join(blocks, key).join(texts, "node").select("*", F.expr("pmod(xxhash64(node), blocks)").alias("block"))
    dealt = dealt.select("*", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    return dealt.select(*groups.columns, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "text")


def _similar_to(texts: pd.Series, chosen: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each chosen text, which of all texts reach the threshold with it, by an inverted index of their shingles."""
    hashes, bounds = Words(pa.array(texts, pa.string())).shingles()
    sets = [np.unique(hashes[x:y]) for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(x) for x in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    count = np.bincount(shingle)
    start, ends = np.cumsum(count) - count, np.cumsum(sizes)
    for u in chosen:
        own = shingle[ends[u] - sizes[u] : ends[u]]
        n = count[own]
        at = np.repeat(start[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owners[at], minlength=len(sets))
        yield u, common >= threshold * (sizes + sizes[u] - common)


def _linked_components(divided: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of different components with similar texts in one bucket.

    A task compares one pair of blocks and returns the linked components only, so pairs of texts are never rows.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        component, block = group["component"].to_numpy(), group["block"].to_numpy()
        largest = pd.Series(component).mode()[0]
        same_block = group["i"].iloc[0] == group["j"].iloc[0]
        found = set()
        for u, near in _similar_to(group["text"], np.flatnonzero(component != largest), threshold):
            near = near & (component != component[u]) & (same_block | (block != block[u]))
            found |= {(min(component[u], v), max(component[u], v)) for v in np.unique(component[near])}
        return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    return _in_blocks(divided, "bucket", texts).groupBy("bucket", "i", "j").applyInPandas(compare, "a bigint, b bigint").distinct()


def link_counts(nodes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """How many documents with other texts of its component are similar to each text: node, degree.

    A text on its own has no row.  Every two texts of a component are compared once, and a similar one
    counts with all its copies.  A task returns one count per text.
    """
    sizes = nodes.groupBy("component").agg(F.count("*").alias("size"), F.sum("copies").alias("all_copies")).where("size > 1")
    sized = checkpoint(nodes.select("component", "node", "copies").join(sizes, "component"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        block, copies, i, j = group["block"].to_numpy(), group["copies"].to_numpy(), group["i"].iloc[0], group["j"].iloc[0]
        degrees = np.zeros(len(group), np.int64)
        for u, near in _similar_to(group["text"], np.flatnonzero(block == i), threshold):
            if i == j:
                degrees[u] = copies[near].sum() - copies[u]
            else:
                near = near & (block == j)
                degrees[u] += copies[near].sum()
                degrees[near] += copies[u]
        return pd.DataFrame({"node": group["node"], "degree": degrees})

    larger = _in_blocks(sized.where("size > 2").select("component", "node", "copies"), "component", texts)
    counted = larger.groupBy("component", "i", "j").applyInPandas(count, "node bigint, degree bigint")
    # Two texts form a component only by the link between them.
    return sized.where("size = 2").select("node", F.expr("all_copies - copies").alias("degree")).union(counted.groupBy("node").agg(F.sum("degree")))


def _components_of_texts(signed: DataFrame, labels: DataFrame) -> DataFrame:
    """Each different text with its smallest id, its copies and its component, a text hash that names its class."""
    nodes = signed.groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).join(labels, "node", "left")
    return checkpoint(nodes.select("node", "first_id", "copies", F.coalesce("component", "node").alias("component")))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: the id column, ``node`` (hash of its text), ``component``, ``class_id``, ``n_links``.

    ``component`` is the same for all documents that are connected by links, and for no others.
    ``class_id`` is the smallest id among them: null if they have none, and shared by several classes
    if different texts have the same id.  ``n_links`` counts the exact copies of a document and all
    different texts of its class that are similar to it.  Null counts as empty; equal texts are always
    copies, also empty ones.  A text of one to four words has one shingle of all its words.
    """
    signed = stored(signatures(docs, id_column, text_column, threshold, recall))
    labels, texts = text_classes(signed, docs, text_column, threshold)
    nodes = _components_of_texts(signed, labels)
    degrees = link_counts(nodes, texts, threshold)
    classes = nodes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = nodes.join(classes, "component").join(degrees, "node", "left")
    known = known.select("node", "component", "class_id", (F.col("copies") - 1 + F.coalesce("degree", F.lit(0))).alias("n_links"))
    return signed.select("id", "node").join(known, "node").select(F.col("id").alias(id_column), "node", "component", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class, that of the smallest id, with all its columns.

    Documents without an id, or with the id of another one, stay like all others if their texts differ.
    """
    signed = stored(signatures(docs, id_column, text_column, THRESHOLD, RECALL))
    nodes = _components_of_texts(signed, text_classes(signed, docs, text_column, THRESHOLD)[0])
    best = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node"))["node"].alias("best")
    name = "node"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    first = checkpoint(nodes.groupBy("component").agg(best))
    # A text that occurs once and is the first of its class stays where it is; only the others have to meet.
    unsure = nodes.join(first, "component").where("copies > 1 or node != best").select("node")
    marked = _marked(docs, _text_hash(text_column), unsure, name)
    alone, others = marked.where(~F.col(name)).drop(name), marked.where(name).drop(name)
    # Ranking comes first: Spark then drops copies before the shuffle, and the join needs no other one.
    order = Window.partitionBy(_text_hash(text_column)).orderBy(others[id_column].isNull(), others[id_column])
    rank = f"{name}_rank"
    kept = others.withColumns({name: _text_hash(text_column), rank: F.row_number().over(order)}).where(F.col(rank) == 1)
    return alone.union(kept.join(first.select(F.col("best").alias(name)), name, "left_semi").drop(name, rank))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, component, class_id, n_links."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents")).drop("node")
