"""Language-model scores: a log-bilinear neural model trained with noise-contrastive estimation.

Tokens are words in lower case (ASCII letters) and one end for each text.  The model predicts a
token from the two before it: their vectors, each scaled for its place, are summed and multiplied
with the vectors of all candidates.  It knows the most frequent words, the end and *another word*;
which other word it is costs its smoothed share among those.  So every text has a probability.

1. Word counts over all training texts, summed before and after the shuffle.
2. Counts of token triples, which several tasks go through in random order.  Every triple of the
   corpus is an example, weighted by its count; small corpora are gone through several times.  The
   tasks' parameters are averaged after each round.  Noise-contrastive estimation needs no sum over
   the vocabulary in training.  The vocabulary grows with the fourth root of the training tokens (a
   corpus 16 times as large has twice the words in the model), and the tasks with their square root.
3. Scoring multiplies all distinct contexts of a batch with all vectors and normalises the result.

Words that make up at least one in MAX_FREQUENT tokens are sent to all tasks; by this rule there are
at most MAX_FREQUENT.  The rarer ones find their counts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.text_blocks import Words
from basketry.session import checkpoint, read_table

VOCABULARY = 10  # tokens in the model for each unit of the fourth root of the training tokens
DIMENSIONS = 24
MAX_FREQUENT = 500_000
MIN_EXAMPLES = 1 << 24
MAX_WEIGHT = 16  # a triple that occurs more often is several examples
ROUNDS, BATCH = 4, 4096
NOISE, NOISE_RATIO = 128, 10
_TEXTS = 500
_SCORES = 1 << 20


def vocabulary_size(tokens: int) -> int:
    """Tokens that the model tells apart: 0 is another word, 1 the end, then the most frequent words."""
    return 256 + round(VOCABULARY * tokens**0.25)


def training_tasks(tokens: int) -> int:
    """Tasks that train side by side; each has more examples in a larger corpus."""
    return 8 + int(tokens**0.5) // 2000


def examples(counts: np.ndarray, turn: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of one round: places in ``counts`` and weights, which average 1.

    All rounds together go through everything equally often, at least once and until ``least`` examples are reached.
    """
    copies = -(-counts // MAX_WEIGHT)
    places, weights = np.repeat(np.arange(len(counts), dtype=np.int32), copies), counts / copies * copies.sum() / counts.sum()
    # A few examples are repeated before they are dealt into batches, which would be nearly empty otherwise.
    places = np.tile(places, max(1, int(min(-(-least // len(places)), -(-16 * BATCH // len(places))))))
    n = len(places)
    passes = max(1, int(-(-least // n)))
    start, end = n * passes * turn // ROUNDS, n * passes * (turn + 1) // ROUNDS
    for one in range(start // n, -(-end // n)):
        order = np.random.default_rng(one).permutation(places)[max(0, start - one * n) : end - one * n]
        for at in range(0, len(order), BATCH):
            yield order[at : at + BATCH], weights[order[at : at + BATCH]]


@dataclass
class WordCounts:
    """Counts of the frequent words, by rising hash, and totals over all training texts."""

    hashes: np.ndarray
    counts: np.ndarray
    texts: int
    tokens: int
    types: int
    known: np.ndarray  # hashes of the model's words, rising
    known_counts: np.ndarray

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, an end after each, and the place of each text's first."""
        found = np.zeros(len(words.hashes), np.int64)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
            found = np.where(self.known[at] == words.hashes, at + 2, 0)
        return np.insert(found, words.bounds[1:], 1), words.bounds + np.arange(len(words.bounds))


def _contexts(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token and the one before that; an end stands before each text."""
    before, earlier = np.roll(ids, 1), np.roll(ids, 2)
    first = starts[:-1]
    before[first] = earlier[first] = 1
    earlier[np.minimum(first + 1, len(ids) - 1)] = 1
    return before, earlier


@dataclass
class LogBilinearModel:
    """Vectors of context tokens and of predicted tokens, a scale for each place, and a bias for each token."""

    context: np.ndarray
    places: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, shares: np.ndarray) -> LogBilinearModel:
        rng = np.random.default_rng(3)
        vectors = rng.normal(0, 0.1, (2, len(shares), DIMENSIONS))
        return cls(vectors[0], np.ones((2, DIMENSIONS)), vectors[1], np.log(shares))

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.places, self.output, self.bias]

    def log_probabilities(self, before: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Normalised natural log-probabilities of all tokens after each context."""
        summed = self.context[before] * self.places[0] + self.context[earlier] * self.places[1]
        scores = summed.astype(np.float32) @ self.output.T.astype(np.float32)
        scores += self.bias.astype(np.float32)
        scores -= scores.max(1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(1, keepdims=True))
        return scores

    def score(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log10 probability of each text."""
        before, earlier = _contexts(ids, starts)
        size = len(self.bias)
        pairs, which = np.unique(before * size + earlier, return_inverse=True)
        order = np.argsort(which, kind="stable")
        rows = max(1, _SCORES // size)
        cuts = np.searchsorted(which[order], np.arange(0, len(pairs) + rows, rows))
        found = np.empty(len(ids))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            block = pairs[k * rows : (k + 1) * rows]
            table = self.log_probabilities(block // size, block % size)
            found[order[a:b]] = table[which[order[a:b]] - k * rows, ids[order[a:b]]]
        return np.add.reduceat(found, starts[:-1]) / np.log(10)

    def train(self, triples: np.ndarray, counts: np.ndarray, shares: np.ndarray, turn: int, least: float, rate: float = 0.1) -> None:
        """One round of noise-contrastive estimation on the triples, weighted by their counts."""
        rng, size = np.random.default_rng(turn), len(shares)
        noise_drawn = np.cumsum(shares)
        past = [np.full_like(p, 1e-6) for p in self.parameters()]
        log_noise = np.log(NOISE_RATIO * shares)
        for places, weights in examples(counts, turn, least):
            code, weights = triples[places], weights / BATCH
            earlier, before, token = code // size**2, code // size % size, code % size
            noise = np.minimum(np.searchsorted(noise_drawn, rng.random(NOISE) * noise_drawn[-1], "right"), size - 1)
            one, two = self.context[before], self.context[earlier]
            summed = one * self.places[0] + two * self.places[1]
            true = (summed * self.output[token]).sum(1) + self.bias[token] - log_noise[token]
            false = summed @ self.output[noise].T + self.bias[noise] - log_noise[noise]
            # How far each example is from being told apart from noise, and each noise token from the reverse.
            up = weights / (1 + np.exp(np.clip(true, -30, 30)))
            down = -NOISE_RATIO / NOISE / (1 + np.exp(-np.clip(false, -30, 30))) * weights[:, None]
            towards = up[:, None] * self.output[token] + down @ self.output[noise]
            moves = [np.zeros_like(p) for p in past]
            np.add.at(moves[0], before, towards * self.places[0])
            np.add.at(moves[0], earlier, towards * self.places[1])
            moves[1][:] = (towards * one).sum(0), (towards * two).sum(0)
            np.add.at(moves[2], token, up[:, None] * summed)
            np.add.at(moves[2], noise, down.T @ summed)
            moves[3] += np.bincount(token, up, size) + np.bincount(noise, down.sum(0), size)
            for value, total, step in zip(self.parameters(), past, moves, strict=True):
                total += step**2
                value += rate * step / np.sqrt(total)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the ``text`` column: h (hash of the word), c."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(Words(batch.column(0), lower=True).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["h", "c"])

    return texts.select("text").mapInArrow(count, "h bigint, c bigint").groupBy("h").agg(F.sum("c").alias("c"))


def collect_frequent(counts: DataFrame, texts: int) -> WordCounts:
    """Totals, the frequent words and the model's vocabulary."""
    words, types = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    table = counts.where(F.col("c") * MAX_FREQUENT >= words).toArrow()
    hashes, found = table["h"].to_numpy().view(np.uint64), table["c"].to_numpy()
    order = np.argsort(hashes)
    hashes, found = hashes[order], found[order]
    best = np.sort(np.lexsort((hashes, -found))[: vocabulary_size(words + texts) - 2])
    return WordCounts(hashes, found, texts, words + texts, types + (texts > 0), hashes[best], found[best])


def train_model(texts: DataFrame, words: WordCounts) -> LogBilinearModel:
    """Train on the token triples of all texts."""
    size = len(words.known) + 2
    other = words.tokens - words.texts - int(words.known_counts.sum())
    shares = np.concatenate(([other, words.texts], words.known_counts)) + 1.0
    shares /= shares.sum()
    model = LogBilinearModel.fresh(shares)
    shared, words_total = texts.sparkSession.sparkContext.broadcast(words.known), words.tokens

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCounts(*[np.zeros(0)] * 2, 0, 0, 0, shared.value, np.zeros(0))
        for batch in batches:
            ids, starts = known.ids(Words(batch.column(0), lower=True))
            if len(ids):
                before, earlier = _contexts(ids, starts)
                found, n = np.unique((earlier * size + before) * size + ids, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["triple", "c"])

    triples = texts.select("text").mapInArrow(count, "triple bigint, c bigint").groupBy("triple").agg(F.sum("c").alias("c"))
    triples = checkpoint(triples.repartition(training_tasks(words_total), "triple"))
    for turn in range(ROUNDS):

        def train(batches: Iterator[pa.RecordBatch], model=model, turn=turn) -> Iterator[pa.RecordBatch]:
            if parts := list(batches):
                table = pa.Table.from_batches(parts)
                seen = table["c"].to_numpy()
                share = seen.sum() / words_total
                model.train(table["triple"].to_numpy(), seen, shares, turn, MIN_EXAMPLES * share)
                values = np.concatenate([p.ravel() for p in model.parameters()]) * share
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        # The shares of all tasks add up to 1, so the sums are weighted means.
        means = triples.mapInArrow(train, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        if not means.num_rows:
            break
        mean = means.sort_by("place")["value"].to_numpy().copy()  # training changes it in place
        cuts = np.cumsum([p.size for p in model.parameters()])[:-1]
        model = LogBilinearModel(*[v.reshape(p.shape) for v, p in zip(np.split(mean, cuts), model.parameters(), strict=True)])
    return model


def score_texts(docs: DataFrame, training: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text of ``docs`` by a model of the texts of ``training`` (column ``text``).

    Returns the ``keep`` columns and n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability by smoothed word shares) and score (log10 probability by the model).
    Null counts as empty: its only token is the end.  Without training texts all tokens are unknown.
    """
    texts = training.select(F.col("text").cast("string"))
    counts = checkpoint(count_words(texts))
    words = collect_frequent(counts, training.count())
    shared = docs.sparkSession.sparkContext.broadcast((words, train_model(texts, words)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        for batch in (b.slice(i, _TEXTS) for b in batches for i in range(0, b.num_rows, _TEXTS)):
            found = Words(batch.column(batch.num_columns - 1), lower=True)
            ids, starts = words.ids(found)
            at = np.minimum(np.searchsorted(words.hashes, found.hashes), max(len(words.hashes) - 1, 0))
            frequent = words.hashes[at] == found.hashes if len(words.hashes) else np.zeros(len(at), bool)
            logs = np.zeros(len(at))
            logs[frequent] = np.log10(words.counts[at[frequent]] + 1)
            other = np.delete(ids, starts[1:] - 1) == 0
            sums = [np.concatenate(([0], np.cumsum(x))) for x in (logs, logs * other, frequent, other, ~frequent)]
            base, others, known, n_other, rare = (np.diff(x[found.bounds]) for x in sums)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare))), pa.int32()), pa.array(found.hashes[~frequent].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, (np.diff(starts), known.astype(np.int64), base, others, n_other.astype(np.int64), model.score(ids, starts))), lists],
                [*batch.schema.names[:-1], "n_tokens", "known", "base", "others", "n_other", "model", "rare"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *keep, F.col("text").cast("string"))
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in ("_row", *keep))
    scored = checkpoint(rows.mapInArrow(score, f"{kinds}, n_tokens bigint, known bigint, base double, others double, n_other bigint, model double, rare array<bigint>"))
    rare = scored.select("_row", F.explode("rare").alias("h")).join(counts.where(F.col("c") * MAX_FREQUENT < words.tokens - words.texts), "h")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.col("c") + 1)).alias("logs"), F.count("*").alias("found"))
    joined = scored.join(rare, "_row", "left").withColumns({"logs": F.coalesce("logs", F.lit(0.0)), "found": F.coalesce("found", F.lit(0))})
    end = float(np.log10(words.texts + 1))
    other_total = words.tokens - words.texts - int(words.known_counts.sum()) + words.types - (words.texts > 0) - len(words.known) + 1
    return joined.select(
        *keep, "n_tokens",
        (F.col("known") + F.col("found") + int(words.texts > 0)).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("logs") + end - F.col("n_tokens") * float(np.log10(words.tokens + words.types + 1))).alias("base_score"),
        (F.col("model") + F.col("others") + F.col("logs") - F.col("n_other") * float(np.log10(other_total))).alias("score"),
    )


def score_document_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of those that are not held out (CRC-32 of the id, modulo 7, is 2).

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = read_table(spark, sf_dir, "documents").select("doc_id", held.alias("held_out"), "text")
    return score_texts(docs, docs.where("NOT held_out"), ("doc_id", "held_out"))
