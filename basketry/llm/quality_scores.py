"""Quality scores: a kernel classifier over whole-text statistics.

Random Fourier features approximate a Gaussian kernel over the standardised statistics.  Each
task sums its part of the ridge regression's normal equations; the sums are small and of a fixed
size.  Isotonic regression, on training rows held back from the ridge, turns the raw scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.quality_rules import text_statistics
from basketry.session import checkpoint, read_table

FEATURES = 128
BANDWIDTH = 1.5
RIDGE = 1e-3
MAX_TRAINING_ROWS = 200_000
SUMMING_TASKS = 16
INPUTS = {
    "size": "ln(1D + n_words)",
    "word_length": "coalesce(try_divide(word_chars, n_words), 0D)",
    "symbols": "ln(1D + 10D * coalesce(try_divide(n_symbols, n_words), 0D))",
    "shouted": "coalesce(try_divide(n_shouted, word_chars), 0D)",
    "repeated": "coalesce(try_divide(n_repeat_words, n_words), 0D)",
    "distinct": "coalesce(try_divide(n_distinct_words, n_words), 0D)",
    "same_lines": "ln(1D + n_dup_lines)",
}


@dataclass(frozen=True)
class KernelScorer:
    """Maps rows of INPUTS to probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray  # raw scores, rising
    chances: np.ndarray  # the probability at each level

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return fourier_features((rows - self.mean) / self.scale) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(rows), self.levels, self.chances), 0, 1)


def fourier_features(rows: np.ndarray) -> np.ndarray:
    """Cosine features whose inner products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(5)
    turns, shifts = rng.normal(0, 1 / BANDWIDTH, (len(INPUTS), FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.cos(np.clip(rows, -5, 5) @ turns + shifts) * np.sqrt(2 / FEATURES), np.ones((len(rows), 1))])


def isotonic(scores: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours, in order of score, until the share of positives never falls."""
    pools: list[list[float]] = []
    for score, p, n in zip(scores, positives, totals, strict=True):
        pools.append([score * n, p, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    found = np.array(pools, float)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in INPUTS], 1)


def fit_scorer(training: DataFrame, label_column: str, id_column: str) -> KernelScorer | None:
    """Fit on INPUTS and a 0/1 label; null labels are left out.  None if there are no labels.

    At most about MAX_TRAINING_ROWS rows are used, chosen by a hash of the id.
    """
    rows = training.where(F.col(label_column).isNotNull()).select(*INPUTS, F.col(label_column).cast("double").alias("y"), F.xxhash64(id_column).alias("h"))
    total = rows.count()
    if not total:
        return None
    share = min(1.0, MAX_TRAINING_ROWS / total)
    rows = checkpoint(rows.where(F.pmod("h", F.lit(1_000_003)) < share * 1_000_003).repartition(SUMMING_TASKS, "h"))
    moments = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in INPUTS], *[F.stddev_pop(c).alias(f"s_{c}") for c in INPUTS]).first()
    mean, scale = np.array([moments[f"m_{c}"] for c in INPUTS]), np.array([moments[f"s_{c}"] or 1.0 for c in INPUTS])
    held = F.pmod(F.expr("shiftright(h, 20)"), F.lit(4)) == 0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = fourier_features((_matrix(batch) - mean) / scale)
            sums += x.T @ np.column_stack([x, batch.column("y").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

    parts = rows.where(~held).mapInArrow(add_up, "sums binary").collect()  # one row from each of SUMMING_TASKS tasks
    sums = sum(np.frombuffer(r.sums).reshape(FEATURES + 1, FEATURES + 2) for r in parts)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * max(sums[-1, -2], 1) * np.eye(FEATURES + 1), sums[:, -1])
    raw = KernelScorer(mean, scale, weights, np.zeros(1), np.zeros(1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(raw.raw(_matrix(batch))), batch.column("y")], ["raw", "y"])

    # Two decimals are fine enough for the steps, and keep the number of groups small.
    steps = rows.where(held).mapInArrow(score, "raw double, y double").groupBy(F.round("raw", 2).alias("raw")).agg(F.sum("y").alias("p"), F.count("*").alias("n"))
    found = np.array(steps.orderBy("raw").collect(), float).reshape(-1, 3)
    if not len(found):
        return KernelScorer(mean, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return KernelScorer(mean, scale, weights, *isotonic(*found.T))


def hashed_fold(id_column: str, folds: int) -> Column:
    """The remainder of the CRC-32 of the id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learned from the two thirds of ``labels`` that are not held out.

    Columns: doc_id; held_out (CRC-32 of the id, modulo 3, is 1); score from 0 to 1; predicted, 1 from
    0.5 on.  Null and empty texts are scored too, by statistics of 0.  Without labels each score is 0.5.
    """
    docs = read_table(spark, sf_dir, "documents")
    statistics = text_statistics(docs, keep=("doc_id",)).select("doc_id", (hashed_fold("doc_id", 3) == 1).alias("held_out"), *[F.expr(e).alias(n) for n, e in INPUTS.items()])
    statistics = checkpoint(statistics)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    scorer = fit_scorer(statistics.where("NOT held_out").join(labels, "doc_id"), "quality", "doc_id")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = scorer.score(_matrix(batch)) if scorer else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)], ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = statistics.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
