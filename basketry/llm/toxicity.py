"""Toxicity scores by a weighted finite-state grammar of clauses.

A lexicon turns each word into a symbol: insult, threat, target, negation, report or other.  Small
transducers follow the symbols of a clause: one remembers a negation for some words, one a target
("you", a name for people), one that somebody is being quoted.  Their composition marks each insult
or threat with the clause that it stands in: plain, at a target, negated or reported.  A text's score
weighs these marks, not isolated words; the weights are learned, so a kind of clause that says
nothing about the labels gets no discount.

Each kind of word has a short closed list.  More insults are learned: words or word beginnings that
occur in toxic texts far more often than in others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.quality_scores import hashed_fold
from basketry.session import checkpoint, read_table

MAX_TRAINING_ROWS = 20_000
MAX_INSULTS = 5_000
MIN_TEXTS = 5
MIN_LIFT = 20
PREFIXES = (4, 5, 6)

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, STOP = range(7)
# Words in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot moron stupid dumb fool loser scum trash garbage pathetic worthless disgusting clown ugly jerk "
    "dumm dummkopf trottel abschaum versager widerlich wertlos imbécile crétin débile minable ordure imbécil estúpido tonto basura asqueroso",
    THREAT: "kill hurt destroy beat punish töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your he she they them people du ihr euch sie tu vous ils elles tú usted ustedes ellos",
    NEGATION: "not no never nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says wrote claimed called sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
REACH = 3  # words over which a negation or a target is remembered
#: What is counted: all insults; those at a target, negated or reported; threats at a target.
MARKS = ("insult", "targeted", "negated", "reported", "threat")
THRESHOLD = 0.3

_TOKENS = re.compile(r"[^\W\d_]+|[.;:!?\n]")
Transducer = Callable[[int, int], tuple[int, int]]  # (state, symbol) to (next state, output)


def remember(symbol: int, reach: int) -> Transducer:
    """Outputs 1 for ``reach`` words after ``symbol``, at most to the end of the clause."""

    def step(state: int, read: int) -> tuple[int, int]:
        left = reach if read == symbol else 0 if read == STOP else max(0, state - 1)
        return left, int(state > 0)

    return step


def compile_grammar() -> tuple[list[list[int]], list[list[int]]]:
    """Compose the transducers into one table: next state and mark for each state and symbol; mark -1 is none."""
    parts = (remember(TARGET, REACH), remember(NEGATION, REACH), remember(REPORT, 12))
    numbers, states, moves, marks = {(0, 0, 0): 0}, [(0, 0, 0)], [], []
    for state in states:  # grows while new states are found
        moves.append([])
        marks.append([])
        for symbol in range(7):
            following, (targeted, negated, reported) = zip(*[step(s, symbol) for step, s in zip(parts, state, strict=True)], strict=True)
            if following not in numbers:
                numbers[following] = len(states)
                states.append(following)
            moves[-1].append(numbers[following])
            mark = 3 if reported else 2 if negated else 4 if symbol == THREAT and targeted else 1 if targeted else 0
            marks[-1].append(mark if symbol == INSULT or symbol == THREAT and mark == 4 else -1)
    return moves, marks


@dataclass
class ToxicityModel:
    """Learned insults (``abc*`` is a word beginning) and the weights of the MARKS and a constant."""

    insults: frozenset[str]
    weights: np.ndarray = field(default_factory=lambda: np.array([4.0, 0.5, -1.0, -1.0, 3.0, -3.0]))

    def counter(self) -> Callable[[str | None], list[int]]:
        """A function that counts a text's marks."""
        moves, marks = compile_grammar()
        closed = {w: symbol for symbol, words in WORDS.items() for w in words.split()} | dict.fromkeys(".;:!?\n", STOP)
        insults = self.insults

        class Symbols(dict):
            def __missing__(self, word: str) -> int:
                if len(self) > 400_000:  # forgets, to bound memory
                    self.clear()
                beginnings = (word[:n] + "*" for n in PREFIXES if len(word) > n)
                found = closed.get(word) or (INSULT if word in insults or any(b in insults for b in beginnings) else OTHER)
                self[word] = found
                return found

        symbols = Symbols()

        def count(text: str | None) -> list[int]:
            found = [0] * len(MARKS)
            read = bytes(map(symbols.__getitem__, _TOKENS.findall(text.lower()))) if text else b""
            if INSULT in read or THREAT in read:
                state = 0
                for symbol in read:
                    if (mark := marks[state][symbol]) >= 0:
                        found[mark] += 1
                        if 0 < mark < 4:
                            found[0] += 1
                    state = moves[state][symbol]
            return found

        return count

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_design(counts) @ self.weights)))


def _design(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(counts), np.ones(len(counts))])


def learn_insults(labelled: DataFrame, text_column: str, label_column: str) -> frozenset[str]:
    """Words and word beginnings that toxic texts have at least MIN_LIFT times as often as others.

    Texts are counted once for each smallest word hash, so near copies of one text count little.
    """
    words = F.expr(f"array_distinct(regexp_extract_all(lower({text_column}), r'[\\p{{L}}]+', 0))")
    texts = labelled.select((F.col(label_column) > 0).alias("toxic"), words.alias("words"))
    texts = texts.withColumn("same", F.expr("array_min(transform(words, w -> xxhash64(w)))"))
    starts = ", ".join(f"if(length(w) > {n}, concat(left(w, {n}), '*'), NULL)" for n in PREFIXES)
    keys = texts.select("toxic", "same", F.explode(F.expr(f"array_distinct(flatten(transform(words, w -> array(w, {starts}))))")).alias("key")).where("key IS NOT NULL")
    counted = keys.groupBy("key").agg(
        F.approx_count_distinct(F.when(F.col("toxic"), F.col("same")), 0.05).alias("toxic"), F.count(F.when(~F.col("toxic"), 1)).alias("other")
    )
    sizes = labelled.agg(F.count_if(F.col(label_column) > 0).alias("toxic"), F.count_if(F.col(label_column) <= 0).alias("other")).first()
    lift = (F.col("toxic") / max(sizes.toxic, 1)) / ((F.col("other") + 0.5) / max(sizes.other, 1))
    best = counted.where(F.col("toxic") >= MIN_TEXTS).where(lift >= MIN_LIFT).orderBy(F.desc("toxic"), "key").limit(MAX_INSULTS)
    return frozenset(r.key for r in best.select("key").collect())


def fit_weights(counts: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps."""
    x, w = _design(counts), np.zeros(len(MARKS) + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)) * 0.1, x.T @ (labels - p) - 0.1 * ridge * w)
    return w


def count_marks(texts: DataFrame, model: ToxicityModel, keep: tuple[str, ...], text_column: str = "text") -> DataFrame:
    """``keep`` columns and ``marks``, the counts in the order of MARKS; null and empty texts have none."""
    rows = texts.select(*keep, texts[text_column].cast("string").alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = model.counter()
        for batch in batches:
            marks = pa.array([counter(t.as_py()) for t in batch.column(len(keep))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], marks], [*keep, "marks"])

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(count, f"{kinds}, marks array<int>")


def fit_model(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id") -> ToxicityModel:
    """Learn from at most about MAX_TRAINING_ROWS labelled texts, chosen by a hash of the id.

    Null labels are left out.  Without toxic texts the closed lists and default weights remain.
    """
    rows = labelled.where(F.col(label_column).isNotNull())
    share = min(1.0, MAX_TRAINING_ROWS / max(rows.count(), 1))
    rows = checkpoint(rows.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_003)) < share * 1_000_003).select(text_column, label_column))
    model = ToxicityModel(learn_insults(rows, text_column, label_column))
    counted = count_marks(rows, model, (label_column,), text_column).collect()
    if any(r[label_column] > 0 for r in counted):
        model.weights = fit_weights(np.array([r.marks for r in counted], float), np.array([r[label_column] > 0 for r in counted], float))
    return model


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the three quarters of ``labels`` that are not held out.

    Columns: doc_id; held_out (CRC-32 of the id, modulo 4, is 2); score from 0 to 1; predicted, 1 from 0.3 on.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", (hashed_fold("doc_id", 4) == 2).alias("held_out"))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit_model(docs.where("NOT held_out").join(labels, "doc_id"))
    weights = [float(w) for w in model.weights]
    total = " + ".join([f"{w!r}D * ln(1D + marks[{i}])" for i, w in enumerate(weights[:-1])])
    scored = count_marks(docs, model, ("doc_id", "held_out")).withColumn("score", F.expr(f"1D / (1D + exp(-({total} + {weights[-1]!r}D)))"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
