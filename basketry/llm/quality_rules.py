"""Quality rules: text statistics and a learned decision list, all as Spark expressions.

The statistics are whole-text counts made by DataFrame functions.  A decision list is learned
from labelled statistics by sequential covering: a rule grows condition by condition until it
covers bad texts only, loses the conditions that held-back rows don't support, and is kept if it
is precise there; the texts that it covers are set aside and the next rule is grown.  The list
becomes one ordered ``CASE WHEN`` expression whose branches are readable thresholds.

Learning reads counts for each combination of binned ratios, which Spark sums over all labelled
rows.  There are at most ``(2 * BINS + 2) ** len(RATIOS)`` combinations, whatever the number of texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import checkpoint, read_table

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouted", "n_distinct_words")

#: What rules may compare, in terms of the statistics.
RATIOS = {
    "symbols_per_word": "n_symbols / n_words",
    "shouted_per_char": "n_shouted / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "chars_per_word": "word_chars / n_words",
}
BINS = 8
MIN_PRECISION = 0.9
MIN_COVERED = 5
#: Learning for a filter takes about this many labelled rows at most, so their ids can be sent to all tasks.
LABELLED_ROWS = 200_000


def text_statistics(texts: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and the whole-text counts in STATISTICS, one row per input row.

    A null text counts as empty: all its counts are 0.  Words are runs of characters other than
    ASCII white space.  ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` lines with a word that
    equal an earlier line; ``n_repeat_words`` words in windows of 8 words that occur at least twice,
    the first occurrence included; ``n_shouted`` capitals A-Z and exclamation marks.
    """
    rows = texts.select(
        *[texts[c] for c in keep],
        F.coalesce(texts[text_column].cast("string"), F.lit("")).alias("_text"),
    )
    split = rows.select(
        *keep,
        F.expr(rf"array_remove(split(_text, r'{SPACE}+'), '')").alias("_words"),
        F.expr(rf"filter(split(_text, '\n'), l -> l rlike r'[^\x20\x09-\x0D]')").alias("_lines"),
        F.expr("length(regexp_replace(_text, '[^#*$%&|<>]+', ''))").cast("long").alias("n_symbols"),
        F.expr("length(regexp_replace(_text, '[^A-Z!]+', ''))").cast("long").alias("n_shouted"),
    )
    hashed = split.select(
        *keep, "n_symbols", "n_shouted",
        F.size("_words").cast("long").alias("n_words"),
        F.expr("length(array_join(_words, ''))").cast("long").alias("word_chars"),
        F.expr("size(_lines) - size(array_distinct(_lines))").cast("long").alias("n_dup_lines"),
        F.expr("size(array_distinct(_words))").cast("long").alias("n_distinct_words"),
        F.expr(
            f"CASE WHEN size(_words) < {WINDOW} THEN array() :: array<bigint> "
            f"ELSE transform(sequence(1, size(_words) - {WINDOW - 1}), i -> xxhash64(slice(_words, i, {WINDOW}))) END"
        ).alias("_windows"),
    )
    # Sorted by hash, a repeated window has an equal neighbour.  Of the windows found, in order of
    # place, each adds the words that the one before it did not reach.
    placed = hashed.withColumn(
        "_sorted",
        F.expr("CASE WHEN size(_windows) > size(array_distinct(_windows)) THEN sort_array(transform(_windows, (h, i) -> struct(h, i))) END"),
    )
    repeated = placed.withColumn(
        "_places",
        F.expr("sort_array(transform(filter(_sorted, (x, k) -> x.h = get(_sorted, k - 1).h OR x.h = get(_sorted, k + 1).h), x -> x.i))"),
    )
    return repeated.select(
        *keep,
        *[c for c in STATISTICS if c != "n_repeat_words"],
        F.expr(
            f"coalesce(aggregate(_places, struct(0L AS words, -{WINDOW} AS last), "
            f"(a, p) -> struct(a.words + least({WINDOW}, p - a.last) AS words, p AS last), a -> a.words), 0L)"
        ).alias("n_repeat_words"),
    )


@dataclass(frozen=True)
class Rule:
    """A text is bad if all ``conditions`` hold: ratio name, ``>`` or ``<=``, threshold."""

    conditions: tuple[tuple[str, str, float], ...]

    def sql(self) -> str:
        return " AND ".join(f"{ratio} {sign} {value!r}D" for ratio, sign, value in self.conditions)


def _with_ratios(statistics: DataFrame) -> DataFrame:
    """Add the RATIOS; a text without words has 0 for each."""
    return statistics.withColumns({name: F.expr(f"coalesce(try_divide({sql.split(' / ')[0]}, {sql.split(' / ')[1]}), 0D)") for name, sql in RATIOS.items()})


Cell = tuple[tuple[int, ...], list[int]]  # bins; bad and good rows to grow on, bad and good rows to prune on


def _covered(cells: list[Cell], conditions: list[tuple[int, bool, int]]) -> list[Cell]:
    return [c for c in cells if all((c[0][r] > cut) == above for r, above, cut in conditions)]


def _totals(cells: list[Cell]) -> list[int]:
    return [sum(c[1][k] for c in cells) for k in range(4)]


def _grow(cells: list[Cell], bins: int) -> list[tuple[int, bool, int]]:
    """Add the condition of the highest information gain until only bad rows are covered."""
    conditions: list[tuple[int, bool, int]] = []
    while True:
        bad, good, *_ = _totals(cells)
        if not bad or not good:
            return conditions
        best, gain = None, 0.0
        for ratio in range(len(RATIOS)):
            by_bin = [[0, 0] for _ in range(bins)]
            for at, n in cells:
                by_bin[at[ratio]][0] += n[0]
                by_bin[at[ratio]][1] += n[1]
            low = [0, 0]
            for cut in range(bins - 1):
                low = [low[0] + by_bin[cut][0], low[1] + by_bin[cut][1]]
                for above, (p, n) in ((False, low), (True, (bad - low[0], good - low[1]))):
                    if p and (value := p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))) > gain + 1e-9:
                        best, gain = (ratio, above, cut), value
        if best is None:
            return conditions
        conditions.append(best)
        cells = _covered(cells, [best])


def _prune(cells: list[Cell], conditions: list[tuple[int, bool, int]]) -> list[tuple[int, bool, int]]:
    """Drop last conditions while the rule does no worse on the rows held back for pruning."""

    def worth(kept: list[tuple[int, bool, int]]) -> float:
        _, _, bad, good = _totals(_covered(cells, kept))
        return (bad - good) / (bad + good) if bad + good else -1.0

    while len(conditions) > 1 and worth(conditions[:-1]) >= worth(conditions):
        conditions = conditions[:-1]
    return conditions


def learn_rules(labelled: DataFrame, label_column: str = "quality", id_column: str = "doc_id") -> list[Rule]:
    """Learn an ordered decision list from statistics with a 0/1 label (0: bad); null labels are left out.

    Thresholds lie midway between neighbouring quantiles of the good and of the bad rows.  A third of the rows, by a hash of
    their id, is held back for pruning.  Without labelled rows of both kinds the list is empty.
    """
    rows = _with_ratios(labelled.where(F.col(label_column).isNotNull()))
    # Quantiles of each kind, so that thresholds stay fine where bad texts are rare.
    cuts = [0.01, *[i / BINS for i in range(1, BINS)], 0.99]
    found = rows.groupBy(F.col(label_column) > 0).agg(*[F.percentile_approx(r, cuts).alias(r) for r in RATIOS]).collect()
    if len(found) < 2:
        return []
    values = {r: sorted({v for row in found for v in row[r]}) for r in RATIOS}
    edges = {r: [(a + b) / 2 for a, b in zip(v, v[1:], strict=False)] for r, v in values.items()}
    binned = [F.expr(" + ".join(["0", *[f"int({r} > {v!r}D)" for v in edges[r]]])).alias(r) for r in RATIOS]
    held = (F.pmod(F.xxhash64(id_column), F.lit(3)) == 0).cast("int")
    part = (2 * held + (F.col(label_column) > 0).cast("int")).alias("part")
    counts = rows.select(*binned, part).groupBy(*RATIOS, "part").count().collect()
    cells: dict[tuple[int, ...], list[int]] = {}
    for *at, kind, n in counts:
        cells.setdefault(tuple(at), [0] * 4)[kind] += n
    left, rules = list(cells.items()), []
    while left:
        conditions = _prune(left, _grow(left, max(len(e) + 1 for e in edges.values())))
        covered = _covered(left, conditions)
        grown_bad, grown_good, held_bad, held_good = _totals(covered)
        bad, good = grown_bad + held_bad, grown_good + held_good
        if not conditions or bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good) or held_good > held_bad:
            break
        names = list(RATIOS)
        rules.append(Rule(tuple((names[r], ">" if above else "<=", edges[names[r]][cut]) for r, above, cut in conditions)))
        gone = {at for at, _ in covered}
        left = [c for c in left if c[0] not in gone]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The first rule that covers a row, as text; null if none does.  Needs the RATIOS as columns."""
    cases = " ".join(f"WHEN {r.sql()} THEN '{r.sql()}'" for r in rules)
    return F.expr(f"CASE {cases} END") if rules else F.lit(None).cast("string")


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed (too few words, or too many repeated ones), failed_rule and kept."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = _with_ratios(statistics).withColumns({"base_failed": failed, "failed_rule": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()).drop(*RATIOS)


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of all documents and whether the quality rules learned from ``labels`` keep them.

    The texts are read once; the counts go to the shared checkpoint folder, and both learning and
    judging read them there.  Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, failed_rule.
    """
    statistics = checkpoint(text_statistics(read_table(spark, sf_dir, "documents"), keep=("doc_id",)))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    judged = judge(statistics, learn_rules(statistics.join(labels, "doc_id")))
    return judged.select("doc_id", *STATISTICS[:5], "base_failed", "kept", "failed_rule")


def _fitting_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: all, or about LABELLED_ROWS of them, chosen by a hash of the id."""
    found = labels.select(labels["doc_id"].alias("labelled_id"), labels["quality"].alias("label")).where("label IS NOT NULL")
    share = LABELLED_ROWS / max(found.count(), 1)
    return found if share >= 1 else found.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Rules are learned from the rows that ``labels`` (doc_id, quality) covers, or from about LABELLED_ROWS
    of them.  A null or empty text fails.
    """
    # The texts of labelled rows are counted for learning, where they lie; the filter then counts each text as it passes.
    texts = docs.select(docs["doc_id"].alias("id"), docs["text"].alias("text"))
    known = texts.join(F.broadcast(_fitting_labels(labels)), F.col("id") == F.col("labelled_id"))
    rules = learn_rules(checkpoint(text_statistics(known, keep=("id", "label"))), "label", "id")
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"), docs["text"].alias("text"))
    judged = judge(text_statistics(packed, keep=("_row",)), rules)
    # Filtering on a generated column keeps the optimizer from copying the counts into the filter.
    passed = judged.select("_row", F.explode(F.array("kept")).alias("_kept"))
    return passed.where("_kept").select("_row.*")
