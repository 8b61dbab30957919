"""Quality rules: a decision list learned from labelled text statistics.

Each text is reduced to a row of counts. Sequential covering then learns rules
from labelled rows: a rule is a short conjunction of thresholds, grown on one
half of the rows and pruned on the other. The list becomes one ordered Spark
conditional expression over the counts, so it can be read, stored and applied
without Python.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.common import labelled_texts, read_table, slices, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words")
SYMBOLS = "#*$%&|<>"
WINDOW = 5
UPPER, DIGITS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?;:()[]{}=_/\\"

# What a rule may test: each name is a ratio of two counts, or a count itself.
FEATURES: dict[str, tuple[str, str | None]] = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "distinct_words": ("n_distinct_words", "n_words"),
}


def repeated_words(found: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur at least twice in the text, first ones included."""
    grams = list(zip(*(found[i:] for i in range(window))))
    seen: set = set()
    twice = set()
    if len(set(grams)) == len(grams):
        return 0
    for gram in grams:
        (twice if gram in seen else seen).add(gram)
    covered, last = 0, 0
    for start, gram in enumerate(grams):
        if gram in twice:
            covered += start + window - max(start, last)
            last = start + window
    return covered


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one whole text; a null text counts as empty."""
    text = text or ""
    found = words(text)
    data = text.encode("utf-8", "replace")
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = len(data)
    return (
        len(found),
        len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(found),
        len(lines),
        letters - len(data.translate(None, UPPER)),
        letters - len(data.translate(None, DIGITS)),
        letters - len(data.translate(None, MARKS)),
        len(set(found)),
    )


def text_counts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per text with the ``keep`` columns and the COUNTS of its whole text."""
    source = docs.select(*keep, "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                rows = [count_text(text) for text in batch.column("text").to_pylist()]
                values = np.array(rows, np.int64).reshape(-1, len(COUNTS))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in keep), *(pa.array(v) for v in values.T)],
                    names=[*keep, *COUNTS])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "text")
    return source.mapInArrow(count, f"{kept}, " + ", ".join(f"{name} long" for name in COUNTS))


@dataclass(frozen=True)
class Condition:
    """One threshold test on a feature."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        top, bottom = FEATURES[self.feature]
        value = F.col(top).cast("double")
        if bottom:
            value = F.when(F.col(bottom) > 0, value / F.col(bottom)).otherwise(0.0)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that reject a text; a text that none of them fits is kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def kept(self) -> Column:
        """True unless a rule rejects the text."""
        return self._first(F.lit(False), F.lit(True))

    def rule(self) -> Column:
        """Number of the rule that rejects the text, from 1; null if it is kept."""
        return self._first(None, F.lit(None).cast("int"))

    def _first(self, value: Column | None, otherwise: Column) -> Column:
        if not self.rules:
            return otherwise
        chain = F
        for number, rule in enumerate(self.rules, 1):
            test = reduce(operator.and_, (c.column() for c in rule))
            chain = chain.when(test, F.lit(number) if value is None else value)
        return chain.otherwise(otherwise)


def feature_matrix(counts: np.ndarray) -> np.ndarray:
    """FEATURES of rows of COUNTS, computed as the Spark expression does."""
    at = {name: i for i, name in enumerate(COUNTS)}
    columns = []
    for top, bottom in FEATURES.values():
        value = counts[:, at[top]].astype(float)
        if bottom:
            below = counts[:, at[bottom]].astype(float)
            value = np.divide(value, below, out=np.zeros_like(value), where=below > 0)
        columns.append(value)
    return np.column_stack(columns)


def learn_rules(counts: np.ndarray, bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4,
                min_precision: float = 0.95, min_covered: int = 5, seed: int = 7) -> DecisionList:
    """Learn the rejecting rules by sequential covering.

    Every third row is held back for pruning. A rule grows by the condition with
    the best information gain until it covers no good row, then loses its last
    conditions while that raises its worth on the held-back rows. Learning ends
    at a rule that covers too few bad rows or too many good ones.
    """
    x, names = feature_matrix(counts), list(FEATURES)
    order = np.random.default_rng(seed).permutation(len(x))
    x, bad = x[order], bad[order].astype(bool)
    pruning = np.arange(len(x)) % 3 == 2
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 65))) if len(column) else [] for column in x.T]
    left = np.ones(len(x), bool)
    rules: list[tuple[Condition, ...]] = []

    def covers(rule: list[Condition]) -> np.ndarray:
        fits = np.ones(len(x), bool)
        for c in rule:
            value = x[:, names.index(c.feature)]
            fits &= value > c.threshold if c.above else value <= c.threshold
        return fits

    def information(good: float, total: float) -> float:
        return np.log2(good / total) if good else -np.inf

    while len(rules) < max_rules and (left & bad).any():
        rule: list[Condition] = []
        fits = left & ~pruning
        while len(rule) < max_conditions and (fits & ~bad).any():
            base, best, found = information((fits & bad).sum(), fits.sum()), 0.0, None
            for i, name in enumerate(names):
                for cut in cuts[i]:
                    for above in (True, False):
                        now = fits & (x[:, i] > cut if above else x[:, i] <= cut)
                        hits = (now & bad).sum()
                        if hits < min_covered:
                            continue
                        gain = hits * (information(hits, now.sum()) - base)
                        if gain > best:
                            best, found = gain, Condition(name, above, float(cut))
            if found is None:
                break
            # A later threshold on the same side of a feature is the tighter one.
            rule = [c for c in rule if (c.feature, c.above) != (found.feature, found.above)] + [found]
            fits = covers(rule) & left & ~pruning

        def worth(conditions: list[Condition]) -> float:
            hit = covers(conditions) & left & pruning
            return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        hit = covers(rule) & left
        if not rule or (hit & bad).sum() < min_covered or (hit & bad).sum() < min_precision * hit.sum():
            break
        rules.append(tuple(rule))
        left &= ~hit
    return DecisionList(tuple(rules))


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **options) -> DecisionList:
    """Learn from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Without labels the list has no rules and keeps everything.
    """
    texts = labelled_texts(docs.select("doc_id", "text"), labels, "quality", max_rows)
    rows = text_counts(texts, ("label",)).collect()
    values = np.array([tuple(row) for row in rows], np.int64).reshape(-1, 1 + len(COUNTS))
    return learn_rules(values[:, 1:], values[:, 0] == 0, **options)


def judge_quality(docs: DataFrame, rules: DecisionList, min_words: int = 10,
                  max_repeated_percent: int = 20) -> DataFrame:
    """Count every whole text and judge it.

    ``base_failed`` marks texts with under ``min_words`` words or more than
    ``max_repeated_percent`` of their words in repeated windows. ``kept`` is false
    for those and for texts that a rule rejects; ``rule`` numbers that rule. Null
    and empty texts have no words and so fail. Repeated rows are judged alike.
    """
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return (text_counts(docs)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & rules.kept())
            .withColumn("rule", rules.rule()))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by rules learned from their quality labels."""
    docs = read_table(spark, tables_dir, "documents")
    rules = learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")
