"""Text statistics, learned rules and the quality classifier on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from leadpulse.llm.quality_classifier import FactorisationMachine, keep_good, learn_quality, score_quality
from leadpulse.llm.quality_rules import (COUNTS, DecisionList, count_text, feature_matrix, judge_quality,
                                         learn_from_labels, learn_rules)


def plain_counts(text: str | None) -> tuple[int, ...]:
    """The first five counts, straight from their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_counts_follow_their_definitions():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a b c d e a b c d e", "é x\x1cy #1\r\n#1\r\n #1", "x " * 30]
    texts += ["".join(rng.choices(["a", "b", "é", " ", " ", "\n", "#"], k=rng.randint(0, 80))) for _ in range(300)]
    assert [count_text(text)[:5] for text in texts] == [plain_counts(text) for text in texts]


# Made-up documents: good prose has varied words, junk shouts symbols or repeats itself.
def made_up(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 60))]
    if good:
        return " ".join(words)
    return " ".join(w + "&&&" for w in words) if rng.random() < 0.5 else " ".join(words[:2] * 20)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    rows = [(i, made_up(rng, i % 3 > 0), i % 3 > 0) for i in range(900)]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text, _ in rows], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i % 2], "doc_id long, quality int")
    return docs, labels, {i: good for i, _, good in rows}


def test_rules_hold_on_unlabelled_documents(corpus):
    docs, labels, truth = corpus
    rules = learn_from_labels(docs, labels)
    rows = judge_quality(docs, rules).collect()
    held_out = [r for r in rows if r.doc_id % 2 == 0]
    assert np.mean([r.kept == truth[r.doc_id] for r in held_out]) > 0.97
    assert all(r.kept != (r.rule is not None or r.base_failed) for r in rows)


def test_no_labels_no_rules_and_odd_rows(spark, corpus):
    docs, labels, _ = corpus
    assert learn_from_labels(docs, labels.limit(0)) == DecisionList(())
    assert learn_rules(np.zeros((0, len(COUNTS))), np.zeros(0)) == DecisionList(())
    assert feature_matrix(np.zeros((1, len(COUNTS)))).tolist() == [[0.0] * 9]
    odd = spark.createDataFrame([(None, None, "x"), (1, "", None), (1, "", None)], "doc_id long, text string, kept string")
    assert [(r.base_failed, r.kept) for r in judge_quality(odd, DecisionList(())).collect()] == [(True, False)] * 3
    assert judge_quality(odd.limit(0), DecisionList(())).count() == 0


def test_classifier_scores_held_out_documents(corpus):
    docs, labels, truth = corpus
    machine = learn_quality(docs, labels, slots=1 << 12)
    rows = score_quality(docs, machine).collect()
    assert len(rows) == 900 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in rows if r.doc_id % 2 == 0]) > 0.97
    kept = {r.doc_id for r in keep_good(docs, machine).collect()}
    assert kept == {r.doc_id for r in rows if r.score >= 0.5}


def test_pairwise_sum_equals_all_pairs():
    rng = np.random.default_rng(0)
    machine = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 3)))
    slots, values = np.array([1, 4, 7, 2, 2]), rng.normal(size=5)
    pairs = sum(values[i] * values[j] * machine.vectors[slots[i]] @ machine.vectors[slots[j]]
                for i in range(3) for j in range(i))
    first = machine.bias + machine.weights[slots[:3]] @ values[:3] + pairs
    assert machine.margins(slots, values, np.array([0, 3]))[0] == pytest.approx(first)


def test_classifier_takes_nulls_and_clashing_names(spark, corpus):
    docs, labels, _ = corpus
    machine = learn_quality(docs, labels.limit(0), slots=1 << 8)
    odd = spark.createDataFrame([(None, None, None, 1.0), (2, "", 5, None)],
                                "doc_id long, text string, n_chars long, score double")
    assert [r.score for r in score_quality(odd, machine).collect()] == pytest.approx([0.5, 0.5], abs=0.1)
    assert keep_good(odd, machine).columns == odd.columns
    assert score_quality(odd.limit(0), machine).count() == 0
